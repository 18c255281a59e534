"""Readers of the raw source tables.

Sources are Parquet datasets named ``<table>.parquet`` under one source
directory (a single file or a directory of part files). They are read
with the explicit schemas of :mod:`shelfcheck.schemas`; nothing is
inferred.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcheck.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_recall_register(spark: SparkSession, path: str, json_array: bool = True) -> DataFrame:
    """The recall register as published: one JSON array of records (or NDJSON when json_array=False).

    Read with the recall schema; identification_produits is a string field,
    so an array or scalar value keeps its JSON text for the identification
    rules. A single JSON array cannot be split, so it is read by one task;
    large registers should be delivered as NDJSON, which splits by line.
    """
    from shelfcheck.schemas import RECALL_NOTICES

    reader = spark.read.schema(RECALL_NOTICES)
    if json_array:
        reader = reader.option("multiLine", True)
    return reader.json(path)


@dataclass(frozen=True)
class Sources:
    """The raw inputs of one snapshot, as lazily read DataFrames."""

    product_records: DataFrame
    price_observations: DataFrame
    recall_notices: DataFrame
    supplier_files: DataFrame
    category_labels: DataFrame
    source_manifests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Sources":
        """The tables of a source folder, each opened on first use."""
        return SourceFolder(spark, source_dir)

    def replace(self, **tables: DataFrame) -> "Sources":
        """The same sources with some tables exchanged."""
        other = copy.copy(self)
        other.__dict__.update(tables)
        return other


class SourceFolder(Sources):
    """Sources that open a table only when a job asks for it."""

    def __init__(self, spark: SparkSession, source_dir: str):
        object.__setattr__(self, "spark", spark)
        object.__setattr__(self, "source_dir", source_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        object.__setattr__(self, name, read_source(self.spark, self.source_dir, name))
        return self.__dict__[name]
