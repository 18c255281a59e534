"""Folders for tables that an operator writes on the way."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.session import shared_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the session's shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and go on from its files, so that lost executors cost no recomputation."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, path: str) -> DataFrame:
    """Write a table with a ``number`` for each ``row``, which tells apart rows that are equal or lack an id."""
    return written(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), path)
