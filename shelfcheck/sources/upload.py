"""Supplier catalogue uploads: CSV text held in a column, checked and split into rows.

Each upload is one string cell. A vectorised (Arrow-batched) pandas UDF
runs Python's standard ``csv`` reader over each cell and applies the
upload contract while it reads; everything after that - cell lookup by
header name, trimming, code checks, joins - is native Spark.

Per file, the work is bounded by the contract itself (at most
``MAX_ROWS`` rows of at most ``MAX_FIELD`` characters per value), and
files are spread over tasks like any other rows. Keep
``spark.sql.execution.arrow.maxRecordsPerBatch`` modest when uploads are
large, since one Arrow batch holds that many whole files.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shelfcheck.functions.text import strip_ws

# Upload contract.
MAX_ROWS = 5000
MAX_FIELD = 2000
REQUIRED_COLUMNS = ("sku", "barcode")
REVIEW_COLUMNS = ("sku", "barcode", "name", "batch")
BOM = "\ufeff"

# Problems, in the order they are tested.
MISSING_COLUMNS = "missing_columns"
DUPLICATE_COLUMNS = "duplicate_columns"
TOO_MANY_ROWS = "too_many_rows"
TOO_MANY_VALUES = "too_many_values"
FIELD_TOO_LONG = "field_too_long"
EMPTY = "empty"
MALFORMED = "malformed_csv"

PARSED_SCHEMA = T.StructType([
    T.StructField("problem", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
])

# Python workers need not have this package installed: the parser ships by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_upload_text(text: str | None) -> tuple[str | None, list[str] | None, list[list[str]] | None]:
    """Check one upload against the contract and split it into records.

    Returns (problem, header, records); records is None unless the upload
    is valid. Blank lines are skipped; the first line is the header.
    """
    if text is None:
        return MISSING_COLUMNS, None, None
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(io.StringIO(text.lstrip(BOM)), strict=True)
    try:
        header = next(reader, None)
        if not header or not all(c in header for c in REQUIRED_COLUMNS):
            return MISSING_COLUMNS, header, None
        if len(set(header)) != len(header):
            return DUPLICATE_COLUMNS, header, None
        records: list[list[str]] = []
        for values in reader:
            if not values:
                continue
            if len(records) + 1 > MAX_ROWS:
                return TOO_MANY_ROWS, header, None
            if len(values) > len(header):
                return TOO_MANY_VALUES, header, None
            if any(len(v) > MAX_FIELD for v in values):
                return FIELD_TOO_LONG, header, None
            records.append(values)
    except csv.Error:
        return MALFORMED, None, None
    if not records:
        return EMPTY, header, None
    return None, header, records


@pandas_udf(PARSED_SCHEMA)
def parse_uploads(content: pd.Series) -> pd.DataFrame:
    parsed = [parse_upload_text(text) for text in content]
    return pd.DataFrame(parsed, columns=["problem", "header", "records"])


def parsed_files(supplier_files: DataFrame) -> DataFrame:
    """supplier_files with the parse result in column ``parsed``.

    The parser is declared non-deterministic only so that Catalyst evaluates
    it once per file: a deterministic Python UDF would be re-run for every
    operator that reads a different field of its result (the validity
    filter, the header, the records).
    """
    parse = parse_uploads.asNondeterministic()
    return supplier_files.select(
        "file_id", "supplier_name", "file_name", "received_at", parse(F.col("content")).alias("parsed")
    )


def validation(parsed: DataFrame) -> DataFrame:
    """One row per file: valid, problem, and the data row count of valid files."""
    problem = F.col("parsed.problem")
    return parsed.select(
        "file_id",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        F.when(problem.isNull(), F.size("parsed.records").cast("bigint")).alias("data_rows"),
    )


def _cell(header: Column, values: Column, name: str) -> Column:
    # array_position is 1-based and 0 when absent; get(-1) is NULL, so absent columns give ''.
    position = F.array_position(header, F.lit(name)).cast("int") - 1
    return strip_ws(F.coalesce(F.get(values, position), F.lit("")))


def upload_rows(parsed: DataFrame) -> DataFrame:
    """One row per data row of every valid file: file_id, row (1-based), sku, barcode, name, batch."""
    valid = parsed.where(F.col("parsed.problem").isNull()).select(
        "file_id", F.col("parsed.header").alias("header"), F.col("parsed.records").alias("records")
    )
    exploded = valid.select("file_id", "header", F.posexplode("records").alias("pos", "values"))
    return exploded.select(
        "file_id",
        (F.col("pos") + 1).cast("bigint").alias("row"),
        *[_cell(F.col("header"), F.col("values"), c).alias(c) for c in REVIEW_COLUMNS],
    )
