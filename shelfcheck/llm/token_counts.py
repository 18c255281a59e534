"""Tokens per document in flat token files, which hold ids and end marks but no index.

Files are read in blocks. Each task searches its blocks for end marks; a document
that runs over block ends gets its full count from a prefix scan over the blocks'
summaries: how many marks came before a block, and how many tokens since the last.

Defined results: an empty document has 0 tokens; tokens after a file's last mark
are a document that is not ``closed``; empty files and folders give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcheck.llm.folders import written

BLOCK_BYTES = 4 << 20


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if scheme == "file" else path)


def blocks(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, block and size in bytes of every block of the ``*.bin`` files in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).where("length > 0").select("path", "length")
    cut = files.select("path", "length", F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})")).alias("block"))
    return cut.select("path", "block", F.least(F.lit(block_bytes), F.expr(f"length - block * {block_bytes}")).cast("long").alias("size")).repartition("path", "block")


def scan(found: DataFrame, end_id: int, token_bytes: int = 4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each block the tokens before its first mark, between marks, and after the last (``open``), numbered by ``k``."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = store_of(row["path"])
                with store.open_input_file(path) as f:
                    f.seek(row["block"] * block_bytes)
                    tokens = np.frombuffer(f.read(row["size"]), dtype=f"<u{token_bytes}")
                edges = np.concatenate([[-1], np.flatnonzero(tokens == end_id), [len(tokens)]])
                n = len(edges) - 1
                yield pa.record_batch(
                    [pa.array([row["path"]] * n), pa.array(np.full(n, row["block"])), pa.array(np.arange(n)), pa.array(np.diff(edges) - 1), pa.array(np.arange(n) == n - 1)],
                    ["path", "block", "k", "n", "open"],
                )

    return found.mapInArrow(run, "path string, block long, k long, n long, open boolean")


def token_counts(spark: SparkSession, folder: str, scratch: str, end_id: int, token_bytes: int = 4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the ``*.bin`` files in ``folder``: file, place (from 0), n_tokens (without the mark), closed."""
    runs = written(scan(blocks(spark, folder, block_bytes), end_id, token_bytes, block_bytes), scratch)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        runs.where("open").select("path", "block", F.col("k").alias("marks"), F.col("n").alias("tail"))
        .withColumn("first", F.coalesce(F.sum("marks").over(before), F.lit(0)))
        .withColumn("tails", F.coalesce(F.sum("tail").over(before), F.lit(0)))
        .withColumn("at_mark", F.coalesce(F.last(F.when(F.col("marks") > 0, F.col("tails")), ignorenulls=True).over(before), F.lit(0)))
        .withColumn("last", F.max("block").over(Window.partitionBy("path")))
        .select("path", "block", "first", (F.col("tails") - F.col("at_mark")).alias("carried"), "last")
    )
    total = F.col("n") + F.when(F.col("k") == 0, F.col("carried")).otherwise(0)
    # Counts take little room in files but much in memory, so neither side is broadcast for its file size.
    return (
        runs.join(summary.hint("merge"), ["path", "block"])
        .select(F.regexp_extract("path", "[^/]+$", 0).alias("file"), (F.col("first") + F.col("k")).alias("place"), total.alias("n_tokens"), (~F.col("open")).alias("closed"), (F.col("block") == F.col("last")).alias("at_end"))
        .where("closed or at_end and n_tokens > 0")
        .drop("at_end")
    )
