"""Per-code price evidence kept current while price observations stream in.

Rows may arrive in any order, late, repeated, or as corrections of an
earlier observation id. The streaming query is the batch acceptance rule
itself: accepted rows grouped by observation id, keeping the first row of
the acceptance order. Spark keeps that running winner per id in its state
store (native aggregation, no Python) and, in update mode, emits the ids
whose winner changed in each micro-batch.

Emitted winners are appended per micro-batch to a Parquet log, in a folder
named by the batch id, and a micro-batch already in the log is skipped on
replay, so a restart from the checkpoint neither loses nor double counts a
row. The current winner of an id is its latest emission; per-code counts
are computed from those, exactly as in a batch build. Compaction writes the
winners so far to a folder of their own, from which readers then start; it can run
beside the stream and beside readers, since the log itself is left as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.operators.latest import desc, keep_first
from shelfcheck.plans import build
from shelfcheck.schemas import PRICE_OBSERVATIONS
from shelfcheck.sources.files import committed, write_table


def running_winners(stream: DataFrame) -> DataFrame:
    """Streaming winners per observation id (same rule and tie-break as prices_accepted)."""
    rows = build.price_rows(stream)
    return keep_first(build.accepted_price_rows(rows), ["price_id"], build.PRICE_WINNER_ORDER)


def _append_batch(spark: SparkSession, log_dir: str, df: DataFrame, batch_id: int) -> None:
    target = f"{log_dir}/micro_batch={batch_id}"
    if not committed(spark, target):
        # A stop during the write leaves whole files of the same winners; repeating them does no harm.
        write_table(df, target, mode="append")


def start_price_winners(
    spark: SparkSession, input_dir: str, file_glob: str, log_dir: str, checkpoint_dir: str,
    files_per_trigger: int = 1, available_now: bool = True,
):
    """Start the streaming query; returns the StreamingQuery."""
    stream = (
        spark.readStream.schema(PRICE_OBSERVATIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{input_dir.rstrip('/')}/{file_glob}")  # a match is a file, or a folder of part files
    )
    writer = (
        running_winners(stream).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _append_batch(spark, log_dir, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_prices(winner_log: DataFrame) -> DataFrame:
    """The latest emitted winner of every observation id."""
    return keep_first(winner_log, ["price_id"], [desc("micro_batch")], fixed_ties=False).drop("micro_batch")


def winner_log(spark: SparkSession, log_dir: str, merged_dir: str) -> DataFrame:
    """The last compacted winners and the micro-batches after them; the whole log before any compaction."""
    log = spark.read.parquet(log_dir)
    if not committed(spark, f"{merged_dir}/done"):
        return log
    done = spark.read.parquet(f"{merged_dir}/done").orderBy(F.col("upto").desc()).first()
    winners = spark.read.parquet(f"{merged_dir}/winners/{done['attempt']}")
    return winners.unionByName(log.where(F.col("micro_batch") > done["upto"]))


def compact_winners(spark: SparkSession, log_dir: str, merged_dir: str) -> None:
    """Write the current winner of every id below ``merged_dir``; micro-batches up to the last one read are no longer needed."""
    upto = spark.read.parquet(log_dir).agg(F.max("micro_batch")).first()[0]
    attempt = uuid.uuid4().hex
    seen = winner_log(spark, log_dir, merged_dir).where(F.col("micro_batch") <= upto)
    latest = keep_first(seen, ["price_id"], [desc("micro_batch")], fixed_ties=False)
    write_table(latest, f"{merged_dir}/winners/{attempt}")
    # One row in one file: a stop before this leaves winners that nobody reads.
    write_table(spark.createDataFrame([(upto, attempt)], "upto int, attempt string").coalesce(1), f"{merged_dir}/done", mode="append")


def price_counts_from_log(winner_log: DataFrame) -> DataFrame:
    return build.price_counts_by_code(current_prices(winner_log))
