"""Candidate recall links maintained while notice versions stream in.

Each arriving record is flattened and split into routed identification
blocks as it arrives (the per-record work), and stored through an
exactly-once Parquet sink. Which version of a notice is current can only be
decided over all versions seen so far, so links and quarantined blocks are
derived from the stored records on read: superseded versions drop out the
moment a later version has arrived, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.gtin import canonical_gtin
from shelfcheck.functions.recall import identification_text
from shelfcheck.functions.text import first_token, strip_ws
from shelfcheck.plans import build
from shelfcheck.schemas import RECALL_NOTICES


def _routed_blocks(raw_identification):
    pieces = F.split(identification_text(raw_identification), "\\|", -1)

    def block(piece, i):
        text = strip_ws(piece)
        code = first_token(text)
        gtin = canonical_gtin(code)
        return F.struct(
            (i + 1).cast("int").alias("block_no"),
            code.alias("raw_code"),
            gtin.alias("gtin"),
            text.alias("raw_block"),
            F.when(gtin.isNotNull(), F.lit("link")).otherwise(F.lit("rejected")).alias("routed"),
        )

    return F.transform(pieces, block)


def notice_records(recall_notices: DataFrame) -> DataFrame:
    """Flattened food notice rows with their routed blocks, one row per source record.

    Blocks are split from raw_identification: a missing field is kept as the
    JSON text 'null', which gives the same single empty block as NULL.
    """
    return build.notices_flattened(recall_notices).withColumn(
        "blocks", _routed_blocks(F.col("raw_identification"))
    )


def start_notice_records(
    spark: SparkSession, input_dir: str, file_glob: str, records_dir: str, checkpoint_dir: str,
    files_per_trigger: int = 1, available_now: bool = True,
):
    stream = (
        spark.readStream.schema(RECALL_NOTICES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{input_dir.rstrip('/')}/{file_glob}")  # a match is a file, or a folder of part files
    )
    writer = notice_records(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(records_dir)


def current_links(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(notices_latest, recall_links, recall_rejected) over every stored record."""
    notices = build.notices_latest(records.drop("blocks"))
    blocks = records.select(
        "notice_id", "version", F.explode("blocks").alias("b")
    ).select("notice_id", "version", "b.block_no", "b.raw_code", "b.gtin", "b.raw_block", "b.routed")
    return notices, build.recall_links(blocks, notices), build.recall_rejected(blocks, notices)
