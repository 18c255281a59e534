"""How often the accepted row of each price observation changed while observations streamed in.

Files may arrive in any order, but uploads count by their upload time, so which
row was accepted after an upload is only known once all earlier ones are there. The
stream therefore stores the rows that pass the acceptance rule, exactly once (the
file sink takes up its saved progress after a stop), and each reading replays them in
upload order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcheck.plans import build
from shelfcheck.schemas import PRICE_OBSERVATIONS


def start_uploads(
    spark: SparkSession, input_dir: str, file_glob: str, uploads_dir: str, checkpoint_dir: str,
    files_per_trigger: int = 1, available_now: bool = True,
):
    """Start storing accepted rows; returns the StreamingQuery."""
    stream = (
        spark.readStream.schema(PRICE_OBSERVATIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{input_dir.rstrip('/')}/{file_glob}")  # a match is a file, or a folder of part files
    )
    rows = build.accepted_price_rows(build.price_rows(stream)).select("price_id", "created", "gtin", "price", "observed_on")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(uploads_dir)


def price_corrections(uploads: DataFrame) -> DataFrame:
    """Per price_id: changes of the accepted row after its first upload, the last one's time, first and final values.

    Rows without an upload time come first; rows with equal times are one upload.
    """
    # The acceptance order on what can be seen of a row: latest date, then least code and price.
    row = F.struct(F.bitwise_not(F.unix_date("observed_on")).alias("day"), "gtin", "price")
    best = uploads.groupBy("price_id", "created").agg(F.min(row).alias("best"))
    by_time = Window.partitionBy("price_id").orderBy(F.col("created").asc_nulls_first())
    running = best.withColumn("accepted", F.min("best").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    before = F.lag("accepted").over(by_time)
    steps = running.withColumn("changed", before.isNotNull() & (F.col("accepted") != before)).withColumn("first", before.isNull())

    def day(accepted: str):
        return F.date_from_unix_date(F.bitwise_not(F.col(f"{accepted}.day")))

    # Later winners are smaller in the acceptance order, so the final one is the least.
    return (
        steps.groupBy("price_id")
        .agg(
            F.count_if("changed").alias("changes"),
            F.max(F.when(F.col("changed"), F.col("created"))).alias("last_changed_at"),
            F.max(F.when(F.col("first"), F.col("accepted"))).alias("start"),
            F.min("accepted").alias("end"),
        )
        .select(
            "price_id", "changes", "last_changed_at", F.col("start.price").alias("first_price"), "end.price",
            day("start").alias("first_observed_on"), day("end").alias("observed_on"),
        )
    )
