"""Incremental upsert of price observations into accepted prices.

Accepted prices keep their upload time (``created``) beside the public
columns, because it is the last tie-break of the acceptance order. A new
batch touches only the price ids it carries: rows of other ids pass
through untouched (an anti join against the batch's ids), the touched ids
are re-decided among old and new rows with the same order as a full build.
Merging the same batch twice gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.operators.latest import keep_first
from shelfcheck.plans import build
from shelfcheck.plans.tables import EvidenceTables
from shelfcheck.sources.files import committed, hand_over, write_table

#: Price ids that share a bucket of the stored prices. Ids are handed out in order, so
#: new observations fall into the last buckets, and corrections into few others.
IDS_PER_BUCKET = 1_000_000


def accepted_with_upload_time(rows: DataFrame) -> DataFrame:
    """prices_accepted plus the winning row's ``created``."""
    return keep_first(build.accepted_price_rows(rows), ["price_id"], build.PRICE_WINNER_ORDER).select(
        *build.PRICE_COLUMNS, "created"
    )


def merge_price_batch(accepted: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Upsert a batch of price rows (price_rows shape) into accepted prices (with ``created``)."""
    incoming = build.accepted_price_rows(batch_rows).select(*build.PRICE_COLUMNS, "created")
    touched = incoming.select("price_id").distinct()
    untouched = accepted.join(touched, "price_id", "left_anti")
    contenders = accepted.join(touched, "price_id", "left_semi").unionByName(incoming)
    decided = keep_first(contenders, ["price_id"], build.PRICE_WINNER_ORDER)
    return untouched.unionByName(decided.select(*build.PRICE_COLUMNS, "created"))


def split_by_upload_time(rows: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """(earlier, batch): rows uploaded before ``cutoff`` and at or after it.

    Rows without an upload time belong to the earlier part, so the two
    parts always cover every row.
    """
    cut = F.lit(cutoff).cast("timestamp")
    before = rows.where(F.col("created").isNull() | (F.col("created") < cut))
    after = rows.where(F.col("created") >= cut)
    return before, after


def refresh_price_counts(
    catalogue: DataFrame, before: DataFrame, merged: DataFrame, batch_rows: DataFrame
) -> DataFrame:
    """Catalogue with price_count, latest_price_date and store_count recomputed for codes a batch touched.

    A code is touched when a batch price id carries it before or after the
    merge; recomputing over the merged table for just those codes keeps the
    counts exact without rescanning unaffected codes' evidence.
    """
    touched_ids = build.accepted_price_rows(batch_rows).select("price_id").distinct()
    touched_codes = (
        before.join(touched_ids, "price_id", "left_semi").select("gtin")
        .unionByName(merged.join(touched_ids, "price_id", "left_semi").select("gtin"))
        .distinct()
    )
    fresh = build.price_counts_by_code(merged.join(touched_codes, "gtin", "left_semi"))
    keep = catalogue.join(touched_codes, "gtin", "left_anti")
    redo = (
        catalogue.join(touched_codes, "gtin", "left_semi")
        .drop("price_count", "latest_price_date", "store_count", "review_status")
        .join(fresh, "gtin", "left")
    )
    redo = redo.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) if c in ("price_count", "store_count") else F.col(c)
            for c in redo.columns
        ]
    ).withColumn("review_status", build.review_status(F.col("name"), F.col("notice_count"), F.col("name_conflict")))
    return keep.unionByName(redo.select(*build.CATALOGUE_COLUMNS))


class PriceStore:
    """Accepted prices stored in buckets of price ids; a batch rewrites only the buckets that it touches.

    ``<folder>/rows/<attempt>/bucket=<n>`` holds the rows of a bucket, and each version in
    ``<folder>/versions`` names the attempt that holds each bucket. A version is one small
    file, so readers see a merge as a whole or not at all; what a stopped merge left is
    never read, and of two merges at a time the later one fails.
    """

    def __init__(self, spark: SparkSession, folder: str, ids_per_bucket: int = IDS_PER_BUCKET):
        self.spark, self.folder, self.ids_per_bucket = spark, folder.rstrip("/"), ids_per_bucket

    def _version(self) -> tuple[int, dict[int, str]]:
        """Number of the last version, and the attempt that holds each bucket (one entry per bucket, not per row)."""
        last = -1
        while committed(self.spark, f"{self.folder}/versions/{last + 1}"):
            last += 1
        held = self.spark.read.parquet(f"{self.folder}/versions/{last}").collect() if last >= 0 else []
        return last, {r["bucket"]: r["attempt"] for r in held}

    def _read(self, held: dict[int, str]) -> DataFrame | None:
        paths = [f"{self.folder}/rows/{attempt}/bucket={bucket}" for bucket, attempt in sorted(held.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def prices(self) -> DataFrame:
        """The accepted prices, with the upload time that the acceptance order needs."""
        return self._read(self._version()[1])

    def merge(self, batch_rows: DataFrame) -> None:
        """Upsert price rows (price_rows shape); merging the same rows again changes nothing."""
        last, held = self._version()
        attempt = uuid.uuid4().hex
        incoming = hand_over(self.spark, accepted_with_upload_time(batch_rows), f"{self.folder}/incoming/{attempt}")
        bucket = F.floor(F.col("price_id") / self.ids_per_bucket)
        touched = [r["bucket"] for r in incoming.select(bucket.alias("bucket")).distinct().collect()]
        if not touched and last >= 0:
            return
        before = self._read({b: held[b] for b in touched if b in held})
        contenders = incoming if before is None else before.unionByName(incoming)
        decided = keep_first(contenders, ["price_id"], build.PRICE_WINNER_ORDER).withColumn("bucket", bucket)
        decided.repartition("bucket").write.partitionBy("bucket").option("compression", "zstd").parquet(f"{self.folder}/rows/{attempt}")
        now = held | {b: attempt for b in touched}
        version = self.spark.createDataFrame(sorted(now.items()), "bucket long, attempt string")
        write_table(version.coalesce(1), f"{self.folder}/versions/{last + 1}")


def store_price_batch(t: EvidenceTables, cutoff, folder: str) -> tuple[DataFrame, DataFrame]:
    """Upsert the rows uploaded from ``cutoff`` on into the stored prices of the earlier ones.

    Keeps the prices in a PriceStore and the catalogue with its price counts brought
    up to date below ``folder``, and returns both.
    """
    earlier, batch = split_by_upload_time(t.price_rows, cutoff)
    spark = earlier.sparkSession
    store = PriceStore(spark, f"{folder}/prices")
    store.merge(earlier)
    accepted = store.prices()
    store.merge(batch)
    merged = store.prices()
    empty = spark.createDataFrame([], accepted_with_upload_time(earlier).schema)
    accepted, merged = accepted or empty, merged or empty
    before = build.catalogue(t.products, build.price_counts_by_code(accepted), t.recall_counts)
    return merged, hand_over(spark, refresh_price_counts(before, accepted, merged, batch), f"{folder}/catalogue")
