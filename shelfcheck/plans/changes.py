"""What changed between two states of the catalogue."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.recall import parse_publication_time
from shelfcheck.plans.snapshot import published_path
from shelfcheck.plans.tables import PublishedTables
from shelfcheck.sources.raw import Sources

COMPARED = ["name", "price_count", "notice_count", "review_status"]


def sources_around(sources: Sources, cutoff: datetime) -> tuple[Sources, Sources]:
    """Records from before ``cutoff`` (with a time zone), and the others.

    A record's time is its last edit, upload or publication; undated records count as earlier.
    """
    moment = F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000)))
    times = {
        "product_records": F.timestamp_seconds("last_modified_t"),
        "price_observations": F.col("created"),
        "recall_notices": parse_publication_time(F.col("date_publication")),
    }
    later = {name: F.coalesce(time >= moment, F.lit(False)) for name, time in times.items()}
    return (
        sources.replace(**{name: getattr(sources, name).where(~is_later) for name, is_later in later.items()}),
        sources.replace(**{name: getattr(sources, name).where(is_later) for name, is_later in later.items()}),
    )


def catalogue_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Products that only one of two catalogues has, or whose name, evidence or status differs."""
    old, new = (c.select("gtin", F.struct(*COMPARED).alias(side)) for c, side in ((previous, "old"), (current, "new")))
    kind = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))

    def moved(count: str):
        return F.coalesce(F.col(f"new.{count}"), F.lit(0)) - F.coalesce(F.col(f"old.{count}"), F.lit(0))

    return old.join(new, "gtin", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "gtin", kind.alias("change"),
        F.col("old.name").alias("previous_name"), "new.name",
        F.col("old.review_status").alias("previous_status"), "new.review_status",
        moved("price_count").alias("price_change"), moved("notice_count").alias("notice_change"),
    )


def snapshot_changes(spark: SparkSession, snapshots_root: str, previous: str, current: str) -> DataFrame:
    """Catalogue changes between two published snapshots, given by their ids."""
    tables = []
    for snapshot_id in (previous, current):
        path = published_path(spark, snapshots_root, snapshot_id)
        if path is None:
            raise ValueError(f"snapshot {snapshot_id} is not published")
        tables.append(PublishedTables(spark, path).catalogue)
    return catalogue_changes(*tables)
