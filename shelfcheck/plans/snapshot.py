"""The snapshot build job: validated tables, catalogue, gates, report, publish.

Layout under a snapshots root::

    <root>/<snapshot_id>/attempt-<uuid>/<table>/...   tables of one attempt
    <root>/<snapshot_id>/attempt-<uuid>/_report/       build report (JSON)
    <root>/<snapshot_id>/_published/                   one-row marker naming the attempt

Each run writes a fresh attempt folder; the marker is written only after
every gate passed, and with "error if exists", so a published snapshot is
never replaced. A run stopped half-way leaves an unpublished attempt that
readers never see; rerunning builds the same tables in a new attempt.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcheck.plans import build
from shelfcheck.plans.gates import CHECK_REPORT_KEYS, GateError, enforce, reconciliation_checks
from shelfcheck.plans.tables import REPORT_SCHEMA, SNAPSHOT_TABLES, EvidenceTables, PublishedTables
from shelfcheck.sources.files import committed, hand_over, manifest_of, run_concurrently, write_table
from shelfcheck.sources.raw import Sources

# Build-report metrics, in report order.
METRICS = (
    "product_source", "products", "price_source", "prices", "notices", "recall_links",
    "recall_rejected", "catalogue", "locations", "recall_source_records", "recall_price_overlap",
    "three_source_overlap", "description_conflicts", "invalid_product_codes", "duplicate_product_rows",
)

class SnapshotExists(RuntimeError):
    """The snapshot id is already published; published snapshots are immutable."""


@dataclass
class BuildResult:
    snapshot_id: str
    path: str
    counts: dict[str, int]
    checks: dict[str, dict]
    report: DataFrame


def metrics_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(
        [(k, int(counts[k])) for k in counts], "metric string, value bigint"
    )


def report_frame(
    spark: SparkSession,
    scope: str,
    built_at,
    counts: dict[str, int],
    manifests: DataFrame,
    checks: dict[str, bool],
    seconds: float,
) -> DataFrame:
    # One manifest row per source: a handful of rows, collected to form the report.
    sources = [r.asDict() for r in manifests.orderBy("source").collect()]
    row = Row(
        scope=scope,
        built_at=built_at,
        counts={k: int(v) for k, v in counts.items()},
        sources=sources,
        checks=checks,
        build_seconds=float(seconds),
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def _stacked_counts(parts: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job: (name, count) rows unioned, then collected."""
    stacked = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        stacked = one if stacked is None else stacked.unionByName(one)
    return {r["name"]: int(r["n"]) for r in stacked.collect()}


def snapshot_counts(written: PublishedTables) -> dict[str, int]:
    """All build metrics, measured on the written tables."""
    counts = _stacked_counts({
        "product_source": written.product_source,
        "invalid_product_codes": written.product_source.where(F.col("gtin").isNull()),
        "products": written.products,
        "price_source": written.price_rows,
        "prices": written.prices,
        "notices": written.notices,
        "recall_links": written.recall_links,
        "recall_rejected": written.recall_rejected,
        "catalogue": written.catalogue,
        "locations": written.locations,
        "recall_source_records": written.recall_records,
        "recall_price_overlap": written.recall_links.select("gtin").distinct()
        .join(written.prices.select("gtin").distinct(), "gtin", "left_semi"),
        "three_source_overlap": written.catalogue.where((F.col("price_count") > 0) & (F.col("notice_count") > 0)),
        "description_conflicts": written.catalogue.where(F.col("name_conflict")),
    })
    counts["duplicate_product_rows"] = (
        counts["product_source"] - counts["products"] - counts["invalid_product_codes"]
    )
    return {k: int(counts[k]) for k in METRICS}


def write_snapshot_tables(spark: SparkSession, t: EvidenceTables, folder: str) -> PublishedTables:
    """Write the snapshot tables, each step continuing from the files just written.

    The product, price and recall branches share no input and are written
    concurrently; the review and the catalogue follow once their inputs exist.
    """

    def products_branch():
        # Projected sources first: the code rules run once, in parallel, and are persisted.
        product_src = hand_over(spark, t.product_source, f"{folder}/product_source")
        return hand_over(spark, build.products_latest(product_src).sortWithinPartitions("gtin"), f"{folder}/products")

    def prices_branch():
        rows = hand_over(spark, t.price_rows, f"{folder}/price_rows")
        return hand_over(
            spark, build.prices_accepted(rows).sortWithinPartitions("gtin", "observed_on"), f"{folder}/prices"
        )

    def recalls_branch():
        write_table(t.recall_records, f"{folder}/recall_records")
        notices = hand_over(spark, t.notices, f"{folder}/notices")
        blocks = t.recall_blocks
        links = hand_over(spark, build.recall_links(blocks, notices), f"{folder}/recall_links")
        write_table(build.recall_rejected(blocks, notices), f"{folder}/recall_rejected")
        return notices, links

    products, prices, (notices, links) = run_concurrently(products_branch, prices_branch, recalls_branch)

    def catalogue_branch():
        review = hand_over(
            spark, build.description_conflict_flags(links, notices, products), f"{folder}/recall_product_review"
        )
        catalogue = build.catalogue(
            products, build.price_counts_by_code(prices), build.recall_counts_by_code(review)
        )
        # Unique keys: range partitioning gives files with disjoint code ranges for point lookups.
        write_table(catalogue.repartitionByRange("gtin").sortWithinPartitions("gtin"), f"{folder}/catalogue")

    run_concurrently(lambda: write_table(build.locations_latest(prices), f"{folder}/locations"), catalogue_branch)
    return PublishedTables(spark, folder, t.sources)


def published_path(spark: SparkSession, snapshots_root: str, snapshot_id: str) -> str | None:
    """Folder of the published attempt of a snapshot id, or None when unpublished."""
    marker = f"{snapshots_root.rstrip('/')}/{snapshot_id}/_published"
    if not committed(spark, marker):
        return None
    return spark.read.parquet(marker).first()["path"]


def build_snapshot(
    spark: SparkSession, sources: Sources, snapshots_root: str, snapshot_id: str
) -> BuildResult:
    """Build, gate and publish one immutable snapshot."""
    return publish(
        spark, sources, snapshots_root, snapshot_id,
        lambda folder: write_snapshot_tables(spark, EvidenceTables(sources), folder),
    )


def publish(
    spark: SparkSession, sources: Sources, snapshots_root: str, snapshot_id: str,
    write: Callable[[str], PublishedTables],
) -> BuildResult:
    """Let ``write`` fill a new folder with the snapshot tables, gate them, report on them and publish them."""
    started = time.time()
    root = f"{snapshots_root.rstrip('/')}/{snapshot_id}"
    if published_path(spark, snapshots_root, snapshot_id) is not None:
        raise SnapshotExists(f"snapshot {snapshot_id} is already published")
    folder = f"{root}/attempt-{uuid.uuid4().hex}"
    written = write(folder)

    # Gates and counts read the same written tables and are independent jobs.
    checks, counts = run_concurrently(
        lambda: enforce(
            reconciliation_checks(written.products, written.prices, written.recall_links, written.catalogue)
        ),
        lambda: snapshot_counts(written),
    )
    seconds = time.time() - started
    report = report_frame(
        spark,
        "full",
        datetime.now(timezone.utc),
        counts,
        sources.source_manifests,
        {CHECK_REPORT_KEYS[name]: bool(r["passed"]) for name, r in checks.items()},
        seconds,
    )
    report.coalesce(1).write.mode("errorifexists").json(f"{folder}/_report")
    marker = spark.createDataFrame([(snapshot_id, folder)], "snapshot_id string, path string")
    write_table(marker.coalesce(1), f"{root}/_published")
    return BuildResult(snapshot_id, folder, counts, checks, report)


def tables_for(spark: SparkSession, source_dir: str, snapshots_root: str) -> PublishedTables:
    """Build and publish a snapshot of a source folder as it is now, and open its tables."""
    sources = Sources.read(spark, source_dir)
    snapshot_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return PublishedTables(spark, build_snapshot(spark, sources, snapshots_root, snapshot_id).path, sources)


def snapshot_manifest(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Rows, bytes and SHA-256 of every table file of a written snapshot."""
    return manifest_of(spark, snapshot_path, list(SNAPSHOT_TABLES))


__all__ = [
    "BuildResult", "GateError", "SnapshotExists", "build_snapshot", "metrics_frame",
    "published_path", "report_frame", "snapshot_counts", "snapshot_manifest", "tables_for",
]
