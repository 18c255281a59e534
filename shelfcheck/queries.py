"""Jobs over a source directory: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the raw tables as ``<table>.parquet``. Each job
builds its result lazily from those sources; actions run only where a job
has to write files or gate on measured values. Jobs that read finished tables
also take ``snapshot_path``, the folder of a published snapshot, and then
derive nothing.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.plans import (
    alerts, analytics, audit, build, changes, disputes, hints, measures, merge, outliers, refresh, snapshot, star,
    suggestions,
)
from shelfcheck.plans.tables import SNAPSHOT_TABLES, EvidenceTables, PublishedTables, WrittenTables
from shelfcheck.session import shared_dir
from shelfcheck.sources import upload
from shelfcheck.sources.files import hand_over, run_concurrently
from shelfcheck.streaming import corrections
from shelfcheck.streaming import notices as notices_stream
from shelfcheck.streaming import prices as prices_stream
from shelfcheck.sources.raw import Sources


def _tables(
    spark: SparkSession, source_dir: str, snapshot_path: str | None = None, stored: tuple[str, ...] = (), brief: bool = False
) -> EvidenceTables:
    """Tables of a published snapshot, or derived from ``source_dir`` as it is now.

    Derived tables named in ``stored`` are written to a folder of this run when first
    used, for jobs that read them in several Spark jobs. ``brief`` leaves details out of
    derived tables (see EvidenceTables).
    """
    sources = Sources.read(spark, source_dir)
    if snapshot_path is not None:
        return PublishedTables(spark, snapshot_path, sources)
    return WrittenTables(spark, sources, f"{shared_dir(spark)}/run-{uuid.uuid4().hex}", stored, brief)


def _snapshot(spark: SparkSession, source_dir: str, snapshot_path: str | None) -> PublishedTables:
    """The given snapshot, or a new one built and published from ``source_dir``."""
    if snapshot_path is not None:
        return PublishedTables(spark, snapshot_path, Sources.read(spark, source_dir))
    return snapshot.tables_for(spark, source_dir, _snapshots_root(spark))


# ---------------------------------------------------------------- build tables

def gtin_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product and price barcode with canonical code and reject reason."""
    s = Sources.read(spark, source_dir)
    return build.gtin_validation(s.product_records, s.price_observations)


def product_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product record with its canonical code and one chosen display name (fr, then main, then first)."""
    return EvidenceTables.read(spark, source_dir).product_source


def products_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One product per canonical code: the latest modified record, with how many records stand behind it."""
    return EvidenceTables.read(spark, source_dir).products


def duplicate_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that several records normalise to, with their raw renderings and the record kept."""
    return build.duplicate_product_codes(EvidenceTables.read(spark, source_dir).product_source)


def price_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price observation projected to named columns with a canonical product code."""
    return EvidenceTables.read(spark, source_dir).price_source


def prices_accepted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted price observations (valid code, positive price, currency, date), one per observation id."""
    return EvidenceTables.read(spark, source_dir).prices


def price_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price observations that were not accepted, with the first rule they fail, so they stay queryable."""
    return build.price_rejections(_tables(spark, source_dir).price_rows)


def locations_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known metadata of every store seen in accepted prices."""
    return EvidenceTables.read(spark, source_dir).locations


def price_counts_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code: accepted observations, latest observation date and distinct stores."""
    return EvidenceTables.read(spark, source_dir).price_counts


def notices_flattened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food recall records as typed notice rows, publication time parsed to UTC."""
    return EvidenceTables.read(spark, source_dir).notices_flattened


def notices_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every food recall notice."""
    return EvidenceTables.read(spark, source_dir).notices


def recall_code_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every identification block of every food record, with its candidate code and route."""
    return EvidenceTables.read(spark, source_dir).recall_blocks


def recall_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate (notice, code) links of the latest notice versions, with their block texts."""
    return EvidenceTables.read(spark, source_dir).recall_links


def recall_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined blocks of the latest notice versions whose first token is no valid code."""
    return EvidenceTables.read(spark, source_dir).recall_rejected


def name_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token sets of every distinct product and notice name, used to compare descriptions."""
    t = _tables(spark, source_dir)
    return build.name_tokens_table(t.product_source, t.notices_flattened)


def description_conflict_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate links with both names and whether they share no meaningful word."""
    return EvidenceTables.read(spark, source_dir).recall_product_review


def recall_counts_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code: candidate notices and whether any has a conflicting description."""
    return EvidenceTables.read(spark, source_dir).recall_counts


def notices_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per candidate code, its notices newest first as a list."""
    return EvidenceTables.read(spark, source_dir).notices_by_code


def catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product with price and recall evidence aggregated separately and a review status."""
    return EvidenceTables.read(spark, source_dir).catalogue


def unmatched_price_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid codes with accepted prices but no product record, with volume and date range."""
    t = _tables(spark, source_dir)
    return build.unmatched_price_codes(t.prices, t.products)


# ---------------------------------------------------------------- snapshot build

def _snapshots_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/snapshots"


def _new_snapshot_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def snapshot_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish a snapshot; returns its metrics as (metric, value) rows."""
    result = snapshot.build_snapshot(
        spark, Sources.read(spark, source_dir), _snapshots_root(spark), _new_snapshot_id()
    )
    return snapshot.metrics_frame(spark, result.counts)


def build_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish a snapshot; returns its one-row build report."""
    result = snapshot.build_snapshot(spark, Sources.read(spark, source_dir), _snapshots_root(spark), _new_snapshot_id())
    return spark.read.schema(snapshot.REPORT_SCHEMA).json(f"{result.path}/_report")


def snapshot_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a snapshot; returns rows, bytes and SHA-256 of every table file it wrote."""
    result = snapshot.build_snapshot(spark, Sources.read(spark, source_dir), _snapshots_root(spark), _new_snapshot_id())
    return snapshot.snapshot_manifest(spark, result.path)


# ---------------------------------------------------------------- interactive reads

def overview_dashboard(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Dashboard of a snapshot: products by status, notices per month, prices per country, coverage, categories.

    The sections are also written below the shared folder, with the snapshot's build report beside them.
    """
    t = _snapshot(spark, source_dir, snapshot_path)
    return analytics.write_dashboard(t, f"{shared_dir(spark)}/dashboard-{uuid.uuid4().hex}")


def catalogue_search(
    spark: SparkSession, source_dir: str, q: str = "", status: str = "all", page: int = 1, page_size: int = 20,
    snapshot_path: str | None = None,
) -> DataFrame:
    """One page of catalogue rows matching text, code and status, with the total number of matches."""
    return analytics.search(_tables(spark, source_dir, snapshot_path), q, status, page, page_size)


def _code_or_default(t: EvidenceTables, code: str | None) -> str | None:
    return code if code is not None else analytics.best_evidenced_code(t)


def product_drilldown(
    spark: SparkSession, source_dir: str, code: str | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """Catalogue card of one code (default: the product with most price evidence)."""
    t = _tables(spark, source_dir, snapshot_path)
    return analytics.product_card(t, _code_or_default(t, code))


def product_notices(
    spark: SparkSession, source_dir: str, code: str | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """Candidate notices of one product (default: the most-priced product), newest first."""
    t = _tables(spark, source_dir, snapshot_path)
    return analytics.product_notices(t, _code_or_default(t, code))


def product_latest_prices(
    spark: SparkSession, source_dir: str, code: str | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """The 100 most recent accepted prices of one product (default: the most-priced product)."""
    t = _tables(spark, source_dir, snapshot_path)
    return analytics.product_latest_prices(t, _code_or_default(t, code))


def product_price_trend(
    spark: SparkSession, source_dir: str, code: str | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """Monthly exact median price of one product per currency and unit (default: the most-priced product)."""
    t = _tables(spark, source_dir, snapshot_path)
    return analytics.product_price_trend(t, _code_or_default(t, code))


# ---------------------------------------------------------------- supplier review


def _upload_rows(spark: SparkSession, t: EvidenceTables) -> DataFrame:
    """The rows of all valid uploads, written so that each upload is parsed once however often they are read."""
    return hand_over(spark, t.upload_rows, f"{shared_dir(spark)}/upload-rows-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- star schema and measures

def _star(
    spark: SparkSession, source_dir: str, snapshot_path: str | None = None, stored: tuple[str, ...] = (), brief: bool = False
) -> star.Star:
    return star.Star.derive(_tables(spark, source_dir, snapshot_path, stored, brief))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star product dimension over every code seen anywhere, with evidence flags and a coverage group."""
    return star.dim_product(_tables(spark, source_dir, brief=True))


def fact_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star price fact: one row per accepted observation, defaults for missing unit and store."""
    return star.fact_price(_tables(spark, source_dir, brief=True))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star store dimension with default labels and a sentinel store for prices without one."""
    return star.dim_location(_tables(spark, source_dir))


def dim_notice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star notice dimension with the English category label and original texts."""
    return star.dim_notice(_tables(spark, source_dir))


def fact_recall_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star fact of candidate links with the description flag and original block text."""
    return star.fact_recall_link(_tables(spark, source_dir))


def dim_price_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous calendar of price observation days."""
    return star.dim_price_date(_tables(spark, source_dir))


def dim_recall_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous calendar of notice publication days (UTC)."""
    return star.dim_recall_date(_tables(spark, source_dir))


def unmapped_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notice sub-categories without an English label, with how many latest notices use each."""
    return star.unmapped_categories(_tables(spark, source_dir))


def star_relationship_gate(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The six relationship checks as a table.

    The export enforces them (star.enforce_relationships raises a GateError
    naming each failing relationship); this job reports them.
    """
    return star.relationship_checks(_star(spark, source_dir, snapshot_path, SNAPSHOT_TABLES))


def star_export(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Write the star of a snapshot under the shared folder, gate it, and return rows per table.

    Raises GateError, naming the relationship, when a check fails; no manifest is written then.
    """
    t = _snapshot(spark, source_dir, snapshot_path)
    return star.export_star(spark, t, f"{shared_dir(spark)}/star/{_new_snapshot_id()}").counts


def star_measures(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """All BI measures over the star as one row (coverage, missing names, evidence counts, stores)."""
    return measures.star_measures(_star(spark, source_dir, snapshot_path, brief=True))


def median_comparable_price(
    spark: SparkSession, source_dir: str, selection: measures.Selection | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """Guarded median of a selection; by default of all rows."""
    s = _star(spark, source_dir, snapshot_path, ("prices",))
    return measures.median_comparable_price(spark, s, selection or measures.Selection())


def rollup_coverage(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Catalogue products per coverage group, largest first."""
    return measures.rollup_coverage(_star(spark, source_dir, snapshot_path, brief=True))


def rollup_category(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Historical notices per English category label, largest first."""
    return measures.rollup_category(_star(spark, source_dir, snapshot_path))


def rollup_notice_month(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Historical notices per publication month, undated notices as one row."""
    return measures.rollup_notice_month(_star(spark, source_dir, snapshot_path))


def rollup_country(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Price observations per store country, largest first."""
    return measures.rollup_country(_star(spark, source_dir, snapshot_path))


def rollup_median_month(
    spark: SparkSession, source_dir: str, selection: measures.Selection | None = None, snapshot_path: str | None = None
) -> DataFrame:
    """Monthly guarded median of a selection; by default of all rows."""
    s = _star(spark, source_dir, snapshot_path, ("prices",))
    return measures.rollup_median_month(s, selection or measures.Selection())


def validation_checks(
    spark: SparkSession, source_dir: str, selection: measures.Selection | None = None,
    expected: dict | None = None, snapshot_path: str | None = None,
) -> DataFrame:
    """Twelve star checks; expected values that are not given are measured on the snapshot tables."""
    t = _tables(spark, source_dir, snapshot_path, SNAPSHOT_TABLES)
    s = star.Star.derive(t)
    if selection is None:
        selection = measures.default_selection(s)
    # Star-side actuals and snapshot-side expectations are independent jobs.
    actual, measured = run_concurrently(
        lambda: measures.validation_actuals(spark, s, selection),
        lambda: measures.expected_from_snapshot(t, selection) | (expected or {}),
    )
    return measures.validation_checks(spark, s, selection, measured, actual)


# ---------------------------------------------------------------- audit and exposure

def evidence_audit(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Audit figures: coverage, unmatched evidence, naive join inflation, duplicate keys, odd values."""
    return audit.evidence_audit(_tables(spark, source_dir, snapshot_path))


def notice_price_evidence(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Per linked latest notice: price evidence of its candidate codes, without fan-out."""
    return audit.notice_price_evidence(_tables(spark, source_dir, snapshot_path))


def store_recall_exposure(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Per store: accepted prices of recall-candidate codes and how many such codes."""
    return audit.store_recall_exposure(_tables(spark, source_dir, snapshot_path))


def approx_distinct_codes(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Sketch estimate of distinct valid codes per evidence source, for fast monitoring."""
    return audit.approx_distinct_codes(_tables(spark, source_dir, snapshot_path))


def approx_monthly_price_quantiles(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Sketch monthly median per code, currency and unit, for trend screening at scale."""
    return audit.approx_monthly_price_quantiles(_tables(spark, source_dir, snapshot_path))


# ---------------------------------------------------------------- demo subset


# ---------------------------------------------------------------- incremental prices

def default_cutoff(rows: DataFrame):
    """Median upload time of the price rows: splits the table into two halves to merge."""
    return rows.agg(F.percentile_approx(F.unix_micros("created"), 0.5).alias("m")).select(
        F.timestamp_micros("m").alias("cutoff")
    ).first()["cutoff"]


def price_batch_merge(spark: SparkSession, source_dir: str, cutoff=None) -> DataFrame:
    """Accepted prices of rows uploaded before ``cutoff`` (default: half of them), upserted with the rest.

    The merged prices and the catalogue with refreshed price counts are written below the shared folder.
    """
    t = _tables(spark, source_dir, stored=SNAPSHOT_TABLES)
    cutoff = default_cutoff(t.price_rows) if cutoff is None else cutoff
    merged, _ = merge.store_price_batch(t, cutoff, f"{shared_dir(spark)}/price-merge-{uuid.uuid4().hex}")
    return merged.select(*build.PRICE_COLUMNS)


# ---------------------------------------------------------------- streams

#: A micro-batch takes seconds however little it holds, so a backlog of files is read in few of them.
FILES_PER_TRIGGER = 1000


def _stream_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/streams/{name}/{_new_snapshot_id()}"


def price_stream_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price observations of the folder read as a stream; per-code counts after all rows arrived."""
    folder = _stream_dir(spark, "price_counts")
    query = prices_stream.start_price_winners(
        spark, source_dir, "price_observations*.parquet", f"{folder}/winners", f"{folder}/checkpoint", FILES_PER_TRIGGER
    )
    query.awaitTermination()
    prices_stream.compact_winners(spark, f"{folder}/winners", f"{folder}/merged")
    return prices_stream.price_counts_from_log(prices_stream.winner_log(spark, f"{folder}/winners", f"{folder}/merged"))


def notice_stream_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recall records of the folder read as a stream; current candidate links after all arrived."""
    folder = _stream_dir(spark, "notice_links")
    query = notices_stream.start_notice_records(
        spark, source_dir, "recall_notices*.parquet", f"{folder}/records", f"{folder}/checkpoint", FILES_PER_TRIGGER
    )
    query.awaitTermination()
    _, links, _ = notices_stream.current_links(spark.read.parquet(f"{folder}/records"))
    return links


# ---------------------------------------------------------------- further reports

def gtin_validation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid and invalid barcodes per source, invalid ones split by reject reason."""
    s = Sources.read(spark, source_dir)
    return build.gtin_validation_counts(build.gtin_validation(s.product_records, s.price_observations))


def store_metadata_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version of a store's country, city and name seen in accepted prices, with its date span."""
    return audit.store_metadata_history(_tables(spark, source_dir))


def evidence_date_ranges(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The period that accepted prices and recall notices cover, with days of evidence and undated rows."""
    return audit.evidence_date_ranges(_tables(spark, source_dir, snapshot_path))


def codeless_notice_candidates(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """The five most likely products of every recall notice without a valid code, for manual review."""
    t = _tables(spark, source_dir, snapshot_path)
    return suggestions.codeless_notice_candidates(t.notices, t.recall_links, t.product_source, t.products)


def price_outlier_review(
    spark: SparkSession, source_dir: str, factor: float = outliers.FACTOR, snapshot_path: str | None = None
) -> DataFrame:
    """Accepted prices far from the median of the same product, currency and unit, or not finite."""
    prices = _tables(spark, source_dir, snapshot_path, ("prices",)).prices
    return outliers.price_outliers(prices, f"{shared_dir(spark)}/price-medians-{uuid.uuid4().hex}", factor)


#: Records before this moment make the earlier catalogue.
CHANGES_SINCE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def catalogue_changes(spark: SparkSession, source_dir: str, cutoff: datetime = CHANGES_SINCE) -> DataFrame:
    """Products added, removed or changed since ``cutoff``, by the records there were then.

    ``changes.snapshot_changes`` compares two published snapshots instead.
    """
    sources = Sources.read(spark, source_dir)
    earlier, _ = changes.sources_around(sources, cutoff)
    return changes.catalogue_changes(EvidenceTables(earlier).catalogue, EvidenceTables(sources).catalogue)


def snapshot_refresh(spark: SparkSession, source_dir: str, cutoff: datetime = CHANGES_SINCE) -> DataFrame:
    """Publish a snapshot of the records before ``cutoff``, refresh it with the later ones, and say what that changed.

    ``refresh.refresh_snapshot`` does the same for any published snapshot and new records.
    """
    earlier, later = changes.sources_around(Sources.read(spark, source_dir), cutoff)
    root = _snapshots_root(spark)
    before = snapshot.build_snapshot(spark, earlier, root, _new_snapshot_id()).path
    after = refresh.refresh_snapshot(spark, before, later, root, _new_snapshot_id()).path
    return refresh.refresh_summary(PublishedTables(spark, before), PublishedTables(spark, after))


def supplier_recall_alerts(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Rows of uploaded files whose product a recall notice has named since the upload."""
    t = _tables(spark, source_dir, snapshot_path)
    return alerts.supplier_recall_alerts(t.upload_rows, t.supplier_files, t.recall_links, t.notices)


def price_stream_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price observations of the folder read as a stream; per observation, how often its accepted row changed."""
    folder = _stream_dir(spark, "price_corrections")
    query = corrections.start_uploads(
        spark, source_dir, "price_observations*.parquet", f"{folder}/uploads", f"{folder}/checkpoint", FILES_PER_TRIGGER
    )
    query.awaitTermination()
    return corrections.price_corrections(spark.read.parquet(f"{folder}/uploads"))


def recalled_product_sightings(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Per candidate recall link: was the product seen in shops in the sale period, and after the notice?"""
    return audit.recalled_product_sightings(_tables(spark, source_dir, snapshot_path))


def notice_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each later version of a recall notice changed."""
    t = EvidenceTables.read(spark, source_dir)
    return disputes.notice_revisions(t.notices_flattened, t.recall_blocks)


def source_record_conflicts(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Fields on which the source records of one product contradict each other."""
    t = _tables(spark, source_dir, snapshot_path)
    return disputes.source_record_conflicts(t.product_source, t.products)


def barcode_corrections(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Products that uploaded codes with a wrong check digit may mean."""
    t = _tables(spark, source_dir, snapshot_path)
    return hints.barcode_corrections(t.upload_rows, t.products)


def recall_batch_check(spark: SparkSession, source_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Recall notices that mention the batch of an uploaded row."""
    t = _tables(spark, source_dir, snapshot_path)
    return hints.recall_batch_check(t.upload_rows, t.recall_links, t.recall_rejected)
