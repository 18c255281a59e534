"""Bring a published snapshot up to date with new records, without deriving it all again.

Only what new records touch is decided anew: product codes, price ids, notices and
stores that occur in them, and the catalogue rows of the codes behind these. Everything
else is copied. The stored source rows of a touched key are read again, so the
result equals a full build over all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.plans import build
from shelfcheck.plans.snapshot import BuildResult, publish
from shelfcheck.plans.tables import EvidenceTables, PublishedTables
from shelfcheck.sources.files import hand_over, run_concurrently, write_table
from shelfcheck.sources.raw import Sources

#: Tables to compare before and after, with their key and the columns that count as a change.
COMPARED = {
    "products": (["gtin"], ["modified_at", "source_rows"]),
    "prices": (["price_id"], ["gtin", "price", "observed_on"]),
    "notices": (["notice_id"], ["version", "published_at"]),
    "recall_links": (["notice_id", "gtin"], ["raw_blocks"]),
    "catalogue": (["gtin"], ["name", "price_count", "notice_count", "review_status"]),
}


def _redecided(old: DataFrame, touched: DataFrame, new: DataFrame) -> DataFrame:
    """``old`` without the touched keys, and ``new`` for these."""
    return old.join(touched, touched.columns, "left_anti").unionByName(new).select(*old.columns)


def write_refreshed_tables(spark: SparkSession, old: PublishedTables, new: EvidenceTables, folder: str) -> PublishedTables:
    """Write all snapshot tables for the records behind ``old`` and those of ``new``."""

    def products_branch():
        rows = hand_over(spark, old.product_source.unionByName(new.product_source), f"{folder}/product_source")
        codes = new.product_source.where("gtin IS NOT NULL").select("gtin").distinct()
        decided = build.products_latest(rows.join(codes, "gtin", "left_semi"))
        products = _redecided(old.products, codes, decided).repartition("gtin").sortWithinPartitions("gtin")
        return hand_over(spark, products, f"{folder}/products"), codes

    def prices_branch():
        rows = hand_over(spark, old.price_rows.unionByName(new.price_rows), f"{folder}/price_rows")
        ids = build.accepted_price_rows(new.price_rows).select("price_id").distinct()
        decided = hand_over(spark, build.prices_accepted(rows.join(ids, "price_id", "left_semi")), f"{folder}/_decided_prices")
        replaced = old.prices.join(ids, "price_id", "left_semi").unionByName(decided)
        prices = _redecided(old.prices, ids, decided).repartition("gtin").sortWithinPartitions("gtin", "observed_on")
        return hand_over(spark, prices, f"{folder}/prices"), hand_over(spark, replaced, f"{folder}/_replaced_prices")

    def recalls_branch():
        records = hand_over(spark, old.recall_records.unionByName(new.sources.recall_notices), f"{folder}/recall_records")
        ids = new.notices_flattened.select("notice_id").distinct()
        again = EvidenceTables(new.sources.replace(recall_notices=records.join(ids.withColumnRenamed("notice_id", "id"), "id", "left_semi")))
        notices = hand_over(spark, _redecided(old.notices, ids, again.notices), f"{folder}/notices")
        links = hand_over(spark, _redecided(old.recall_links, ids, again.recall_links), f"{folder}/recall_links")
        write_table(_redecided(old.recall_rejected, ids, again.recall_rejected), f"{folder}/recall_rejected")
        codes = old.recall_links.unionByName(links).join(ids, "notice_id", "left_semi").select("gtin").distinct()
        return notices, links, codes

    (products, product_codes), (prices, replaced), (notices, links, linked_codes) = run_concurrently(
        products_branch, prices_branch, recalls_branch
    )

    def locations_branch():
        stores = replaced.where("location_id IS NOT NULL").select("location_id").distinct()
        latest = build.locations_latest(prices.join(stores, "location_id", "left_semi"))
        write_table(_redecided(old.locations, stores, latest), f"{folder}/locations")

    def catalogue_branch():
        review = hand_over(spark, build.description_conflict_flags(links, notices, products), f"{folder}/recall_product_review")
        codes = product_codes.unionByName(replaced.select("gtin")).unionByName(linked_codes).distinct()
        codes = hand_over(spark, codes, f"{folder}/_touched_codes")

        def of(table: DataFrame) -> DataFrame:
            return table.join(codes, "gtin", "left_semi")

        rows = build.catalogue(of(products), build.price_counts_by_code(of(prices)), build.recall_counts_by_code(of(review)))
        catalogue = _redecided(old.catalogue, codes, rows)
        write_table(catalogue.repartitionByRange("gtin").sortWithinPartitions("gtin"), f"{folder}/catalogue")

    run_concurrently(locations_branch, catalogue_branch)
    return PublishedTables(spark, folder, new.sources)


def refresh_snapshot(
    spark: SparkSession, published: str, new_records: Sources, snapshots_root: str, snapshot_id: str
) -> BuildResult:
    """Gate and publish a new snapshot from the one at path ``published`` and new records; the old one stays as it is."""
    old = PublishedTables(spark, published)
    return publish(
        spark, new_records, snapshots_root, snapshot_id,
        lambda folder: write_refreshed_tables(spark, old, EvidenceTables(new_records), folder),
    )


def refresh_summary(before: PublishedTables, after: PublishedTables) -> DataFrame:
    """Per table: rows before and after, and keys added, removed and changed."""
    parts = None
    for name, (key, columns) in COMPARED.items():
        old, new = (getattr(t, name).select(*key, F.struct(*columns).alias(side)) for t, side in ((before, "old"), (after, "new")))
        has_old, has_new = F.col("old").isNotNull(), F.col("new").isNotNull()
        one = old.join(new, key, "full_outer").agg(
            F.count_if(has_old).alias("rows_before"),
            F.count_if(has_new).alias("rows_after"),
            F.count_if(~has_old).alias("added"),
            F.count_if(~has_new).alias("removed"),
            F.count_if(has_old & has_new & (F.col("old") != F.col("new"))).alias("changed"),
        ).select(F.lit(name).alias("table_name"), "*")
        parts = one if parts is None else parts.unionByName(one)
    return parts
