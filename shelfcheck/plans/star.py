"""Seven-table star schema for BI, its relationship gate and export.

Dimensions and facts are derived from the snapshot tables. The product
dimension covers every code seen anywhere (catalogue, prices, recall
links), so unmatched evidence stays visible instead of being dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.recall import utc_date
from shelfcheck.plans.gates import GateError
from shelfcheck.plans.tables import EvidenceTables, PublishedTables
from shelfcheck.sources.files import hand_over, manifest_of, run_concurrently, write_table

# Public record page of a price observation, followed by its id.
PRICE_URL_PREFIX = "https://prices.openfoodfacts.org/prices/"

NO_NAME = "[No source name]"
UNKNOWN_BRAND = "[Unknown brand]"
UNKNOWN_PACK = "[Unknown pack size]"
UNSPECIFIED_UNIT = "Unspecified"
UNKNOWN = "Unknown"
NO_STORE_ID = -1
UNMAPPED_CATEGORY = "Unmapped source category"

# Product coverage groups of the star.
GROUP_NO_RECORD = "No product record"
GROUP_BOTH = "Prices and recall candidates"
GROUP_PRICES = "Prices only"
GROUP_RECALLS = "Recall candidates only"
GROUP_RECORD = "Product record only"

STAR_TABLES = (
    "DimProduct", "FactPrice", "DimLocation", "DimNotice", "FactRecallLink", "DimPriceDate", "DimRecallDate",
)

# (fact table, fact column, dimension table, dimension column); filters flow dimension -> fact.
RELATIONSHIPS = (
    ("FactPrice", "ProductCode", "DimProduct", "ProductCode"),
    ("FactPrice", "LocationId", "DimLocation", "LocationId"),
    ("FactPrice", "ObservedDate", "DimPriceDate", "Date"),
    ("FactRecallLink", "ProductCode", "DimProduct", "ProductCode"),
    ("FactRecallLink", "NoticeId", "DimNotice", "NoticeId"),
    ("DimNotice", "PublishedDate", "DimRecallDate", "Date"),
)
# The many side whose key may be missing.
UNDATED_ALLOWED = ("DimNotice", "PublishedDate")


def _nonblank_or(col, default: str):
    return F.coalesce(F.nullif(F.trim(col), F.lit("")), F.lit(default))


def dim_product(t: EvidenceTables) -> DataFrame:
    """Every catalogue row, which knows its own evidence, and the codes that only prices or recall links have."""
    known = t.catalogue.select(
        "gtin", "name", "brand", "quantity", "source_rows", "price_count", "notice_count",
        F.col("name_conflict").alias("conflict"), F.lit(True).alias("in_cat"),
    )
    codes = [t.prices.groupBy("gtin").agg(F.lit(1).alias("price_count"), F.lit(0).alias("notice_count")),
             t.recall_links.groupBy("gtin").agg(F.lit(0).alias("price_count"), F.lit(1).alias("notice_count"))]
    unknown = [c.join(t.products.select("gtin"), "gtin", "left_anti") for c in codes]
    unknown = unknown[0].unionByName(unknown[1]).groupBy("gtin").agg(
        F.max("price_count").alias("price_count"), F.max("notice_count").alias("notice_count"), F.lit(False).alias("in_cat")
    )
    rows = known.unionByName(unknown, allowMissingColumns=True)
    in_cat, priced, recalled = F.col("in_cat"), F.col("price_count") > 0, F.col("notice_count") > 0
    group = (
        F.when(~in_cat, F.lit(GROUP_NO_RECORD))
        .when(priced & recalled, F.lit(GROUP_BOTH))
        .when(priced, F.lit(GROUP_PRICES))
        .when(recalled, F.lit(GROUP_RECALLS))
        .otherwise(F.lit(GROUP_RECORD))
    )
    return rows.select(
        F.col("gtin").alias("ProductCode"),
        in_cat.alias("InProductCatalogue"),
        _nonblank_or(F.col("name"), NO_NAME).alias("ProductNameOriginal"),
        _nonblank_or(F.col("brand"), UNKNOWN_BRAND).alias("Brand"),
        F.coalesce(F.col("quantity"), F.lit(UNKNOWN_PACK)).alias("PackSizeOriginal"),
        F.coalesce(F.col("source_rows"), F.lit(0).cast("bigint")).alias("SourceRows"),
        (in_cat & F.coalesce(F.trim(F.col("name")) == "", F.lit(True))).alias("MissingName"),
        priced.alias("HasObservedPrice"),
        recalled.alias("HasRecallCandidate"),
        F.coalesce(F.col("conflict"), F.lit(False)).alias("DescriptionReviewFlag"),
        group.alias("CoverageGroup"),
    )


def fact_price(t: EvidenceTables, url_prefix: str = PRICE_URL_PREFIX) -> DataFrame:
    return t.prices.select(
        F.col("price_id").alias("PriceId"),
        F.col("gtin").alias("ProductCode"),
        F.col("observed_on").alias("ObservedDate"),
        F.col("price").cast("double").alias("ObservedPrice"),
        F.col("currency").alias("Currency"),
        F.coalesce(F.col("price_per"), F.lit(UNSPECIFIED_UNIT)).alias("PriceUnit"),
        F.coalesce(F.col("location_id"), F.lit(NO_STORE_ID).cast("bigint")).alias("LocationId"),
        F.col("discounted").alias("IsDiscounted"),
        F.concat(F.lit(url_prefix), F.col("price_id").cast("string")).alias("SourceURL"),
    )


def dim_location(t: EvidenceTables) -> DataFrame:
    rows = t.locations.select(
        F.col("location_id").alias("LocationId"),
        F.upper(F.coalesce(F.col("country"), F.lit(UNKNOWN))).alias("CountryCode"),
        F.coalesce(F.col("city"), F.lit(UNKNOWN)).alias("City"),
        F.coalesce(F.col("store"), F.lit(UNKNOWN)).alias("StoreOriginal"),
    )
    sentinel = rows.sparkSession.createDataFrame(
        [(NO_STORE_ID, UNKNOWN, UNKNOWN, UNKNOWN)],
        "LocationId bigint, CountryCode string, City string, StoreOriginal string",
    )
    return rows.unionByName(sentinel)


def english_category(notices: DataFrame, labels: DataFrame) -> DataFrame:
    """Notices with ``english`` from the label table on exact, case-sensitive match."""
    lookup = labels.select(F.col("original").alias("category"), F.col("english"))
    return notices.join(lookup, "category", "left")


def dim_notice(t: EvidenceTables) -> DataFrame:
    return english_category(t.notices, t.category_labels).select(
        F.col("notice_id").alias("NoticeId"),
        utc_date(F.col("published_at")).alias("PublishedDate"),
        F.coalesce(F.col("english"), F.lit(UNMAPPED_CATEGORY)).alias("Category"),
        F.col("category").alias("CategoryOriginal"),
        F.col("name").alias("NoticeNameOriginal"),
        F.col("reason").alias("ReasonOriginal"),
        F.col("risk").alias("RiskOriginal"),
        F.col("source_url").alias("SourceURL"),
    )


def fact_recall_link(t: EvidenceTables) -> DataFrame:
    return t.recall_product_review.select(
        F.col("notice_id").alias("NoticeId"),
        F.col("gtin").alias("ProductCode"),
        F.col("name_conflict").alias("DescriptionReviewFlag"),
        F.col("raw_blocks").alias("BatchTextOriginal"),
    )


def calendar(dates: DataFrame, column: str) -> DataFrame:
    """Every day from the least to the greatest date of ``column``; nothing when there is no date."""
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("Date")
    )
    return days.select(
        "Date",
        F.year("Date").cast("bigint").alias("Year"),
        F.date_format("Date", "yyyy-MM").alias("YearMonth"),
        F.trunc("Date", "month").alias("MonthStart"),
    )


def dim_price_date(t: EvidenceTables) -> DataFrame:
    return calendar(t.prices.select("observed_on"), "observed_on")


def dim_recall_date(t: EvidenceTables) -> DataFrame:
    return calendar(t.notices.select(utc_date(F.col("published_at")).alias("d")), "d")


class Star:
    """The seven star tables, each made when first used.

    Tables are given by name, as DataFrames or as functions that make them, so
    that a report over notices never touches products or prices.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        made = self._tables[name]
        if not isinstance(made, DataFrame):
            made = self._tables[name] = made()
        return made

    @classmethod
    def derive(cls, t: EvidenceTables) -> "Star":
        return cls(
            DimProduct=lambda: dim_product(t), FactPrice=lambda: fact_price(t), DimLocation=lambda: dim_location(t),
            DimNotice=lambda: dim_notice(t), FactRecallLink=lambda: fact_recall_link(t),
            DimPriceDate=lambda: dim_price_date(t), DimRecallDate=lambda: dim_recall_date(t),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(**{name: spark.read.parquet(f"{folder}/{name}") for name in STAR_TABLES})

    def replace(self, **tables: DataFrame | Callable[[], DataFrame]) -> "Star":
        """The same star with some tables exchanged."""
        return Star(**(self._tables | tables))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def relationship_checks(star: Star) -> DataFrame:
    """Duplicate dimension keys and orphan fact rows for each of the six relationships.

    A relationship passes when it has neither. Notices without a publication date
    count as orphans of their calendar but don't fail it: the register has them.
    """
    parts = []
    for fact, fcol, dim, dcol in RELATIONSHIPS:
        dim_keys = star.table(dim).select(F.col(dcol).alias("k"))
        dup = dim_keys.agg((F.count(F.lit(1)) - F.count_distinct("k")).alias("v"))
        # Fact keys are counted per key first (a hot key collapses map-side); a NULL key
        # never matches a dimension key, so it counts as an orphan.
        keys = star.table(fact).groupBy(F.col(fcol).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        orphans = keys.join(dim_keys.where(F.col("k").isNotNull()).distinct(), "k", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("v")
        )
        label = [F.lit(fact).alias("fact_table"), F.lit(fcol).alias("fact_column"),
                 F.lit(dim).alias("dimension_table"), F.lit(dcol).alias("dimension_column")]
        parts.append(dup.select(*label, F.lit("dup").alias("kind"), "v"))
        parts.append(orphans.select(*label, F.lit("orphan").alias("kind"), "v"))
        if (fact, fcol) == UNDATED_ALLOWED:
            undated = keys.where(F.col("k").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
            parts.append(undated.select(*label, F.lit("allowed").alias("kind"), "v"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    out = stacked.groupBy("fact_table", "fact_column", "dimension_table", "dimension_column").agg(
        F.max(F.when(F.col("kind") == "dup", F.col("v"))).cast("bigint").alias("duplicate_dimension_keys"),
        F.max(F.when(F.col("kind") == "orphan", F.col("v"))).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.max(F.when(F.col("kind") == "allowed", F.col("v"))), F.lit(0)).alias("allowed"),
    )
    passed = (F.col("duplicate_dimension_keys") == 0) & (F.col("orphan_rows") == F.col("allowed"))
    return out.withColumn("passed", passed).drop("allowed")


def enforce_relationships(checks: DataFrame) -> list[dict]:
    rows = [r.asDict() for r in checks.collect()]
    bad = [r for r in rows if not r["passed"]]
    if bad:
        names = "; ".join(
            f"{r['fact_table']}.{r['fact_column']} -> {r['dimension_table']}.{r['dimension_column']}"
            f" (duplicate keys {r['duplicate_dimension_keys']}, orphans {r['orphan_rows']})"
            for r in bad
        )
        raise GateError(f"star relationship check failed: {names}")
    return rows


def unmapped_categories(t: EvidenceTables) -> DataFrame:
    """Notice sub-categories without an English label, with their number of latest notices."""
    mapped = t.category_labels.select(F.col("original").alias("label"))
    # A NULL category equals no label, so it stays as its own row.
    notices = t.notices.select("category")
    return (
        notices.join(mapped, notices["category"] == mapped["label"], "left_anti")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("notices"))
    )


@dataclass
class StarExport:
    folder: str
    counts: DataFrame
    checks: list[dict]
    manifest: DataFrame


def export_star(spark: SparkSession, t: PublishedTables, folder: str) -> StarExport:
    """Write the seven tables of a published snapshot, gate the written files, then write the manifest.

    Raises GateError, and writes no manifest, when a relationship fails.
    """
    derived = Star.derive(t)
    run_concurrently(*[lambda n=name: write_table(derived.table(n), f"{folder}/{n}") for name in STAR_TABLES])
    written = Star.read(spark, folder)
    checks = enforce_relationships(relationship_checks(written))
    files = hand_over(spark, manifest_of(spark, folder, list(STAR_TABLES)), f"{folder}/_files")
    relationships = spark.createDataFrame(
        [(r["fact_table"], r["fact_column"], r["dimension_table"], r["dimension_column"], r["passed"]) for r in checks],
        "fact_table string, fact_column string, dimension_table string, dimension_column string, passed boolean",
    )
    manifest = {
        "files": files.select(F.collect_list(F.struct("*"))),
        "relationships": relationships.select(F.collect_list(F.struct("*"))),
        "unmapped_categories": written.DimNotice.where(F.col("Category") == UNMAPPED_CATEGORY).select(F.count(F.lit(1))),
        # What the snapshot was built from: one report of one row.
        "build_counts": t.build_report.select("counts"),
    }
    document = spark.range(1).select(*[part.scalar().alias(name) for name, part in manifest.items()])
    document.coalesce(1).write.mode("errorifexists").json(f"{folder}/_manifest")
    per_table = files.groupBy("table_name").agg(F.sum("rows").cast("bigint").alias("row_count"))
    return StarExport(folder, per_table, checks, files)


__all__ = [
    "RELATIONSHIPS", "STAR_TABLES", "Star", "StarExport", "calendar", "dim_location", "dim_notice",
    "dim_price_date", "dim_product", "dim_recall_date", "english_category", "enforce_relationships",
    "export_star", "fact_price", "fact_recall_link", "relationship_checks", "unmapped_categories",
]
