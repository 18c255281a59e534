"""Interactive reads over a snapshot: dashboard, search, product page.

All inputs are bound as literals (``lit``/``ilike`` patterns), never
spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.gtin import canonical_gtin
from shelfcheck.functions.recall import utc_wall_clock
from shelfcheck.operators.median import exact_median
from shelfcheck.plans.build import REVIEW_STATUSES
from shelfcheck.plans.tables import EvidenceTables, PublishedTables
from shelfcheck.sources.files import hand_over

TOP_LABELS = 8
UNKNOWN_COUNTRY = "Unknown"
UNSPECIFIED_CATEGORY = "Unspecified"
UNMAPPED_CATEGORY = "Unmapped source category"
UNSPECIFIED_UNIT = "unit unspecified"
LATEST_PRICES = 100

# Dashboard coverage groups.
COVER_ALL = "Products + prices + recalls"
COVER_PRICES = "Products + prices"
COVER_RECALLS = "Products + recalls"
COVER_NONE = "Product record only"


def _section(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.col("label").cast("string"),
        F.col("source_label").cast("string") if "source_label" in df.columns else F.lit(None).cast("string").alias("source_label"),
        F.col("value").cast("bigint"),
    )


def _top(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.col("value").desc(), F.col("label").asc()).limit(n)


def overview(t: EvidenceTables) -> DataFrame:
    """Five dashboard sections: status, month, country, coverage, category."""
    cat = t.catalogue.select("review_status", "price_count", "notice_count")
    status = cat.groupBy(F.col("review_status").alias("label")).agg(F.count(F.lit(1)).alias("value"))
    month = (
        t.notices.where(F.col("published_at").isNotNull())
        .groupBy(F.date_format(utc_wall_clock(F.col("published_at")), "yyyy-MM").alias("label"))
        .agg(F.count(F.lit(1)).alias("value"))
    )
    country_label = F.upper(
        F.when(F.col("country").isNull() | (F.col("country") == ""), F.lit(UNKNOWN_COUNTRY)).otherwise(F.col("country"))
    )
    country = _top(t.prices.groupBy(country_label.alias("label")).agg(F.count(F.lit(1)).alias("value")), TOP_LABELS)
    coverage_group = (
        F.when((F.col("price_count") > 0) & (F.col("notice_count") > 0), F.lit(COVER_ALL))
        .when(F.col("price_count") > 0, F.lit(COVER_PRICES))
        .when(F.col("notice_count") > 0, F.lit(COVER_RECALLS))
        .otherwise(F.lit(COVER_NONE))
    )
    coverage = cat.groupBy(coverage_group.alias("label")).agg(F.count(F.lit(1)).alias("value"))
    source_label = F.when(F.col("category").isNull() | (F.col("category") == ""), F.lit(UNSPECIFIED_CATEGORY)).otherwise(
        F.col("category")
    )
    top_categories = _top(
        t.notices.groupBy(source_label.alias("label")).agg(F.count(F.lit(1)).alias("value")), TOP_LABELS
    )
    # The label table is tiny and fixed; the eight top categories are joined to it.
    labels = t.category_labels.select(F.col("original").alias("label"), F.col("english"))
    category = top_categories.join(labels, "label", "left").select(
        F.coalesce(F.col("english"), F.lit(UNMAPPED_CATEGORY)).alias("label"),
        F.col("label").alias("source_label"),
        "value",
    )
    out = _section(status, "status")
    for df, name in ((month, "month"), (country, "country"), (coverage, "coverage"), (category, "category")):
        out = out.unionByName(_section(df, name))
    return out


def write_dashboard(t: PublishedTables, folder: str) -> DataFrame:
    """Write the dashboard of a snapshot below ``folder``: its sections, and its build report as JSON beside them."""
    t.build_report.coalesce(1).write.mode("errorifexists").json(f"{folder}/build_report")
    return hand_over(t.spark, overview(t), f"{folder}/sections")


def like_pattern(q: str) -> str:
    """ILIKE pattern for 'contains q', where only '%' and '_' in q are wildcards."""
    return "%" + q.replace("\\", "\\\\") + "%"


SEARCH_COLUMNS = [
    "gtin", "raw_code", "name", "brand", "quantity", "price_count", "notice_count", "review_status",
    "latest_price_date",
]


def search_order() -> list[Column]:
    """Most notices first, then most prices, then code."""
    return [F.col("notice_count").desc(), F.col("price_count").desc(), F.col("gtin").asc()]


def search_matches(cat: DataFrame, q: str = "", status: str = "all") -> DataFrame:
    """Catalogue rows matching text, code and status (unordered)."""
    cond = F.lit(True)
    if q:
        pattern = like_pattern(q)  # bound as a literal pattern value, never spliced into SQL text
        cond = (
            F.coalesce(F.col("name").ilike(pattern), F.lit(False))
            | F.coalesce(F.col("brand").ilike(pattern), F.lit(False))
            | (F.col("raw_code") == F.lit(q))
            | (F.col("gtin") == F.lit(q))
        )
    if status in REVIEW_STATUSES:
        cond = cond & (F.col("review_status") == F.lit(status))
    elif status == "priced":
        cond = cond & (F.col("price_count") > 0)
    return cat.where(cond).select(*SEARCH_COLUMNS)


def search(t: EvidenceTables, q: str = "", status: str = "all", page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of catalogue rows matching text, code and status, with the total match count."""
    matches = search_matches(t.catalogue, q, status)
    page = max(int(page), 1)
    page_size = max(int(page_size), 1)
    return (
        matches.orderBy(*search_order())
        .offset((page - 1) * page_size)
        .limit(page_size)
        .withColumn("total", matches.select(F.count(F.lit(1))).scalar())
    )


def search_after(
    t: EvidenceTables, q: str = "", status: str = "all", after: tuple[int, int, str] | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Keyset page: the rows after ``after`` = (notice_count, price_count, gtin) of the last row shown.

    Deep pages cost the same as the first: the position is a predicate on the
    sort key, so no task keeps offset + page_size rows.
    """
    matches = search_matches(t.catalogue, q, status)
    if after is not None:
        notices, prices, code = after
        n, p, g = F.col("notice_count"), F.col("price_count"), F.col("gtin")
        matches = matches.where(
            (n < F.lit(notices))
            | ((n == F.lit(notices)) & (p < F.lit(prices)))
            | ((n == F.lit(notices)) & (p == F.lit(prices)) & (g > F.lit(code)))
        )
    return matches.orderBy(*search_order()).limit(max(int(page_size), 1))


def canonical_code_value(code: str | None) -> Column:
    return canonical_gtin(F.lit(code).cast("string"))


def product_card(t: EvidenceTables, code: str | None) -> DataFrame:
    """The catalogue row of a code, or nothing when invalid or unknown."""
    return t.catalogue.where(F.col("gtin") == canonical_code_value(code))


def _known(t: EvidenceTables, code: str | None) -> DataFrame:
    # The catalogue has exactly the products' codes. The filter on the grouping key is pushed
    # below the dedup aggregate: into the files of a snapshot, or to the rows of the raw source.
    return t.products.where(F.col("gtin") == canonical_code_value(code)).select("gtin")


def product_notices(t: EvidenceTables, code: str | None) -> DataFrame:
    """Candidate notices of a product, newest first."""
    flags = t.recall_product_review.join(_known(t, code), "gtin", "left_semi")
    info = t.notices.select("notice_id", "name", "published_at", "reason", "risk", "source_url")
    return (
        flags.select("notice_id", "raw_blocks", "name_conflict")
        .join(info, "notice_id")
        .select("notice_id", "name", "published_at", "reason", "risk", "source_url", "raw_blocks", "name_conflict")
        .orderBy(F.col("published_at").desc_nulls_last(), F.col("notice_id").asc())
    )


def product_latest_prices(t: EvidenceTables, code: str | None, n: int = LATEST_PRICES) -> DataFrame:
    """The n most recent accepted prices of a product."""
    prices = t.prices.join(_known(t, code), "gtin", "left_semi")
    return (
        prices.orderBy(F.col("observed_on").desc(), F.col("price_id").desc())
        .limit(n)
        .select("price_id", "price", "currency", "observed_on", "price_per", "discounted", "country", "city",
                "store", "location_id")
    )


def product_price_trend(t: EvidenceTables, code: str | None) -> DataFrame:
    """Monthly exact median price per currency and reported unit (no conversion)."""
    prices = t.prices.join(_known(t, code), "gtin", "left_semi")
    return (
        prices.groupBy(
            F.date_format("observed_on", "yyyy-MM").alias("month"),
            F.col("currency"),
            F.coalesce(F.col("price_per"), F.lit(UNSPECIFIED_UNIT)).alias("unit"),
        )
        .agg(exact_median("price").alias("median_price"), F.count(F.lit(1)).alias("observations"))
        .orderBy("month", "currency", "unit")
    )


def best_evidenced_code(t: EvidenceTables) -> str | None:
    """The catalogue code with the most price observations (ties by code): a default product to show."""
    row = (
        t.priced_products.orderBy(F.col("price_count").desc(), F.col("gtin").asc())
        .select("gtin")
        .first()
    )
    return row["gtin"] if row else None
