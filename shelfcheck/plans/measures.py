"""BI measures and report rollups evaluated over the star.

A :class:`Selection` plays the role of report filters. Dimension
selections restrict the facts related to them, never the reverse: a
country selection keeps prices of stores in that country, a code
selection keeps prices and links of those codes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.operators.median import exact_median
from shelfcheck.plans.star import Star

COMPARABLE_TEXT = "Same code, currency and reported unit. Packaging changes remain unresolved."
SELECT_ONE_TEXT = "Select ONE product code, currency and price unit to view a median."

MEASURE_COLUMNS = [
    ("catalogue_products", "bigint"), ("products_with_prices", "bigint"), ("price_coverage", "double"),
    ("products_with_recall_candidates", "bigint"), ("recall_coverage", "double"),
    ("missing_product_names", "bigint"), ("missing_name_share", "double"), ("all_three_sources", "bigint"),
    ("price_observations", "bigint"), ("historical_notices", "bigint"), ("candidate_links", "bigint"),
    ("linked_notices", "bigint"), ("candidate_product_codes", "bigint"), ("description_review_links", "bigint"),
    ("observed_stores", "bigint"),
]


@dataclass(frozen=True)
class Selection:
    """Report filters; None means 'all'."""

    product_codes: tuple[str, ...] | None = None
    currencies: tuple[str, ...] | None = None
    units: tuple[str, ...] | None = None
    date_from: date | None = None
    date_to: date | None = None
    countries: tuple[str, ...] | None = field(default=None)

    @property
    def empty(self) -> bool:
        return all(v is None for v in (self.product_codes, self.currencies, self.units, self.date_from,
                                       self.date_to, self.countries))


def selected_prices(star: Star, sel: Selection) -> DataFrame:
    facts = star.FactPrice
    if sel.product_codes is not None:
        facts = facts.where(F.col("ProductCode").isin(list(sel.product_codes)))
    if sel.currencies is not None:
        facts = facts.where(F.col("Currency").isin(list(sel.currencies)))
    if sel.units is not None:
        facts = facts.where(F.col("PriceUnit").isin(list(sel.units)))
    if sel.date_from is not None:
        facts = facts.where(F.col("ObservedDate") >= F.lit(sel.date_from))
    if sel.date_to is not None:
        facts = facts.where(F.col("ObservedDate") <= F.lit(sel.date_to))
    if sel.countries is not None:
        stores = star.DimLocation.where(F.col("CountryCode").isin(list(sel.countries))).select("LocationId")
        facts = facts.join(stores, "LocationId", "left_semi")
    return facts


def _guard(prices: DataFrame) -> tuple[int, bool]:
    """(rows, comparable): exactly one code, currency and unit among the rows.

    One distinct non-NULL value is min = max; the three keys are never NULL
    in the fact table, so no distinct-count shuffle is needed.
    """
    r = prices.agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.min(c) == F.max(c)).alias(c) for c in ("ProductCode", "Currency", "PriceUnit")],
    ).first()
    n = int(r["n"])
    return n, bool(n > 0 and r["ProductCode"] and r["Currency"] and r["PriceUnit"])


def median_comparable_price(spark: SparkSession, star: Star, sel: Selection = Selection()) -> DataFrame:
    prices = selected_prices(star, sel)
    n, comparable = _guard(prices)
    # The exact median is computed only for a comparable selection.
    median = prices.agg(exact_median("ObservedPrice").alias("m")).first()["m"] if comparable else None
    return spark.createDataFrame(
        [(n, comparable, median, COMPARABLE_TEXT if comparable else SELECT_ONE_TEXT)],
        "observations bigint, comparable boolean, median_price double, guidance string",
    )


def rollup_median_month(star: Star, sel: Selection = Selection()) -> DataFrame:
    prices = selected_prices(star, sel)
    _, comparable = _guard(prices)
    # Every ObservedDate is a DimPriceDate day (checked by the relationship gate), so the
    # month start is derived directly instead of through a join.
    monthly = prices.groupBy(F.trunc("ObservedDate", "month").alias("MonthStart"))
    if comparable:
        out = monthly.agg(F.count(F.lit(1)).alias("observations"), exact_median("ObservedPrice").alias("median_price"))
    else:
        out = monthly.agg(F.count(F.lit(1)).alias("observations"), F.lit(None).cast("double").alias("median_price"))
    return out.orderBy("MonthStart")


def filtered_star(star: Star, sel: Selection) -> Star:
    """The star under report filters: dimension selections restrict related facts, never the reverse.

    A code selection restricts the product dimension and both facts; currency,
    unit, date and country selections restrict price facts only (a country
    selection also the store dimension). Notices are never filtered by facts.
    """
    kept = {"FactPrice": lambda: selected_prices(star, sel)}
    if sel.product_codes is not None:
        chosen = F.col("ProductCode").isin(list(sel.product_codes))
        kept |= {"DimProduct": lambda: star.DimProduct.where(chosen), "FactRecallLink": lambda: star.FactRecallLink.where(chosen)}
    if sel.countries is not None:
        kept["DimLocation"] = lambda: star.DimLocation.where(F.col("CountryCode").isin(list(sel.countries)))
    return star.replace(**kept)


def star_measures(star: Star, sel: Selection | None = None) -> DataFrame:
    """All measures as one row, optionally under report filters (see :func:`filtered_star`)."""
    if sel is not None:
        star = filtered_star(star, sel)
    p = star.DimProduct
    inc = F.col("InProductCatalogue")
    product_part = p.agg(
        F.count_if(inc).alias("catalogue_products"),
        F.count_if(inc & F.col("HasObservedPrice")).alias("products_with_prices"),
        F.count_if(inc & F.col("HasRecallCandidate")).alias("products_with_recall_candidates"),
        F.count_if(inc & F.col("MissingName")).alias("missing_product_names"),
        F.count_if(inc & F.col("HasObservedPrice") & F.col("HasRecallCandidate")).alias("all_three_sources"),
    )
    price_part = star.FactPrice.agg(
        F.count(F.lit(1)).alias("price_observations"),
        F.count_distinct(F.when(F.col("LocationId") != -1, F.col("LocationId"))).alias("observed_stores"),
    )
    notice_part = star.DimNotice.agg(F.count(F.lit(1)).alias("historical_notices"))
    link_part = star.FactRecallLink.agg(
        F.count(F.lit(1)).alias("candidate_links"),
        F.count_distinct("NoticeId").alias("linked_notices"),
        F.count_distinct("ProductCode").alias("candidate_product_codes"),
        F.count_if(F.col("DescriptionReviewFlag")).alias("description_review_links"),
    )
    # Stack the one-row parts as (measure, value) and fold them into one row: no cartesian join.
    stacked = None
    for part in (product_part, price_part, notice_part, link_part):
        rows = part.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in part.columns]),
            F.array(*[F.col(c).cast("bigint") for c in part.columns]),
        )).alias("measure", "value"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    wide = stacked.groupBy().agg(
        *[F.max(F.when(F.col("measure") == c, F.col("value"))).alias(c)
          for part in (product_part, price_part, notice_part, link_part) for c in part.columns]
    )
    cat = F.col("catalogue_products")
    wide = (
        wide.withColumn("price_coverage", F.try_divide(F.col("products_with_prices").cast("double"), F.nullif(cat, F.lit(0))))
        .withColumn("recall_coverage", F.try_divide(F.col("products_with_recall_candidates").cast("double"), F.nullif(cat, F.lit(0))))
        .withColumn("missing_name_share", F.try_divide(F.col("missing_product_names").cast("double"), F.nullif(cat, F.lit(0))))
    )
    return wide.select(*[F.col(c).cast(t).alias(c) for c, t in MEASURE_COLUMNS])


def rollup_coverage(star: Star) -> DataFrame:
    return (
        star.DimProduct.where(F.col("InProductCatalogue"))
        .groupBy("CoverageGroup")
        .agg(F.count(F.lit(1)).alias("catalogue_products"))
        .orderBy(F.col("catalogue_products").desc(), F.col("CoverageGroup").asc())
    )


def rollup_category(star: Star) -> DataFrame:
    return (
        star.DimNotice.groupBy("Category")
        .agg(F.count(F.lit(1)).alias("historical_notices"))
        .orderBy(F.col("historical_notices").desc(), F.col("Category").asc())
    )


def rollup_notice_month(star: Star) -> DataFrame:
    # A dated notice's day is always in DimRecallDate (relationship gate); NULL dates form one row.
    return (
        star.DimNotice.groupBy(F.trunc("PublishedDate", "month").alias("MonthStart"))
        .agg(F.count(F.lit(1)).alias("historical_notices"))
        .orderBy(F.col("MonthStart").asc_nulls_last())
    )


def rollup_country(star: Star) -> DataFrame:
    # Pre-aggregate per store (a hot store collapses map-side), then label and re-aggregate.
    per_store = star.FactPrice.groupBy("LocationId").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_store.join(star.DimLocation.select("LocationId", "CountryCode"), "LocationId")
        .groupBy("CountryCode")
        .agg(F.sum("n").cast("bigint").alias("price_observations"))
        .orderBy(F.col("price_observations").desc(), F.col("CountryCode").asc())
    )


VALIDATION_CHECKS = (
    "Catalogue products", "Price observations", "Historical notices", "Candidate links", "All three sources",
    "Missing names", "Mixed prices stay blank", "Selected price rows", "Selected price median",
    "Mixed monthly medians suppressed", "Unmatched codes with prices", "Unmatched codes with recalls",
)


def validation_actuals(spark: SparkSession, star: Star, selected: Selection) -> dict[str, float | None]:
    m = star_measures(star).first()
    unselected = median_comparable_price(spark, star).first()
    chosen = median_comparable_price(spark, star, selected).first()
    months = rollup_median_month(star).where(F.col("median_price").isNotNull()).count()
    unmatched = star.DimProduct.where(~F.col("InProductCatalogue")).agg(
        F.count_if(F.col("HasObservedPrice")).alias("p"), F.count_if(F.col("HasRecallCandidate")).alias("r")
    ).first()
    return {
        "Catalogue products": m["catalogue_products"],
        "Price observations": m["price_observations"],
        "Historical notices": m["historical_notices"],
        "Candidate links": m["candidate_links"],
        "All three sources": m["all_three_sources"],
        "Missing names": m["missing_product_names"],
        "Mixed prices stay blank": 1 if unselected["median_price"] is None else 0,
        "Selected price rows": chosen["observations"],
        "Selected price median": chosen["median_price"],
        "Mixed monthly medians suppressed": months,
        "Unmatched codes with prices": unmatched["p"],
        "Unmatched codes with recalls": unmatched["r"],
    }


def validation_checks(
    spark: SparkSession, star: Star, selected: Selection, expected: dict[str, float | None],
    actual: dict[str, float | None] | None = None,
) -> DataFrame:
    """Twelve stacked checks: actual against expected; a NULL actual never passes."""
    if actual is None:
        actual = validation_actuals(spark, star, selected)
    rows = []
    for name in VALIDATION_CHECKS:
        a = None if actual[name] is None else float(actual[name])
        e = None if expected.get(name) is None else float(expected[name])
        rows.append((name, a, e, a is not None and e is not None and a == e))
    return spark.createDataFrame(rows, "check_name string, actual double, expected double, passed boolean")


def default_selection(star: Star) -> Selection:
    """The code, currency and unit with most price rows (ties ascending); selects nothing when there are no prices."""
    keys = ["ProductCode", "Currency", "PriceUnit"]
    top = star.FactPrice.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), *keys).first()
    if top is None:
        return Selection(product_codes=())
    return Selection(product_codes=(top["ProductCode"],), currencies=(top["Currency"],), units=(top["PriceUnit"],))


def expected_from_snapshot(t, selected: Selection) -> dict[str, float | None]:
    """Expected check values: measured on the snapshot tables, independently of the star.

    Real data holds many codes, so a median over all of it must stay blank, in total and
    for every month; data where it doesn't fails these two checks.
    """
    cat = t.catalogue.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("price_count") > 0) & (F.col("notice_count") > 0)).alias("three"),
        F.count_if(F.trim(F.col("name")) == "").alias("missing"),
    ).first()
    unit = F.coalesce(F.col("price_per"), F.lit("Unspecified"))
    chosen = t.prices
    if selected.product_codes is not None:
        chosen = chosen.where(F.col("gtin").isin(list(selected.product_codes)))
    if selected.currencies is not None:
        chosen = chosen.where(F.col("currency").isin(list(selected.currencies)))
    if selected.units is not None:
        chosen = chosen.where(unit.isin(list(selected.units)))
    sel = chosen.agg(F.count(F.lit(1)).alias("n"), exact_median("price").alias("m")).first()
    known = t.products.select("gtin")
    return {
        "Catalogue products": cat["rows"],
        "Price observations": t.prices.count(),
        "Historical notices": t.notices.count(),
        "Candidate links": t.recall_links.count(),
        "All three sources": cat["three"],
        "Missing names": cat["missing"],
        "Mixed prices stay blank": 1,
        "Selected price rows": sel["n"],
        "Selected price median": sel["m"] if sel["n"] else None,
        "Mixed monthly medians suppressed": 0,
        "Unmatched codes with prices": t.prices.select("gtin").distinct().join(known, "gtin", "left_anti").count(),
        "Unmatched codes with recalls": t.recall_links.select("gtin").distinct().join(known, "gtin", "left_anti").count(),
    }
