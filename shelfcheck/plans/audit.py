"""Evidence audit, exposure reports and approximate monitoring.

Every figure is counted without fan-out: evidence is reduced per product
code (or per code and store) before it meets notices or stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.functions.recall import utc_date
from shelfcheck.functions.text import strip_ws
from shelfcheck.operators.median import approx_median
from shelfcheck.plans.analytics import UNSPECIFIED_UNIT
from shelfcheck.plans.tables import EvidenceTables

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Relative rank error of the approximate median sketch.
MEDIAN_RANK_ERROR = 0.001


def _as_metrics(one_row: DataFrame) -> DataFrame:
    """A one-row aggregate of numeric columns as (metric, value double) rows."""
    return one_row.select(
        F.explode(
            F.map_from_arrays(
                F.array(*[F.lit(c) for c in one_row.columns]),
                F.array(*[F.col(c).cast("double") for c in one_row.columns]),
            )
        ).alias("metric", "value")
    )


def evidence_audit(t: EvidenceTables) -> DataFrame:
    cat = t.catalogue
    both = (F.col("price_count") > 0) & (F.col("notice_count") > 0)
    n = F.count(F.lit(1))
    catalogue_part = cat.agg(
        F.try_divide(F.count_if(F.col("price_count") > 0).cast("double"), F.nullif(n, F.lit(0))).alias("price_coverage"),
        F.try_divide(F.count_if(F.col("notice_count") > 0).cast("double"), F.nullif(n, F.lit(0))).alias("recall_coverage"),
        F.sum(F.when(both, F.col("price_count") * F.col("notice_count"))).alias("naive_join_rows"),
        F.sum(F.when(both, F.col("price_count"))).alias("overlap_price_rows"),
        F.count_if((F.col("name") != "") & (strip_ws(F.col("name")) == "")).alias("blank_names"),
    ).select(
        "price_coverage",
        "recall_coverage",
        F.coalesce("naive_join_rows", F.lit(0)).alias("naive_join_rows"),
        F.coalesce("overlap_price_rows", F.lit(0)).alias("overlap_price_rows"),
        F.try_divide(F.col("naive_join_rows").cast("double"), F.nullif(F.col("overlap_price_rows"), F.lit(0))).alias("r"),
        "blank_names",
    ).select(
        "price_coverage", "recall_coverage", "naive_join_rows", "overlap_price_rows",
        (F.col("r") - 1).alias("join_inflation"), "blank_names",
    )
    known = t.products.select("gtin")
    # Per-code counts before the anti joins: a hot code is one row, not a skewed partition.
    prices_per_code = t.prices.groupBy("gtin").agg(F.count(F.lit(1)).alias("n"))
    price_part = t.prices.agg(
        (F.count(F.lit(1)) - F.count_distinct("price_id")).alias("duplicate_price_ids"),
        F.count_if(F.col("currency") == "").alias("empty_currency"),
        F.count_if(F.isnan("price") | F.col("price").isin(float("inf"), float("-inf"))).alias("non_finite_prices"),
    )
    unmatched_part = prices_per_code.join(known, "gtin", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("unmatched_price_rows")
    )
    codes_part = (
        prices_per_code.select("gtin").unionByName(t.recall_links.select("gtin"))
        .join(known, "gtin", "left_anti")
        .agg(F.count_distinct("gtin").alias("codes_without_card"))
    )
    notice_part = t.notices.agg((F.count(F.lit(1)) - F.count_distinct("notice_id")).alias("duplicate_notice_ids"))
    out = _as_metrics(catalogue_part)
    for part in (price_part, unmatched_part, codes_part, notice_part):
        out = out.unionByName(_as_metrics(part))
    return out


def notice_price_evidence(t: EvidenceTables) -> DataFrame:
    """Per linked latest notice: linked codes, their price rows, stores and last price date."""
    links = t.recall_links.select("notice_id", "gtin")
    # Prices reduced per code first (a hot code collapses map-side) ...
    per_code = t.prices.groupBy("gtin").agg(
        F.count(F.lit(1)).alias("n"), F.max("observed_on").alias("last")
    )
    # ... and stores as distinct (code, store) pairs, so no price row is counted twice.
    code_stores = t.prices.where(F.col("location_id").isNotNull()).select("gtin", "location_id").distinct()
    sold = code_stores.groupBy("gtin").agg(F.count(F.lit(1)).alias("stores"))
    volume = links.join(per_code, "gtin", "left").join(sold, "gtin", "left").groupBy("notice_id").agg(
        F.count_distinct("gtin").alias("linked_codes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("price_rows"),
        F.max("last").alias("last_price_date"),
        F.max(F.struct(F.coalesce("stores", F.lit(0).cast("bigint")).alias("stores"), "gtin")).alias("widest"),
    )
    # The stores of a notice's most widely sold code count as a number. Only stores that another
    # code adds to them are listed, once for each pair of codes, however many notices name it.
    others = links.join(volume.select("notice_id", F.col("widest.gtin").alias("widest")), "notice_id").where("gtin != widest")
    added = others.select("widest", "gtin").distinct().join(code_stores, "gtin").join(
        code_stores.select(F.col("gtin").alias("widest"), "location_id"), ["widest", "location_id"], "left_anti"
    )
    more = others.join(added, ["widest", "gtin"]).groupBy("notice_id").agg(F.count_distinct("location_id").alias("more"))
    return volume.join(more, "notice_id", "left").select(
        "notice_id", "linked_codes", "price_rows",
        (F.col("widest.stores") + F.coalesce("more", F.lit(0))).alias("stores"), "last_price_date",
    )


def store_recall_exposure(t: EvidenceTables) -> DataFrame:
    """Per store: accepted prices of recall-candidate codes and how many such codes."""
    candidates = t.recall_links.select("gtin").distinct()
    # Counted per code and store first: a hot code reaches the join with one row per store.
    seen = t.prices.where(F.col("location_id").isNotNull()).groupBy("gtin", "location_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("observed_on").alias("last")
    )
    return seen.join(candidates, "gtin", "left_semi").groupBy("location_id").agg(
        F.count(F.lit(1)).alias("candidate_codes"),
        F.sum("n").alias("observations"),
        F.max("last").alias("last_observed"),
    )


def approx_distinct_codes(t: EvidenceTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketch-based distinct valid codes per evidence source; repeats never inflate a sketch."""
    parts = [
        ("products", t.product_source.where(F.col("gtin").isNotNull())),
        ("prices", t.prices),
        ("recall_links", t.recall_links),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.approx_count_distinct("gtin", rsd).cast("double").alias("distinct_codes")).select(
            F.lit(name).alias("source"), "distinct_codes"
        )
        out = one if out is None else out.unionByName(one)
    return out


def approx_monthly_price_quantiles(t: EvidenceTables, rank_error: float = MEDIAN_RANK_ERROR) -> DataFrame:
    """Approximate monthly median per code, currency and unit, NaN prices left out."""
    prices = t.prices.where(~F.isnan("price"))
    return prices.groupBy(
        "gtin",
        F.date_format("observed_on", "yyyy-MM").alias("month"),
        "currency",
        F.coalesce(F.col("price_per"), F.lit(UNSPECIFIED_UNIT)).alias("unit"),
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        approx_median("price", rank_error).cast("double").alias("approx_median"),
    )


def store_metadata_history(t: EvidenceTables) -> DataFrame:
    """Every distinct (country, city, store name) a store showed in accepted prices, with its date span.

    Store metadata changes over time (renamed stores, missing city, country
    case); the latest-location table keeps only the newest values, this one
    keeps each version. A busy store is reduced map-side per version.
    """
    return (
        t.prices.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "country", "city", "store")
        .agg(
            F.min("observed_on").alias("first_seen"),
            F.max("observed_on").alias("last_seen"),
            F.count(F.lit(1)).alias("observations"),
        )
    )


def evidence_date_ranges(t: EvidenceTables) -> DataFrame:
    """First and last date, days with evidence and undated rows of accepted prices and of notices (UTC days)."""

    def span(source: str, dates: DataFrame) -> DataFrame:
        # Counted per day first, so that every day reaches the total once.
        days = dates.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
        return days.agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("day").alias("days_with_evidence"),
            F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).alias("undated_rows"),
        ).select(F.lit(source).alias("source"), "*")

    return span("prices", t.prices.select(F.col("observed_on").alias("day"))).unionByName(
        span("notices", t.notices.select(utc_date(F.col("published_at")).alias("day")))
    )


def _day(text: Column) -> Column:
    """A real date written exactly dd/mm/yyyy, else NULL."""
    written = F.regexp_extract(text, "^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z", 0)
    return F.concat_ws("-", F.substring(written, 7, 4), F.substring(written, 4, 2), F.substring(written, 1, 2)).try_cast("date")


def recalled_product_sightings(t: EvidenceTables) -> DataFrame:
    """Per candidate link: price observations in the notice's sale period, and after its publication."""
    notices = t.notices.select(
        "notice_id", _day(F.col("sale_start")).alias("start"), _day(F.col("sale_end")).alias("end"), utc_date(F.col("published_at")).alias("published")
    )
    links = t.recall_links.select("notice_id", "gtin").join(notices, "notice_id")
    # Links ask for running totals of their code at three days, so that a hot code's prices never meet its notices.
    asked = links.select("notice_id", "gtin", F.explode(F.create_map(
        F.lit("start"), "start", F.lit("end"), "end", F.lit("published"), "published",
    )).alias("which", "day"))
    zero = F.lit(0).cast("bigint")
    per_day = t.prices.groupBy("gtin", F.col("observed_on").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # A store is seen after a day exactly if its last sighting is later.
    last_seen = t.prices.where(F.col("location_id").isNotNull()).groupBy("gtin", "location_id").agg(F.max("observed_on").alias("day"))
    stores = last_seen.groupBy("gtin", "day").agg(F.count(F.lit(1)).alias("stores"))
    events = (
        per_day.withColumn("stores", zero).unionByName(stores.withColumn("n", zero))
        .join(links.select("gtin").distinct(), "gtin", "left_semi")
        .unionByName(asked.where("day is not null").select("gtin", "day", zero.alias("n"), zero.alias("stores")).distinct())
    )
    code = Window.partitionBy("gtin")
    until = code.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = events.groupBy("gtin", "day").agg(F.sum("n").alias("n"), F.sum("stores").alias("stores")).select(
        "gtin", "day",
        F.sum("n").over(until).alias("until"),
        (F.sum("n").over(until) - F.col("n")).alias("before"),
        (F.sum("n").over(code) - F.sum("n").over(until)).alias("after"),
        (F.sum("stores").over(code) - F.sum("stores").over(until)).alias("stores_after"),
        F.max(F.when(F.col("n") > 0, F.col("day"))).over(code).alias("last"),
    )

    def at(which: str, value: str | Column) -> Column:
        return F.max(F.when(F.col("which") == which, F.col(value) if isinstance(value, str) else value))

    in_period = at("end", "until") - at("start", "before")
    return asked.join(totals, ["gtin", "day"], "left").groupBy("notice_id", "gtin").agg(
        F.when(in_period < 0, 0).otherwise(in_period).alias("in_sale_period"),  # the period ends before it starts
        at("published", "after").alias("after_notice"),
        at("published", "stores_after").alias("stores_after"),
        at("published", F.when(F.col("last") > F.col("day"), F.col("last"))).alias("last_seen_after"),
    )
