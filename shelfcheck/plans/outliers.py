"""Accepted prices that are probably wrong: far from what the same product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.operators.medians import group_medians

#: A price this many times above or below the median is listed.
FACTOR = 10.0
#: A median of fewer prices says nothing.
LEAST_PRICES = 3
COMPARABLE = ["gtin", "currency", "price_per"]


def price_outliers(prices: DataFrame, folder: str, factor: float = FACTOR) -> DataFrame:
    """Prices that are not finite, or over ``factor`` times above or below the median of their group.

    Prices compare within one product, currency and unit (no unit is a unit of its
    own); nothing is converted. Written tables go below ``folder``.
    """
    finite = ~F.isnan("price") & ~F.col("price").isin(float("inf"), float("-inf"))
    medians = group_medians(prices.where(finite), COMPARABLE, "price", folder).alias("m")
    same = F.lit(True)
    for key in COMPARABLE:
        same = same & F.col(f"p.{key}").eqNullSafe(F.col(f"m.{key}"))
    columns = ["price_id", *COMPARABLE, "observed_on", "price"]
    known = F.when(F.col("group_rows") >= LEAST_PRICES, F.col("median_value"))
    judged = (
        prices.select(*columns).alias("p").join(medians, same, "left")
        .select(*[f"p.{c}" for c in columns], F.coalesce("group_rows", F.lit(0)).cast("bigint").alias("group_rows"), known.alias("median_price"))
        .withColumn("ratio", F.when(finite, F.col("price") / F.col("median_price")))
    )
    return judged.where(~finite | (F.col("ratio") > factor) | (F.col("ratio") < 1 / factor))
