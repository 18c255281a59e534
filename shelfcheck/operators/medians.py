"""Exact medians of all groups at once, for groups of any size.

The distinct values of every group are counted and sorted over the whole cluster.
A group that spans several sorted parts gets the number of rows before each part,
so no task ever holds a whole group; only the parts around the middle are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.sources.files import hand_over


def group_medians(df: DataFrame, keys: list[str], value: str, folder: str) -> DataFrame:
    """One row per group of ``keys`` (NULL is a key of its own): group_rows and the exact median_value.

    The median is the middle value, or the mean of the two middle ones. ``value``
    must not be NULL. The sorted values are written below ``folder``: parts must stay
    the same however often they are read.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id())
    dealt = hand_over(df.sparkSession, dealt, folder)
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        dealt.groupBy(*keys, "part").agg(F.sum("n").alias("held"))
        .withColumn("earlier", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .withColumn("group_rows", F.sum("held").over(Window.partitionBy(*keys)))
    )
    low, high = F.floor((F.col("group_rows") - 1) / 2), F.floor(F.col("group_rows") / 2)  # middle places, from 0
    middle = parts.where((F.col("earlier") <= high) & (F.col("earlier") + F.col("held") > low)).alias("m")
    same = F.col("v.part") == F.col("m.part")
    for key in keys:
        same = same & F.col(f"v.{key}").eqNullSafe(F.col(f"m.{key}"))
    ranked = dealt.alias("v").join(middle, same).select(
        *[F.col(f"v.{key}").alias(key) for key in keys], F.col(f"v.{value}").alias(value), "n", "m.part", "earlier", "group_rows"
    )
    upto = Window.partitionBy(*keys, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("end", F.col("earlier") + F.sum("n").over(upto))
    start = F.col("end") - F.col("n")

    def at(place):
        return F.max(F.when((start <= place) & (F.col("end") > place), F.col(value)))

    return ranked.groupBy(*keys, "group_rows").agg(((at(low) + at(high)) / 2).alias("median_value"))
