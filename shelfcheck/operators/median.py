"""Exact and approximate medians of a group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_median(column: str) -> Column:
    """Exact median: the middle value, or the mean of the two middle values.

    NaN sorts above every number. Spark's percentile aggregate keeps a
    value-to-count map per group and merges partial maps, so a hot group
    costs memory in its number of distinct values, not its rows.
    """
    return F.median(F.col(column)).cast("double")


def approx_median(column: str, relative_error: float = 0.001) -> Column:
    """A group value whose rank is within relative_error of the middle rank (Greenwald-Khanna sketch)."""
    accuracy = max(int(round(1.0 / relative_error)), 1)
    return F.percentile_approx(F.col(column), 0.5, accuracy)
