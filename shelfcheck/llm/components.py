"""Connected components of a link table, for link counts and component sizes of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Each step keeps
    at most one row per link, so a node with very many links never makes pairs
    among them. Each round is written to the session's checkpoint folder.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = _to_smallest(_to_smallest(stars.union(stars.select("b", "a")), "b > a"), "b < a", with_self=True).checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_smallest(pairs: DataFrame, which: str, with_self: bool = False) -> DataFrame:
    """Link the neighbours ``b`` that ``which`` picks, or all, to the smallest of each node ``a`` and its neighbours."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = pairs.where(which).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if with_self:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _state(stars: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
