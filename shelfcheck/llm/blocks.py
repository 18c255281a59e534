"""Comparing the items of each bucket with one another, in blocks of bounded size.

Near-duplicate searches put items into buckets by several keys and compare what
shares a bucket. A bucket of any size is cut into blocks; a task holds two blocks
at a time and returns summaries, never the pairs themselves: for every item
links to one representative of its local component, and counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.folders import written

#: Items a block holds.
BLOCK = 4096


def block_pairs(entries: DataFrame, *item: str, folder: str, block: int = BLOCK) -> DataFrame:
    """Give each entry of ``entries(bucket, ...)``, which ``item`` tells apart, the comparisons it takes part in.

    Adds ``i`` and ``j`` (the two blocks to compare) and ``side`` (which of them
    holds the entry). A bucket that fits one block has one comparison, and one of
    n blocks has n(n+1)/2, over as many tasks.

    The buckets that need cutting are counted first and written to ``folder``. Spark
    then knows how few they are and sends them to the entries, so that a large bucket
    is cut where its entries are and never gathers in one task.
    """
    large = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > block)
    large = written(large.select("bucket", F.ceil(F.col("held") / block).cast("int").alias("blocks")), folder)
    return (
        entries.join(large, "bucket", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64(*item), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other"))
        .withColumn("j", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") == F.col("j")).cast("int"))
        .drop("own", "other", "blocks")
    )


def compare_blocks(pairs: DataFrame, compare: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``compare`` over whole comparisons: a table sorted by comparison, and the row where each one starts."""
    keys = ["bucket", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            yield from compare(table, _starts(table, keys)).to_batches()

    return pairs.repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(run, schema)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        v = table[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 4 * BLOCK) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that end where a group of equal keys ends."""
    held: list[pa.RecordBatch] = []
    n, enough = 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n >= enough:
            table = pa.Table.from_batches(held)
            last = int(_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
                table = table.slice(last)
            held, n = table.combine_chunks().to_batches(), table.num_rows
            enough = max(rows, 2 * n)  # rows of a large group are copied a few times, not for each batch
    if n:
        yield pa.Table.from_batches(held)


def pairs_within(starts: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (a < b) inside each run of rows, some millions at a time."""
    ends = np.append(starts[1:], n)
    partners = np.repeat(ends, ends - starts) - np.arange(n) - 1  # rows after each row in its run
    total = np.cumsum(partners)
    at = 0
    while at < n:
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + 2_000_000, side="right")))
        rows = np.arange(at, upto)
        count = partners[rows]
        a = np.repeat(rows, count)
        first = np.repeat(np.cumsum(count) - count, count)
        yield a, a + 1 + np.arange(len(a)) - first
        at = upto


def join_sets(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (smallest row of each set) after joining the sets of rows a[i] and b[i]."""
    while len(a):
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            break
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]
    return label
