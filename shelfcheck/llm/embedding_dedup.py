"""Near-duplicate embeddings: p-stable hashing for candidates, exact cosines for links.

Normalised vectors with cosine c lie sqrt(2 - 2c) apart. Each hash table projects
them on random Gaussian directions, shifts and cuts the projections into steps;
vectors with equal steps share a bucket. Over all tables, a pair at the threshold
of 0.9 meets with a probability of about 0.998, closer pairs almost surely.

Most vectors that share a bucket are far apart. Buckets therefore first hold
sketches, the signs of 128 further projections, of which a pair at the threshold
differs in 18 on average and one at right angles in 64. Whole vectors follow only
for those with a partner within 40. Such pairs are checked by their cosine in double
precision, and counted only in the first table where they meet.

Defined results: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing; vectors of different lengths never link; equal
vectors are searched once and counted in full; rows that repeat or lack an id are
compared like any other, each by its own vector; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.blocks import block_pairs, compare_blocks, join_sets, pairs_within
from shelfcheck.llm.components import components
from shelfcheck.llm.folders import written

THRESHOLD = 0.9
TABLES = 40  # at most 64: a bucket's number ends in that of its table
PROJECTIONS = 10
STEP = 2.0
SEED = 17
#: Signs in a sketch, and how many may differ between vectors worth a check (a pair at the threshold fails once in millions).
SKETCH = 128
DIFFERENT = 40


def normalised(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision (scaled first, so that squares neither overflow nor vanish)."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def hash_codes(unit: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each row and table."""
    rng = np.random.default_rng([SEED, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shift = rng.uniform(0, STEP, TABLES * PROJECTIONS)
    mix = rng.integers(1 << 62, size=PROJECTIONS, dtype=np.int64) | 1
    steps = np.floor((unit @ directions + shift) / STEP).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
    return ((steps * mix).sum(axis=2) + unit.shape[1] * mix[0]) << 6 | np.arange(TABLES)


def sketches(unit: np.ndarray) -> np.ndarray:
    """The signs of SKETCH projections of each row, as 64-bit numbers."""
    directions = np.random.default_rng([SEED, unit.shape[1], SKETCH]).standard_normal((unit.shape[1], SKETCH))
    return np.packbits(unit @ directions > 0, axis=1).view(np.int64)


def _rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column and the length of each row."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _by_length(column: pa.Array):
    """For each vector length, the rows that have it and their matrix."""
    flat, lengths = _rows(column)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[starts[rows][:, None] + np.arange(length)]


def _entries(classes: DataFrame) -> DataFrame:
    """Number and sketch of each vector, once for each table."""

    def run(batches):
        for batch in batches:
            numbers = batch["number"].to_numpy()
            for rows, matrix in _by_length(batch["embedding"]) if batch.num_rows else ():
                for at in range(0, len(rows), 1024):
                    unit = normalised(matrix[at : at + 1024])
                    signs = np.repeat(sketches(unit), TABLES, axis=0)
                    columns = [hash_codes(unit).ravel(), np.repeat(numbers[rows[at : at + 1024]], TABLES), signs[:, 0], signs[:, 1]]
                    yield pa.record_batch([pa.array(c) for c in columns], ["bucket", "number", "signs", "more_signs"])

    return classes.select("number", "embedding").mapInArrow(run, "bucket long, number long, signs long, more_signs long")


def _likely(table: pa.Table, starts: np.ndarray) -> pa.Table:
    """Entries with a partner in their bucket that has a similar sketch."""
    signs, more = (table[c].to_numpy().view(np.uint64) for c in ("signs", "more_signs"))
    side, whole = table["side"].to_numpy(), table["i"].to_numpy() == table["j"].to_numpy()
    found = np.zeros(len(signs), bool)
    for a, b in pairs_within(starts, len(signs)):
        differ = np.bitwise_count(signs[a] ^ signs[b]) + np.bitwise_count(more[a] ^ more[b])
        close = (differ <= DIFFERENT) & (whole[a] | (side[a] != side[b]))
        found[a[close]] = found[b[close]] = True
    return table.select(["bucket", "number"]).filter(pa.array(found))


def _compare(table: pa.Table, starts: np.ndarray) -> pa.Table:
    table = table.combine_chunks()
    n = table.num_rows
    vectors = table["embedding"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    ids, weight, no = table["number"].to_numpy(), table["weight"].to_numpy(), table["bucket"].to_numpy() & 63
    side, whole = table["side"].to_numpy(), table["i"].to_numpy() == table["j"].to_numpy()
    label, links, unit, codes, length = np.arange(n), np.zeros(n, np.int64), {}, {}, np.zeros(n, np.int64)
    place = np.zeros(n, np.int64)
    for rows, matrix in _by_length(vectors):
        size = matrix.shape[1]
        length[rows], place[rows], unit[size] = size, np.arange(len(rows)), normalised(matrix)
    for a, b in pairs_within(starts, n):
        fit = (whole[a] | (side[a] != side[b])) & (length[a] == length[b])
        a, b = a[fit], b[fit]
        for size, v in unit.items():
            own = length[a] == size
            x, y = a[own], b[own]
            for at in range(0, len(x), 100_000):
                p, q = x[at : at + 100_000], y[at : at + 100_000]
                close = np.einsum("ij,ij->i", v[place[p]], v[place[q]]) >= THRESHOLD
                p, q = p[close], q[close]
                if not len(p):
                    continue
                label = join_sets(label, p, q)
                if size not in codes:
                    codes[size] = hash_codes(v)
                same = codes[size][place[p]] == codes[size][place[q]]
                first = same.argmax(axis=1) == no[p]
                np.add.at(links, p[first], weight[q[first]])
                np.add.at(links, q[first], weight[p[first]])
    told = np.flatnonzero((links > 0) | (label != np.arange(n)))
    return pa.table({"a": ids[told], "b": ids[label[told]], "n": links[told]})


def _key() -> list[Column]:
    """128 bits that stand for a whole vector in a join."""
    return [F.xxhash64("embedding").alias("key"), F.xxhash64(F.reverse("embedding"), F.lit(SEED)).alias("more_key")]


def near_duplicates(embeddings: DataFrame, folder: str) -> DataFrame:
    """One row per vector of ``embeddings(vec_id, embedding)``: vec_id, n_links, component_id and kept."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    broken = "exists(embedding, x -> x is null or isnan(x) or abs(x) = float('infinity'))"
    valid = vectors.where(f"size(embedding) > 0 and not {broken} and exists(embedding, x -> x <> 0)")
    classes = written(
        valid.groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
        .select(F.monotonically_increasing_id().alias("number"), "first_id", "weight", "embedding"),
        f"{folder}/classes",
    )
    sketched = block_pairs(_entries(classes), "number", folder=f"{folder}/large")
    likely = written(compare_blocks(sketched, _likely, "bucket long, number long").distinct(), f"{folder}/likely")
    whole = block_pairs(likely, "number", folder=f"{folder}/large-likely").join(classes.select("number", "weight", "embedding"), "number")
    found = written(compare_blocks(whole, _compare, "a long, b long, n long"), f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("number")).agg(F.sum("n").alias("others"))
    groups = components(found.select("a", "b")).withColumnRenamed("node", "number")
    first = classes.join(groups, "number").groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = (
        classes.join(counts, "number", "left")
        .join(groups.join(first, "component"), "number", "left")
        .select(*_key(), (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return (
        vectors.select("vec_id", *_key()).join(known, ["key", "more_key"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
