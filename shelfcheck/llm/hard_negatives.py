"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are scaled to whole numbers, so inner products are exact whatever the order of
sums. A tree splits the space around a few vectors at each node: every row goes to
the nearest split point, and each split point keeps the least and greatest distance to
the rows below each of its siblings, measured over all rows. A search for scores in a
window looks for rows in a ring around the anchor; by the triangle inequality, a
sibling whose distances to some split point miss the ring's has no such row. Leaves
that remain are scored in full, so results are exact.

The split points come from a bounded sample (``SAMPLE`` vectors); all rows are indexed.
Large leaves are cut into blocks, and anchors stream past one block at a time.

Defined results: rows with a missing id, label or vector, or with missing or non-finite
components take no part, nor do vectors of another length than most; of rows that share an
id the least one stays; equal scores go to the smaller id; anchors without positives, and
positives without negatives, give no rows; scores must fit 64 bits; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.folders import written

SCALE = 256
ANCHORS = 100
POSITIVES = 5
NEGATIVES = 10
#: Hundredths of a positive's score that a negative must have, at least and at most.
WINDOW = (30, 90)

SAMPLE = 20_000
FANOUT = 16
LEAF_ROWS = 4096
#: Rounding of distances in doubles, relative to the numbers involved.
SLACK = 1e-6


@dataclass
class Node:
    """A node's split points, what lies below each, and distance ranges [split point, sibling subtree, least/greatest]."""

    points: np.ndarray
    below: list["Node | int"] = field(default_factory=list)
    ranges: np.ndarray | None = None
    sizes: np.ndarray | None = None  # least and greatest length of the vectors below each point


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` from each of ``b``."""
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def grow(sample: np.ndarray, rows: float, leaves: list[int], leaf_rows: int = LEAF_ROWS) -> Node | int:
    """A tree for about ``rows`` rows that are spread like ``sample``; ``leaves`` gets the leaf numbers."""
    width = min(FANOUT, int(np.ceil(rows / leaf_rows)), len(sample) // 2)
    points, gap = sample[:1], np.full(len(sample), np.inf)
    while 0 < len(points) < width:
        gap = np.minimum(gap, distances(sample, points[-1:])[:, 0])
        if gap.max() <= 0:
            break
        points = np.append(points, sample[gap.argmax()][None], axis=0)
    if len(points) < 2:
        leaves.append(len(leaves))
        return leaves[-1]
    owner = distances(sample, points).argmin(1)
    node = Node(points)
    for k in range(len(points)):
        own = sample[owner == k]
        node.below.append(grow(own, rows * len(own) / len(sample), leaves, leaf_rows))
    return node


def descend(node: Node | int, vectors: np.ndarray, rows: np.ndarray, path: tuple[int, ...] = ()) -> Iterator[tuple]:
    """For each node that rows pass: its path, the rows, their distances and choices; for each leaf: its number and rows."""
    if isinstance(node, int):
        yield node, rows, None, None
    elif len(rows):
        away = distances(vectors[rows], node.points)
        owner = away.argmin(1)
        yield path, rows, away, owner
        for k, child in enumerate(node.below):
            yield from descend(child, vectors, rows[owner == k], (*path, k))


def _matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _placed(rows: DataFrame, tree: Node | int) -> DataFrame:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors, leaf = _matrix(batch["vector"]), np.zeros(batch.num_rows, np.int32)
                for place, own, away, _ in descend(tree, vectors, np.arange(len(vectors))):
                    if away is None:
                        leaf[own] = place
                yield pa.record_batch([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    return rows.mapInArrow(run, "vec_id long, label long, vector array<long>, leaf int")


def measure(rows: DataFrame, tree: Node | int) -> None:
    """Fill in the tree's ranges from all rows. They are one small row for each pair of split points of a node."""

    schema = pa.schema({"path": pa.list_(pa.int64()), "k": pa.int64(), "i": pa.int64(), "least": pa.float64(), "most": pa.float64()})

    def run(batches):
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            vectors = _matrix(batch["vector"]) if batch.num_rows else np.zeros((0, 1))
            size = np.sqrt((vectors * vectors).sum(1))
            for path, own, away, owner in descend(tree, vectors, np.arange(len(vectors))):
                for k in np.unique(owner) if away is not None else ():
                    held = np.column_stack([away[owner == k], size[own[owner == k]]])
                    ends = np.concatenate([held.min(0), -held.max(0)])
                    found[path, int(k)] = np.minimum(found.get((path, int(k)), np.inf), ends)
        for (path, k), ends in found.items():
            n = len(ends) // 2
            yield pa.RecordBatch.from_pylist([
                {"path": list(path), "k": k, "i": i, "least": float(ends[i]), "most": float(-ends[n + i])} for i in range(n)
            ], schema)

    if isinstance(tree, int):
        return
    ends = rows.select("vector").mapInArrow(run, "path array<long>, k long, i long, least double, most double")
    for r in ends.groupBy("path", "k", "i").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        node = tree
        for step in r["path"]:
            node = node.below[step]
        n = len(node.points)
        if node.ranges is None:  # a subtree without rows keeps an empty range
            node.ranges, node.sizes = np.tile([np.inf, -np.inf], (n, n, 1)), np.tile([np.inf, -np.inf], (n, 1))
        (node.sizes if r["i"] == n else node.ranges[r["i"]])[r["k"]] = r["least"], r["most"]


def leaves_to_search(node: Node | int, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that may hold rows whose score with a vector lies from ``low`` to ``high``, with the vectors concerned."""
    if isinstance(node, int):
        yield node, rows
        return
    if not len(rows) or node.ranges is None:
        return
    own = vectors[rows]
    size = (own * own).sum(1)
    away = distances(own, node.points)
    for k, child in enumerate(node.below):
        shortest, longest = node.sizes[k]
        if shortest > longest:
            continue
        slack = SLACK * (np.sqrt(size) + longest + 1)
        near = np.sqrt(np.maximum(size + shortest**2 - 2 * high[rows], 0)) - slack
        far = np.sqrt(np.maximum(size + longest**2 - 2 * low[rows], 0)) + slack
        least = np.maximum(away - far[:, None], near[:, None] - away)
        possible = (least <= node.ranges[:, k, 1]) & (away + far[:, None] >= node.ranges[:, k, 0])
        yield from leaves_to_search(child, vectors, low, high, rows[possible.all(1)])


QUERY = "vec_id long, label long, vector array<long>, positive array<long>, low array<long>, high array<long>"


def _visits(queries: DataFrame, tree: Node | int) -> DataFrame:
    """Each query once for every leaf that may hold one of its answers."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            low, high = (np.array([f(w) for w in batch[c].to_pylist()], float) for c, f in (("low", min), ("high", max)))
            for leaf, rows in leaves_to_search(tree, _matrix(batch["vector"]), low, high, np.arange(batch.num_rows)):
                if len(rows):
                    held = batch.take(pa.array(rows))
                    yield pa.record_batch([*held.columns, pa.array(np.full(len(rows), leaf, np.int32))], [*held.schema.names, "leaf"])

    return queries.mapInArrow(run, f"{QUERY}, leaf int")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _answers(same_label: bool, most: int):
    """Scores the queries that follow each block of rows, and keeps the first ``most`` answers of each window."""

    def best(ids, labels, vectors, batch: pa.RecordBatch) -> Iterator[tuple]:
        scores = products(_matrix(batch["vector"], np.int64), vectors)
        asked = zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "positive", "low", "high")))
        for score, (anchor, label, positives, lows, highs) in zip(scores, asked):
            fit = (labels == label) == same_label
            fit &= ids != anchor
            for positive, low, high in zip(positives, lows, highs):
                rows = np.flatnonzero(fit & (score >= low) & (score <= high))
                if len(rows) > most:  # those at or above the last place, ties included
                    rows = rows[score[rows] >= np.partition(score[rows], -most)[-most]]
                rows = rows[np.lexsort((ids[rows], -score[rows]))[:most]]
                yield from ((anchor, positive, int(ids[r]), int(score[r])) for r in rows)

    def run(batches):
        key, held, block = None, [], None
        for batch in batches:
            keys = np.column_stack([batch[c].to_numpy() for c in ("leaf", "block", "side")]) if batch.num_rows else np.zeros((0, 3))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                part, (leaf, number, side) = batch.slice(start, end - start), keys[start].tolist()
                if key != (leaf, number):
                    key, held, block = (leaf, number), [], None
                if not side:
                    held.append(part)
                    continue
                if not held:
                    continue
                if block is None:
                    block = tuple(np.concatenate(x) for x in zip(*((p["vec_id"].to_numpy(), p["label"].to_numpy(), _matrix(p["vector"], np.int64)) for p in held)))
                for at in range(0, part.num_rows, 256):
                    out = list(zip(*best(*block, part.slice(at, 256))))
                    if out:
                        yield pa.record_batch([pa.array(c, pa.int64()) for c in out], ["anchor_id", "positive_id", "found_id", "score"])

    return run


def search(blocks: DataFrame, sizes: DataFrame, visits: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The first ``most`` rows of each query's windows: anchor_id, positive_id, found_id, score and place (from 1)."""
    # A leaf's queries go to each of its blocks.
    asked = visits.join(F.broadcast(sizes), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    both = blocks.withColumn("side", F.lit(0)).unionByName(asked.withColumn("side", F.lit(1)), allowMissingColumns=True)
    keys = ["leaf", "block"]
    found = both.repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(
        _answers(same_label, most), "anchor_id long, positive_id long, found_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def usable(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and whole-number vector of the rows that take part, one for each id."""
    finite = "size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    whole = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    lengths = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = whole.where(F.size("embedding") == (lengths["n"] if lengths else 0))
    return (
        kept.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")
    )


def hard_negatives(
    embeddings: DataFrame, folder: str, anchors: int = ANCHORS, positives: int = POSITIVES, negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW, leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score for ``embeddings(vec_id, label, embedding)``.

    Anchors are the rows whose id is divisible by ``anchors``. Each one's ``positives``
    best rows of its label get up to ``negatives`` best rows of other labels, among those
    whose score is from ``window[0]`` to ``window[1]`` hundredths of the positive's.
    """
    rows = written(usable(embeddings), f"{folder}/rows")
    total = rows.count()
    taken = [r["vector"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()]
    leaves: list[int] = []
    tree = grow(np.array(taken or np.zeros((0, 1)), float), total, leaves, leaf_rows)
    measure(rows, tree)
    placed = written(_placed(rows, tree), f"{folder}/placed")
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / leaf_rows).cast("int").alias("blocks"))
    sizes = written(sizes.coalesce(1), f"{folder}/leaves")  # a row for each leaf of a tree of bounded size
    blocks = placed.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")

    def windows(low, high, positive=F.lit(0)):
        return [F.array(c.cast("long")).alias(name) for name, c in (("positive", positive), ("low", low), ("high", high))]

    asking = placed.where(F.col("vec_id") % anchors == 0)
    least, greatest = -(2**62), 2**62
    # Positives in an anchor's own leaf say how high a score elsewhere must be.
    own = asking.select("vec_id", "label", "vector", *windows(F.lit(least), F.lit(greatest)), "leaf")
    bound = search(blocks, sizes, own, True, positives).where(F.col("place") == positives).select(F.col("anchor_id").alias("vec_id"), "score")
    wider = asking.join(bound, "vec_id", "left").select("vec_id", "label", "vector", *windows(F.coalesce("score", F.lit(least)), F.lit(greatest)))
    pairs = written(search(blocks, sizes, _visits(wider, tree), True, positives), f"{folder}/positives")
    ends = pairs.select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive"), F.col("score"),
        F.ceil(F.col("score") * window[0] / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
        F.floor(F.col("score") * window[1] / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"),
    ).where("low <= high")
    grouped = ends.groupBy("vec_id").agg(*[F.collect_list(c).alias(c) for c in ("positive", "low", "high")])
    harder = asking.join(grouped, "vec_id").select("vec_id", "label", "vector", "positive", "low", "high")
    found = search(blocks, sizes, _visits(harder, tree), False, negatives)
    scored = pairs.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scored, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
