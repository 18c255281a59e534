"""Draw documents that resemble a target set, by importance resampling over hashed word runs.

Runs of one to three words are hashed into buckets. A bucket's gain says how much
commoner it is in the target texts than in the corpus; a document's weight is the sum
of its gains, and fixed noise of its id on top makes the highest scores a weighted draw
without replacement.

The cutoff is found without sorting the corpus: a quantile sketch gives a bracket of
scores around it, exact counts above and inside show whether the cutoff lies within
(else the bracket is widened), and only the bracket is sorted.

Defined results: null and wordless texts have no features and weight 0; documents with
fewer words than ``least_words`` are scored but never drawn; equal scores go to the
smaller id, a missing id last, repeated rows one after the other; an empty target gives
every document weights by the corpus alone; an empty corpus gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.batches import text_slices
from shelfcheck.llm.folders import written

BUCKETS = 10_000
#: Gains and noise are whole thousandths, so that sums are exact in any order.
UNIT = 1000
SEED = 42
LEAST_WORDS = 20
PERCENT = 5
#: First distance of the bracket's ends from the cutoff, as a share of all documents.
BRACKET = 0.002

#: Letters and digits of ASCII in lower case and all other characters stay; the rest separates words.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_PIECE = 1 << 20


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Words and feature buckets of a text, about a megabyte at a time."""
    text = text.translate(_WORDS)
    at, one, two = 0, [], []  # hashes of the last word and of the last two, where there are any
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        words = text[at : end if end >= 0 else len(text)].split()
        at = end if end >= 0 else len(text)
        if not words:
            continue
        singles = list(map(crc32, words))
        spaced = [b" " + w for w in words]
        # A run's hash goes on from the hash of the run before its last word.
        starts = one + singles[:-1]
        pairs = list(map(crc32, spaced[len(words) - len(starts) :], starts))
        starts = two + pairs[:-1] if pairs else []
        triples = list(map(crc32, spaced[len(words) - len(starts) :], starts))
        one, two = singles[-1:], pairs[-1:]
        yield len(words), np.array(singles + pairs + triples, dtype=np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in text_slices(batches):
            for text in part.cast(pa.binary()).to_pylist():
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(UNIT * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ])


def noise(doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate that depends on the id alone."""
    h = int(hashlib.sha256(f"{SEED}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((h + 0.5) / 2**32)))


def scores(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches):
            found = np.zeros((3, len(part)), np.int64)
            for k, text in enumerate(part.cast(pa.binary()).to_pylist()):
                for words, hit in feature_buckets(text, len(gains)):
                    found[:, k] += words, len(hit), gains[hit].sum()
            ids = rows["doc_id"].cast(pa.int64())
            score = found[2] + np.array([noise(i) for i in ids.to_pylist()], np.int64)
            yield pa.record_batch([ids, *map(pa.array, found), pa.array(score)], ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


#: Highest score first, then smallest id, then one of several equal rows.
ORDER = [F.desc, F.asc_nulls_last, F.asc]
_KEYS = ["score", "doc_id", "number"]


def ranked(rows: DataFrame, folder: str) -> DataFrame:
    """Rows with their ``rank`` (from 1) in drawing order, sorted over all tasks."""
    order = [way(key) for way, key in zip(ORDER, _KEYS)]
    dealt = written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), folder)
    before, starts = 0, []
    for r in dealt.groupBy("part").count().orderBy("part").collect():  # one row per task
        starts.append((r["part"], before))
        before += r["count"]
    starts = dealt.sparkSession.createDataFrame(starts, "part int, before long")
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("own", own).join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + F.col("own")).drop("part", "own", "before")


def bracket(rows: DataFrame, total: int, wanted: int, around: float = BRACKET) -> tuple[int, int, int]:
    """Scores (low, high) that enclose the ``wanted``-th highest, and how many rows lie above ``high``."""
    while True:
        share = 1 - wanted / total
        ends = [max(share - around, 0.0), min(share + around, 1.0)]
        low, high = rows.agg(F.percentile_approx("score", ends, math.ceil(4 / around)).alias("ends")).first()["ends"]
        above, inside = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        around *= 4


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Every document with n_features, weight, score, and its rank if it is among the ``percent`` drawn."""
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = written(scores(docs, gains).withColumn("number", F.monotonically_increasing_id()), f"{folder}/scores")
    able = scored.where(F.col("n_words") >= least_words)
    total = able.count()
    wanted = total * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, high, above = bracket(able, total, wanted)
    near = ranked(able.where(F.col("score").between(low, high)), f"{folder}/bracket").where(F.col("rank") <= wanted - above)
    drawn = able.where(F.col("score") > high).unionByName(near.drop("rank"))
    places = ranked(drawn, f"{folder}/drawn").select("number", "rank")
    return scored.join(places, "number", "left").select(*columns, "rank")
