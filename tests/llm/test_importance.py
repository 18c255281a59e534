import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from shelfcheck.llm import importance as I


def brute(docs, target, percent):
    """The same draw, feature by feature."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]

    corpus, wanted = [features(t) for _, t in docs], [features(t) for t in target]
    s, t = (np.bincount([b for _, f in x for b in f], minlength=10000).tolist() for x in (corpus, wanted))
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    rows, able = [], []
    for k, ((i, _), (words, f)) in enumerate(zip(docs, corpus)):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        able += [k] if words >= 20 else []
    order = sorted(able, key=lambda k: (-rows[k][3], rows[k][0] is None, rows[k][0] or 0))
    for place, k in enumerate(order[: percent * len(able) // 100]):
        rows[k][4] = place + 1
    return rows


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_draw_equals_brute_force(spark, scratch, percent, monkeypatch):
    monkeypatch.setattr(I, "_PIECE", 50)  # long texts come in several pieces
    rng = np.random.default_rng(4)
    words = ["Zug", "élan", "a1", "the", "x", "naïve", "日本", "of", "AB", "q"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 60))) + rng.choice(["", ".", "\n", "--"])) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "!?"), (None, docs[3][1] + " the" * 20), (7, docs[7][1]), (8, "of " * 30), (8, "of " * 30)]
    target = ["the naïve élan of the Zug", None, "x"]
    schema = "doc_id long, text string, score int, rank int"
    got = I.resample(
        spark.createDataFrame([(*d, 1, 2) for d in docs], schema).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), scratch, percent
    ).collect()
    assert sorted(map(list, got), key=repr) == sorted(brute(docs, target, percent), key=repr)


def test_wide_and_false_brackets(spark):
    rows = spark.createDataFrame([(s,) for s in [5] * 300 + [9] * 3 + list(range(100, 200))], "score long")
    for wanted in (1, 100, 103, 104, 403):
        low, high, above = I.bracket(rows, 403, wanted, around=0.0001)
        order = sorted([5] * 300 + [9] * 3 + list(range(100, 200)), reverse=True)
        assert low <= order[wanted - 1] <= high and above == sum(x > high for x in order) < wanted


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "a b c " * 10)], "doc_id long, text string")
    assert I.resample(docs.limit(0), docs, scratch + "/a").count() == 0
    assert [r.rank for r in I.resample(docs, docs.limit(0), scratch + "/b", percent=100).collect()] == [1]
