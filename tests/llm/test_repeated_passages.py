import random

import numpy as np
import pytest

from shelfcheck.llm import repeated_passages as R


def brute(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            window = data[s : s + 100]
            if window in seen:
                gone[s : s + 100] = True
            seen.add(window)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("block", [4096, 4])
def test_matches_brute_force(spark, scratch, monkeypatch, block):
    rng = random.Random(block)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    common, long = text(130), text(900)
    rows = [(1, None), (2, ""), (3, "a" * 700), (4, "ab" * 400), (5, "a" * 99), (6, "a" * 100), (7, long), (8, long), (9, long[:450] + "X" + long[450:])]
    rows += [(10 + i, text(rng.randrange(300)) + common[rng.randrange(20) :] + text(rng.randrange(200))) for i in range(40)]
    rows += [(60 + i, long[i * 30 : i * 30 + 99 + i]) for i in range(12)]
    rng.shuffle(rows)
    monkeypatch.setattr(R, "block_pairs", lambda e, *k, f=R.block_pairs, **more: f(e, *k, block=block, **more))
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, start string").repartition(5)
    got = {r.doc_id: tuple(r)[1:4] + (bytes(r.kept),) for r in R.without_repeats(docs, scratch + "/a").collect()}
    want = brute(rows)
    assert {i: g[:3] for i, g in got.items()} == {i: w[:3] for i, w in want.items()}
    assert got == want


def test_empty_and_repeated_rows(spark, scratch):
    docs = spark.createDataFrame([(1, "x" * 50 + "y" * 80), (1, "x" * 50 + "y" * 80), (None, "z" * 300)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in R.without_repeats(docs, scratch + "/b").collect()} == {(1, 0), (None, 0)}
    assert R.without_repeats(docs.limit(0), scratch + "/c").count() == 0


def test_another_text_with_the_same_id_stays_whole(spark, scratch):
    rng = random.Random(9)
    a, b = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (900, 300))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b)], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in R.without_repeats(docs, scratch + "/d").collect()}
    assert {k: got[k] for k in [(1, 900), (2, 900), (2, 300)]} == {(1, 900): 0, (2, 900): 0, (2, 300): 0}


def test_one_passage_in_many_pieces_over_many_batches(spark, scratch):
    # One anchor with equal and different pieces, whose rows arrive in batches of every size.
    rows = [(5, 1, d, 0, 10, False, d > 2 and d % 3 == 0) for d in range(40)]
    rows += [(5, 2, d, 7, 10, False, False) for d in range(40, 50)] + [(6, 3, 1, 90, 10, False, False), (7, 4, 1, 200, 10, True, False)]
    rows += [(8, p, 2, p * 100, 10, False, False) for p in range(9)] + [(9, 1, d, 500, 10, False, False) for d in range(9)]
    found = spark.createDataFrame(rows, "anchor long, piece long, doc_id long, start long, windows long, loops boolean, again boolean")
    first = {(5, 0, 0), (5, 40, 7), (7, 1, 200)} | {(8, 2, p * 100) for p in range(9)}
    want = sorted([(*f, True) for f in first] + [(r[0], r[2], r[3], False) for r in rows if r[0] in (5, 9) and (r[0], r[2], r[3]) not in first | {(9, 0, 500)}])
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for rows_each in (1, 2, 3, 7, 10_000):
            spark.conf.set(size, rows_each)
            got = sorted((r.anchor, r.doc_id, r.start, r.open) for r in R.sorted_out(found).collect())
            assert got == want, rows_each
    finally:
        spark.conf.set(size, before)
