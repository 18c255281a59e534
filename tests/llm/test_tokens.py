import hashlib
import contextlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcheck.llm import bpe, packing, token_counts

TEXTS = [
    "Hello  world", " lead", "\n \n x", "a \n b   c\t \t d ", "it's we'll DON'T 'tis", "été ÉTÉ Σας    x", "x" * 3000 + " " + "y z " * 4000,
    "<|endoftext|>a <|endoftext|> b<|ENDOFTEXT|>", "", None, "123 4567 ...!!! \U0001f600\U0001f600 　 　", "tail \n ", "é ́ \r\n\r\n end", "   ", "日本語 テキスト",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = ["a", "the", "Ing", " ", "  ", "\n", "\t", "é", "'s", "9", ".", " ", "ß", " ", "İ", "\x85", "\x1c"]
    return TEXTS + ["".join(rng.choice(alphabet) for _ in range(60)) for _ in range(300)]


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_bpe_agrees_with_the_tokenizer_library(spark, texts):
    made = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(made)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in bpe.round_trip(docs, made).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[i])[1:] == want, repr(t)[:80]
    back = {r.doc_id: r.text for r in bpe.decode(bpe.encode(docs, made), made).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.round_trip(docs.limit(0), made).count() == 0


def test_packing_keeps_every_token_once(spark, texts):
    made = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(made)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = packing.pack(packing.pieces(docs, made)).collect()
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(n, s, len(p), zlib.crc32(p.tobytes())) for n, s in enumerate(range(0, len(ids), 2048)) for p in [ids[s : s + 2048]]], repr(t)[:80]
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        assert [o for o, _ in sorted(held)] == np.cumsum([0, *[n for _, n in sorted(held)][:-1]]).tolist() and sum(n for _, n in held) <= 2048
    assert len(bins) <= -(-sum(r.length for r in rows) // 2048) + 1
    assert packing.pack(packing.pieces(docs.limit(0), made)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 101, 400)
    bins, _ = packing.best_fit(lengths, 100)
    free = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(f, b) for b, f in enumerate(free) if f >= lengths[i]]
        if not fits:
            free.append(100)
        b = min(fits)[1] if fits else len(free) - 1
        free[b] -= lengths[i]
    assert sorted(np.bincount(bins, weights=lengths)) == sorted(100 - f for f in free)


def test_counts_over_block_ends(spark, scratch):
    rng = np.random.default_rng(6)
    want = {}
    os.makedirs(scratch + "/in")
    for name, tokens in {"a.bin": rng.integers(0, 12, 5000), "b.bin": np.full(300, 7), "c.bin": np.zeros(9), "d.bin": np.zeros(0), "e.bin": np.append(np.full(500, 3), 0)}.items():
        tokens.astype("<u2").tofile(f"{scratch}/in/{name}")
        edges = [-1, *np.flatnonzero(tokens == 0), len(tokens)]
        counts = [int(b - a - 1) for a, b in zip(edges, edges[1:])]
        want |= {(name, i): (n, i < len(counts) - 1) for i, n in enumerate(counts) if i < len(counts) - 1 or n}
    got = token_counts.token_counts(spark, scratch + "/in", scratch + "/runs", end_id=0, token_bytes=2, block_bytes=64)
    assert {(r.file, r.place): (r.n_tokens, r.closed) for r in got.collect()} == want
    # Small files can hold millions of counts: a plan by file size must not send them through the driver.
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        got.explain()
    assert "SortMergeJoin" in plan.getvalue() and "Broadcast" not in plan.getvalue()


def test_packing_in_shares(spark):
    parts = spark.range(500).selectExpr("id doc_id", "0 piece", "0L start", "id % 90 + 1 length", "0L ids_crc32")
    bins = {}
    for r in packing.pack(parts, capacity=100, share=20).collect():
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 100
    assert sum(map(len, bins.values())) == 500
