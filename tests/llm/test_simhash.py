import random
import uuid

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shelfcheck.llm import simhash as S
from shelfcheck.llm.blocks import block_pairs, compare_blocks
from shelfcheck.llm.components import components


def brute_components(nodes, links):
    label = {n: n for n in nodes}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        label[y] = x
    return {n: root(n) for n in nodes}


def brute_print(text):
    words = (text or "").encode().lower().split()
    got = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in got) * 2 > len(got))


def test_words_one_bit_apart_share_a_key():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 63, 300)
    for errors in (1, 2, 3):
        other = values.copy()
        for i in range(len(other)):
            for b in rng.choice(63, errors, replace=False):
                other[i] ^= 1 << int(b)
        sets = []
        for v in (values, other):
            rows, buckets = S.keys(v)
            sets.append([set(buckets[rows == i]) for i in range(len(v))])
        assert all(a & b for a, b in zip(*sets))
    assert max(map(len, sets[0])) == 14


def test_groups_match_brute_force(spark, scratch):
    rng = random.Random(3)
    base = [" ".join(rng.choice("alpha beta gamma delta eps zeta eta theta".split()) + str(rng.randrange(50)) for _ in range(150)) for _ in range(12)]
    texts = [None, "", " \t", "One", "one two", "ÉTÉ x y z", base[0].upper()]
    for b in base:
        for _ in range(6):
            w = b.split()
            w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    prints = {i: brute_print(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = brute_components(prints, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("extra"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in S.near_duplicates(docs, scratch + "/a").collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 20
    assert {r.doc_id for r in S.one_of_each(docs, scratch + "/b").collect()} == set(want.values())
    assert S.near_duplicates(docs.limit(0), scratch + "/c").count() == 0


def test_links_reach_over_the_highest_bit(spark, scratch):
    base, far = 0x0123456789ABCDEF, 0x7000000000000000
    near = [base ^ (1 << 63) ^ sum(1 << b for b in bits) for bits in ((), (0,), (0, 40), (62, 61))]
    apart = [far, far ^ (0b11111 << 59)]
    for pairs, linked in (([(base, n) for n in near], True), ([apart], False)):
        for pair in pairs:
            signed = np.array(pair, dtype=np.uint64).view(np.int64)
            entries = S._entries(spark.createDataFrame([(int(v),) for v in signed], "fingerprint long"))
            found = compare_blocks(block_pairs(entries, "fingerprint", folder=f"{scratch}/{uuid.uuid4()}"), S._compare, "a long, b long")
            assert (found.count() > 0) == linked, [f"{v:016x}" for v in pair]


def test_large_buckets_are_cut_into_blocks(spark, scratch):
    values = [(1, (1 << 40) + (1 << b) + (1 << c)) for b in range(20) for c in range(b)]
    pairs = block_pairs(spark.createDataFrame(values, "bucket long, fingerprint long"), "fingerprint", folder=f"{scratch}/large", block=16)
    assert pairs.select("i", "j").distinct().count() > 50
    links = compare_blocks(pairs, S._compare, "a long, b long")
    found = components(links)
    assert found.count() == len(values) and found.select("component").distinct().count() == 1


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(300, 300), (301, 302), (302, 301)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [x for x in links if x[0] != x[1]]
    assert got == brute_components({n for x in real for n in x}, real)


def test_one_row_of_each_group_stays(spark, scratch):
    a, b, c = (" ".join(f"{x}{i * i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (None, a), (None, b), (5, b), (5, b), (5, c), (3, c), (None, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, number string")
    left = S.one_of_each(docs, scratch + "/d")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(None, a), (5, b), (3, c), (8, "")], key=str)
