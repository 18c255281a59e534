import numpy as np

from shelfcheck.llm import hard_negatives as H


def brute(rows, anchors):
    """Every pair scored with whole numbers."""
    out = []
    for a, la, va in rows:
        if a % anchors:
            continue
        scores = [(-sum(x * y for x, y in zip(va, v)), i, la == label) for i, label, v in rows if i != a]
        for s, p, _ in sorted(x for x in scores if x[2])[:5]:
            fit = sorted((n, i) for n, i, same in scores if not same and 30 * -s <= 100 * -n <= 90 * -s)
            out += [(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(fit[:10])]
    return out


def made(rng, n):
    centres = rng.standard_normal((12, 8)) * 2
    return [(i, int(rng.integers(3)), (centres[rng.integers(12)] + rng.standard_normal(8) * 0.2).astype(np.float32)) for i in range(n)]


def test_equals_brute_force(spark, scratch):
    rng = np.random.default_rng(6)
    rows = made(rng, 900)
    rows += [(900 + i, 1, rows[4][2]) for i in range(60)]  # equal vectors, so many ties
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, [1.0] * 8), (2020, 1, None), (2040, 1, [None] + [1.0] * 7), (2060, 1, [nan] * 8), (2080, 2, [inf] * 8), (2100, 1, []), (2120, 0, [1.0]), (None, 1, [1.0] * 8)]
    data = [(i, label, v.tolist(), 0) for i, label, v in rows] + [(*o, 0) for o in odd] + [(5, rows[5][1], rows[5][2].tolist(), 1)]
    df = spark.createDataFrame(data, "vec_id long, label int, embedding array<float>, score int")
    whole = [(i, label, [int(x) for x in np.floor(v.astype(float) * 256)]) for i, label, v in rows]
    for leaf_rows in (50, 5000):  # a deep tree and a single leaf
        got = H.hard_negatives(df, f"{scratch}/{leaf_rows}", anchors=20, leaf_rows=leaf_rows).collect()
        assert sorted(map(tuple, got)) == sorted(brute(whole, 20))
    assert H.hard_negatives(df.limit(0), f"{scratch}/none").count() == 0


def test_siblings_are_left_out_but_no_answer_is_lost(spark):
    rng = np.random.default_rng(7)
    v = np.floor(np.array([r[2] for r in made(rng, 3000)], float) * 256)
    leaves = []
    tree = H.grow(v, len(v), leaves, leaf_rows=100)
    H.measure(spark.createDataFrame([(r.astype(int).tolist(),) for r in v], "vector array<long>"), tree)
    leaf = np.zeros(len(v), int)
    for place, own, away, _ in H.descend(tree, v, np.arange(len(v))):
        if away is None:
            leaf[own] = place
    scores = v[:50] @ v.T
    high = scores.max(1) * 0.9
    low = high * 0.8
    seen = np.zeros((50, len(leaves)), bool)
    for place, rows in H.leaves_to_search(tree, v[:50], low, high, np.arange(50)):
        seen[rows, place] = True
    wanted = (scores >= low[:, None]) & (scores <= high[:, None])
    assert len(leaves) > 10 and seen.mean() < 0.6
    assert all(seen[q, leaf[x]] for q, x in zip(*np.nonzero(wanted)))


def test_large_components_stay_exact():
    a = np.array([[2**31, 1]])
    assert H.products(a, np.array([[2**30, 3]])).tolist() == [[2**61 + 3]]
