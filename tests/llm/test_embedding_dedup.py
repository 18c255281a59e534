import numpy as np

from shelfcheck.llm import embedding_dedup as E
from test_simhash import brute_components


def test_links_match_brute_force(spark, scratch):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 24))
    rows = [np.float32(centres[i % 30] + rng.standard_normal(24) * rng.choice([0.05, 0.15])) for i in range(240)]
    rows += rows[:5] + [rows[0] * np.float32(3)]
    data = [(i + 10, r.tolist(), 0) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf"), *[1.0] * 23], [1.0, 0.0]]
    data += [(i + 1, r, None) for i, r in enumerate(odd)]
    v = np.array(rows, dtype=float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    close = v @ v.T >= 0.9
    links = [(int(a) + 10, int(b) + 10) for a, b in zip(*np.nonzero(np.triu(close, 1)))]
    want = brute_components([r[0] for r in data], links)
    docs = spark.createDataFrame(data, "vec_id long, embedding array<float>, component_id int")
    got = {r.vec_id: r for r in E.near_duplicates(docs, scratch + "/a").collect()}
    assert sum(r.n_links for r in got.values()) >= 0.97 * 2 * len(links)
    assert all(got[i + 10].n_links <= close[i].sum() - 1 for i in range(len(rows)))
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i + 1].n_links == 0 for i in range(len(odd)))
    assert E.near_duplicates(docs.limit(0), scratch + "/b").count() == 0


def test_missing_and_repeated_ids(spark, scratch):
    a, b, c = [1.0, 2.0, 3.0], [-1.0, 2.0, 0.5], [5.0, -1.0, 0.0]
    rows = [(None, a), (4, a), (4, b), (6, [1.0, 2.0, 3.01]), (7, b), (None, c)]
    got = E.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scratch + "/c").collect()
    want = [(None, 2, 4), (4, 2, 4), (4, 1, 4), (6, 2, 4), (7, 1, 4), (None, 0, None)]
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)


def test_pairs_near_the_threshold_are_found(spark, scratch):
    rng = np.random.default_rng(8)
    a, b = rng.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.92, (2000, 1))
    rows = np.float32(np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * b]))
    v = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = np.count_nonzero(v @ v.T >= 0.9) - len(v)
    docs = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")
    found = sum(r.n_links for r in E.near_duplicates(docs, scratch + "/d").collect())
    assert 0.995 * links <= found <= links, (found, links)


def test_zeros_of_either_sign_are_equal(spark, scratch):
    rows = [(1, [0.0, 1.0, 2.0]), (2, [-0.0, 1.0, 2.0]), (3, [2.0, 1.0, 0.0]), (4, [2.0, 1.0, -0.0])]
    got = E.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scratch + "/e").collect()
    assert sorted(tuple(r)[:3] for r in got) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3)]


def test_sketches_keep_every_pair_at_the_threshold():
    rng = np.random.default_rng(4)
    a, b = rng.standard_normal((2, 20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)

    def differ(x, y):
        return np.bitwise_count((E.sketches(x) ^ E.sketches(y)).view(np.uint64)).sum(axis=1)

    assert (differ(a, 0.9 * a + np.sqrt(0.19) * b) <= E.DIFFERENT).all()
    assert (differ(a, b) <= E.DIFFERENT).mean() < 0.001
