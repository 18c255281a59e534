"""keep_first against a brute-force sort per key, with NULLs and ties."""

import random

from shelfcheck.operators.latest import asc, desc, keep_first


def test_keep_first_matches_sorting(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        k = rng.choice(["a", "b", "c", None]) if rng.random() < 0.9 else "hot"
        t = rng.choice([None, 1, 2, 3, 5])
        s = rng.choice(["x", "y", "z", "é"])
        rows.append((k, t, s, i))
    rows += [("hot", 5, "a", 10_000 + i) for i in range(300)]  # one key holding a third of the rows
    df = spark.createDataFrame(rows, "k string, t bigint, s string, i int")
    got = {r["k"]: (r["t"], r["s"], r["i"], r["n"]) for r in keep_first(df, ["k"], [desc("t"), asc("s"), asc("i")], count_as="n").collect()}

    expect = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        best = sorted(group, key=lambda r: (r[1] is None, -(r[1] or 0), r[2].encode(), r[3]))[0]
        expect[k] = (best[1], best[2], best[3], len(group))
    assert got == expect
