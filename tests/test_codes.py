"""GTIN rule against a plain-Python statement of the same rule over generated and odd inputs."""

import random

from pyspark.sql import functions as F

from shelfcheck.functions.gtin import canonical_gtin, gtin_reason


def python_rule(value):
    """(gtin, reason) written directly from the rule, as the expected answer."""
    if value is None:
        return None, "missing"
    s = value.strip()
    if s == "":
        return None, "missing"
    if len(s) not in (8, 12, 13, 14) or not all("0" <= c <= "9" for c in s):
        return None, "format"
    padded = s.rjust(14, "0")
    if set(padded) == {"0"}:
        return None, "all_zero"
    total = sum(int(c) * (3 if i % 2 == 0 else 1) for i, c in enumerate(padded))
    if total % 10:
        return None, "check_digit"
    return padded, None


def with_check_digit(body):
    padded = body.rjust(13, "0")
    total = sum(int(c) * (3 if i % 2 == 0 else 1) for i, c in enumerate(padded.rjust(13, "0")))
    return body + str((10 - total % 10) % 10)


def generated_codes(n=400, seed=7):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        length = rng.choice([7, 11, 12, 13])
        body = "".join(rng.choice("0123456789") for _ in range(length))
        code = with_check_digit(body)
        kind = rng.random()
        if kind < 0.2:
            code = code[:-1] + str((int(code[-1]) + 1) % 10)
        elif kind < 0.3:
            code = "0" + code
        out.append(rng.choice(["", " ", "\t", " ", "\n", "　"]) + code + rng.choice(["", " ", "\n", " "]))
    # odd inputs: empty, blank, zeros, full-width digits, exponent, date, lot, too long, NULL
    out += [None, "", "   ", "00000000", "0000000000000", "３０１７６２０４２２００３",
            "3.012346e+12", "2024-01-02", "LOT12345", "123456789012345", "3017620422003\n", "96385074", "0"]
    return out


def test_gtin_matches_rule(spark):
    codes = generated_codes()
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, c string")
    got = {r["i"]: (r["g"], r["r"]) for r in df.select("i", canonical_gtin(F.col("c")).alias("g"), gtin_reason(F.col("c")).alias("r")).collect()}
    for i, c in enumerate(codes):
        assert got[i] == python_rule(c), c


def test_renderings_share_one_code(spark):
    df = spark.createDataFrame([(c,) for c in ["3017620422003", " 03017620422003 ", "\t3017620422003\n"]], "c string")
    assert {r[0] for r in df.select(canonical_gtin(F.col("c"))).collect()} == {"03017620422003"}
