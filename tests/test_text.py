"""Text rules against direct Python statements (unicodedata, str.strip, str.split)."""

import random
import re
import unicodedata

from pyspark.sql import functions as F

from shelfcheck.functions.text import STOPWORDS, first_token, formula_safe, name_tokens, names_conflict, strip_ws


def python_tokens(text):
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128).lower()
    return sorted(set(re.findall("[a-z]{3,}", folded)) - set(STOPWORDS))


def sample_texts(seed=11, n=300):
    rng = random.Random(seed)
    pool = [chr(cp) for cp in range(0x20, 0x250)] + list("œŒßæÆøØﬁﬂĳ½⅓²™№℡Ⅷⅸ㎏㎝①⒜ＡＢｃ İıǄǅǆ") + [" "] * 30
    words = ["Œufs", "crème", "fraîche", "des", "les", "avec", "the", "Bœuf", "straße", "Ǆemal", "kg", "ab½cd"]
    out = []
    for _ in range(n):
        parts = [rng.choice(words) if rng.random() < 0.5 else "".join(rng.choice(pool) for _ in range(rng.randint(1, 9)))
                 for _ in range(rng.randint(0, 6))]
        out.append(" ".join(parts))
    return out + ["", "   ", "a" * 700, "Œufs frais de poule", "cœur", "\U0001d400\U0001d401\U0001d402 bold"]


def test_tokens_match_nfkd_rule(spark):
    texts = sample_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["k"] for r in df.select("i", name_tokens(F.col("t")).alias("k")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_tokens(t), t


def test_letters_without_decomposition_vanish(spark):
    df = spark.createDataFrame([("œufs",), ("Straße",)], "t string")
    assert [r[0] for r in df.select(name_tokens(F.col("t"))).collect()] == [["ufs"], ["strae"]]


def test_strip_and_first_token_follow_python(spark):
    texts = [" a b ", " \tx　", "  ", "", "  one two", "\x1c\x1dv\x1e", "no_space"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strip_ws(F.col("t")).alias("s"), first_token(strip_ws(F.col("t"))).alias("f")).collect()
    for t, r in zip(texts, rows):
        assert r["s"] == t.strip()
        assert r["f"] == (t.split()[0] if t.split() else "")


def test_conflict_is_conservative_and_symmetric(spark):
    pairs = [("Pâte à tartiner", "pate a tartiner noisette", False), ("Bière blonde", "Chocolat noir", True),
             (None, "Chocolat", False), ("", "Chocolat", False), ("les des", "Chocolat", False)]
    df = spark.createDataFrame(pairs, "a string, b string, want boolean")
    for r in df.select(names_conflict(F.col("a"), F.col("b")).alias("ab"), names_conflict(F.col("b"), F.col("a")).alias("ba"), "want").collect():
        assert r["ab"] == r["ba"] == r["want"]


def test_formula_escape(spark):
    cases = [("=SUM(A1)", "'=SUM(A1)"), ("  +1", "'  +1"), ("-x", "'-x"), ("@me", "'@me"), ("ok", "ok"), ("a=b", "a=b"), (None, None)]
    df = spark.createDataFrame(cases, "v string, want string")
    for r in df.select(formula_safe(F.col("v")).alias("got"), "want").collect():
        assert r["got"] == r["want"]
