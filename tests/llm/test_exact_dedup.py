import hashlib
import re

from pyspark.sql import functions as F

from shelfcheck.llm import exact_dedup as X

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (8, ""), (2, " \n"), (7, "x" * 200_000), (6, "x" * 200_000), (1, "A b"), (10, "a b")]


def expected(rows):
    by = {}
    for i, t in rows:
        by.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return sorted((i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in by.items() for i in g)


def test_groups_match_brute_force(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(map(tuple, X.exact_duplicates(docs, scratch + "/a").collect())) == expected(ROWS)
    assert X.exact_duplicates(docs.limit(0), scratch + "/b").count() == 0


def test_colliding_keys_are_chained(spark, scratch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    same = lambda _: F.lit(7).cast("long")
    index = X.build_index(docs, scratch + "/c", key=same)
    assert sorted(r.chain for r in index.collect()) == list(range(1, 7 + (len(expected(ROWS)) - 10)))
    assert {r.row.doc_id for r in X.look_up(docs, index, key=same).where("kept").collect()} == {i for i, k, *_ in expected(ROWS) if i == k}


def test_full_buckets_split(spark):
    entries = spark.range(4000).select(F.xxhash64("id").alias("key"))
    found = X.directory(entries, 100)
    held = entries.withColumn("slot", F.shiftrightunsigned("key", 64 - X.DIRECTORY_BITS)).join(found, "slot").groupBy("bucket", "depth").count().collect()
    assert sum(r["count"] for r in held) == 4000 and max(r["count"] for r in held) <= 100 and len(held) >= 40


def test_other_columns_pass_through(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", None)], "doc_id long, text string, keep_id string")
    assert [tuple(r) for r in X.without_duplicates(docs, scratch + "/d").collect()] == [(1, "a", "x")]


def test_one_row_of_each_text_stays(spark, scratch):
    rows = [(None, "a"), (None, "a"), (None, "b"), (4, "b"), (4, "b"), (4, "c"), (9, None), (None, "")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, number int")
    left = X.without_duplicates(docs, scratch + "/e")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(None, "a"), (4, "b"), (4, "c"), (9, None)], key=str)


def test_common_texts_are_split_and_meet_again(spark, scratch):
    rows = [(i, "the same") for i in range(300)] + [(1000 + i, f"text {i % 90}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = X.build_index(docs, scratch + "/f", bucket_entries=20)
    entries = spark.read.parquet(scratch + "/f/entries")
    assert 1 < entries.where("group_size > 5").count() <= 15 and index.count() == 91
    assert index.select("bucket").distinct().count() > 4
    got = X.look_up(docs, index).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect())) == expected(rows)
