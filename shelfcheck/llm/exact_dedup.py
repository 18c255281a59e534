"""Exact deduplication with an extendible-hash index kept as files in the shared folder.

A directory maps the leading bits of a text's hash to a bucket; it starts with one
bucket, and each doubling splits the buckets that hold too many hashes. Every text
is sent to the owner task of its bucket, which is a range of hashes. There, texts
whose hashes collide are told apart by their bytes and chained, and copies become
one entry. Copies of a very common text go to several tasks first, which leave one
entry each; those meet in the bucket by their SHA-256.

Defined results: null text counts as empty; of equal texts the row with the
smallest id stays (null ids only if there is no other); rows that repeat an id are
all reported as its text is, but ``without_duplicates`` returns one row of each
text; an empty table gives an empty result. Other columns of the documents pass
through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.llm.folders import numbered, written

#: Most leading hash bits a directory tells apart.
DIRECTORY_BITS = 18
#: Hashes a bucket holds before it splits. Large tables have larger buckets, so that the directory stays bounded.
BUCKET_ENTRIES = 1000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _slot(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Directory of the index: for every occupied slot of leading hash bits, its bucket.

    ``depth`` is the number of leading bits that the bucket's entries share: the
    fewest at which it holds at most ``bucket_entries``, or all the directory has.
    """
    slots = entries.groupBy(_slot(F.col("key"), bits).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    prefixes = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "prefix", F.expr(f"shiftright(slot, {bits} - depth)")
    )
    full = prefixes.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
    fitting = full.where((F.col("held") <= bucket_entries) | (F.col("depth") == bits))
    return (
        prefixes.join(fitting, ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
        .withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)"))
    )


def build_index(
    docs: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES, key=F.xxhash64, order: str = "doc_id"
) -> DataFrame:
    """Write the index of the distinct texts of ``docs(doc_id, text)`` below ``folder``.

    Columns: bucket, key, chain (place among the texts with this key), text_sha256,
    keep_id (the id that comes first by ``order`` of those that have the text) and group_size.
    """
    body = normalised(F.col("text"))
    keys = written(docs.select(key(body).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n")), f"{folder}/keys")
    rows = keys.agg(F.sum("n")).first()[0] or 0
    # At most 2**14 full buckets, hence also at most so many common hashes; both tables below are bounded.
    room = max(bucket_entries, rows >> (DIRECTORY_BITS - 4))
    bits = min(DIRECTORY_BITS, (rows // room).bit_length() + 4)
    buckets = directory(keys, room, bits).select("slot", "bucket")
    common = keys.where(F.col("n") > room).select("key", F.ceil(F.col("n") / room).alias("parts"))

    texts = docs.select("doc_id", F.col(order).alias("order"), body.alias("body")).withColumn("key", key("body"))
    routed = (
        texts.withColumn("slot", _slot(F.col("key"), bits))
        .join(F.broadcast(buckets), "slot")
        .join(F.broadcast(common), "key", "left")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))))
        .repartition("bucket", "part")
    )
    first = [F.min("order").alias("order"), F.min_by("keep_id", "order").alias("keep_id"), F.sum("group_size").alias("group_size")]
    # Grouping by the text itself compares bytes, in the task that owns the bucket.
    entries = written(
        routed.select("bucket", "part", "key", "body", "order", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"))
        .groupBy("bucket", "part", "key", "body")
        .agg(*first)
        .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "order", "keep_id", "group_size"),
        f"{folder}/entries",
    )
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    return written(
        entries.repartition("bucket")
        .groupBy("bucket", "key", "text_sha256")
        .agg(*first)
        .select("bucket", "key", F.row_number().over(chained).alias("chain"), "text_sha256", "keep_id", "group_size"),
        f"{folder}/index",
    )


def look_up(docs: DataFrame, index: DataFrame, key=F.xxhash64) -> DataFrame:
    """Each row of ``docs`` as ``row``, with keep_id, group_size, kept and text_sha256 from the index."""
    body = normalised(F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), key(body).alias("key"), F.sha2(body, 256).alias("text_sha256"))
    found = rows.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"])
    return found.select(
        "row", "keep_id", "group_size", F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    docs = docs.select("doc_id", "text")
    return look_up(docs, build_index(docs, folder)).select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def without_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the smallest id, with its columns as given."""
    rows = numbered(docs, f"{folder}/rows")
    ids = rows.select(F.col("number").alias("doc_id"), F.coalesce("row.doc_id", F.lit(2**63 - 1)).alias("order"), "row.text")
    index = build_index(ids, folder, order="order")
    return rows.join(index.select(F.col("keep_id").alias("number")), "number", "left_semi").select("row.*")
