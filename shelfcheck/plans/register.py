"""Recall tables straight from the recall register as it is published: one JSON document with an array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.functions.recall import FRACTION_OR_EXPONENT, quoted_numbers
from shelfcheck.plans import build
from shelfcheck.schemas import RECALL_NOTICES
from shelfcheck.sources.files import hand_over, run_concurrently


def register_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a register document; raises an error when it is not a valid JSON array.

    Missing members are NULL. The identification keeps its JSON text, in which numbers
    that a parser would write differently are strings of their own characters.
    """
    document = spark.read.text(path, wholetext=True)

    def records(text):
        # In an array of its own, anything after the document's one value shows.
        values = F.variant_get(F.parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
        one = F.variant_get(F.get(values, F.lit(0)), "$", "array<variant>")
        return F.when(F.size(values) == 1, one).otherwise(F.raise_error(F.lit("the register is not one JSON array")))

    plain, exact = records(F.col("value")), records(quoted_numbers(F.col("value"), FRACTION_OR_EXPONENT))
    pairs = document.select(F.explode(F.arrays_zip(plain.alias("plain"), exact.alias("exact"))).alias("record")).select("record.*")
    identification = F.try_variant_get("exact", "$.identification_produits", "variant")
    fields = {f.name: F.try_variant_get("plain", f"$.{f.name}", f.dataType.simpleString()) for f in RECALL_NOTICES}
    fields["identification_produits"] = F.when(~F.is_variant_null(identification), F.to_json(identification))
    return pairs.select(*[column.alias(name) for name, column in fields.items()])


def build_recall_tables(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Write notices, recall_links and recall_rejected of a register below ``folder``; returns one row per notice.

    One document is read by one task. Its records are written as lines of JSON first,
    so that everything after runs on all executors.
    """
    records = register_records(spark, path)
    records.repartition(spark.sparkContext.defaultParallelism).write.mode("errorifexists").json(f"{folder}/records")
    records = spark.read.schema(RECALL_NOTICES).json(f"{folder}/records")
    notices = hand_over(spark, build.notices_latest(build.notices_flattened(records)), f"{folder}/notices")
    blocks = build.recall_blocks(records)
    links, rejected = run_concurrently(
        lambda: hand_over(spark, build.recall_links(blocks, notices), f"{folder}/recall_links"),
        lambda: hand_over(spark, build.recall_rejected(blocks, notices), f"{folder}/recall_rejected"),
    )
    codes = links.groupBy("notice_id").agg(F.array_sort(F.collect_list("gtin")).alias("codes"))
    quarantined = rejected.groupBy("notice_id").agg(F.count(F.lit(1)).alias("rejected_blocks"))
    return (
        notices.select("notice_id", "version", "published_at", "name")
        .join(codes, "notice_id", "left")
        .join(quarantined, "notice_id", "left")
        .withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))
        .withColumn("rejected_blocks", F.coalesce("rejected_blocks", F.lit(0).cast("bigint")))
    )
