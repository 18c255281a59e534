"""Hints for the people who work through supplier reviews; they never change a review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.functions.gtin import GTIN_LENGTH, REASON_CHECK_DIGIT, canonical_gtin, gtin_reason
from shelfcheck.functions.text import WS_CLASS, empty_if_null, name_tokens, strip_ws

# All codes one typing error away from the code p.
_OTHER_DIGIT = """flatten(transform(sequence(1, length(p)), i -> transform(sequence(0, 9), d ->
    named_struct('gtin', concat(left(p, i - 1), string(d), substring(p, i + 1)), 'kind', 'digit'))))"""
_SWAPPED = """transform(sequence(1, length(p) - 1), i -> named_struct('gtin',
    concat(left(p, i - 1), substring(p, i + 1, 1), substring(p, i, 1), substring(p, i + 2)), 'kind', 'swap'))"""


def barcode_corrections(rows: DataFrame, products: DataFrame) -> DataFrame:
    """For uploaded codes that fail only their check digit, the products one typing error away, best name match first."""
    barcode = F.col("barcode")
    wrong = rows.where(gtin_reason(barcode) == REASON_CHECK_DIGIT).select(
        "file_id", "row", "barcode", "name", F.lpad(strip_ws(barcode), GTIN_LENGTH, "0").alias("p")
    )
    meant = wrong.select("*", F.explode(F.concat(F.expr(_OTHER_DIGIT), F.expr(_SWAPPED))).alias("one")).select("*", "one.*")
    # A valid code is never the wrong one itself, and nine in ten others drop out before the join.
    found = meant.where(canonical_gtin(F.col("gtin")).isNotNull()).join(products.select("gtin", F.col("name").alias("product_name")), "gtin")
    words = [empty_if_null(name_tokens(F.col(c))) for c in ("name", "product_name")]
    scored = found.withColumn("shared_words", F.size(F.array_intersect(*words)))
    order = Window.partitionBy("file_id", "row").orderBy(F.desc("shared_words"), "gtin")
    return scored.select(
        "file_id", "row", "gtin", "barcode", "name", "product_name", "kind", "shared_words", F.row_number().over(order).alias("rank")
    )


def _comparable(text):
    """Lower case, with one space for any run of white space."""
    return F.regexp_replace(F.lower(text), f"{WS_CLASS}+", " ")


def recall_batch_check(rows: DataFrame, links: DataFrame, rejected: DataFrame) -> DataFrame:
    """For uploaded rows with a batch and linked notices, those notices whose text mentions the batch.

    Blocks linked to the row's code count, and quarantined ones, which name no code.
    """
    coded = rows.where("batch <> ''").select("file_id", "row", "batch", canonical_gtin(F.col("barcode")).alias("gtin")).where("gtin IS NOT NULL")
    # Blocks hold no '|', so a link's text splits into them again.
    own = links.select("notice_id", "gtin", F.split("raw_blocks", " \\| ").alias("own"))
    loose = rejected.groupBy("notice_id").agg(F.collect_set("raw_block").alias("loose"))
    texts = own.join(loose, "notice_id", "left").select(
        "notice_id", "gtin", F.transform(F.concat("own", F.coalesce("loose", F.array().cast("array<string>"))), _comparable).alias("blocks")
    )
    exact = F.concat(F.lit("\\Q"), F.replace(_comparable(F.col("batch")), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    alone = F.concat(F.lit("(?<![\\p{L}\\p{Nd}])"), exact, F.lit("(?![\\p{L}\\p{Nd}])"))
    named = coded.withColumn("pattern", alone).join(texts, "gtin").withColumn("mentions", F.exists("blocks", lambda b: F.rlike(b, F.col("pattern"))))
    return named.groupBy("file_id", "row", "gtin", "batch").agg(
        F.count(F.lit(1)).alias("notice_count"),
        F.array_sort(F.collect_list(F.when(F.col("mentions"), F.col("notice_id")))).alias("mentioned_in"),
    )
