"""Products that a recall notice without any valid code most likely means, for people to check.

An index from brand and name word to products finds the candidates, so a notice
only ever meets products of its own brand that share a word with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.functions.text import empty_if_null, name_tokens, strip_ws

SUGGESTIONS = 5


def brand_key(brand: Column) -> Column:
    """A brand as it is compared: without surrounding white space, in lower case; NULL when empty."""
    return F.nullif(F.lower(strip_ws(brand)), F.lit(""))


def codeless_notice_candidates(
    notices: DataFrame, links: DataFrame, product_src: DataFrame, products: DataFrame, most: int = SUGGESTIONS
) -> DataFrame:
    """The ``most`` best products for each notice without a linked code, by shared words of all words of both names."""
    codeless = (
        notices.join(links.select("notice_id").distinct(), "notice_id", "left_anti")
        .select("notice_id", F.col("name").alias("notice_name"), brand_key(F.col("brand")).alias("brand"))
        .where("brand IS NOT NULL")
        .withColumn("words", empty_if_null(name_tokens(F.col("notice_name"))))
    )
    # Any record of a product may name the brand; only brands of codeless notices matter.
    branded = (
        product_src.where("gtin IS NOT NULL")
        .select("gtin", F.explode(F.split("brand", ",")).alias("one"))
        .select("gtin", brand_key(F.col("one")).alias("brand"))
        .join(codeless.select("brand").distinct(), "brand", "left_semi")
        .distinct()
    )
    worded = branded.join(products.select("gtin", "name"), "gtin").select("brand", "gtin", name_tokens(F.col("name")).alias("words"))
    # Products of one brand with the same words score the same; only the first few codes can be suggested.
    alike = Window.partitionBy("brand", "words").orderBy("gtin")
    index = (
        worded.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= most)
        .select("brand", "gtin", F.size("words").alias("product_words"), F.explode("words").alias("word"))
    )
    asked = codeless.select("notice_id", "brand", F.size("words").alias("notice_words"), F.explode("words").alias("word"))
    shared = F.count(F.lit(1))
    scored = asked.join(index, ["brand", "word"]).groupBy("notice_id", "gtin").agg(
        (shared / (F.max("notice_words") + F.max("product_words") - shared)).alias("score")
    )
    best = Window.partitionBy("notice_id").orderBy(F.col("score").desc(), "gtin")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return (
        chosen.join(codeless.select("notice_id", "notice_name"), "notice_id")
        .join(products.select("gtin", F.col("name").alias("product_name")), "gtin")
        .select("notice_id", "gtin", F.col("rank").cast("int"), "score", "notice_name", "product_name")
    )
