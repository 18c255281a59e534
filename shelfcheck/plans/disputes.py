"""Where the sources disagree with themselves: between the versions of a notice, and between records of one product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcheck.functions.text import strip_ws
from shelfcheck.operators.latest import asc, desc, keep_first

FIELDS = ("name", "brand", "quantity")


def notice_revisions(flattened: DataFrame, blocks: DataFrame) -> DataFrame:
    """What each later version of a notice changed: its name, and product codes added or dropped."""
    versions = keep_first(
        flattened.select("notice_id", "version", "published_at", "raw_identification", "name"),
        ["notice_id", "version"], [desc("published_at"), asc("raw_identification"), asc("name")],
    ).drop("raw_identification")
    coded = blocks.where("routed = 'link'").groupBy("notice_id", "version").agg(F.collect_set("gtin").alias("codes"))
    history = versions.join(coded, ["notice_id", "version"], "left").withColumn("codes", F.coalesce("codes", F.array().cast("array<string>")))
    by_version = Window.partitionBy("notice_id").orderBy("version")
    for column in ("version", "name", "codes"):
        history = history.withColumn(f"previous_{column}", F.lag(column).over(by_version))
    return history.where("previous_version IS NOT NULL").select(
        "notice_id", "version", "previous_version", "published_at", "previous_name", "name",
        F.array_sort(F.array_except("codes", "previous_codes")).alias("added_codes"),
        F.array_sort(F.array_except("previous_codes", "codes")).alias("removed_codes"),
    )


def source_record_conflicts(product_src: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose records hold different names, brands or quantities, not counting case and outer white space."""

    def by_field(table: DataFrame) -> DataFrame:
        fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in FIELDS])
        return table.select("gtin", F.explode(fields).alias("one")).select("gtin", "one.*")

    texts = by_field(product_src.where("gtin IS NOT NULL")).where(strip_ws(F.col("text")) != "")
    # Each text once before they are listed: repeated records cost nothing.
    counted = texts.groupBy("gtin", "field", "text").agg(F.count(F.lit(1)).alias("n"))
    disputed = counted.groupBy("gtin", "field").agg(
        F.count_distinct(F.lower(strip_ws(F.col("text")))).alias("distinct_values"),
        F.array_sort(F.collect_list("text")).alias("texts"),
        F.sum("n").alias("records"),
    ).where("distinct_values > 1")
    return disputed.join(by_field(products).withColumnRenamed("text", "kept_text"), ["gtin", "field"])
