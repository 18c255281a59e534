"""Recall notices that came after a supplier's upload and name one of its products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.gtin import canonical_gtin


def supplier_recall_alerts(rows: DataFrame, files: DataFrame, links: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per uploaded row and linked notice published after the upload, undated notices left out.

    The time is part of the join condition: of a code that many notices name, only
    the later ones meet a row.
    """
    uploads = files.select("file_id", "supplier_name", "received_at")
    coded = rows.withColumn("gtin", canonical_gtin(F.col("barcode"))).where("gtin IS NOT NULL").join(uploads, "file_id")
    dated = notices.where("published_at IS NOT NULL").select("notice_id", "published_at", F.col("name").alias("notice_name"), "source_url")
    named = links.select("notice_id", "gtin", "raw_blocks").join(dated, "notice_id")
    later = (F.col("gtin") == F.col("named")) & (F.col("published_at") > F.col("received_at"))
    return coded.join(named.withColumnRenamed("gtin", "named"), later).select(
        "file_id", "row", "notice_id", "supplier_name", "sku", "batch", "gtin", "raw_blocks", "published_at", "notice_name", "source_url"
    )
