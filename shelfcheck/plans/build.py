"""Core snapshot tables as pure DataFrame transformations.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected. Evidence (prices, recalls) is always aggregated per product
code *before* it meets the product table, so counts never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.gtin import canonical_gtin, gtin_reason
from shelfcheck.functions.recall import identification_text, parse_publication_time
from shelfcheck.functions.text import first_token, name_tokens, strip_ws, tokens_conflict
from shelfcheck.operators.latest import asc, desc, keep_first, order_key

FOOD_FAMILY = "alimentation"

# Review statuses of a catalogue row, in precedence order.
STATUS_CONFLICT = "description_conflict"
STATUS_RECALL = "recall_candidate"
STATUS_MISSING_NAME = "missing_name"
STATUS_NONE = "no_notice_found"
REVIEW_STATUSES = (STATUS_CONFLICT, STATUS_RECALL, STATUS_MISSING_NAME, STATUS_NONE)

PRODUCT_COLUMNS = [
    "raw_code", "gtin", "name", "brand", "quantity", "quantity_value", "quantity_unit",
    "countries", "categories", "modified_at",
]
PRICE_COLUMNS = [
    "price_id", "raw_code", "gtin", "price", "currency", "observed_on", "price_per", "discounted",
    "price_without_discount", "location_id", "proof_id", "country", "city", "store",
    "latitude", "longitude", "type",
]
NOTICE_COLUMNS = [
    "notice_id", "version", "published_at", "name", "brand", "category", "reason", "risk",
    "source_url", "sale_start", "sale_end", "raw_identification",
]
# What reports need of products and prices. Ties between records are broken column by column, so
# leaving out the last columns (long lists of tags, store descriptions) keeps the same records.
PRODUCT_FACTS = ["raw_code", "gtin", "name", "brand", "quantity", "modified_at"]
PRICE_FACTS = PRICE_COLUMNS[: PRICE_COLUMNS.index("location_id") + 1]
CATALOGUE_COLUMNS = [
    "gtin", "raw_code", "name", "brand", "quantity", "quantity_value", "quantity_unit",
    "countries", "categories", "source_rows", "price_count", "latest_price_date", "store_count",
    "notice_count", "name_conflict", "review_status",
]


# ---------------------------------------------------------------- codes

def gtin_validation(product_records: DataFrame, price_observations: DataFrame) -> DataFrame:
    """Every product and price barcode with its canonical code and reject reason."""

    def one(df: DataFrame, source: str, column: str) -> DataFrame:
        raw = F.col(column)
        return df.select(
            F.lit(source).alias("source"),
            raw.alias("raw_code"),
            canonical_gtin(raw).alias("gtin"),
            gtin_reason(raw).alias("reason"),
        )

    return one(product_records, "products", "code").unionByName(
        one(price_observations, "prices", "product_code")
    )


def gtin_validation_counts(validation: DataFrame) -> DataFrame:
    """Valid and invalid codes per source, invalid ones split by reason."""
    return validation.groupBy("source").agg(
        F.count_if(F.col("gtin").isNotNull()).alias("valid"),
        F.count_if(F.col("gtin").isNull()).alias("invalid"),
        *[
            F.count_if(F.col("reason") == r).alias(r)
            for r in ("missing", "format", "all_zero", "check_digit")
        ],
    )


# ---------------------------------------------------------------- products

def _first_name_with_lang(names: Column, lang: str) -> Column:
    return F.get(F.filter(names, lambda x: x["lang"] == lang), 0)["text"]


def display_name(names: Column) -> Column:
    """First 'fr' text, else first 'main' text, else the first text, else ''."""
    return F.coalesce(
        _first_name_with_lang(names, "fr"),
        _first_name_with_lang(names, "main"),
        F.get(names, 0)["text"],
        F.lit(""),
    )


def product_source(product_records: DataFrame) -> DataFrame:
    """Raw product records projected to catalogue columns with a canonical code."""
    return product_records.select(
        F.col("code").alias("raw_code"),
        canonical_gtin(F.col("code")).alias("gtin"),
        display_name(F.col("product_name")).alias("name"),
        F.col("brands").alias("brand"),
        F.col("quantity"),
        F.col("product_quantity").alias("quantity_value"),
        F.col("product_quantity_unit").alias("quantity_unit"),
        F.col("countries_tags").alias("countries"),
        F.col("categories_tags").alias("categories"),
        F.col("last_modified_t").alias("modified_at"),
    )


PRODUCT_ORDER = [desc("modified_at"), asc("raw_code"), asc("name")]


def products_latest(product_src: DataFrame, columns: list[str] = PRODUCT_COLUMNS) -> DataFrame:
    """One product per gtin: the latest modified record plus the number of records behind it.

    ``columns`` is PRODUCT_COLUMNS or PRODUCT_FACTS.
    """
    valid = product_src.where(F.col("gtin").isNotNull()).select(*columns)
    return keep_first(
        valid,
        ["gtin"],
        PRODUCT_ORDER,
        count_as="source_rows",
    ).select(*columns, "source_rows")


def duplicate_product_codes(product_src: DataFrame) -> DataFrame:
    """Codes that several source records normalise to, with their raw renderings and the kept one."""
    coded = product_src.where(F.col("gtin").isNotNull())
    return (
        coded.groupBy("gtin")
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.array_sort(F.collect_set("raw_code")).alias("raw_codes"),
            F.min_by("raw_code", order_key(coded, PRODUCT_ORDER)).alias("kept_raw_code"),
        )
        .where(F.col("source_rows") > 1)
    )


# ---------------------------------------------------------------- prices

def price_rows(price_observations: DataFrame) -> DataFrame:
    """Price source columns plus the upload time used only as a tie-break."""
    return price_observations.select(
        F.col("id").alias("price_id"),
        F.col("product_code").alias("raw_code"),
        canonical_gtin(F.col("product_code")).alias("gtin"),
        "price",
        "currency",
        F.col("date").alias("observed_on"),
        "price_per",
        F.col("price_is_discounted").alias("discounted"),
        "price_without_discount",
        "location_id",
        "proof_id",
        F.col("location_osm_address_country_code").alias("country"),
        F.col("location_osm_address_city").alias("city"),
        F.col("location_osm_display_name").alias("store"),
        F.col("location_osm_lat").alias("latitude"),
        F.col("location_osm_lon").alias("longitude"),
        "type",
        "created",
    )


def price_source(price_observations: DataFrame) -> DataFrame:
    return price_rows(price_observations).select(*PRICE_COLUMNS)


def price_rejection_reason() -> Column:
    """First failed acceptance rule of a price row, NULL when accepted (NaN counts as positive)."""
    return (
        F.when(F.col("gtin").isNull(), F.lit("invalid_code"))
        .when(F.col("price").isNull() | ~(F.col("price") > 0), F.lit("non_positive_price"))
        .when(F.col("currency").isNull(), F.lit("missing_currency"))
        .when(F.col("observed_on").isNull(), F.lit("missing_date"))
    )


def accepted_price_rows(rows: DataFrame) -> DataFrame:
    """Rows passing the acceptance rule (still with repeated price ids)."""
    return rows.where(
        F.col("gtin").isNotNull()
        & (F.col("price") > 0)
        & F.col("currency").isNotNull()
        & F.col("observed_on").isNotNull()
    )


PRICE_WINNER_ORDER = [desc("observed_on"), asc("gtin"), asc("price"), desc("created")]


def prices_accepted(rows: DataFrame, columns: list[str] = PRICE_COLUMNS) -> DataFrame:
    """One accepted row per price_id: latest observed_on, then gtin, price, latest upload.

    ``columns`` is PRICE_COLUMNS or PRICE_FACTS.
    """
    accepted = accepted_price_rows(rows).select(*columns, "created")
    return keep_first(accepted, ["price_id"], PRICE_WINNER_ORDER).select(*columns)


def price_rejections(rows: DataFrame) -> DataFrame:
    """Price rows that fail acceptance, with the first failed rule."""
    return (
        rows.withColumn("reason", price_rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("price_id", "raw_code", "price", "currency", "observed_on", "reason")
    )


def locations_latest(prices: DataFrame) -> DataFrame:
    """Latest known metadata of every store seen in accepted prices."""
    located = prices.where(F.col("location_id").isNotNull()).select(
        "location_id", "observed_on", "price_id", "country", "city", "store", "latitude", "longitude"
    )
    return keep_first(located, ["location_id"], [desc("observed_on"), desc("price_id")]).select(
        "location_id", "country", "city", "store", "latitude", "longitude"
    )


def price_counts_by_code(prices: DataFrame) -> DataFrame:
    """Observations, latest date and distinct stores per gtin."""
    return prices.groupBy("gtin").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.max("observed_on").alias("latest_price_date"),
        F.count_distinct("location_id").alias("store_count"),
    )


# ---------------------------------------------------------------- recalls

def notices_flattened(recall_notices: DataFrame) -> DataFrame:
    """Food recall records as typed notice rows (all versions, repeats kept)."""
    food = recall_notices.where(F.col("categorie_produit") == FOOD_FAMILY)
    return food.select(
        F.col("id").alias("notice_id"),
        F.coalesce(F.col("numero_version"), F.lit(0).cast("bigint")).alias("version"),
        parse_publication_time(F.col("date_publication")).alias("published_at"),
        F.when(F.col("libelle").isNull() | (F.col("libelle") == ""), F.col("modeles_ou_references"))
        .otherwise(F.col("libelle"))
        .alias("name"),
        F.col("marque_produit").alias("brand"),
        F.col("sous_categorie_produit").alias("category"),
        F.col("motif_rappel").alias("reason"),
        F.col("risques_encourus").alias("risk"),
        F.col("lien_vers_la_fiche_rappel").alias("source_url"),
        F.col("date_debut_commercialisation").alias("sale_start"),
        F.col("date_date_fin_commercialisation").alias("sale_end"),
        F.coalesce(F.col("identification_produits"), F.lit("null")).alias("raw_identification"),
    )


def notices_latest(flattened: DataFrame) -> DataFrame:
    """Latest version of every food notice."""
    return keep_first(
        flattened,
        ["notice_id"],
        [desc("version"), desc("published_at"), asc("raw_identification"), asc("name")],
    ).select(*NOTICE_COLUMNS)


def recall_blocks(recall_notices: DataFrame) -> DataFrame:
    """Every '|'-separated identification block of every food record, routed to link or quarantine."""
    food = recall_notices.where(F.col("categorie_produit") == FOOD_FAMILY).select(
        F.col("id").alias("notice_id"),
        F.coalesce(F.col("numero_version"), F.lit(0).cast("bigint")).alias("version"),
        F.split(identification_text(F.col("identification_produits")), "\\|", -1).alias("pieces"),
    )
    blocks = food.select(
        "notice_id", "version", F.posexplode("pieces").alias("pos", "piece")
    ).select(
        "notice_id",
        "version",
        (F.col("pos") + 1).cast("int").alias("block_no"),
        strip_ws(F.col("piece")).alias("raw_block"),
    )
    coded = blocks.withColumn("raw_code", first_token(F.col("raw_block")))
    return coded.select(
        "notice_id",
        "version",
        "block_no",
        "raw_code",
        canonical_gtin(F.col("raw_code")).alias("gtin"),
        "raw_block",
    ).withColumn("routed", F.when(F.col("gtin").isNotNull(), F.lit("link")).otherwise(F.lit("rejected")))


def _current_blocks(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    return blocks.join(notices.select("notice_id", "version"), ["notice_id", "version"], "left_semi")


def recall_links(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """One row per (notice, code) of the latest notice versions, with the distinct block texts."""
    linked = _current_blocks(blocks.where(F.col("routed") == "link"), notices)
    return linked.groupBy("notice_id", "gtin").agg(
        F.min("raw_code").alias("raw_code"),
        F.array_join(F.array_sort(F.collect_set("raw_block")), " | ").alias("raw_blocks"),
    )


def recall_rejected(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """Quarantined blocks of the latest notice versions whose first token is no valid code."""
    rejected = _current_blocks(blocks.where(F.col("routed") == "rejected"), notices)
    return rejected.select("notice_id", "version", "raw_code", F.col("gtin").cast("string"), "raw_block")


def name_tokens_table(product_src: DataFrame, flattened: DataFrame) -> DataFrame:
    """Token sets of every distinct product and notice name."""
    names = (
        product_src.select(F.col("name").alias("text"))
        .unionByName(flattened.select(F.col("name").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    return names.select("text", name_tokens(F.col("text")).alias("tokens"))


def description_conflict_flags(links: DataFrame, notices: DataFrame, products: DataFrame) -> DataFrame:
    """Links with product and notice names and whether the two names share no word."""
    # Only products that are linked at all are needed: reduce before the join.
    linked_names = products.select("gtin", F.col("name").alias("product_name")).join(
        links.select("gtin").distinct(), "gtin", "left_semi"
    )
    joined = links.join(notices.select("notice_id", F.col("name").alias("recall_name")), "notice_id").join(
        linked_names, "gtin", "left"
    )
    return joined.select(
        "notice_id",
        "gtin",
        "raw_code",
        "raw_blocks",
        "product_name",
        "recall_name",
        tokens_conflict(name_tokens(F.col("product_name")), name_tokens(F.col("recall_name"))).alias(
            "name_conflict"
        ),
    )


def recall_counts_by_code(review: DataFrame) -> DataFrame:
    """Candidate notices per gtin and whether any has a conflicting description."""
    return review.groupBy("gtin").agg(
        F.count(F.lit(1)).alias("notice_count"),
        F.bool_or("name_conflict").alias("name_conflict"),
    )


def notices_by_code(links: DataFrame, notices: DataFrame) -> DataFrame:
    """Per candidate code, its notices newest first as a list of records."""
    info = notices.select("notice_id", "source_url", "name", "published_at")
    joined = links.select("notice_id", "gtin").join(info, "notice_id")
    # Sort key inside the array: published_at descending NULL last, then notice_id.
    entry = F.struct(
        F.col("published_at").isNull().alias("k0"),
        F.bitwise_not(F.unix_micros(F.col("published_at"))).alias("k1"),
        F.col("notice_id").alias("k2"),
        F.struct("notice_id", "source_url", "name", "published_at").alias("notice"),
    )
    grouped = joined.groupBy("gtin").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return grouped.select(
        "gtin",
        F.size("entries").cast("bigint").alias("notice_count"),
        F.transform("entries", lambda e: e["notice"]).alias("notices"),
    )


# ---------------------------------------------------------------- catalogue

def review_status(name: Column, notice_count: Column, name_conflict: Column) -> Column:
    return (
        F.when(name_conflict, F.lit(STATUS_CONFLICT))
        .when(notice_count > 0, F.lit(STATUS_RECALL))
        .when(name == "", F.lit(STATUS_MISSING_NAME))
        .otherwise(F.lit(STATUS_NONE))
    )


def catalogue(products: DataFrame, price_counts: DataFrame, recall_counts: DataFrame) -> DataFrame:
    """One row per product with price and recall evidence aggregated separately, then joined.

    Details that ``products`` leaves out are left out here too.
    """
    joined = products.join(price_counts, "gtin", "left").join(recall_counts, "gtin", "left")
    price_count = F.coalesce(F.col("price_count"), F.lit(0).cast("bigint"))
    notice_count = F.coalesce(F.col("notice_count"), F.lit(0).cast("bigint"))
    conflict = F.coalesce(F.col("name_conflict"), F.lit(False))
    return joined.select(
        *[c for c in CATALOGUE_COLUMNS if c in products.columns],
        price_count.alias("price_count"),
        "latest_price_date",
        F.coalesce(F.col("store_count"), F.lit(0).cast("bigint")).alias("store_count"),
        notice_count.alias("notice_count"),
        conflict.alias("name_conflict"),
        review_status(F.col("name"), notice_count, conflict).alias("review_status"),
    )


def unmatched_price_codes(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Valid codes with accepted prices but no product record."""
    # Aggregate per code first: the anti join then sees one row per code, never a hot key.
    per_code = prices.groupBy("gtin").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("observed_on").alias("first_date"),
        F.max("observed_on").alias("last_date"),
        F.count_distinct("location_id").alias("stores"),
    )
    return per_code.join(products.select("gtin"), "gtin", "left_anti")


# ---------------------------------------------------------------- rules over any table

def validate_codes(df: DataFrame, column: str) -> DataFrame:
    """Any table with a barcode column, plus its canonical gtin, validity and reject reason."""
    return df.withColumn("gtin", canonical_gtin(F.col(column))).withColumn(
        "reason", gtin_reason(F.col(column))
    ).withColumn("valid", F.col("gtin").isNotNull())


def extract_candidate_codes(df: DataFrame, text_column: str, keys: list[str]) -> DataFrame:
    """One row per '|'-separated block of a free-text column: its first token, canonical code and route.

    The text is used as it is (no JSON handling); blocks are numbered from 1,
    empty blocks included, and routed to 'link' or 'rejected'.
    """
    pieces = df.select(*keys, F.posexplode(F.split(F.coalesce(F.col(text_column), F.lit("")), "\\|", -1)).alias("pos", "piece"))
    blocks = pieces.select(*keys, (F.col("pos") + 1).cast("int").alias("block_no"), strip_ws(F.col("piece")).alias("raw_block"))
    coded = blocks.withColumn("raw_code", first_token(F.col("raw_block")))
    coded = coded.withColumn("gtin", canonical_gtin(F.col("raw_code")))
    return coded.withColumn("routed", F.when(F.col("gtin").isNotNull(), F.lit("link")).otherwise(F.lit("rejected")))


def flag_conflicts(df: DataFrame, left: str, right: str, flag: str = "name_conflict") -> DataFrame:
    """Any table of text pairs, plus whether the two texts are non-empty and share no meaningful word."""
    return df.withColumn(flag, tokens_conflict(name_tokens(F.col(left)), name_tokens(F.col(right))))
