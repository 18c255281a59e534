"""Explicit read schemas of the raw sources.

Every source is read with a fixed schema, so an empty or drifting file
never changes column types downstream.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_RECORDS = _s(
    ("code", StringType()),
    ("product_name", ArrayType(_s(("lang", StringType()), ("text", StringType())))),
    ("brands", StringType()),
    ("quantity", StringType()),
    ("product_quantity", StringType()),
    ("product_quantity_unit", StringType()),
    ("countries_tags", ArrayType(StringType())),
    ("categories_tags", ArrayType(StringType())),
    ("last_modified_t", LongType()),
)

PRICE_OBSERVATIONS = _s(
    ("id", LongType()),
    ("product_code", StringType()),
    ("price", DoubleType()),
    ("currency", StringType()),
    ("date", DateType()),
    ("price_per", StringType()),
    ("price_is_discounted", BooleanType()),
    ("price_without_discount", DoubleType()),
    ("location_id", LongType()),
    ("proof_id", LongType()),
    ("location_osm_address_country_code", StringType()),
    ("location_osm_address_city", StringType()),
    ("location_osm_display_name", StringType()),
    ("location_osm_lat", DoubleType()),
    ("location_osm_lon", DoubleType()),
    ("type", StringType()),
    ("created", TimestampType()),
)

RECALL_NOTICES = _s(
    ("id", StringType()),
    ("categorie_produit", StringType()),
    ("numero_version", LongType()),
    ("date_publication", StringType()),
    ("libelle", StringType()),
    ("modeles_ou_references", StringType()),
    ("marque_produit", StringType()),
    ("sous_categorie_produit", StringType()),
    ("motif_rappel", StringType()),
    ("risques_encourus", StringType()),
    ("lien_vers_la_fiche_rappel", StringType()),
    ("date_debut_commercialisation", StringType()),
    ("date_date_fin_commercialisation", StringType()),
    ("identification_produits", StringType()),
)

SUPPLIER_FILES = _s(
    ("file_id", LongType()),
    ("supplier_name", StringType()),
    ("file_name", StringType()),
    ("received_at", TimestampType()),
    ("content", StringType()),
)

CATEGORY_LABELS = _s(("original", StringType()), ("english", StringType()))

SOURCE_MANIFESTS = _s(
    ("source", StringType()),
    ("url", StringType()),
    ("retrieved_at", TimestampType()),
    ("bytes", LongType()),
    ("sha256", StringType()),
    ("etag", StringType()),
)

SOURCE_SCHEMAS = {
    "product_records": PRODUCT_RECORDS,
    "price_observations": PRICE_OBSERVATIONS,
    "recall_notices": RECALL_NOTICES,
    "supplier_files": SUPPLIER_FILES,
    "category_labels": CATEGORY_LABELS,
    "source_manifests": SOURCE_MANIFESTS,
}
