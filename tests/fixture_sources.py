"""A small hand-built snapshot: two renderings of one product, an invalid code, price
corrections, a NaN price, two notice versions and an empty identification block."""

from datetime import date, datetime

from shelfcheck import schemas
from shelfcheck.sources.raw import Sources

T1 = datetime(2026, 3, 1, 12, 0)
T2 = datetime(2026, 3, 2, 12, 0)
T3 = datetime(2026, 3, 3, 12, 0)

PRODUCTS = [
    ("3017620422003", [("fr", "Pâte à tartiner")], "Marque A", "400 g", "400", "g", ["en:france"], ["en:spreads"], 100),
    (" 03017620422003", [("en", "Spread"), ("fr", "Pâte à tartiner aux noisettes")], "Marque A", "750 g", "750", "g", None, None, 200),
    ("12345", [("fr", "Code trop court")], None, None, None, None, None, None, 50),
    ("96385074", [("en", "Dark chocolate"), ("main", "Chocolat noir")], None, None, None, None, None, None, None),
    ("96385074", [("en", "Dark chocolate"), ("main", "Chocolat noir")], None, None, None, None, None, None, None),
]


def _price(pid, code, price, currency, day, loc, created, unit=None):
    return (pid, code, price, currency, day, unit, False, None, loc, 1, "FR" if loc else None, "Paris" if loc else None,
            f"Shop {loc}" if loc else None, 48.8, 2.3, "PRODUCT", created)


PRICES = [
    _price(1, "3017620422003", 3.5, "EUR", date(2026, 1, 1), 10, T1),
    _price(2, "03017620422003", 3.6, "EUR", date(2026, 2, 1), 11, T2, "UNIT"),
    _price(2, "03017620422003", 3.9, "EUR", date(2026, 1, 15), 11, T1),   # older correction, loses
    _price(3, "999", 1.0, "EUR", date(2026, 1, 1), 10, T1),               # invalid code
    _price(4, "96385074", 0.0, "EUR", date(2026, 1, 1), 10, T1),          # not positive
    _price(5, "96385074", float("nan"), "EUR", date(2026, 3, 1), None, T3),  # NaN passes, no store
    _price(6, "00000000", 2.0, "EUR", date(2026, 1, 1), 10, T1),          # all zeros
]


def _notice(nid, family, version, published, name, models, ident):
    return (nid, family, version, published, name, models, "Marque", "biscuits", "motif", "risque",
            f"https://example.invalid/{nid}", "01/01/2024", "31/12/2024", ident)


RECALLS = [
    _notice("N1", "alimentation", 1, "2024-01-01T10:00:00Z", "Biscuits sablés", None, '["3017620422003 LOT1"]'),
    _notice("N1", "alimentation", 2, "2024-02-01T10:00:00+01:00", "Biscuits sablés", None,
            '["3017620422003 LOT2", "| LOT3 |", "|96385074"]'),
    _notice("N2", "alimentation", None, "2023-05-05", "", "Gâteau au yaourt", '"03017620422003"'),
    _notice("N3", "Alimentation", 1, "2023-05-05", "Autre casse", None, '["3017620422003"]'),
    _notice("N4", "hygiène-beauté", 1, "2023-05-05", "Shampooing", None, '["3017620422003"]'),
]

LABELS = [("biscuits", "Biscuits"), ("eaux en bouteille", "Bottled water")]
MANIFESTS = [("prices", "https://example.invalid/p", T1, 10, "ab" * 32, "e1"),
             ("products", "https://example.invalid/q", T1, 20, "cd" * 32, "e2")]


def fixture_sources(spark, uploads=()):
    return Sources(
        product_records=spark.createDataFrame(PRODUCTS, schemas.PRODUCT_RECORDS),
        price_observations=spark.createDataFrame(PRICES, schemas.PRICE_OBSERVATIONS),
        recall_notices=spark.createDataFrame(RECALLS, schemas.RECALL_NOTICES),
        supplier_files=spark.createDataFrame(list(uploads), schemas.SUPPLIER_FILES),
        category_labels=spark.createDataFrame(LABELS, schemas.CATEGORY_LABELS),
        source_manifests=spark.createDataFrame(MANIFESTS, schemas.SOURCE_MANIFESTS),
    )
