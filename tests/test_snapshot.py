"""The build end to end on hand-built rows, and the gates on planted faults."""

import pytest

from fixture_sources import fixture_sources
from shelfcheck.plans import build
from shelfcheck.plans.snapshot import SnapshotExists, build_snapshot, published_path
from shelfcheck.plans.tables import EvidenceTables

PRODUCT = "03017620422003"
CHOCOLATE = "00000096385074"


@pytest.fixture(scope="module")
def tables(spark):
    return EvidenceTables(fixture_sources(spark))


def test_catalogue_grain_and_evidence(tables):
    cat = {r["gtin"]: r for r in tables.catalogue.collect()}
    assert set(cat) == {PRODUCT, CHOCOLATE}
    p = cat[PRODUCT]
    assert (p["price_count"], p["notice_count"], p["source_rows"], p["name_conflict"]) == (2, 2, 2, True)
    assert p["name"] == "Pâte à tartiner aux noisettes" and p["raw_code"] == " 03017620422003"
    assert p["review_status"] == "description_conflict" and p["store_count"] == 2
    c = cat[CHOCOLATE]
    assert (c["name"], c["source_rows"], c["price_count"], c["store_count"], c["notice_count"]) == ("Chocolat noir", 2, 1, 0, 1)


def test_prices_and_rejections(tables):
    prices = {r["price_id"]: r for r in tables.prices.collect()}
    assert set(prices) == {1, 2, 5}
    assert prices[2]["price"] == 3.6
    reasons = sorted((r["price_id"], r["reason"]) for r in build.price_rejections(tables.price_rows).collect())
    assert reasons == [(3, "invalid_code"), (4, "non_positive_price"), (6, "invalid_code")]


def test_recall_links_and_quarantine(tables):
    notices = {r["notice_id"]: r for r in tables.notices.collect()}
    assert set(notices) == {"N1", "N2"}
    assert notices["N1"]["version"] == 2 and notices["N2"]["version"] == 0
    assert notices["N2"]["name"] == "Gâteau au yaourt"
    assert str(notices["N1"]["published_at"]) == "2024-02-01 09:00:00"
    links = sorted((r["notice_id"], r["gtin"], r["raw_blocks"]) for r in tables.recall_links.collect())
    assert links == [("N1", CHOCOLATE, "96385074"), ("N1", PRODUCT, "3017620422003 LOT2"), ("N2", PRODUCT, "03017620422003")]
    rejected = sorted((r["raw_code"], r["raw_block"]) for r in tables.recall_rejected.collect())
    assert rejected == [("", ""), ("LOT3", "LOT3")]


def test_build_publishes_once(spark, scratch):
    result = build_snapshot(spark, fixture_sources(spark), scratch, "s1")
    assert result.counts == {
        "product_source": 5, "products": 2, "price_source": 7, "prices": 3, "notices": 2, "recall_links": 3,
        "recall_rejected": 2, "catalogue": 2, "locations": 2, "recall_source_records": 5, "recall_price_overlap": 2,
        "three_source_overlap": 2, "description_conflicts": 2, "invalid_product_codes": 1, "duplicate_product_rows": 2,
    }
    assert all(r["passed"] for r in result.checks.values())
    assert published_path(spark, scratch, "s1") == result.path
    report = spark.read.json(f"{result.path}/_report").first()
    assert report["scope"] == "full" and report["checks"]["price_totals_reconciled"] is True
    with pytest.raises(SnapshotExists):
        build_snapshot(spark, fixture_sources(spark), scratch, "s1")
    again = build_snapshot(spark, fixture_sources(spark), scratch, "s2")
    a = sorted(map(tuple, spark.read.parquet(f"{result.path}/catalogue").drop("countries", "categories").collect()))
    b = sorted(map(tuple, spark.read.parquet(f"{again.path}/catalogue").drop("countries", "categories").collect()))
    assert a == b


def test_empty_sources_give_zero_counts(spark, scratch):
    src = fixture_sources(spark)
    empty = type(src)(**{k: v.limit(0) for k, v in src.__dict__.items()})
    result = build_snapshot(spark, empty, scratch, "empty")
    assert set(result.counts.values()) == {0}
