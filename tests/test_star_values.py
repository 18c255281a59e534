"""Star tables, rollups and product page over the hand-built sources, against values worked out by hand."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from fixture_sources import fixture_sources
from shelfcheck.plans import analytics, measures, star
from shelfcheck.plans.tables import EvidenceTables

SPREAD, CHOCOLATE = "03017620422003", "00000096385074"


@pytest.fixture(scope="module")
def t(spark):
    return EvidenceTables(fixture_sources(spark))


@pytest.fixture(scope="module")
def s(t):
    return star.Star.derive(t)


def _rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_price_facts_and_stores(s):
    columns = ["PriceId", "ProductCode", "ObservedDate", "ObservedPrice", "Currency", "PriceUnit", "LocationId", "IsDiscounted"]
    first, second, third = sorted(_rows(s.FactPrice, *columns))
    assert first == (1, SPREAD, date(2026, 1, 1), 3.5, "EUR", "Unspecified", 10, False)
    assert second == (2, SPREAD, date(2026, 2, 1), 3.6, "EUR", "UNIT", 11, False)
    assert third[:3] == (5, CHOCOLATE, date(2026, 3, 1)) and third[3] != third[3] and third[5:7] == ("Unspecified", -1)
    assert all(url.endswith(f"/{n}") for n, url in _rows(s.FactPrice, "PriceId", "SourceURL"))
    assert sorted(_rows(s.DimLocation)) == [(-1, "Unknown", "Unknown", "Unknown"), (10, "FR", "Paris", "Shop 10"), (11, "FR", "Paris", "Shop 11")]


def _days(first, last):
    days = [first + timedelta(n) for n in range((last - first).days + 1)]
    return [(d, d.year, f"{d:%Y-%m}", d.replace(day=1)) for d in days]


def test_calendars_have_every_day(s):
    assert sorted(_rows(s.DimPriceDate)) == _days(date(2026, 1, 1), date(2026, 3, 1))
    assert sorted(_rows(s.DimRecallDate)) == _days(date(2023, 5, 5), date(2024, 2, 1))


def test_notices_and_unmapped_categories(spark, t, s):
    url = "https://example.invalid/"
    assert sorted(_rows(s.DimNotice)) == [
        ("N1", date(2024, 2, 1), "Biscuits", "biscuits", "Biscuits sablés", "motif", "risque", url + "N1"),
        ("N2", date(2023, 5, 5), "Biscuits", "biscuits", "Gâteau au yaourt", "motif", "risque", url + "N2"),
    ]
    assert _rows(star.unmapped_categories(t)) == []
    bare = EvidenceTables(replace(t.sources, category_labels=t.sources.category_labels.where("original <> 'biscuits'")))
    assert _rows(star.unmapped_categories(bare)) == [("biscuits", 2)]
    assert _rows(measures.rollup_category(star.Star.derive(bare))) == [("Unmapped source category", 2)]


def test_rollups(s):
    assert _rows(measures.rollup_coverage(s)) == [("Prices and recall candidates", 2)]
    assert _rows(measures.rollup_category(s)) == [("Biscuits", 2)]
    assert _rows(measures.rollup_notice_month(s)) == [(date(2023, 5, 1), 1), (date(2024, 2, 1), 1)]
    assert _rows(measures.rollup_country(s)) == [("FR", 2), ("Unknown", 1)]


def test_measures(spark, s):
    assert measures.star_measures(s).first().asDict() == {
        "catalogue_products": 2, "products_with_prices": 2, "price_coverage": 1.0,
        "products_with_recall_candidates": 2, "recall_coverage": 1.0,
        "missing_product_names": 0, "missing_name_share": 0.0, "all_three_sources": 2,
        "price_observations": 3, "historical_notices": 2, "candidate_links": 3,
        "linked_notices": 2, "candidate_product_codes": 2, "description_review_links": 3,
        "observed_stores": 2,
    }


def test_product_page(t):
    assert _rows(analytics.product_card(t, "3017620422003"), "gtin", "price_count", "notice_count") == [(SPREAD, 2, 2)]
    assert _rows(analytics.product_card(t, "12345")) == []
    assert _rows(analytics.product_notices(t, SPREAD), "notice_id", "name_conflict") == [("N1", True), ("N2", True)]
    assert _rows(analytics.product_latest_prices(t, SPREAD), "price_id", "price") == [(2, 3.6), (1, 3.5)]
    trend = ["month", "currency", "unit", "median_price", "observations"]
    assert _rows(analytics.product_price_trend(t, SPREAD), *trend) == [
        ("2026-01", "EUR", "unit unspecified", 3.5, 1), ("2026-02", "EUR", "UNIT", 3.6, 1)
    ]
