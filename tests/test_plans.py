"""Plan properties the design relies on at scale, checked with explain()."""

import contextlib
import io
import os
from datetime import date, timedelta

import pytest

from fixture_sources import T1, _notice, _price, fixture_sources
from shelfcheck import queries, schemas
from shelfcheck.plans import analytics, audit, measures, star
from shelfcheck.plans.snapshot import tables_for
from shelfcheck.plans.tables import EvidenceTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def derived(spark, data_dir):
    return EvidenceTables.read(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    return tables_for(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("snapshots")))


def test_dedup_combines_map_side_without_window(derived):
    text = plan(derived.products)
    assert "Window" not in text
    assert "partial_min" in text and "partial_count" in text


def test_point_lookup_pushes_code_into_scan(published):
    text = plan(analytics.product_latest_prices(published, "3017620422003"))
    assert "EqualTo(gtin,03017620422003)" in text
    assert "TakeOrderedAndProject" in text


def test_product_dimension_reads_the_catalogue_once(published):
    assert plan(star.dim_product(published)).count("/catalogue]") == 1


@pytest.mark.parametrize("report", [queries.star_measures, queries.rollup_coverage])
def test_reports_read_no_details_that_they_do_not_show(spark, data_dir, report):
    text = plan(report(spark, os.path.join(data_dir, "sf0.001")))
    assert "categories_tags" not in text and "location_osm_display_name" not in text


def test_brief_tables_keep_the_same_records(spark):
    # Made up for the test: the records of a key differ only in columns behind the business order.
    products = [("96385074", [("fr", "Noix")], brand, quantity, value, "g", [tag], None, 100)
                for brand, quantity, value, tag in (("B", "1", "9", "x"), ("A", "2", "8", "y"), ("A", "2", "7", "z"), (None, "0", "1", "a"))]
    prices = [_price(1, "96385074", 2.0, "EUR", date(2024, 1, 1), place, T1, unit) for place, unit in ((7, "UNIT"), (5, "UNIT"), (3, None))]
    sources = fixture_sources(spark).replace(
        product_records=spark.createDataFrame(products, schemas.PRODUCT_RECORDS),
        price_observations=spark.createDataFrame(prices, schemas.PRICE_OBSERVATIONS),
    )
    full, brief = EvidenceTables(sources), EvidenceTables(sources, brief=True)
    for name in ("products", "prices", "catalogue", "locations"):
        short = getattr(brief, name)
        assert short.collect() == getattr(full, name).select(*short.columns).collect()
    assert (brief.products.first()["brand"], brief.prices.first()["location_id"]) == ("A", 5)


@pytest.mark.parametrize("job", ["catalogue", "measures", "audit", "exposure"])
def test_no_cartesian_or_nested_loop_joins(derived, job):
    df = {
        "catalogue": lambda: derived.catalogue,
        "measures": lambda: measures.star_measures(star.Star.derive(derived)),
        "audit": lambda: audit.evidence_audit(derived),
        "exposure": lambda: audit.notice_price_evidence(derived),
    }[job]()
    text = plan(df)
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def _joined_rows(df) -> int:
    """The most rows that a join of the plan gives when it runs."""
    df.collect()
    most, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if "Join" in node.nodeName():
            most = max(most, node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


@pytest.mark.parametrize("report", [audit.notice_price_evidence, audit.recalled_product_sightings])
def test_hot_code_does_not_multiply_prices_by_notices(spark, report):
    code, other, n = "3017620422003", "96385074", 400
    prices = [_price(i, code, 1.0, "EUR", date(2024, 1, 1) + timedelta(i), i, T1) for i in range(n)]
    prices += [_price(n + i, other, 1.0, "EUR", date(2024, 1, 1), n - i, T1) for i in range(3)]
    notices = [_notice(f"N{i}", "alimentation", 1, "2024-03-01", "x", None, f'["{code}", "|{other}"]') for i in range(n)]
    sources = fixture_sources(spark).replace(
        price_observations=spark.createDataFrame(prices, schemas.PRICE_OBSERVATIONS),
        recall_notices=spark.createDataFrame(notices, schemas.RECALL_NOTICES),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _joined_rows(report(EvidenceTables(sources))) <= 10 * n
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
