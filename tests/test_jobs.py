"""Jobs without reference SQL: brute-force, round-trip and accuracy checks on the sample tables."""

import math
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from shelfcheck import queries as Q
from shelfcheck.plans import analytics, audit, build, measures, merge, star
from shelfcheck.plans.snapshot import build_snapshot
from shelfcheck.plans.tables import WrittenTables
from shelfcheck.session import shared_dir
from shelfcheck.sources.files import file_checksums
from shelfcheck.sources.raw import Sources


@pytest.fixture(scope="module")
def t(spark, data_dir, tmp_path_factory):
    """Tables of the sample, each derived once."""
    return WrittenTables(spark, Sources.read(spark, os.path.join(data_dir, "sf0.01")), str(tmp_path_factory.mktemp("tables")))


def _rows(df):
    def norm(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("cutoff", [datetime(2000, 1, 1), None, datetime(2100, 1, 1)])
def test_price_merge_equals_full_acceptance(spark, t, cutoff):
    rows = t.price_rows
    if cutoff is None:
        cutoff = rows.agg(F.percentile_approx(F.unix_micros("created"), 0.5)).first()[0]
        cutoff = datetime.fromtimestamp(cutoff / 1e6, timezone.utc).replace(tzinfo=None)
    earlier, batch = merge.split_by_upload_time(rows, cutoff)
    merged = merge.merge_price_batch(merge.accepted_with_upload_time(earlier), batch)
    assert _rows(merged.select(*build.PRICE_COLUMNS)) == _rows(t.prices)
    again = merge.merge_price_batch(merged, batch)
    assert _rows(again) == _rows(merged)


def test_price_merge_refreshes_catalogue(spark, t):
    rows = t.price_rows
    cutoff = datetime(2026, 6, 1)
    earlier, batch = merge.split_by_upload_time(rows, cutoff)
    before = merge.accepted_with_upload_time(earlier)
    old_catalogue = build.catalogue(t.products, build.price_counts_by_code(before), t.recall_counts)
    merged = merge.merge_price_batch(before, batch)
    refreshed = merge.refresh_price_counts(old_catalogue, before, merged, batch)
    assert _rows(refreshed.select(*build.CATALOGUE_COLUMNS)) == _rows(t.catalogue.select(*build.CATALOGUE_COLUMNS))


def test_batch_leaves_other_buckets_alone(spark, t, scratch):
    store = merge.PriceStore(spark, scratch, ids_per_bucket=3000)
    store.merge(t.price_rows)
    before = {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in store.prices().inputFiles()}
    # A made-up correction of the price with id 5000 and a new one.
    batch = t.price_rows.where("price_id = 5000 and gtin is not null").limit(1).withColumn("observed_on", F.lit(datetime(2030, 1, 1).date()))
    batch = batch.unionByName(batch.withColumn("price_id", F.lit(10**9))).withColumn("price", F.lit(1.25)).withColumn("currency", F.lit("EUR"))
    assert batch.count() == 2
    for _ in range(2):
        store.merge(batch)
        files = store.prices().inputFiles()
        kept = [f for f in files if f in before]
        assert len(kept) == len(before) - 1 and len(files) == len(before) + 1
        assert all(os.stat(f.removeprefix("file://")).st_mtime_ns == before[f] for f in kept)
        assert _rows(store.prices()) == _rows(merge.accepted_with_upload_time(t.price_rows.unionByName(batch)))


def test_checksums_in_blocks(spark, scratch):
    import hashlib

    spark.range(50_000).selectExpr("id", "uuid() as u").repartition(3).write.parquet(f"{scratch}/table")
    got = {r["file_name"]: (r["bytes"], r["sha256"]) for r in file_checksums(spark, f"{scratch}/table", "x", block=1000).collect()}
    files = {f: open(f"{scratch}/table/{f}", "rb").read() for f in os.listdir(f"{scratch}/table") if f.endswith(".parquet")}
    assert got == {f: (len(b), hashlib.sha256(b).hexdigest()) for f, b in files.items()} and len(got) == 3


def test_stored_price_merge(spark, t, scratch):
    prices, _ = merge.store_price_batch(t, datetime(2026, 6, 1), scratch)
    catalogue = spark.read.parquet(os.path.join(scratch, "catalogue"))
    assert _rows(prices.select(*build.PRICE_COLUMNS)) == _rows(t.prices)
    assert _rows(catalogue.select(*build.CATALOGUE_COLUMNS)) == _rows(t.catalogue.select(*build.CATALOGUE_COLUMNS))


def test_sketches_within_bounds(t):
    exact = {
        "products": t.product_source.where(F.col("gtin").isNotNull()).select("gtin").distinct().count(),
        "prices": t.prices.select("gtin").distinct().count(),
        "recall_links": t.recall_links.select("gtin").distinct().count(),
    }
    for r in audit.approx_distinct_codes(t).collect():
        assert abs(r["distinct_codes"] - exact[r["source"]]) <= 0.05 * exact[r["source"]]
    groups = {}
    for r in t.prices.where(~F.isnan("price")).select(
        "gtin", F.date_format("observed_on", "yyyy-MM").alias("m"), "currency",
        F.coalesce("price_per", F.lit("unit unspecified")).alias("u"), "price").collect():
        groups.setdefault((r["gtin"], r["m"], r["currency"], r["u"]), []).append(r["price"])
    approx = audit.approx_monthly_price_quantiles(t).collect()
    assert len(approx) == len(groups)
    for r in approx:
        values = sorted(groups[(r["gtin"], r["month"], r["currency"], r["unit"])])
        assert r["observations"] == len(values)
        middle = math.ceil(len(values) / 2)
        tolerance = max(1, int(0.01 * len(values)))
        ranks = [i + 1 for i, v in enumerate(values) if v == r["approx_median"]]
        assert any(abs(k - middle) <= tolerance for k in ranks)


def test_search_matches_brute_force(t):
    cat = t.catalogue.select("gtin", "raw_code", "name", "brand", "price_count", "notice_count", "review_status").collect()

    def like(text, q):
        import re
        if text is None:
            return False
        pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in q.lower())
        return re.search(pattern, text.lower(), re.S) is not None

    for q, status in [("chocolat", "all"), ("NOIX", "priced"), ("c_f", "all"), ("", "recall_candidate"), ("%", "missing_name"),
                      ("3000000082904", "all"), ("x'; drop", "all")]:
        want = [r for r in cat if (not q or like(r["name"], q) or like(r["brand"], q) or q in (r["raw_code"], r["gtin"]))
                and (status not in build.REVIEW_STATUSES or r["review_status"] == status)
                and (status != "priced" or r["price_count"] > 0)]
        want.sort(key=lambda r: (-r["notice_count"], -r["price_count"], r["gtin"]))
        page = analytics.search(t, q, status, page=2, page_size=5).collect()
        assert [r["gtin"] for r in page] == [r["gtin"] for r in want[5:10]]
        assert all(r["total"] == len(want) for r in page)


def test_guarded_median_matches_python(spark, t):
    s = star.Star.derive(t)
    sel = measures.default_selection(s)
    prices = [r["ObservedPrice"] for r in measures.selected_prices(s, sel).collect()]
    got = measures.median_comparable_price(spark, s, sel).first()
    assert got["comparable"] and got["observations"] == len(prices)
    ordered = sorted(prices, key=lambda v: (math.isnan(v), v))  # NaN sorts above every number
    n = len(ordered)
    middle = ordered[n // 2] if n % 2 else (ordered[n // 2 - 1] + ordered[n // 2]) / 2
    assert got["median_price"] == pytest.approx(middle, nan_ok=True)
    mixed = measures.median_comparable_price(spark, s).first()
    assert mixed["comparable"] is False and mixed["median_price"] is None
    months = measures.rollup_median_month(s).collect()
    assert all(r["median_price"] is None for r in months)


def test_audit_figures_match_catalogue(t):
    figures = {r["metric"]: r["value"] for r in audit.evidence_audit(t).collect()}
    cat = t.catalogue.collect()
    both = [r for r in cat if r["price_count"] > 0 and r["notice_count"] > 0]
    assert figures["naive_join_rows"] == sum(r["price_count"] * r["notice_count"] for r in both)
    assert figures["overlap_price_rows"] == sum(r["price_count"] for r in both)
    assert figures["price_coverage"] == pytest.approx(sum(r["price_count"] > 0 for r in cat) / len(cat))
    known = {r["gtin"] for r in cat}
    assert figures["unmatched_price_rows"] == sum(1 for r in t.prices.select("gtin").collect() if r["gtin"] not in known)


def test_measures_filter_flows_from_dimensions(spark, t):
    s = star.Star.derive(t)
    code = analytics.best_evidenced_code(t)
    sel = measures.Selection(product_codes=(code,), countries=("FR",))
    row = measures.star_measures(s, sel).first()
    assert row["catalogue_products"] == 1
    fr_prices = s.FactPrice.where(F.col("ProductCode") == code).join(
        s.DimLocation.where(F.col("CountryCode") == "FR"), "LocationId", "left_semi").count()
    assert row["price_observations"] == fr_prices
    assert row["historical_notices"] == s.DimNotice.count()


def test_recall_register_json_array(spark, scratch):
    import json
    from shelfcheck.sources.raw import read_recall_register

    # Made-up register records for the test: one array value, one scalar value.
    records = [{"id": "N1", "categorie_produit": "alimentation", "numero_version": 2,
                "identification_produits": ["3017620422003 LOT1", "|96385074"]},
               {"id": "N2", "categorie_produit": "alimentation", "identification_produits": 3017620422003}]
    path = os.path.join(scratch, "recalls.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh)
    rows = {r["id"]: r for r in read_recall_register(spark, path).collect()}
    blocks = build.recall_blocks(read_recall_register(spark, path)).where(F.col("routed") == "link")
    assert json.loads(rows["N1"]["identification_produits"]) == records[0]["identification_produits"]
    assert sorted(r["gtin"] for r in blocks.collect()) == ["00000096385074", "03017620422003", "03017620422003"]


def test_keyset_pages_follow_offset_pages(t):
    first = analytics.search(t, "", "all", page=1, page_size=7).collect()
    last = first[-1]
    nxt = analytics.search_after(t, "", "all", after=(last["notice_count"], last["price_count"], last["gtin"]), page_size=7)
    assert [r["gtin"] for r in nxt.collect()] == [r["gtin"] for r in analytics.search(t, "", "all", page=2, page_size=7).collect()]


def test_rules_over_any_table(spark):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, " 3017620422003", "Pâte à tartiner", "Biscuits sablés | LOT 1"),
                                (2, "123", None, None)], "id int, code string, a string, txt string")
    codes = {r["id"]: (r["gtin"], r["reason"], r["valid"]) for r in build.validate_codes(df, "code").collect()}
    assert codes == {1: ("03017620422003", None, True), 2: (None, "format", False)}
    flags = {r["id"]: r["name_conflict"] for r in build.flag_conflicts(df, "a", "txt").collect()}
    assert flags == {1: True, 2: False}
    blocks = build.extract_candidate_codes(df.withColumn("txt", F.lit("3017620422003 LOT | x |")), "txt", ["id"])
    got = sorted((r["id"], r["block_no"], r["raw_code"], r["routed"]) for r in blocks.collect())
    assert got[:3] == [(1, 1, "3017620422003", "link"), (1, 2, "x", "rejected"), (1, 3, "", "rejected")]


def test_overview_sections_match_brute_force(t):
    got = {}
    for r in analytics.overview(t).collect():
        got.setdefault(r["section"], {})[(r["label"], r["source_label"])] = r["value"]
    cat = t.catalogue.select("review_status", "price_count", "notice_count").collect()
    status = {}
    for r in cat:
        status[(r["review_status"], None)] = status.get((r["review_status"], None), 0) + 1
    assert got["status"] == status
    def group(r):
        if r["price_count"] > 0 and r["notice_count"] > 0:
            return "Products + prices + recalls"
        if r["price_count"] > 0:
            return "Products + prices"
        return "Products + recalls" if r["notice_count"] > 0 else "Product record only"
    coverage = {}
    for r in cat:
        coverage[(group(r), None)] = coverage.get((group(r), None), 0) + 1
    assert got["coverage"] == coverage
    countries = {}
    for r in t.prices.select("country").collect():
        label = ("Unknown" if not r["country"] else r["country"]).upper()
        countries[label] = countries.get(label, 0) + 1
    top = sorted(countries.items(), key=lambda kv: (-kv[1], kv[0]))[:8]
    assert got["country"] == {(k, None): v for k, v in top}


def test_exposure_reports_match_brute_force(t):
    links = [(r["notice_id"], r["gtin"]) for r in t.recall_links.select("notice_id", "gtin").collect()]
    prices = t.prices.select("gtin", "location_id", "observed_on").collect()
    by_code = {}
    for p in prices:
        by_code.setdefault(p["gtin"], []).append(p)
    expect = {}
    for notice in {n for n, _ in links}:
        codes = {g for n, g in links if n == notice}
        rows = [p for g in codes for p in by_code.get(g, [])]
        stores = {p["location_id"] for p in rows if p["location_id"] is not None}
        expect[notice] = (len(codes), len(rows), len(stores), max((p["observed_on"] for p in rows), default=None))
    got = {r["notice_id"]: (r["linked_codes"], r["price_rows"], r["stores"], r["last_price_date"])
           for r in audit.notice_price_evidence(t).collect()}
    assert got == expect
    candidates = {g for _, g in links}
    per_store = {}
    for p in prices:
        if p["location_id"] is not None and p["gtin"] in candidates:
            per_store.setdefault(p["location_id"], []).append(p)
    expect = {k: (len({p["gtin"] for p in v}), len(v), max(p["observed_on"] for p in v)) for k, v in per_store.items()}
    got = {r["location_id"]: (r["candidate_codes"], r["observations"], r["last_observed"])
           for r in audit.store_recall_exposure(t).collect()}
    assert got == expect


def test_dim_product_matches_brute_force(t):
    cards = {r["gtin"]: r for r in t.catalogue.collect()}
    priced = {r["gtin"] for r in t.prices.select("gtin").collect()}
    linked = {r["gtin"] for r in t.recall_links.select("gtin").collect()}
    got = {r["ProductCode"]: r for r in star.dim_product(t).collect()}
    assert set(got) == set(cards) | priced | linked
    for code, r in got.items():
        c = cards.get(code)
        assert r["InProductCatalogue"] == (c is not None)
        assert r["HasObservedPrice"] == (code in priced) and r["HasRecallCandidate"] == (code in linked)
        if c is None:
            assert (r["ProductNameOriginal"], r["CoverageGroup"], r["MissingName"]) == ("[No source name]", "No product record", False)
            continue
        name = (c["name"] or "").strip(" ")
        assert r["ProductNameOriginal"] == (name or "[No source name]")
        assert r["MissingName"] == (name == "")
        assert r["PackSizeOriginal"] == (c["quantity"] if c["quantity"] is not None else "[Unknown pack size]")
        both, p_only, n_only = c["price_count"] > 0 and c["notice_count"] > 0, c["price_count"] > 0, c["notice_count"] > 0
        group = ("Prices and recall candidates" if both else "Prices only" if p_only
                 else "Recall candidates only" if n_only else "Product record only")
        assert r["CoverageGroup"] == group


def test_star_export_of_a_folder(spark, data_dir, t):
    """The sample holds undated notices: they are exported and fail nothing."""
    folder = os.path.join(data_dir, "sf0.01")
    root = f"{shared_dir(spark)}/star"
    before = set(os.listdir(root.removeprefix("file:"))) if os.path.exists(root.removeprefix("file:")) else set()
    counts = {r["table_name"]: r["row_count"] for r in Q.star_export(spark, folder).collect()}
    assert set(counts) == set(star.STAR_TABLES)
    (new,) = set(os.listdir(root.removeprefix("file:"))) - before
    manifest = spark.read.json(f"{root}/{new}/_manifest").first()
    assert all(r["passed"] for r in manifest["relationships"]) and len(manifest["relationships"]) == 6
    assert t.notices.where("published_at IS NULL").count() > 0
    assert manifest["build_counts"]["catalogue"] == t.products.count() and manifest["build_counts"]["notices"] == counts["DimNotice"]
    assert sum(f["rows"] for f in manifest["files"] if f["table_name"] == "FactPrice") == counts["FactPrice"]


def test_read_jobs_over_a_snapshot_equal_derived_ones(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    path = build_snapshot(spark, Sources.read(spark, folder), f"{scratch}/snapshots", "one").path
    for job in (Q.catalogue_search, Q.product_notices):
        assert _rows(job(spark, folder, snapshot_path=path)) == _rows(job(spark, folder)), job.__name__


def test_category_report_reads_only_notices(spark, data_dir):
    scans = Q.rollup_category(spark, os.path.join(data_dir, "sf0.01")).inputFiles()
    assert {os.path.basename(f) for f in scans} == {"recall_notices.parquet", "category_labels.parquet"}


def test_validation_checks_against_python(spark, data_dir, t):
    from collections import Counter

    got = {r["check_name"]: (r["actual"], r["expected"], r["passed"]) for r in Q.validation_checks(spark, os.path.join(data_dir, "sf0.01")).collect()}
    prices = [(r["gtin"], r["currency"], r["price_per"] or "Unspecified", r["price"]) for r in t.prices.collect()]
    combos = Counter(p[:3] for p in prices)
    chosen = min(combos, key=lambda k: (-combos[k], k))
    values = sorted((p[3] for p in prices if p[:3] == chosen), key=lambda v: (math.isnan(v), v))
    middle = (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2
    names = {r["gtin"]: r["name"] for r in t.products.collect()}
    linked = [r["gtin"] for r in t.recall_links.collect()]
    want = {
        "Catalogue products": len(names), "Price observations": len(prices), "Historical notices": t.notices.count(),
        "Candidate links": len(linked), "All three sources": len(set(linked) & {p[0] for p in prices} & set(names)),
        "Missing names": sum(not n.strip(" ") for n in names.values()), "Mixed prices stay blank": 1,
        "Selected price rows": combos[chosen], "Selected price median": middle, "Mixed monthly medians suppressed": 0,
        "Unmatched codes with prices": len({p[0] for p in prices} - set(names)), "Unmatched codes with recalls": len(set(linked) - set(names)),
    }
    assert got == {k: (v, v, True) for k, v in want.items()}
