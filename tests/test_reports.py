"""Evidence reports against plain-Python versions, over the sample tables."""

import glob
import json
import math
import os
import random
import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime, timezone
from statistics import median

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fixture_sources import PRICES, fixture_sources
from shelfcheck import queries as Q
from shelfcheck import schemas
from shelfcheck.functions.text import STOPWORDS
from shelfcheck.operators.medians import group_medians
from shelfcheck.plans import alerts, audit, changes, disputes, hints, outliers, refresh, register, suggestions
from shelfcheck.plans.snapshot import build_snapshot
from shelfcheck.plans.tables import SNAPSHOT_TABLES, EvidenceTables, PublishedTables, WrittenTables
from shelfcheck.sources.raw import Sources
from shelfcheck.streaming import corrections
from test_streams import _drop_file


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(spark, data_dir, tmp_path_factory, request):
    sources = Sources.read(spark, os.path.join(data_dir, request.param))
    return WrittenTables(spark, sources, str(tmp_path_factory.mktemp("tables")), (*SNAPSHOT_TABLES, "upload_rows"))


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


def _words(name):
    text = unicodedata.normalize("NFKD", name or "").encode("ascii", "ignore").decode().lower()
    return set(re.findall("[a-z]{3,}", text)) - set(STOPWORDS)


def test_products_for_notices_without_codes(t):
    linked = {r.notice_id for r in t.recall_links.collect()}
    brands = defaultdict(set)
    for r in t.product_source.where("gtin is not null").select("gtin", "brand").collect():
        brands[r.gtin] |= {b.strip().lower() for b in (r.brand or "").split(",")} - {""}
    names = {r.gtin: r.name for r in t.products.collect()}
    want = []
    for n in t.notices.collect():
        brand, words = (n.brand or "").strip().lower(), _words(n.name)
        scored = []
        for gtin, name in names.items():
            if n.notice_id not in linked and brand in brands[gtin] and words & _words(name):
                scored.append((-len(words & _words(name)) / len(words | _words(name)), gtin))
        want += [(n.notice_id, g, k + 1, -s, n.name, names[g]) for k, (s, g) in enumerate(sorted(scored)[:5])]
    got = suggestions.codeless_notice_candidates(t.notices, t.recall_links, t.product_source, t.products)
    assert _rows(got) == sorted(want, key=repr)


def test_price_outliers(t, scratch):
    groups = defaultdict(list)
    rows = t.prices.collect()
    for r in rows:
        if math.isfinite(r.price):
            groups[r.gtin, r.currency, r.price_per].append(r.price)
    want = []
    for r in rows:
        held = groups[r.gtin, r.currency, r.price_per]
        middle = median(held) if len(held) >= 3 else None
        ratio = r.price / middle if middle and math.isfinite(r.price) else None
        if not math.isfinite(r.price) or ratio is not None and not 0.1 <= ratio <= 10:
            want.append((r.price_id, len(held), middle, ratio))
    got = outliers.price_outliers(t.prices, f"{scratch}/medians").select("price_id", "group_rows", "median_price", "ratio")
    assert _rows(got) == sorted(want, key=repr)


def test_median_of_a_group_over_many_parts(spark, scratch):
    rng = random.Random(3)
    rows = [("large", rng.randrange(10**9) / 100) for _ in range(20_001)] + [(None, 1.0), (None, 4.0), ("one", 7.5)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "k string, v double")
        got = {r.k: (r.group_rows, r.median_value) for r in group_medians(df, ["k"], "v", f"{scratch}/m").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{scratch}/m").where("k = 'large'").select("part").distinct().count() > 1
    assert got == {"large": (20_001, median(v for k, v in rows if k == "large")), None: (2, 2.5), "one": (1, 7.5)}


def test_alerts_for_uploads_before_the_notice(t):
    notices = {r.notice_id: r for r in t.notices.collect()}
    files = {r.file_id: r for r in t.supplier_files.select("file_id", "received_at").collect()}
    codes = {r.raw_code: r.gtin for r in t.product_source.collect()}
    links = defaultdict(list)
    for r in t.recall_links.collect():
        links[r.gtin].append(r.notice_id)
    want = []
    for r in t.upload_rows.collect():
        digits = r.barcode.zfill(14)
        for n in links.get(digits if len(r.barcode) in (8, 12, 13, 14) else codes.get(r.barcode), []):
            if notices[n].published_at and notices[n].published_at > files[r.file_id].received_at:
                want.append((r.file_id, r.row, n))
    got = alerts.supplier_recall_alerts(t.upload_rows, t.supplier_files, t.recall_links, t.notices)
    assert _rows(got.select("file_id", "row", "notice_id")) == sorted(want, key=repr)


def test_alert_times(spark):
    at = [datetime(2026, 3, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(1, 1, "S", "96385074", "", "L")], "file_id int, row int, sku string, barcode string, name string, batch string")
    files = spark.createDataFrame([(1, "A", at[1])], "file_id int, supplier_name string, received_at timestamp")
    links = spark.createDataFrame([(n, "00000096385074", "b") for n in "abcd"], "notice_id string, gtin string, raw_blocks string")
    notices = spark.createDataFrame([*zip("abc", at, "xxx", "uuu"), ("d", None, "x", "u")], "notice_id string, published_at timestamp, name string, source_url string")
    assert [r.notice_id for r in alerts.supplier_recall_alerts(rows, files, links, notices).collect()] == ["c"]


def test_date_ranges(t):
    days = {"prices": [r.observed_on for r in t.prices.collect()],
            "notices": [r.published_at and r.published_at.date() for r in t.notices.collect()]}
    want = []
    for source, found in days.items():
        dated = [d for d in found if d]
        want.append((source, min(dated), max(dated), len(set(dated)), len(found) - len(dated)))
    assert _rows(audit.evidence_date_ranges(t)) == sorted(want)


def test_catalogue_changes(spark, scratch):
    now = fixture_sources(spark)
    old, _ = changes.sources_around(now, datetime(2026, 3, 2, tzinfo=timezone.utc))
    old = old.replace(product_records=old.product_records.where("code <> '96385074'"))
    before, after = EvidenceTables(old).catalogue, EvidenceTables(now).catalogue
    spread, chocolate = "03017620422003", "00000096385074"
    status = "description_conflict"
    name = "Pâte à tartiner aux noisettes"
    want = [(chocolate, "added", None, "Chocolat noir", None, status, 1, 1)]
    got = _rows(changes.catalogue_changes(before, after))
    assert got == want  # the spread keeps two prices: the correction of id 2 was there before
    back = _rows(changes.catalogue_changes(after, before))
    assert back == [(chocolate, "removed", "Chocolat noir", None, status, None, -1, -1)]
    build_snapshot(spark, old, scratch, "old")
    build_snapshot(spark, now, scratch, "new")
    assert _rows(changes.snapshot_changes(spark, scratch, "old", "new")) == want
    assert _rows(changes.snapshot_changes(spark, scratch, "new", "new")) == []
    without = after.withColumn("price_count", after.price_count - 1).where(after.gtin == spread)
    assert _rows(changes.catalogue_changes(after.where(after.gtin == spread), without)) == [(spread, "changed", name, name, status, status, -1, 0)]


def _document(rows, drop_nulls):
    """The register as text: identifications that are JSON stand as they are."""
    records = []
    for r in rows:
        raw = r.identification_produits
        others = {k: v for k, v in r.asDict().items() if k != "identification_produits" and not (drop_nulls and v is None)}
        try:
            json.loads(raw or "")
        except ValueError:
            raw = json.dumps(raw)
        records.append(json.dumps(others)[:-1] + ', "identification_produits" : ' + raw + "}")
    return "[" + " ,\n".join(records) + "]"


def test_recall_tables_from_the_register(spark, t, scratch):
    rows = t.sources.recall_notices.collect()
    random.Random(5).shuffle(rows)
    with open(f"{scratch}/register.json", "w", encoding="utf-8") as f:
        f.write(_document(rows, drop_nulls=True))
    codes, rejected = defaultdict(list), defaultdict(int)
    for r in t.recall_links.collect():
        codes[r.notice_id].append(r.gtin)
    for r in t.recall_rejected.collect():
        rejected[r.notice_id] += 1
    want = [(r.notice_id, r.version, r.published_at, r.name, sorted(codes[r.notice_id]), rejected[r.notice_id]) for r in t.notices.collect()]
    assert _rows(register.build_recall_tables(spark, f"{scratch}/register.json", f"{scratch}/tables")) == sorted(want, key=repr)
    assert spark.read.parquet(f"{scratch}/tables/recall_links").count() == t.recall_links.count()
    assert spark.read.parquet(f"{scratch}/tables/recall_rejected").count() == t.recall_rejected.count()


@pytest.mark.parametrize("text", ['[{"id": "N1"}', '[{"id": "N1"}] x', '[], []', '[{"numero_version": 01}]', '{"id": "N1"}'])
def test_invalid_register_is_an_error(spark, scratch, text):
    with open(f"{scratch}/register.json", "w") as f:
        f.write(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        register.register_records(spark, f"{scratch}/register.json").collect()


def test_register_values(spark, scratch):
    with open(f"{scratch}/register.json", "w") as f:
        f.write('[{"id":"N1","identification_produits":[4006381333931.0,"a \\" 1.50",12]},{"id":"N2","numero_version":3,"identification_produits":null}]')
    got = {r.id: (r.numero_version, r.identification_produits) for r in register.register_records(spark, f"{scratch}/register.json").collect()}
    assert got == {"N1": (None, '["4006381333931.0","a \\" 1.50",12]'), "N2": (3, None)}
    with open(f"{scratch}/empty.json", "w") as f:
        f.write("[]")
    assert register.build_recall_tables(spark, f"{scratch}/empty.json", f"{scratch}/none").count() == 0


def test_corrections_in_any_order_of_arrival(spark, scratch):
    nan, day = float("nan"), lambda d: date(2026, 1, d)
    # (upload hour or None, code, price, day) of one observation each, in upload order.
    history = {
        1: [(None, 0, 2.0, 5), (1, 0, 2.0, 5), (2, 0, 3.0, 4), (3, 0, 1.5, 5), (4, 0, 1.5, 9)],
        2: [(5, 0, nan, 5), (5, 0, nan, 5), (6, 0, nan, 5)],
        3: [(7, 0, 4.0, 1), (7, 0, 2.0, 1), (8, 1, 0.0, 9), (9, 1, 4.0, 2)],
    }
    codes = ("3017620422003", "96385074")
    rows = []
    for pid, uploads in history.items():
        for hour, code, price, d in uploads:
            r = list(PRICES[0])
            created = None if hour is None else datetime(2026, 3, 1, hour)
            r[0], r[1], r[2], r[4], r[-1] = pid, codes[code], price, day(d), created
            rows.append(tuple(r))
    random.Random(1).shuffle(rows)
    landing, log, ck = (os.path.join(scratch, n) for n in ("landing", "log", "ck"))
    os.makedirs(landing)
    for k, part in enumerate((rows[:6], rows[6:])):  # the second part comes after a restart
        _drop_file(spark, landing, f"price_observations-{k}", part, schemas.PRICE_OBSERVATIONS)
        corrections.start_uploads(spark, landing, "price_observations*.parquet", log, ck).awaitTermination()
    at = lambda hour: datetime(2026, 3, 1, hour)
    want = [(1, 2, at(4), 2.0, 1.5, day(5), day(9)), (2, 0, None, "nan", "nan", day(5), day(5)), (3, 1, at(9), 2.0, 4.0, day(1), day(2))]
    assert _rows(corrections.price_corrections(spark.read.parquet(log))) == want


def test_corrections_end_with_the_accepted_prices(spark, data_dir, t):
    got = Q.price_stream_corrections(spark, t.sources.source_dir).select("price_id", "price", "observed_on")
    assert _rows(got) == _rows(t.prices.select("price_id", "price", "observed_on"))


@pytest.mark.parametrize("cutoff", [datetime(2026, 1, 1, tzinfo=timezone.utc), datetime(2100, 1, 1, tzinfo=timezone.utc)])
def test_refreshed_snapshot_equals_a_full_build(spark, t, scratch, cutoff):
    earlier, later = changes.sources_around(t.sources, cutoff)
    before = build_snapshot(spark, earlier, scratch, "before").path
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{before}/**/*.parquet", recursive=True)}
    result = refresh.refresh_snapshot(spark, before, later, scratch, "after")
    old, new = PublishedTables(spark, before), PublishedTables(spark, result.path)
    for name in ("products", "prices", "locations", "notices", "recall_links", "recall_rejected"):
        assert _rows(getattr(new, name)) == _rows(getattr(t, name)), name
    assert _rows(new.catalogue) == _rows(t.catalogue.select(*new.catalogue.columns))
    assert {f: os.stat(f).st_mtime_ns for f in files} == files
    assert result.counts["catalogue"] == t.products.count() and result.counts["recall_source_records"] == t.sources.recall_notices.count()
    for r in refresh.refresh_summary(old, new).collect():
        assert r.rows_before + r.added - r.removed == r.rows_after == getattr(t, r.table_name).count()
        assert cutoff.year < 2100 or r.added == r.removed == r.changed == 0
        key = refresh.COMPARED[r.table_name][0]
        had, has = ({tuple(x) for x in getattr(s, r.table_name).select(*key).collect()} for s in (old, new))
        assert (r.added, r.removed) == (len(has - had), len(had - has))


def test_notice_revisions(t):
    records, codes = defaultdict(list), defaultdict(set)
    for r in t.notices_flattened.collect():
        records[r.notice_id, r.version].append(r)
    for r in t.recall_blocks.where("routed = 'link'").collect():
        codes[r.notice_id, r.version].add(r.gtin)

    def first(key):
        latest = max((r.published_at for r in records[key] if r.published_at), default=None)
        return min((r for r in records[key] if r.published_at == latest), key=lambda r: (r.raw_identification, r.name is None, r.name or ""))

    want = []
    for key in records:
        before = max((v for n, v in records if n == key[0] and v < key[1]), default=None)
        if before is not None:
            old = (key[0], before)
            want.append((*key, before, first(key).published_at, first(old).name, first(key).name, sorted(codes[key] - codes[old]), sorted(codes[old] - codes[key])))
    assert _rows(disputes.notice_revisions(t.notices_flattened, t.recall_blocks)) == sorted(want, key=repr)


def test_source_record_conflicts(t):
    held, want = defaultdict(list), []
    for r in t.product_source.where("gtin is not null").collect():
        for field in disputes.FIELDS:
            if (r[field] or "").strip():
                held[r.gtin, field].append(r[field])
    kept = {r.gtin: r for r in t.products.collect()}
    for (gtin, field), texts in held.items():
        different = len({x.strip().lower() for x in texts})
        if different > 1:
            want.append((gtin, field, different, sorted(set(texts), key=str.encode), len(texts), kept[gtin][field]))
    assert _rows(disputes.source_record_conflicts(t.product_source, t.products)) == sorted(want, key=repr)


def test_sightings_of_recalled_products(t):
    def day(text):
        try:
            return datetime.strptime(text or "", "%d/%m/%Y").date() if re.fullmatch(r"\d\d/\d\d/\d{4}", text or "") else None
        except ValueError:
            return None

    seen, notices = defaultdict(list), {r.notice_id: r for r in t.notices.collect()}
    for r in t.prices.collect():
        seen[r.gtin].append((r.observed_on, r.location_id))
    want = []
    for r in t.recall_links.collect():
        n = notices[r.notice_id]
        start, end = day(n.sale_start), day(n.sale_end)
        period = sum(start <= d <= end for d, _ in seen[r.gtin]) if start and end else None
        after = [(d, s) for d, s in seen[r.gtin] if n.published_at and d > n.published_at.date()]
        later = (len(after), len({s for _, s in after} - {None}), max((d for d, _ in after), default=None)) if n.published_at else (None,) * 3
        want.append((r.notice_id, r.gtin, period, *later))
    assert _rows(audit.recalled_product_sightings(t)) == sorted(want, key=repr)


def test_corrections_of_mistyped_codes(t):
    def valid(code):
        return sum(int(d) * (1 if k % 2 else 3) for k, d in enumerate(code)) % 10 == 0

    names, want = {r.gtin: r.name for r in t.products.collect()}, []
    for r in t.upload_rows.collect():
        code = r.barcode.zfill(14)
        if not re.fullmatch(r"[0-9]{8}|[0-9]{12,14}", r.barcode) or valid(code):
            continue
        near = []
        for gtin in names:
            off = [k for k in range(14) if gtin[k] != code[k]]
            swapped = len(off) == 2 and off[1] == off[0] + 1 and gtin[off[0]] == code[off[1]] and gtin[off[1]] == code[off[0]]
            if len(off) == 1 or swapped:
                near.append((-len(_words(r.name) & _words(names[gtin])), gtin, "swap" if swapped else "digit"))
        want += [(r.file_id, r.row, g, r.barcode, r.name, names[g], kind, -s, k + 1) for k, (s, g, kind) in enumerate(sorted(near))]
    assert _rows(hints.barcode_corrections(t.upload_rows, t.products)) == sorted(want, key=repr)


def test_batches_named_by_notices(spark):
    # Made-up uploads and notices.
    batches = ["LOT12", "lot  12", "12", "", "a\\Eb", "é1", "x.y"]
    rows = spark.createDataFrame([(1, k, "96385074", b) for k, b in enumerate(batches)], "file_id int, row int, barcode string, batch string")
    gtin = "00000096385074"
    links = spark.createDataFrame([("a", gtin, "96385074 LOT123 | 96385074 Lot 12, x-y"), ("b", gtin, "96385074 (lot12)"), ("c", "0", "LOT12")], "notice_id string, gtin string, raw_blocks string")
    rejected = spark.createDataFrame([("a", "A\\eB"), ("b", "É1"), ("b", "né1"), ("c", "LOT12")], "notice_id string, raw_block string")
    got = {r.batch: (r.notice_count, r.mentioned_in) for r in hints.recall_batch_check(rows, links, rejected).collect()}
    assert got == {"LOT12": (2, ["b"]), "lot  12": (2, ["a"]), "12": (2, ["a"]), "a\\Eb": (2, ["a"]), "é1": (2, ["b"]), "x.y": (2, [])}
