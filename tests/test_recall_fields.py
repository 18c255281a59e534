"""Recall field rules against direct Python statements (json, datetime)."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shelfcheck.functions.recall import identification_text, parse_publication_time


def python_identification(raw):
    if raw is None:
        return ""
    try:
        value = json.loads(raw)
    except ValueError:
        return raw
    if value is None:
        return ""
    if isinstance(value, list):
        return " ".join(str(v) for v in value)
    return str(value)


def test_identification_text(spark):
    cases = [None, "null", "[]", '["3000000033258", "LOT1", " |3012345678905"]', '[null, true, false, 12, "x"]',
             "3000000106952", '"0300 LOT |x"', "not json |y", '["\\u00a0barquette", "|\\t300"]']
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    got = [r[0] for r in df.select(identification_text(F.col("c"))).collect()]
    assert got == [python_identification(c) for c in cases]


def python_time(text):
    if not text:
        return None
    import re
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?", text)
    if not m:
        return None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    try:
        base = datetime.fromisoformat(f"{m.group(1)}T{m.group(2) or '00:00:00'}.{frac}")
    except ValueError:
        return None
    off = m.group(4)
    if off and off != "Z":
        base = base.replace(tzinfo=datetime.fromisoformat("2000-01-01T00:00:00" + off).tzinfo).astimezone(timezone.utc).replace(tzinfo=None)
    return base


def test_publication_time(spark):
    cases = [None, "", "2026-09-30T07:58:38+01:00", "2024-03-14T16:58:29.135+00:00", "2026-09-30", "2022-06-23T07:34:01Z",
             "16/04/2024", "free text", "2024-13-45", "2024-03-14T16:58:29.1234567-02:30", "2021-01-01T00:30:00+02:00"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    got = [r[0] for r in df.select(parse_publication_time(F.col("c"))).collect()]
    assert got == [python_time(c) for c in cases]


def test_publication_time_ignores_session_zone(spark):
    from shelfcheck.functions.recall import utc_date

    df = spark.createDataFrame([("2024-02-01T00:30:00+01:00",), ("2024-02-01",)], "c string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        parsed = parse_publication_time(F.col("c"))
        rows = df.select(F.unix_micros(parsed).alias("m"), utc_date(parsed).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    want = [datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc), datetime(2024, 2, 1, tzinfo=timezone.utc)]
    assert [r["m"] for r in rows] == [int((w - epoch).total_seconds()) * 1_000_000 for w in want]
    assert [str(r["d"]) for r in rows] == ["2024-01-31", "2024-02-01"]


def test_text_after_a_json_value_and_numbers_stay_as_written(spark):
    from pyspark.sql import functions as F

    from shelfcheck.functions.recall import identification_text

    cases = {
        "3017620422003 LOT A | 96385074": "3017620422003 LOT A | 96385074", '"abc" | 96385074': '"abc" | 96385074', "12 pieces": "12 pieces",
        "[1] x": "[1] x", "true x": "true x", "null x": "null x", "1, 2": "1, 2", "12.50": "12.50", "1e3": "1e3", '[12.50, "a 1e3", 1e3, null, true]': "12.50 a 1e3 1e3 None True",
        '"a \\"7\\" b"': 'a "7" b', "null": "", "true": "True", "0096385074": "0096385074", '["x"],"end of field"': '["x"],"end of field"',
    }
    rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", identification_text(F.col("raw")).alias("text")).collect()
    assert {r["raw"]: r["text"] for r in rows} == cases
