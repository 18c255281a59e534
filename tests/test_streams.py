"""Streams fed file by file, out of order and with a restart, against the batch results."""

import os
import shutil

from fixture_sources import PRICES, RECALLS, fixture_sources
from shelfcheck import queries as Q
from shelfcheck import schemas
from shelfcheck.plans.tables import EvidenceTables
from shelfcheck.streaming import notices as notices_stream
from shelfcheck.streaming import prices as prices_stream


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _drop_file(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "_parts", name))
    part = [f for f in os.listdir(os.path.join(folder, "_parts", name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_parts", name, part), os.path.join(folder, name + ".parquet"))


def test_price_stream_out_of_order_with_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # The later correction of id 2 arrives first; the original and the rest follow after a restart.
    first = [PRICES[2], PRICES[5]]
    second = [PRICES[0], PRICES[1], PRICES[3], PRICES[4], PRICES[6], PRICES[1]]
    _drop_file(spark, landing, "price_observations-1", first, schemas.PRICE_OBSERVATIONS)
    log, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    prices_stream.start_price_winners(spark, landing, "price_observations*.parquet", log, ck).awaitTermination()
    _drop_file(spark, landing, "price_observations-2", second, schemas.PRICE_OBSERVATIONS)
    prices_stream.start_price_winners(spark, landing, "price_observations*.parquet", log, ck).awaitTermination()
    got = prices_stream.price_counts_from_log(spark.read.parquet(log))
    assert _rows(got) == _rows(EvidenceTables(fixture_sources(spark)).price_counts)


def test_compaction_between_arrivals(spark, scratch):
    landing, log, merged, ck = (os.path.join(scratch, n) for n in ("landing", "log", "merged", "ck"))
    os.makedirs(landing)
    for k, rows in enumerate(([PRICES[2], PRICES[5]], [PRICES[0], PRICES[1], PRICES[3]], [PRICES[4], PRICES[6], PRICES[1]])):
        _drop_file(spark, landing, f"price_observations-{k}", rows, schemas.PRICE_OBSERVATIONS)
        prices_stream.start_price_winners(spark, landing, "price_observations*.parquet", log, ck).awaitTermination()
        want = _rows(prices_stream.price_counts_from_log(spark.read.parquet(log)))
        during = prices_stream.winner_log(spark, log, merged)  # opened before the compaction
        prices_stream.compact_winners(spark, log, merged)
        after = prices_stream.winner_log(spark, log, merged)
        assert _rows(prices_stream.price_counts_from_log(during)) == _rows(prices_stream.price_counts_from_log(after)) == want
        assert after.count() == after.select("price_id").distinct().count()  # superseded winners are no longer read
    assert want == _rows(EvidenceTables(fixture_sources(spark)).price_counts)


def test_notice_stream_later_version_first(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _drop_file(spark, landing, "recall_notices-1", [RECALLS[1], RECALLS[3]], schemas.RECALL_NOTICES)
    _drop_file(spark, landing, "recall_notices-2", [RECALLS[0], RECALLS[2], RECALLS[4]], schemas.RECALL_NOTICES)
    records, ck = os.path.join(scratch, "records"), os.path.join(scratch, "ck")
    notices_stream.start_notice_records(spark, landing, "recall_notices*.parquet", records, ck).awaitTermination()
    _, links, rejected = notices_stream.current_links(spark.read.parquet(records))
    batch = EvidenceTables(fixture_sources(spark))
    assert _rows(links) == _rows(batch.recall_links)
    assert _rows(rejected) == _rows(batch.recall_rejected)


def _folder_of_part_files(spark, scratch, uploads=()):
    """Every source table as a folder of several part files, as Spark writes it."""
    sources = fixture_sources(spark, uploads)
    for table in schemas.SOURCE_SCHEMAS:
        getattr(sources, table).repartition(3).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    return scratch


def test_notice_stream_reads_folders_of_part_files(spark, scratch):
    folder = _folder_of_part_files(spark, scratch)
    assert _rows(Q.notice_stream_links(spark, folder)) == _rows(Q.recall_links(spark, folder)) != []


def test_correction_stream_reads_folders_of_part_files(spark, scratch):
    folder = _folder_of_part_files(spark, scratch)
    got = Q.price_stream_corrections(spark, folder).select("price_id", "observed_on", "changes")
    assert _rows(got.drop("changes")) == _rows(Q.prices_accepted(spark, folder).select("price_id", "observed_on"))
    assert {r.price_id: r.changes for r in got.collect()}[2] == 1


def test_price_stream_reads_folders_of_part_files(spark, scratch):
    folder = _folder_of_part_files(spark, scratch)
    assert _rows(Q.price_stream_counts(spark, folder)) == _rows(Q.price_counts_by_code(spark, folder)) != []
