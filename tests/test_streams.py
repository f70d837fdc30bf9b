"""Stream jobs on small arrival logs the tests build.

Each case replays made-up files into a fresh folder, runs the real stream
with an available-now trigger and checks what it wrote.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listingscope.operators import report
from listingscope.operators.clean import clean_listings
from listingscope.plans.streams import state_partitions, stream_settings
from listingscope.streaming import replay, report_jobs, sources
from listingscope.streaming.report_jobs import run_to_end

from .conftest import assert_rows_close, assert_same, spark_rows

FILES = "file_name string, watch_dir string, arrived_at timestamp, deleted_at timestamp"
ROWS = ("file_name string, scraped_at timestamp, title string, price double, location string, "
        "neighborhood string, rooms string, bathrooms string, area_m2 string, publisher string, "
        "url string")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ARRIVAL = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def listing(file_name, seconds, title, price=100.0, neighborhood="Norte", area="10"):
    # Made-up listing line for the tests.
    return (file_name, at(seconds), title, price, "Tunja, Boyaca", neighborhood, "3", "2", area,
            "Agencia", f"https://x.example/casa-en-venta/{seconds}")


def arrivals(spark, names, watch_dir="incoming", deleted=()):
    return spark.createDataFrame(
        [(n, watch_dir, ARRIVAL + dt.timedelta(minutes=i), ARRIVAL + dt.timedelta(days=1)
          if n in deleted else None) for i, n in enumerate(names)], FILES)


def folder():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_per_file_report_logs_header_only_files_and_survives_restart(spark):
    names = ["a.csv", "empty.csv", "b.csv", "c.csv"]
    files = arrivals(spark, names)
    rows = spark.createDataFrame([
        listing("a.csv", 1, "x", 100.0, "Norte", "10"),
        listing("a.csv", 2, "y", 300.0, "NORTE", "10"),
        listing("b.csv", 3, "z", 50.0, "N/A", "10"),
        listing("c.csv", 4, "w", 70.0, "Sur", "7"),
    ], ROWS)
    base = folder()
    root = os.path.join(base, "watch")
    watch = os.path.join(root, "incoming")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    for part in (names[:2], names[2:]):
        replay.replay(files.filter(F.col("file_name").isin(part)), rows, root)
        run_to_end(lambda: report_jobs.start_per_file_report(spark, watch, out, ck, 1))
    batch_log = spark.read.parquet(os.path.join(out, report_jobs.BATCH_LOG))
    assert sorted((r.batch_id, r.file_name, r.raw_rows, r.valid_rows)
                  for r in batch_log.collect()) == [
        (0, "a.csv", 2, 2), (1, "empty.csv", 0, 0), (2, "b.csv", 1, 0), (3, "c.csv", 1, 1)]
    by_n = spark.read.parquet(os.path.join(out, "by_neighborhood"))
    assert sorted((r.file_name, r.neighborhood, r.property_count, r.avg_price)
                  for r in by_n.collect()) == [("a.csv", "norte", 2, 200.0),
                                               ("c.csv", "sur", 1, 70.0)]
    featured = spark.read.parquet(os.path.join(out, "featured"))
    assert featured.filter("file_name = 'c.csv'").count() == 2


def test_replayed_batch_replaces_its_own_output(spark):
    base = folder()
    table = os.path.join(base, "t")
    one = spark.createDataFrame([("a", 1)], "file_name string, n int")
    report_jobs.write_batch_table(one, table, 3)
    report_jobs.write_batch_table(one, table, 3)
    report_jobs.write_batch_table(one, table, 4)
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [
        ("a", 1, 3), ("a", 1, 4)]


def test_cumulative_stream_equals_batch_report(spark, small):
    from listingscope.sources.tables import listing_files, listing_rows
    files = listing_files(spark, small).filter("watch_dir = 'incoming'")
    rows = listing_rows(spark, small)
    base = folder()
    replay.replay(files, rows, os.path.join(base, "watch"))
    out = os.path.join(base, "out")
    with state_partitions(spark, 4):
        query = report_jobs.start_cumulative_report(
            spark, os.path.join(base, "watch", "incoming"), out, os.path.join(base, "ck"))
    run_to_end(lambda: query)
    batch = report.neighborhood_metrics(clean_listings(
        rows.join(files.select("file_name"), "file_name", "left_semi")))
    stream = spark.read.parquet(os.path.join(out, "by_neighborhood"))
    assert_rows_close(spark_rows(stream), spark_rows(batch))


def test_rescan_report_drops_deleted_files(spark):
    names = ["a.csv", "b.csv"]
    files = arrivals(spark, names)
    rows = spark.createDataFrame([listing("a.csv", 1, "x", 100.0, "Norte", "10"),
                                  listing("b.csv", 2, "y", 300.0, "Sur", "10")], ROWS)
    base = folder()
    root = os.path.join(base, "watch")
    replay.replay(files, rows, root)
    assert replay.remove_files(files.filter("file_name = 'b.csv'"), root) == 1
    out = os.path.join(base, "out")
    run_to_end(lambda: report_jobs.start_rescan_report(
        spark, os.path.join(root, "incoming"), out, os.path.join(base, "ck")))
    got = [r.neighborhood for r in spark.read.parquet(os.path.join(out, "by_neighborhood")).collect()]
    assert got == ["norte"]


@pytest.mark.parametrize("write, remove", [(replay.replay, replay.remove_files), (replay.replay_packed, replay.remove_packed)])
def test_summaries_of_present_files_give_the_report_of_a_full_reread(spark, write, remove):
    files = arrivals(spark, ["a.csv", "b b.csv", "c.csv", "empty.csv", "last.csv"])
    rows = spark.createDataFrame([
        listing("a.csv", 1, "cheap", 10.0, "Norte"), listing("a.csv", 2, "x", 90.0, "Sur"),
        listing("b b.csv", 3, "cheapest", 1.0, "Norte"), listing("b b.csv", 4, "dearest", 900.0, "Este"),
        listing("c.csv", 5, "dear", 500.0, "Norte"), listing("c.csv", 6, "also cheap", 10.0, "Sur"),
        listing("last.csv", 7, "y", 50.0, "Norte")], ROWS)
    root, is_last = folder(), "file_name = 'last.csv'"
    watch, outs = os.path.join(root, "incoming"), [os.path.join(root, name) for name in ("merged", "reread")]
    for arriving in (files.filter(f"not {is_last}"), files.filter(is_last)):
        write(arriving, rows, root)
        for start, out in zip((report_jobs.start_present_files_report, report_jobs.start_rescan_report), outs):
            run_to_end(lambda: start(spark, watch, out, f"{out}-checkpoint"))
        remove(files.filter("file_name = 'b b.csv'"), root)
    for table in ("by_neighborhood", "overall", "price_range", "top_neighborhoods", "featured"):
        merged, reread = (spark.read.parquet(os.path.join(out, table)) for out in outs)
        assert merged.columns == reread.columns and merged.count() > 0
        assert_rows_close(spark_rows(merged), spark_rows(reread))
    titles = [r.title for r in spark.read.parquet(os.path.join(outs[0], "featured")).orderBy("kind").collect()]
    assert titles == ["also cheap", "dear"]


@pytest.mark.parametrize("value", ['a "b", c', "", "line\nbreak", " x "])
def test_replayed_csv_field_reads_back(spark, value):
    line = replay.csv_lines([(value,) + (None,) * 9])
    path = os.path.join(folder(), "one.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(line)
    from listingscope.schema import TIMED_LISTING_SCHEMA
    from listingscope.sources.csv_files import read_listing_csv
    got = read_listing_csv(spark, path, TIMED_LISTING_SCHEMA).collect()
    assert got[0].title == value


def test_text_streams_run_side_by_side(spark, small):
    from listingscope.plans import streams
    got = streams.text_stream_analytics(spark, small)
    outputs = {r.output: r["count"] for r in got.groupBy("output").count().collect()}
    assert set(outputs) == {"window_counts", "union_counts", "digit_words"}
    # The merged stream sees every file the main-directory stream sees.
    assert outputs["union_counts"] >= outputs["window_counts"]


@pytest.mark.parametrize("name", ["per_file_market_report", "report_stream_restart", "stream_one_file_per_batch",
                                  "cumulative_report_history", "cumulative_report_rescan"])
def test_replayed_stream_matches_expected_sql(spark, small, name):
    from listingscope.plans import streams, streams_sql
    assert_same(getattr(streams, name)(spark, small), small, getattr(streams_sql, f"{name.upper()}_SQL"))


def test_report_on_present_files_replays_packed_files(spark, small, monkeypatch):
    from listingscope.plans import streams, streams_sql
    monkeypatch.delattr(replay, "replay_files")  # which writes one file for each logged one
    assert_same(streams.cumulative_report_present_files(spark, small), small, streams_sql.CUMULATIVE_REPORT_RESCAN_SQL)


def test_packed_files_read_as_the_files_in_them(spark):
    texts = [None, "", "a\rb", 'say "x", y\n', " Casa ", "\\"]
    names = ["a.csv", "b b.csv", "c.csv", "empty.csv"]
    rows = spark.createDataFrame([listing(names[i % 3], i, text) for i, text in enumerate(texts)], ROWS)
    files, base = arrivals(spark, names), folder()
    replay.replay_packed(files, rows, base, lines_per_pack=2)
    packed = [n for n in os.listdir(os.path.join(base, "incoming")) if n.endswith(".csv")]
    assert 1 < len(packed) <= len(names)
    got = sources.read_arrived_files(spark, [os.path.join(base, "incoming")], empty_files=True)
    lines = got.filter("has_line").select(rows.columns)
    assert sorted(map(repr, lines.collect())) == sorted(map(repr, rows.collect()))
    assert {tuple(r) for r in got.select("file_name", "arrived_at").collect()} == {
        tuple(r) for r in files.select("file_name", "arrived_at").collect()}


def test_stream_takes_packed_files_in_arrival_order(spark):
    names = [f"{i}.csv" for i in (3, 1, 2, 0)]
    rows = spark.createDataFrame([listing(name, i, "Casa") for i, name in enumerate(names)], ROWS)
    base = folder()
    for part in (names[:2], names[2:]):
        replay.replay_packed(arrivals(spark, names).filter(F.col("file_name").isin(part)), rows, base, lines_per_pack=1)
    batches = []
    query = (sources.listing_stream(spark, os.path.join(base, "incoming"), max_files_per_trigger=1).writeStream
             .foreachBatch(lambda batch, _: batches.append([r.file_name for r in batch.select("file_name").collect()]))
             .trigger(availableNow=True).option("checkpointLocation", os.path.join(base, "checkpoint")).start())
    run_to_end(lambda: query)
    assert [name for batch in batches for name in batch] == names


def test_large_state_is_written_without_looking_up_each_key_to_count_it(spark):
    counting = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    before = spark.conf.get(counting, None)
    with stream_settings(spark, large_state=True):
        assert spark.conf.get(counting) == "false"
    assert spark.conf.get(counting, None) == before
