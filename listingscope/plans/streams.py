"""Streaming jobs run over a replay of the recorded file arrivals.

Each query replays the arrival log into watched directories in the shared
work folder, packed into files that each hold many arrived ones (one replay serves every job of a session that only reads it),
runs the stream job with an available-now trigger (every file present is
processed, in arrival order, then the query stops) and returns the table the
job wrote to its own fresh run folder.
"""

from __future__ import annotations

import contextlib
import os
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import with_positions
from ..session import bounded_listing, exists, folder_names, make_dir, remove_made, run_dir
from ..sources.tables import listing_files, listing_rows
from ..streaming import bargains, catalog, replay, report_jobs, text_jobs
from ..streaming.report_jobs import run_to_end
from ..streaming.sources import listing_stream

INCOMING = "incoming"
SECOND = "incoming_b"

# Files admitted per micro-batch where results do not depend on batch
# boundaries (per-file reports, per-file logs).  Each micro-batch has a fixed
# cost, so admitting one file at a time only adds overhead there.
FILES_PER_BATCH = 4096

# State store for state that grows without bound: kept on local disk by
# RocksDB instead of in the JVM heap.
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


@contextlib.contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None = None,
                    large_state: bool = False) -> Iterator[None]:
    """Settings a stream takes with it when it starts.

    A stream runs on a copy of the session made at start, so these only
    need to hold while it starts.  The shuffle width is the number of state
    partitions of a stateful stream, fixed for good by its checkpoint: size
    it to the state, not to the session's batch default.  A micro-batch's
    files are listed by a Spark job when there are many; one task per file
    would cost more than the listing, so the job gets one task per core.
    ``large_state`` keeps the state in RocksDB, for state that only grows or
    is large for a while.  Its rows are not counted, since that looks every
    key up once more with each write.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.shuffle.partitions": str(state_partitions or parallelism),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
    }
    if large_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        settings["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = "false"
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def state_partitions(spark: SparkSession, n: int | None = None):
    """``stream_settings`` with ``n`` state partitions."""
    return stream_settings(spark, n)


def _started(spark: SparkSession, start, partitions: int | None = None, large_state: bool = False):
    """Start a query under ``stream_settings`` and run it to the end."""
    with stream_settings(spark, partitions, large_state):
        query = start()
    return run_to_end(lambda: query)


def _arrivals(spark: SparkSession, folder: str, dirs: tuple[str, ...]) -> DataFrame:
    files = listing_files(spark, folder)
    return files.filter(F.col("watch_dir").isin(*dirs))


# Replays already written in this session, by tables and directories.  A
# stream only reads its watched directories, so jobs over the same arrival
# log can share one replay; each job keeps its own checkpoint and output.
_REPLAYS: dict[tuple, str] = {}


def _tables_version(folder: str) -> tuple:
    stamps = []
    for name in ("listing_files", "listing_rows"):
        path = os.path.join(folder, f"{name}.parquet")
        stamps.append(os.path.getmtime(path) if os.path.exists(path) else None)
    return tuple(stamps)


def _replay_into(spark: SparkSession, folder: str, root: str, dirs: tuple[str, ...], packed: bool = True) -> None:
    (replay.replay_packed if packed else replay.replay)(_arrivals(spark, folder, dirs), listing_rows(spark, folder), root)
    for d in dirs:
        make_dir(spark, os.path.join(root, d))


def _shared_watch(spark: SparkSession, folder: str, dirs: tuple[str, ...], packed: bool = True) -> str:
    """Watched directories holding the replayed files, shared within a session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(folder), dirs, packed,
           _tables_version(folder))
    root = _REPLAYS.get(key)
    if root is None or not all(exists(spark, os.path.join(root, d)) for d in dirs):
        root = os.path.join(run_dir(spark, "replay"), "watch")
        _replay_into(spark, folder, root, dirs, packed)
        _REPLAYS[key] = root
    return root


def _replayed(spark: SparkSession, folder: str, name: str,
              dirs: tuple[str, ...] = (INCOMING,), packed: bool = True) -> tuple[str, str]:
    """``(watch root, run folder)``: replayed files and a fresh folder for outputs."""
    return _shared_watch(spark, folder, dirs, packed), run_dir(spark, name)


def per_file_market_report(spark: SparkSession, folder: str,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The by-neighborhood report of every arriving file, from the per-file stream.

    Files are grouped inside each micro-batch, so each file's report is the
    one a one-file-per-batch stream gives, whatever the admission.
    """
    watch, base = _replayed(spark, folder, "per-file-report")
    out = os.path.join(base, "reports")
    _started(spark, lambda: report_jobs.start_per_file_report(
        spark, os.path.join(watch, INCOMING), out,
        os.path.join(base, "checkpoint"), files_per_batch))
    return _per_file_table(spark, out)


def _per_file_table(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "by_neighborhood")
    if not exists(spark, path):
        return spark.createDataFrame(
            [], "file_name string, neighborhood string, property_count bigint, "
                "avg_price double, avg_price_per_m2 double")
    with bounded_listing(spark):
        table = spark.read.parquet(path)
    return table.select("file_name", "neighborhood", "property_count",
                        "avg_price", "avg_price_per_m2")


def report_stream_restart(spark: SparkSession, folder: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per-file report stream stopped halfway and restarted on its checkpoint.

    The first half of the files (by arrival) is processed, the query stops,
    the rest arrives and the same checkpoint resumes: committed files are
    not reported again.
    """
    base = run_dir(spark, "restart-report")
    root = os.path.join(base, "watch")
    watch = make_dir(spark, os.path.join(root, INCOMING))
    out = os.path.join(base, "reports")
    checkpoint = os.path.join(base, "checkpoint")
    files = _arrivals(spark, folder, (INCOMING,))
    ranked = with_positions(files, ["arrived_at", "file_name"])
    half = files.count() // 2
    rows = listing_rows(spark, folder)
    for part in (ranked.filter(F.col("position") < half),
                 ranked.filter(F.col("position") >= half)):
        replay.replay_packed(part.drop("position"), rows, root)
        _started(spark, lambda: report_jobs.start_per_file_report(
            spark, watch, out, checkpoint, files_per_batch))
    return _per_file_table(spark, out)


def _exact_arrivals(spark: SparkSession, folder: str, batch_log: DataFrame) -> DataFrame:
    """The log with arrival times as recorded; file systems keep them less exactly."""
    files = _arrivals(spark, folder, (INCOMING,)).select("file_name", "arrived_at")
    return batch_log.drop("arrived_at").join(files, "file_name")


def stream_one_file_per_batch(spark: SparkSession, folder: str,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """What each one-file micro-batch holds: ``batch_id, file_name, raw_rows``.

    The arrival stream logs every file it admits, header-only files
    included, with its raw row count.  A file's one-file batch number is its
    position in arrival order, so the stream can admit several files per
    batch and still give each file the number a one-file-per-batch run does.
    """
    watch, base = _replayed(spark, folder, "one-file-batches")
    out = os.path.join(base, "reports")
    _started(spark, lambda: report_jobs.start_per_file_report(
        spark, os.path.join(watch, INCOMING), out,
        os.path.join(base, "checkpoint"), files_per_batch=files_per_batch, reports=False))
    with bounded_listing(spark):
        batch_log = spark.read.parquet(os.path.join(out, report_jobs.BATCH_LOG))
    return report_jobs.arrival_positions(_exact_arrivals(spark, folder, batch_log)).select("batch_id", "file_name", "raw_rows")


def cumulative_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Final by-neighborhood table of the incremental cumulative stream."""
    watch, base = _replayed(spark, folder, "cumulative-report")
    out = os.path.join(base, "reports")
    with state_partitions(spark):
        query = report_jobs.start_cumulative_report(
            spark, os.path.join(watch, INCOMING), out, os.path.join(base, "checkpoint"))
    run_to_end(lambda: query)
    return _report_table(spark, out)


def _report_table(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "by_neighborhood")
    if not exists(spark, path):
        return spark.createDataFrame(
            [], "neighborhood string, property_count bigint, avg_price double, "
                "avg_price_per_m2 double")
    return spark.read.parquet(path).select("neighborhood", "property_count", "avg_price",
                                           "avg_price_per_m2")


def _deleted(files: DataFrame) -> DataFrame:
    """Files deleted by the time the last file arrives."""
    return files.filter(F.col("deleted_at") <= files.select(F.max("arrived_at")).scalar())


def cumulative_report_rescan(spark: SparkSession, folder: str) -> DataFrame:
    """Last report of the rescanning cumulative stream.

    Files deleted by the time the last file arrives are never replayed, so the
    final reread misses them, as a live deployment would.
    """
    base = run_dir(spark, "rescan-report")
    root, out = os.path.join(base, "watch"), os.path.join(base, "reports")
    files = _arrivals(spark, folder, (INCOMING,))
    watch = make_dir(spark, os.path.join(root, INCOMING))
    replay.replay_packed(files.join(_deleted(files), "file_name", "left_anti"), listing_rows(spark, folder), root)
    _started(spark, lambda: report_jobs.start_rescan_report(spark, watch, out, os.path.join(base, "checkpoint")))
    return _report_table(spark, out)


def cumulative_report_present_files(spark: SparkSession, folder: str) -> DataFrame:
    """Last report of the cumulative stream that forgets deleted files without rereading the others.

    All files but the last arrive and are summarised, then some are deleted.
    The last arrival brings the report up to date.
    """
    base = run_dir(spark, "present-files-report")
    root, out = os.path.join(base, "watch"), os.path.join(base, "reports")
    files, rows = _arrivals(spark, folder, (INCOMING,)), listing_rows(spark, folder)
    watch = make_dir(spark, os.path.join(root, INCOMING))
    last = files.agg(F.max_by("file_name", F.struct("arrived_at", "file_name"))).first()[0]
    is_last = F.col("file_name").eqNullSafe(F.lit(last))
    for arriving in (files.filter(~is_last), files.filter(is_last)):
        replay.replay_packed(arriving, rows, root)
        _started(spark, lambda: report_jobs.start_present_files_report(
            spark, watch, out, os.path.join(base, "checkpoint")))
        replay.remove_packed(_deleted(files).filter(~is_last), root)
    return _report_table(spark, out)


def cumulative_report_history(spark: SparkSession, folder: str,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Overall statistics of all rows received, after each arriving file.

    The stream logs each file's mergeable totals; the statistics after each
    file are running sums over that log in arrival order.
    """
    watch, base = _replayed(spark, folder, "report-history")
    out = os.path.join(base, "reports")
    _started(spark, lambda: report_jobs.start_per_file_report(
        spark, os.path.join(watch, INCOMING), out, os.path.join(base, "checkpoint"),
        files_per_batch=files_per_batch, reports=False))
    with bounded_listing(spark):
        batch_log = spark.read.parquet(os.path.join(out, report_jobs.BATCH_LOG))
    return report_jobs.cumulative_history(_exact_arrivals(spark, folder, batch_log))


def _watermarks(spark: SparkSession, folder: str, base: str, dirs: tuple[str, ...]) -> DataFrame:
    """Stored watermarks of the directories' files, which every micro-batch reads."""
    files = _arrivals(spark, folder, dirs)
    rows = listing_rows(spark, folder).join(files.select("file_name"), "file_name", "left_semi")
    path = f"{base}/watermarks-{len(dirs)}"
    text_jobs.file_watermarks(rows, files).write.parquet(path)
    return spark.read.parquet(path)


def _window_counts(spark: SparkSession, folder: str, name: str,
                   dirs: tuple[str, ...], files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    root, base = _replayed(spark, folder, name, dirs)
    out = os.path.join(base, "counts")
    watermarks = _watermarks(spark, folder, base, dirs)
    _started(spark, lambda: text_jobs.start_window_word_counts(
        spark, [os.path.join(root, d) for d in dirs], out, os.path.join(base, "checkpoint"),
        files_per_batch if len(dirs) == 1 else None, watermarks=watermarks), large_state=True)
    return spark.read.parquet(out).select("window_start", "window_end", "word", "count")


def stream_window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Closed sliding-window title word counts of the main directory's stream."""
    return _window_counts(spark, folder, "window-counts", (INCOMING,))


def stream_union_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window counts over the streams of both watched directories, merged."""
    return _window_counts(spark, folder, "union-window-counts", (INCOMING, SECOND))


def live_title_word_counts(spark: SparkSession, folder: str, seconds: float = 10) -> DataFrame:
    """A live view of title words over both watched directories, by the clock.

    The counts go to the console as their windows close, and to the table that
    is returned.  All files but the last to arrive are there at the start; the
    last one comes when the ``seconds`` of a window have passed, which closes
    the windows before it.
    """
    base = run_dir(spark, "live-words")
    root = os.path.join(base, "watch")
    files = _arrivals(spark, folder, (INCOMING, SECOND))
    rows = listing_rows(spark, folder)
    with_rows = files.join(rows.select("file_name"), "file_name", "left_semi")
    last = with_rows.agg(F.max_by("file_name", F.struct("arrived_at", "file_name"))).first()[0]
    watches = [make_dir(spark, os.path.join(root, d)) for d in (INCOMING, SECOND)]
    replay.replay_packed(files.filter(~F.col("file_name").eqNullSafe(F.lit(last))), rows, root)
    out = os.path.join(base, "counts")

    def started(*sink: str):
        counts = text_jobs.live_word_counts(*(listing_stream(spark, watch) for watch in watches))
        return text_jobs.start_append_sink(counts, *sink)

    with stream_settings(spark):
        queries = [started(), started("parquet", out, os.path.join(base, "checkpoint"))]
    try:
        for query in queries:
            query.processAllAvailable()
        time.sleep(seconds + 0.1)
        replay.replay_packed(files.filter(F.col("file_name") == last), rows, root)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    schema = "window_start timestamp, window_end timestamp, word string, count long"
    return spark.read.schema(schema).parquet(out)


def stream_distinct_digit_words(spark: SparkSession, folder: str) -> DataFrame:
    """Digit-bearing words, each emitted once, from the main directory's stream."""
    watch, base = _replayed(spark, folder, "digit-words")
    out = os.path.join(base, "words")
    with stream_settings(spark, large_state=True):
        query = text_jobs.start_distinct_digit_words(
            spark, os.path.join(watch, INCOMING), out, os.path.join(base, "checkpoint"))
    run_to_end(lambda: query)
    return spark.read.parquet(out).select("word")


def stream_listing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed append-only table of every file arriving in either directory."""
    root, base = _replayed(spark, folder, "listing-ingest-stream", (INCOMING, SECOND))
    out = os.path.join(base, "listings")
    _started(spark, lambda: text_jobs.start_listing_ingest(
        spark, os.path.join(root, "{" + INCOMING + "," + SECOND + "}"), out,
        os.path.join(base, "checkpoint")))
    return spark.read.parquet(out)


def stream_listing_catalog(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The current state of every listing, from a catalog updated as files arrive in either directory."""
    root, base = _replayed(spark, folder, "listing-catalog", (INCOMING, SECOND))
    path = os.path.join(base, "catalog")
    _started(spark, lambda: catalog.start_listing_catalog(
        spark, [os.path.join(root, INCOMING), os.path.join(root, SECOND)], path,
        os.path.join(base, "checkpoint"), files_per_batch))
    return catalog.read_listing_catalog(spark, path)


def bargain_alerts(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Listings at less than half of what their neighborhood had cost per m² before, alerted once as files arrive."""
    watch, base = _replayed(spark, folder, "bargains")
    path = os.path.join(base, "bargains")
    _started(spark, lambda: bargains.start_bargain_alerts(
        spark, os.path.join(watch, INCOMING), path, os.path.join(base, "checkpoint"), files_per_batch))
    return bargains.read_alerts(spark, path)


def per_file_report_history(spark: SparkSession, folder: str,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """All five report tables of every arriving file, stacked.

    The last batch runs twice, as after a failure just before its commit, and
    replaces what it wrote the first time.  Batches of fewer files than usual
    need the files one by one, since a packed file goes into a batch as a whole.
    """
    watch, base = _replayed(spark, folder, "per-file-history", packed=files_per_batch >= FILES_PER_BATCH)
    out, checkpoint = os.path.join(base, "reports"), os.path.join(base, "checkpoint")

    def run() -> None:
        _started(spark, lambda: report_jobs.start_per_file_report(
            spark, os.path.join(watch, INCOMING), out, checkpoint, files_per_batch))

    run()
    commits = os.path.join(checkpoint, "commits")
    done = [int(name) for name in folder_names(spark, commits) if name.isdigit()]
    if done:
        for name in (f"{max(done)}", f".{max(done)}.crc"):
            remove_made(spark, os.path.join(commits, name))
        run()
    with bounded_listing(spark):
        tables = {name: spark.read.parquet(os.path.join(out, name))
                  for name in folder_names(spark, out) if name in report_jobs.STACKED or name == report_jobs.BATCH_LOG}
    positions = report_jobs.arrival_positions(_exact_arrivals(spark, folder, tables.pop(report_jobs.BATCH_LOG)))
    return report_jobs.stacked_reports(tables, positions)


def watermark_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the 30 s watermark of the one-file-per-batch title stream ignores."""
    files = _arrivals(spark, folder, (INCOMING,))
    rows = listing_rows(spark, folder).join(files.select("file_name"), "file_name", "left_semi")
    return text_jobs.late_rows(rows, files)


def text_stream_analytics(spark: SparkSession, folder: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The three text streams run side by side on one replay.

    Windowed counts of the main directory, windowed counts of both
    directories merged, and first-seen digit words each run as their own
    query with their own checkpoint and state.  Returns the outputs in one
    table, ``output`` naming the stream.
    """
    root, base = _replayed(spark, folder, "text-streams", (INCOMING, SECOND))
    both = [os.path.join(root, INCOMING), os.path.join(root, SECOND)]
    with stream_settings(spark, large_state=True):
        queries = {
            "window_counts": text_jobs.start_window_word_counts(
                spark, os.path.join(root, INCOMING), os.path.join(base, "window_counts"),
                os.path.join(base, "checkpoint-window"), files_per_batch,
                watermarks=_watermarks(spark, folder, base, (INCOMING,))),
            "union_counts": text_jobs.start_window_word_counts(
                spark, both, os.path.join(base, "union_counts"),
                os.path.join(base, "checkpoint-union"), None,
                watermarks=_watermarks(spark, folder, base, (INCOMING, SECOND))),
            "digit_words": text_jobs.start_distinct_digit_words(
                spark, os.path.join(root, INCOMING), os.path.join(base, "digit_words"),
                os.path.join(base, "checkpoint-digits")),
        }
    for query in queries.values():
        run_to_end(lambda q=query: q)
    counts = [spark.read.parquet(os.path.join(base, name)).select(
        F.lit(name).alias("output"), "window_start", "window_end", "word", "count")
        for name in ("window_counts", "union_counts")]
    words = spark.read.parquet(os.path.join(base, "digit_words")).select(
        F.lit("digit_words").alias("output"), F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"), "word",
        F.lit(None).cast("bigint").alias("count"))
    return counts[0].unionByName(counts[1]).unionByName(words)
