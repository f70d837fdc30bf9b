"""Market report streams: per file, cumulative, and cumulative by rescan.

Every job keeps a checkpoint, so after a restart the files already
committed are not processed again.  ``foreachBatch`` is at-least-once: a
batch can be replayed after a failure.  Each batch therefore writes its
tables with dynamic partition overwrite on ``batch_id``; a replayed batch
replaces its own output instead of adding to it.

Report tables are written under ``<out>/<table>``, where the tables are the
five of ``operators.report.report_tables`` plus ``batches``, the log of what
each batch held.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import report
from ..operators.clean import clean_listings, guarded_area, is_valid
from ..operators.ordered import with_positions, with_running
from ..schema import TIMED_LISTING_SCHEMA
from ..session import exists
from .sources import PACK_SUFFIX, arrival_stream, file_name_of, listing_stream, read_arrived_files, without_removed

log = logging.getLogger(__name__)

BATCH_LOG = "batches"
FILE_SUMMARIES = "file_summaries"
# What a market report needs of a row.
REPORT_COLUMNS = ["title", "price", "neighborhood", "area_m2", "publisher"]
# Order in which a stream takes files: modification (arrival) time, then name.
ARRIVAL_ORDER = ["arrived_at", "file_name"]


def write_batch_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows into its own ``batch_id=`` folder of the table.

    Overwriting just that folder makes a replayed batch replace its earlier
    output; reading the table folder gives ``batch_id`` back as a column.
    """
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={int(batch_id)}"))


def batch_files(batch: DataFrame) -> list[tuple[str, object]]:
    """``(path, modification time)`` of the files one arrival batch holds."""
    return [(r.path, r.modificationTime)
            for r in batch.select("path", "modificationTime").collect()]


def file_totals(rows: DataFrame) -> DataFrame:
    """Per file: arrival time, raw rows, valid rows and the sums of the valid rows.

    Header-only files may have a row that ``has_line`` marks as none.  The sums are mergeable, so statistics over any set of files (all files
    so far, say) follow from this log without rereading a file.
    """
    valid = is_valid()
    price = F.col("price").cast("double")
    area = guarded_area(F.col("area_m2"))
    return rows.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.when(F.col("has_line"), 1)).alias("raw_rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.sum(F.when(valid, price)).alias("price_sum"),
        F.sum(F.when(valid, area)).alias("area_sum"),
        F.sum(F.when(valid, price / area)).alias("price_per_m2_sum"),
    )


class PerFileReport:
    """``foreachBatch`` function: the market report of each file over its own rows.

    The rows are grouped by file inside the batch, so a batch holding
    several files still reports on each file alone, exactly as one file per
    batch would; admitting more files per batch only saves batch overhead.
    Every batch logs its files, header-only files included, with arrival
    time, raw and valid row counts, the valid rows' sums and the processing
    time.  Files with no valid rows get no report.
    """

    def __init__(self, out: str, reports: bool = True,
                 schema=TIMED_LISTING_SCHEMA):
        self.out = out
        self.reports = reports
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = None
        if "path" in batch.columns:
            # An arrival batch: file metadata only; read the files' rows once.
            files = batch_files(batch)
            if not files:
                return
            batch = read_arrived_files(spark, [p for p, _ in files], self.schema, empty_files=True)
            # Packed files name the files in them, header-only ones included.
            plain = [(file_name_of(p), t) for p, t in files if not p.endswith(PACK_SUFFIX)]
            if plain:
                names = spark.createDataFrame(plain, "file_name string, logged_at timestamp")
        else:
            # A row batch: its rows carry their file; header-only files are absent.
            batch = batch.withColumn("has_line", F.lit(True))
        rows = batch.select("file_name", "arrived_at", "has_line", *REPORT_COLUMNS)
        if not self.reports:
            self._log_files(rows, names, batch_id)
            return
        rows = rows.cache()
        try:
            self._log_files(rows, names, batch_id)
            self._report(rows.filter("has_line"), batch_id)
        finally:
            rows.unpersist()

    def _log_files(self, rows: DataFrame, names: DataFrame | None, batch_id: int) -> None:
        entries = file_totals(rows)
        if names is not None:
            entries = (entries.join(names, "file_name", "full")
                       .withColumn("arrived_at", F.coalesce("logged_at", "arrived_at")))
        entries = entries.select(
            "file_name", "arrived_at",
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
            "price_sum", "area_sum", "price_per_m2_sum",
            F.current_timestamp().alias("processed_at"))
        write_batch_table(entries, os.path.join(self.out, BATCH_LOG), batch_id)

    def _report(self, rows: DataFrame, batch_id: int) -> None:
        clean = clean_listings(rows, keep=["file_name"])
        summary = report.neighborhood_summary(clean, by=["file_name"]).cache()
        try:
            if summary.isEmpty():
                return
            for name, table in report.report_tables(summary, by=["file_name"]).items():
                write_batch_table(table, os.path.join(self.out, name), batch_id)
        finally:
            summary.unpersist()


def start_per_file_report(spark: SparkSession, watch: str, out: str, checkpoint: str,
                          files_per_batch: int = 1, reports: bool = True,
                          available_now: bool = True,
                          log_empty_files: bool = True) -> StreamingQuery:
    """Start the per-file report stream over the directory ``watch``.

    With ``log_empty_files`` the stream watches file arrivals, so the batch
    log names header-only files too, and reads each batch's files itself.
    Without it the stream reads rows directly, saving that second read;
    header-only files, which have no report anyway, are then not logged.
    """
    stream = (arrival_stream(spark, watch, files_per_batch) if log_empty_files
              else listing_stream(spark, watch, max_files_per_trigger=files_per_batch))
    writer = (stream.writeStream.foreachBatch(PerFileReport(out, reports))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_report_tables(tables: dict[str, DataFrame], out: str) -> None:
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(out, name))


class CumulativeReport:
    """``foreachBatch`` function for the complete-mode neighborhood summary.

    Each batch receives the whole summary so far (one row per
    neighborhood) and rewrites the five tables from it; a summary with no
    rows (no valid listing yet) writes nothing.
    """

    def __init__(self, out: str):
        self.out = out

    def __call__(self, summary: DataFrame, batch_id: int) -> None:
        summary = summary.cache()
        try:
            if summary.isEmpty():
                return
            write_report_tables(report.report_tables(summary), self.out)
        finally:
            summary.unpersist()


def start_cumulative_report(spark: SparkSession, watch: str, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Incremental cumulative report: state grows with neighborhoods, not rows.

    The summary's parts are mergeable (counts, sums, extreme rows), so the
    stream keeps one state row per neighborhood and never rereads a file.
    """
    rows = listing_stream(spark, watch)
    summary = report.neighborhood_summary(clean_listings(rows))
    writer = (summary.writeStream.outputMode("complete")
              .foreachBatch(CumulativeReport(out)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class RescanReport:
    """``foreachBatch`` function that rereads the whole directory on arrival.

    Deleted files drop out of the next report, which the incremental job
    cannot do, at the price of reading everything on every batch.  A failed
    read is logged and that report is skipped.
    """

    def __init__(self, watch: str, out: str, schema=TIMED_LISTING_SCHEMA):
        self.watch = watch
        self.out = out
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        try:
            rows = without_removed(read_arrived_files(spark, [self.watch], self.schema, stored_in=True), self.watch)
            summary = report.neighborhood_summary(clean_listings(rows)).cache()
            summary.count()
        except Exception as exc:
            log.warning("skipping report of batch %s: cannot read %s: %s",
                        batch_id, self.watch, exc)
            return
        try:
            if summary.isEmpty():
                return
            write_report_tables(report.report_tables(summary), self.out)
        finally:
            summary.unpersist()


def start_rescan_report(spark: SparkSession, watch: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    stream = arrival_stream(spark, watch)
    writer = (stream.writeStream.foreachBatch(RescanReport(watch, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class PresentFilesReport:
    """``foreachBatch`` function: a report over the files still in the directory, without rereading them.

    Each batch stores a summary of every file that it brings.  The report
    merges the stored summaries of the files that are there now, so a deleted
    file drops out at the next arrival and no file is read twice.  The same
    goes for files deleted from packed ones.
    """

    def __init__(self, watch: str, out: str, schema=TIMED_LISTING_SCHEMA):
        self.watch = watch
        self.out = out
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Only the directory is listed; the files stay closed.
        name = F.element_at(F.split("path", "/"), -1)
        present = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(self.watch)
        present = present.select("path", F.url_decode(name).alias("stored_in"))
        paths = [row.path for row in batch.join(present, "path", "left_semi").select("path").collect()]
        stored = os.path.join(self.out, FILE_SUMMARIES)
        if paths:
            by = ["file_name", "stored_in"]
            rows = read_arrived_files(spark, paths, self.schema, stored_in=True)
            write_batch_table(report.neighborhood_summary(clean_listings(rows, keep=by), by=by), stored, batch_id)
        if not exists(spark, stored):
            return
        summaries = spark.read.parquet(stored).join(present.select("stored_in"), "stored_in", "left_semi")
        merged = report.merged_summaries(without_removed(summaries, self.watch)).cache()
        try:
            write_report_tables(report.report_tables(merged), self.out)
        finally:
            merged.unpersist()


def start_present_files_report(spark: SparkSession, watch: str, out: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Cumulative report that forgets deleted files and reads each file once."""
    writer = (arrival_stream(spark, watch).writeStream.foreachBatch(PresentFilesReport(watch, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrival_positions(batch_log: DataFrame) -> DataFrame:
    """The log with ``batch_id`` replaced by each file's position in arrival order.

    Files are numbered from 0 by arrival time, then name: the micro-batch
    number each file gets when the stream admits one file per batch.  The
    numbering does not depend on how many files the logging stream admitted
    per batch, and is computed without gathering the log in one task.
    """
    return with_positions(batch_log.drop("batch_id"), ARRIVAL_ORDER, name="batch_id")


# Report tables as they are stacked: name in the stack, and order of a file's rows.
STACKED = {
    "by_neighborhood": ("neighborhoods", ["-property_count", "neighborhood"]),
    "overall": ("overall", ["1"]),
    "price_range": ("price_range", ["1"]),
    "top_neighborhoods": ("top_neighborhoods", ["rank"]),
    "featured": ("featured", ["kind"]),
}
STACK_COLUMNS = ("neighborhood string, property_count long, total_properties long, avg_price double, avg_area_m2 double, "
                 "avg_price_per_m2 double, min_price double, max_price double, price_range double, title string, "
                 "price double, area_m2 double, publisher string, price_per_m2 double")


def stacked_reports(tables: dict[str, DataFrame], positions: DataFrame) -> DataFrame:
    """The five tables of per-file reports as one: ``batch_id, processed_at, report, rank`` and all their columns.

    ``positions`` gives each file's ``batch_id`` and ``processed_at``.  Columns that a report lacks are null.
    """
    spark = positions.sparkSession
    stack = spark.createDataFrame([], f"file_name string, report string, rank int, {STACK_COLUMNS}")
    for name, table in tables.items():
        report_name, order = STACKED[name]
        rank = F.row_number().over(Window.partitionBy("file_name").orderBy(*map(F.expr, order))).cast("int")
        table = table.withColumn("rank", rank).withColumn("report", F.lit(report_name))
        stack = stack.unionByName(table.select(*(c for c in stack.columns if c in table.columns)), allowMissingColumns=True)
    return stack.join(positions.select("file_name", "batch_id", "processed_at"), "file_name").select(
        "batch_id", "processed_at", *stack.columns[1:])


def cumulative_history(batch_log: DataFrame) -> DataFrame:
    """Overall statistics of all files received up to and including each file.

    ``batch_id`` numbers the files from 0 in arrival order (arrival time,
    then name), which is the batch number a one-file-per-batch stream gives
    them.  Files with no rows, or with no clean rows so far, give no row.
    The running sums are a distributed prefix scan over the log.
    """
    running = with_running(batch_log.drop("batch_id"), ARRIVAL_ORDER, {
        "n": ("valid_rows", "sum"),
        "price_total": ("price_sum", "sum"),
        "area_total": ("area_sum", "sum"),
        "price_per_m2_total": ("price_per_m2_sum", "sum"),
    }, position="batch_id")
    return (running.filter((F.col("raw_rows") > 0) & (F.col("n") > 0))
            .select("batch_id", "file_name",
                    F.col("n").cast("bigint").alias("total_properties"),
                    (F.col("price_total") / F.col("n")).alias("avg_price"),
                    (F.col("area_total") / F.col("n")).alias("avg_area_m2"),
                    (F.col("price_per_m2_total") / F.col("n")).alias("avg_price_per_m2")))


def run_to_end(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with an available-now trigger and wait until it stops."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query
