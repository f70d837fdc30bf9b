"""Replay an arrival log of listing CSV files into watched directories.

The arrival log (``listing_files``) says which file arrived in which watched
directory and when; the rows table (``listing_rows``) holds each file's
lines.  Replaying writes every logged file, in CSV as the crawler writes it,
into ``<root>/<watch_dir>/<file_name>`` and sets its modification time from
the arrival time, so a stream job over the directories takes the files in
arrival order (ties by file name).  This lets the streaming jobs be run, or
backfilled, from a recorded log.

Files are written by the executors: rows are hash-partitioned and sorted by
file, and each task streams through its partition writing one file after
another, so a file's lines are written by one task and no task holds more
than the file it is writing.  A file is first written
under a hidden name and then renamed, so a running stream never sees half a
file.  The target must be a shared file system path that supports
modification times (a POSIX mount); header-only files are written with just
their header line.

A long log has far more files than lines worth opening a file for.
``replay_packed`` writes the same lines into packed files of many arrived
files each, which the listing streams read as they read the files themselves.
"""

from __future__ import annotations

import math
import os
import sys
import time
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import RECORD_COLUMNS, SCRAPED_AT_FORMAT
from ..session import folder_names, move_made, remove_made
from ..sources.csv_files import CSV_OPTIONS
from .sources import PACK_FIELDS, PACK_SUFFIX, REMOVED_FILES

# Columns of a replayed file: the record, then the scrape time of the line.
FILE_COLUMNS = RECORD_COLUMNS + ["scraped_at"]

# Lines of a packed file: some ten MB, which one task reads.
LINES_PER_PACK = 100_000

# All text is quoted, since Spark's writer leaves a lone carriage return bare;
# the null marker is the one that readers of listing files take for null.
PACK_OPTIONS = {**CSV_OPTIONS, "quoteAll": "true", "nullValue": "\u0000", "emptyValue": ""}


def _quoted(text: str | None) -> str:
    """One CSV field: empty for null, quoted when needed, quotes doubled.

    An empty text is written as ``""`` so that it reads back as empty, not
    null; text with a comma, quote or line break is quoted.
    """
    if text is None:
        return ""
    if text == "" or any(ch in text for ch in ',"\n\r'):
        return '"' + text.replace('"', '""') + '"'
    return text


def csv_lines(records: list[tuple]) -> str:
    """Header and records as CSV lines."""
    lines = [",".join(FILE_COLUMNS)]
    lines += [",".join(_quoted(v) for v in record) for record in records]
    return "\n".join(lines) + "\n"


def _text(value) -> str | None:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    return str(value)


def mounted_path(path: str) -> str:
    """The path as Python's file calls take it, from a plain path or a ``file:`` URI."""
    if path.startswith("/"):
        return path
    parts = urlsplit(path)
    if parts.scheme != "file":
        raise ValueError(f"replayed files need a mounted folder, which keeps modification times: {path}")
    return unquote(parts.path)


class _FileWriter:
    """Writes one replayed file: hidden name first, then time and rename."""

    def __init__(self, root: str, name: str, watch_dir: str, mtime_ms: int):
        folder = os.path.join(mounted_path(root), watch_dir)
        os.makedirs(folder, exist_ok=True)
        self.target = os.path.join(folder, name)
        self.hidden = os.path.join(folder, f".{name}.partial")
        self.name = name
        self.mtime_ns = int(mtime_ms) * 1_000_000
        self.records: list[tuple] = []

    def close(self) -> tuple[str, int]:
        with open(self.hidden, "w", encoding="utf-8", newline="") as handle:
            handle.write(csv_lines(self.records))
        os.utime(self.hidden, ns=(self.mtime_ns, self.mtime_ns))
        os.replace(self.hidden, self.target)
        return self.name, len(self.records)


def _write_partitions(root: str):
    """Write the files of one partition, whose rows arrive clustered by file."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: list[tuple[str, int]] = []
        current: _FileWriter | None = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if current is None or row.file_name != current.name:
                    if current is not None:
                        done.append(current.close())
                    current = _FileWriter(root, row.file_name, row.watch_dir, row.mtime_ms)
                if pd.notna(row.line_present):
                    current.records.append(tuple(_text(getattr(row, c)) for c in FILE_COLUMNS))
        if current is not None:
            done.append(current.close())
        yield pd.DataFrame(done, columns=["file_name", "rows"])
    return write


def arrival_order(files: DataFrame) -> DataFrame:
    """Files with ``mtime_ms``: arrival time in ms, ties spread by file name.

    File systems keep modification times in milliseconds.  Files arriving
    in the same millisecond get consecutive milliseconds in arrival, then
    name, order; the window only groups the files of one millisecond.
    """
    ms = F.unix_millis("arrived_at")
    tie = F.row_number().over(Window.partitionBy(ms).orderBy("arrived_at", "file_name")) - 1
    return files.withColumn("mtime_ms", ms + tie)


def _lines(rows: DataFrame) -> DataFrame:
    """Every value as its CSV text: a double's text parses back to the same
    value (NaN and infinities included) and null stays null."""
    return rows.select("file_name", *[F.col(c).cast("string").alias(c) for c in RECORD_COLUMNS],
                       F.date_format("scraped_at", SCRAPED_AT_FORMAT).alias("scraped_at"),
                       F.lit(1).alias("line_present"))


def replay_files(files: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """Write every file of ``files`` under ``root``; returns ``file_name, rows``.

    ``files`` needs ``file_name, watch_dir, arrived_at``; ``rows`` needs
    ``file_name``, ``scraped_at`` and the nine record columns.  Lazy: run an
    action on the result to write.
    """
    ordered = arrival_order(files.select("file_name", "watch_dir", "arrived_at"))
    joined = ordered.join(_lines(rows), "file_name", "left")
    clustered = joined.repartition("file_name").sortWithinPartitions("file_name")
    return clustered.mapInPandas(_write_partitions(root), "file_name string, rows long")


def replay(files: DataFrame, rows: DataFrame, root: str) -> int:
    """Write the files now; returns the number of rows written."""
    written = replay_files(files, rows, root).agg(F.sum("rows").alias("rows")).first()
    return int(written["rows"] or 0)


def replay_packed(files: DataFrame, rows: DataFrame, root: str, lines_per_pack: int = LINES_PER_PACK) -> None:
    """Write the lines of all ``files`` under ``root`` now, in packed files of about ``lines_per_pack`` lines.

    Packed files follow each other in arrival order, also by modification
    time, and hold whole files.  Any storage that Spark writes to will do.
    """
    spark = files.sparkSession
    names = [field.name for field in PACK_FIELDS]
    lines = files.select("file_name", "watch_dir", "arrived_at").join(_lines(rows), "file_name", "left")
    packs = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / lines_per_pack))
    hidden = f"{root}/.packing-{uuid.uuid4().hex}"
    (lines.repartitionByRange(packs, "arrived_at", "file_name")
     .select("watch_dir", *FILE_COLUMNS, F.col("file_name").alias(names[0]),
             F.date_format("arrived_at", SCRAPED_AT_FORMAT).alias(names[1]), F.col("line_present").isNotNull().alias(names[2]))
     .write.partitionBy("watch_dir").options(**PACK_OPTIONS).csv(hidden))
    now = time.time_ns() // 1_000_000
    for folder in folder_names(spark, hidden):
        if folder.startswith("watch_dir="):
            # Spark numbers the parts in the order of their ranges.
            for number, part in enumerate(sorted(n for n in folder_names(spark, f"{hidden}/{folder}") if n.startswith("part-"))):
                target = f"{root}/{unquote(folder.partition('=')[2])}/{part.removesuffix('.csv')}{PACK_SUFFIX}"
                move_made(spark, f"{hidden}/{folder}/{part}", target, now + number)
    remove_made(spark, hidden)


def remove_packed(files: DataFrame, root: str) -> None:
    """Delete files (``watch_dir, file_name``) from packed ones, which stay as they are.

    Their names are stored beside the packed files, and reports on present
    files leave them out.  A log names every file once, so a deleted name stays deleted.
    """
    for (folder,) in files.select("watch_dir").distinct().collect():
        (files.filter(F.col("watch_dir") == folder).select("file_name")
         .write.mode("append").parquet(f"{root}/{folder}/{REMOVED_FILES}"))


def remove_files(files: DataFrame, root: str) -> int:
    """Delete replayed files (``watch_dir, file_name``) in Spark tasks; returns how many there were."""
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = [os.path.join(mounted_path(root), *names) for names in zip(batch["watch_dir"], batch["file_name"])]
            present = [path for path in paths if os.path.exists(path)]
            for path in present:
                os.remove(path)
            yield pd.DataFrame({"removed": [len(present)]})

    removed = files.select("watch_dir", "file_name").mapInPandas(remove, "removed long")
    return removed.agg(F.sum("removed")).first()[0] or 0


cloudpickle.register_pickle_by_value(sys.modules[__name__])
