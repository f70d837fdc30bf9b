"""Streaming sources over watched directories of listing CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TIMED_LISTING_SCHEMA
from ..session import exists
from ..sources.csv_files import READ_OPTIONS


# A century: no file is too old to be taken.
ANY_AGE = "36500d"

# A packed file holds the lines of many arrived files.  Its name ends so, and
# its lines also tell which file they came from and when that arrived.  A file
# with just a header has one line, which is marked as none of its own.
PACK_SUFFIX = ".packed.csv"
PACK_FIELDS = [
    T.StructField("packed_file", T.StringType()),
    T.StructField("packed_at", T.TimestampType()),
    T.StructField("packed_line", T.BooleanType()),
]

# Folder in a watched directory, hidden from its readers, that names the files
# deleted from packed ones.
REMOVED_FILES = "_removed/names"

# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _with_files(rows: DataFrame, schema: T.StructType, empty_files: bool, stored_in: bool = False) -> DataFrame:
    """Rows with their file's name and arrival time, from plain and packed files alike."""
    name = F.col("_metadata.file_name")
    packed = name.endswith(PACK_SUFFIX)
    told = rows.select(
        *schema.fieldNames(), F.when(packed, F.col("packed_file")).otherwise(name).alias("file_name"),
        F.when(packed, F.col("packed_at")).otherwise(F.col("_metadata.file_modification_time")).alias("arrived_at"),
        (~packed | F.col("packed_line")).alias("has_line"), *([name.alias("stored_in")] if stored_in else []))
    return told if empty_files else told.filter("has_line").drop("has_line")


def _packable(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + PACK_FIELDS)


def listing_stream(spark: SparkSession, path: str, schema: T.StructType = TIMED_LISTING_SCHEMA,
                   max_files_per_trigger: int | None = None,
                   max_file_age: str = ANY_AGE) -> DataFrame:
    """Rows of listing files as they arrive, with ``file_name`` and ``arrived_at``.

    Packed files give the rows, names and times of the files in them.

    Files are taken in modification-time order.  With
    ``max_files_per_trigger`` each micro-batch admits at most that many
    files; without it a batch takes every pending file.  ``path`` may be a
    glob over several directories, which then form one stream in one
    arrival order.  Files older than the newest seen one by more than
    ``max_file_age`` are skipped; by default none is, so files with old
    times that are added later still count.
    """
    reader = (spark.readStream.options(**READ_OPTIONS).schema(_packable(schema))
              .option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _with_files(reader.csv(path), schema, empty_files=False)


def arrival_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None,
                   max_file_age: str = ANY_AGE) -> DataFrame:
    """One row per arriving CSV file: ``path, modificationTime, length``.

    Unlike a row stream, a header-only file still shows up, so per-batch
    bookkeeping can name every file.  Only file metadata is read; the batch
    function reads the files' rows itself.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.csv").option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path).select("path", "modificationTime", "length")


def read_arrived_files(spark: SparkSession, paths: list[str], schema: T.StructType = TIMED_LISTING_SCHEMA,
                       empty_files: bool = False, stored_in: bool = False) -> DataFrame:
    """Rows of the given files or folders with ``file_name`` and ``arrived_at``, read as one batch.

    With ``empty_files`` the header-only files of a packed file have a row too,
    and ``has_line`` tells the others from it.  ``stored_in`` adds a column with
    the name of the file in the directory, which for packed lines is another.
    """
    rows = spark.read.options(**READ_OPTIONS).schema(_packable(schema)).csv(paths)
    return _with_files(rows, schema, empty_files, stored_in)


def without_removed(rows: DataFrame, watch: str) -> DataFrame:
    """Rows (``file_name, stored_in``) without those of files deleted from the directory's packed files."""
    spark, names = rows.sparkSession, os.path.join(watch, REMOVED_FILES)
    if not exists(spark, names):
        return rows
    removed = spark.read.parquet(names).select(F.col("file_name").alias("removed_file"))
    return rows.join(removed, (F.col("file_name") == F.col("removed_file")) & F.col("stored_in").endswith(PACK_SUFFIX), "left_anti")


def file_name_of(path: str) -> str:
    return os.path.basename(path.rstrip("/"))
