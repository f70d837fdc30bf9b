"""CSV export, schema inference and typed ingest of the listing rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LISTING_TEXT_SCHEMA, RECORD_COLUMNS
from ..session import bounded_listing, run_dir
from ..sources import csv_files
from ..sources.tables import listing_files, listing_rows


def infer_listing_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types inferred from the CSV text of all listing rows."""
    return csv_files.infer_text_schema(listing_rows(spark, folder).select(*RECORD_COLUMNS))


def listing_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing table plus a quarantine of rows whose values do not fit.

    Both tables are written under the shared work folder; the quarantine is
    filtered from the written typed table rather than from a second pass
    over the source.  Returns the typed table as stored.
    """
    base = run_dir(spark, "listing-ingest")
    typed_path = os.path.join(base, "listings")
    quarantine_path = os.path.join(base, "quarantine")
    typed = csv_files.typed_listings(listing_rows(spark, folder), "file_name")
    typed.write.mode("overwrite").parquet(typed_path)
    stored = spark.read.parquet(typed_path)
    csv_files.quarantined(stored).write.mode("overwrite").parquet(quarantine_path)
    return stored


def csv_consolidated_export(spark: SparkSession, folder: str) -> DataFrame:
    """All listing rows of a run as one CSV data set, read back as written.

    Values are written as given (null stays an empty field, an empty text is
    a quoted empty field), so reading back under the text schema returns the
    same rows.  The data set is written in parallel part files.
    """
    path = os.path.join(run_dir(spark, "consolidated"), "listings_all")
    rows = listing_rows(spark, folder).select(*RECORD_COLUMNS)
    if not csv_files.write_listing_csv(rows, path):
        return spark.createDataFrame([], LISTING_TEXT_SCHEMA)
    return csv_files.read_listing_csv(spark, path, LISTING_TEXT_SCHEMA)


def latest_page_files(files: DataFrame) -> DataFrame:
    """The latest file of each crawled page: ``file_name, seed_id, page_no``.

    Manual uploads (no seed) are skipped; ties on arrival go to the larger
    file name.  ``max_by`` aggregates partially, so a page exported many
    times is never gathered whole.
    """
    crawled = files.filter(F.col("seed_id").isNotNull())
    latest = (crawled.groupBy("seed_id", "page_no")
              .agg(F.max_by("file_name", F.struct("arrived_at", "file_name")).alias("file_name")))
    return latest


PAGE_EXPORT_SCHEMA = T.StructType(list(LISTING_TEXT_SCHEMA.fields) + [
    T.StructField("seed_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
])


def csv_per_page_export(spark: SparkSession, folder: str) -> DataFrame:
    """One CSV file per crawled page holding its latest file's rows.

    Pages are folders ``seed_id=/page_no=``; a re-run replaces only the
    pages it writes.  Pages whose latest file is header-only get no file.
    Returns the rows as written, read back.
    """
    path = os.path.join(run_dir(spark, "per-page"), "pages")
    latest = latest_page_files(listing_files(spark, folder))
    rows = listing_rows(spark, folder).join(latest, "file_name", "inner")
    export = csv_files.export_record(rows, "seed_id", "page_no")
    if not csv_files.write_listing_csv(export, path, partition_by=["seed_id", "page_no"]):
        return spark.createDataFrame([], PAGE_EXPORT_SCHEMA).select(
            "seed_id", "page_no", *RECORD_COLUMNS)
    with bounded_listing(spark):
        stored = csv_files.read_listing_csv(spark, path, PAGE_EXPORT_SCHEMA)
    return stored.select("seed_id", "page_no", *RECORD_COLUMNS)
