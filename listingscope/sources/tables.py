"""Readers for the crawler's tables stored as Parquet.

Each table lives at ``<folder>/<name>.parquet``.  Only the columns a job
selects are read and filters reach the scan, so callers should select early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import RECORD_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the listing CSV files: file, scrape time and the nine fields."""
    return read_table(spark, folder, "listing_rows")


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Just the nine record columns of every listing row."""
    return listing_rows(spark, folder).select(*RECORD_COLUMNS)


def listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival log of listing CSV files."""
    return read_table(spark, folder, "listing_files")


def result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched HTML result pages."""
    return read_table(spark, folder, "result_pages")


def crawl_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Search-result start points of the crawler."""
    return read_table(spark, folder, "crawl_seeds")


def incoming_files(spark: SparkSession, folder: str,
                   watch_dir: str = "incoming") -> DataFrame:
    """Files that arrived in one watched directory."""
    files = listing_files(spark, folder)
    return files.filter(files.watch_dir == watch_dir)


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Listing rows whose file is in ``files`` (a semi-join on file name)."""
    return rows.join(files.select("file_name"), "file_name", "left_semi")
