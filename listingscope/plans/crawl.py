"""Crawl bookkeeping queries: page manifest and page archive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources import pages
from ..sources.tables import crawl_seeds, result_pages


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """URLs of every result page of every seed."""
    return pages.page_manifest(crawl_seeds(spark, folder))


def _stored(spark: SparkSession, archive: DataFrame, name: str) -> DataFrame:
    """The archive, written to a new folder and read back."""
    path = os.path.join(run_dir(spark, name), "archive")
    pages.update_page_archive(archive, path)
    return pages.read_page_archive(spark, path)


def page_archive_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Store the latest fetch of each result page, then read the archive back."""
    return _stored(spark, pages.latest_pages(result_pages(spark, folder)), "page-archive")


def crawl_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Store the latest HTML of each page the seeds ask for, then read it back."""
    manifest = pages.page_manifest(crawl_seeds(spark, folder))
    latest = pages.latest_pages(result_pages(spark, folder))
    archived = pages.seed_page_archive(manifest, latest).withColumn("archive_no", F.col("page_no").cast("string"))
    return _stored(spark, archived, "crawl-archive").select(
        "seed_id", F.col("archive_no").cast("int").alias("page_no"), "page_id", "fetched_at", "html")


def recrawl_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Planned pages the crawler must fetch again, and why."""
    return pages.recrawl_queue(pages.page_manifest(crawl_seeds(spark, folder)), result_pages(spark, folder))
