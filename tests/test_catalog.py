"""The listing catalog and the stacked per-file reports, with batches that run twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from listingscope.plans import market, streams, streams_sql
from listingscope.streaming import report_jobs

from .conftest import assert_rows_close, assert_same, spark_rows
from .test_streams import ROWS, at, listing


def test_catalog_matches_its_sql(spark, small):
    assert_same(streams.stream_listing_catalog(spark, small, files_per_batch=30), small, streams_sql.STREAM_LISTING_CATALOG_SQL)


def arriving(spark, *rows):
    """Rows made up for the test: file, scrape second and title, all of one listing but for ``other``."""
    rows = [listing(name, second, title)[:-1] + ("other" if title == "other" else "house",) for name, second, title in rows]
    return spark.createDataFrame(rows, ROWS).withColumn("arrived_at", F.lit(at(0)))


def test_report_history_replaces_the_batch_that_runs_again(spark, small, monkeypatch):
    ran, process = [], report_jobs.PerFileReport.__call__
    monkeypatch.setattr(report_jobs.PerFileReport, "__call__", lambda self, batch, number: (ran.append(number), process(self, batch, number)))
    history = streams.per_file_report_history(spark, small, files_per_batch=40).cache()
    assert len(ran) > 2 and ran == [*range(ran[-1] + 1), ran[-1]]
    assert history.groupBy("batch_id", "report", "rank").count().filter("count > 1").isEmpty()
    files = history.filter("report = 'overall'")
    overall = market.per_file_overall_stats(spark, small)
    columns = ["total_properties", "avg_price", "avg_area_m2", "avg_price_per_m2"]
    assert_rows_close(spark_rows(files.select(columns)), spark_rows(overall.select(columns)))
    top = market.per_file_top_neighborhoods(spark, small).select("rank", "neighborhood", "property_count", "avg_price")
    assert_rows_close(spark_rows(history.filter("report = 'top_neighborhoods'").select(top.columns)), spark_rows(top))
    assert history.filter("report = 'featured'").count() == 2 * files.count()
    assert history.groupBy("batch_id").agg(F.count_distinct("processed_at").alias("n")).filter("n != 1").isEmpty()
