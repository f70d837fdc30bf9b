"""Bargain alerts: against their SQL in batches of different sizes, and with batches that run twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listingscope.plans import streams, streams_sql
from listingscope.streaming import bargains

from .conftest import assert_same
from .test_streams import ROWS, at, listing


@pytest.mark.parametrize("files_per_batch", [7, 1000])
def test_alerts_match_their_sql_however_files_are_batched(spark, small, files_per_batch):
    assert_same(streams.bargain_alerts(spark, small, files_per_batch), small, streams_sql.BARGAIN_ALERTS_SQL)


def arriving(spark, minute, *rows):
    """Rows made up for the test, of one file: URL and price, for 10 m² in one neighborhood."""
    rows = [listing(f"file {minute}", 0, "x", price)[:-1] + (url,) for url, price in rows]
    return spark.createDataFrame(rows, ROWS).withColumn("arrived_at", F.lit(at(60 * minute)))


def test_a_repeated_batch_alerts_nothing_twice(spark, tmp_path):
    path = str(tmp_path / "bargains")
    alerts = lambda: sorted((r.url, r.file_name, r.price, r.avg_price_per_m2) for r in bargains.read_alerts(spark, path).collect())
    update = bargains.BargainAlerts(path)
    update(arriving(spark, 0, ("a", 1000.0), ("cheap", 1.0), ("N/A", 1999.0)), 0)
    assert alerts() == []  # nothing came before the first file
    second = arriving(spark, 1, ("a", 499.0), ("a", 400.0), ("half", 500.0), (None, 10.0)).union(arriving(spark, 2, ("b", 200.0), ("a", 1.0)))
    update(second, 1)
    mean = (3000 + 499 + 400 + 500 + 10) / 7 / 10
    expected = [("a", "file 1", 400.0, 100.0), ("b", "file 2", 200.0, pytest.approx(mean))]
    assert alerts() == expected
    bargains.BargainAlerts(path)(second, 1)  # after a restart
    assert alerts() == expected
    update(arriving(spark, 3, ("a", 1.0), ("b", 1.0), ("c", 1.0)), 2)
    assert [a[0] for a in alerts()] == ["a", "b", "c"] and alerts()[:2] == expected
