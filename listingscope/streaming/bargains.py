"""Alerts to listings that cost far less than their neighborhood has so far.

A row is compared with the clean rows of all earlier files, so results don't
depend on how files fall into batches.  Each batch writes its alerts and the
next version of the totals.  One that runs again after a failure starts from
the same totals and earlier alerts and replaces its own, so no URL is alerted
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.clean import clean_listings
from ..schema import MISSING
from ..session import folder_names, make_dir
from .sources import listing_stream

ALERT_SCHEMA = ("url string, file_name string, neighborhood string, price double, area_m2 double, "
                "price_per_m2 double, avg_price_per_m2 double")
TOTALS_SCHEMA = "neighborhood string, total double, listings long"
FILE = ["arrived_at", "file_name"]

# A bargain costs less than this share of the neighborhood's mean.
BARGAIN_SHARE = 0.5


def find_bargains(clean: DataFrame, totals: DataFrame) -> DataFrame:
    """The first bargain of every URL among clean rows of whole files, in columns of ``ALERT_SCHEMA``.

    ``totals`` sums up the neighborhoods' rows of the files before these.  Of
    several bargains in a URL's first file with one, the cheapest per m² counts.
    """
    by_file = clean.groupBy("neighborhood", *FILE).agg(F.sum("price_per_m2").alias("total"), F.count("*").alias("listings"))
    # One row for each file of a neighborhood, however many listings it has.
    before = Window.partitionBy("neighborhood").orderBy(*FILE).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("neighborhood", F.col("total").alias("old_total"), F.col("listings").alias("old_listings"))

    def so_far(name: str):
        return F.coalesce(F.sum(name).over(before), F.lit(0)) + F.coalesce(f"old_{name}", F.lit(0))

    means = (by_file.join(earlier, "neighborhood", "left")
             .select("neighborhood", *FILE, F.try_divide(so_far("total"), so_far("listings")).alias("avg_price_per_m2")))
    bargains = (clean.filter(~F.col("url").isin("", MISSING)).join(means, ["neighborhood", *FILE])
                .filter(F.col("price_per_m2") < BARGAIN_SHARE * F.col("avg_price_per_m2")))
    first = F.min(F.struct(*FILE, "price_per_m2", "price", "neighborhood", "area_m2", "avg_price_per_m2")).alias("first")
    columns = [name.split()[0] for name in ALERT_SCHEMA.split(", ")]
    return bargains.groupBy("url").agg(first).select("url", *(f"first.{name}" for name in columns[1:]))


class BargainAlerts:
    """``foreachBatch`` function that writes a batch's alerts and the neighborhoods' new totals."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        clean = clean_listings(rows, keep=["url", *FILE]).drop("title", "publisher").cache()
        try:
            totals = self._totals_before(spark, batch_id)
            alerted = read_alerts(spark, self.path, before=batch_id).select("url")
            (find_bargains(clean, totals).join(alerted, "url", "left_anti")
             .write.mode("overwrite").parquet(os.path.join(self.path, "alerts", f"batch_id={batch_id}")))
            added = clean.groupBy("neighborhood").agg(F.sum("price_per_m2").alias("total"), F.count("*").alias("listings"))
            (totals.unionByName(added).groupBy("neighborhood").agg(F.sum("total").alias("total"), F.sum("listings").alias("listings"))
             .write.mode("overwrite").parquet(os.path.join(self.path, "totals", f"batch_id={batch_id}")))
        finally:
            clean.unpersist()

    def _totals_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        folder = os.path.join(self.path, "totals")
        earlier = [n for n in map(int, (name.partition("=")[2] for name in folder_names(spark, folder))) if n < batch_id]
        if not earlier:
            return spark.createDataFrame([], TOTALS_SCHEMA)
        return spark.read.schema(TOTALS_SCHEMA).parquet(os.path.join(folder, f"batch_id={max(earlier)}"))


def start_bargain_alerts(spark: SparkSession, watch: str, path: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write alerts under ``path`` as listing files arrive in the watched folder."""
    rows = listing_stream(spark, watch, max_files_per_trigger=files_per_batch)
    writer = rows.writeStream.foreachBatch(BargainAlerts(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Alerts written so far, or by the batches before a given one."""
    folder = make_dir(spark, os.path.join(path, "alerts"))
    alerts = spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(folder)
    return (alerts if before is None else alerts.filter(F.col("batch_id") < before)).drop("batch_id")
