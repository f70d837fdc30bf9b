"""Market report queries over the listing rows table.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.  The folder is an argument so that the
same job runs on any copy of the tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import display_table, format_currency, format_decimal
from ..operators import listings, report
from ..operators.clean import clean_listings, is_valid, rejected_listings
from ..session import run_dir
from ..sources.tables import incoming_files, listing_files, listing_rows, rows_of_files


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings of every listing row."""
    return clean_listings(listing_rows(spark, folder))


def batch_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole static report: five tables written for one run.

    Rows are cleaned and summarised by neighborhood once.  The summary, which grows with neighborhoods rather
    than listings, is stored first; the five tables are derived from the
    stored copy, so the listings are scanned once however many tables are
    written.  With no valid rows nothing is written.  Returns report 1.
    """
    base = run_dir(spark, "batch-report")
    listings = clean(spark, folder)
    summary = report.neighborhood_summary(listings)
    summary_path = os.path.join(base, "summary")
    summary.write.mode("overwrite").parquet(summary_path)
    stored = spark.read.parquet(summary_path)
    if stored.isEmpty():
        return report.neighborhood_metrics(listings.limit(0))
    for name, table in report.report_tables(stored).items():
        table.write.mode("overwrite").parquet(os.path.join(base, name))
    return spark.read.parquet(os.path.join(base, "by_neighborhood"))


def rejected_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows cleaning drops, with the first rule they fail."""
    return rejected_listings(listing_rows(spark, folder))


def neighborhood_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return report.neighborhood_metrics(clean(spark, folder))


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    return report.overall_stats(clean(spark, folder))


def price_range(spark: SparkSession, folder: str) -> DataFrame:
    return report.price_range(clean(spark, folder))


def neighborhoods_by_count(spark: SparkSession, folder: str) -> DataFrame:
    return report.neighborhoods_by_count(report.neighborhood_metrics(clean(spark, folder)))


def top_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The five most expensive neighborhoods by mean clean price."""
    return report.top_neighborhoods(report.neighborhood_metrics(clean(spark, folder)))


def cheapest_listing(spark: SparkSession, folder: str) -> DataFrame:
    return report.cheapest_listing(clean(spark, folder))


def most_expensive_listing(spark: SparkSession, folder: str) -> DataFrame:
    return report.most_expensive_listing(clean(spark, folder))


def featured_listings(spark: SparkSession, folder: str) -> DataFrame:
    return report.featured_listings(clean(spark, folder))


def rows_at_extreme_price(spark: SparkSession, folder: str) -> DataFrame:
    return report.rows_at_extreme_price(clean(spark, folder))


def formatted_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """The by-neighborhood table as display text, ranked by listing count.

    Ranking uses the numbers; only the 20 shown rows are formatted.
    """
    top = report.neighborhoods_by_count(report.neighborhood_metrics(clean(spark, folder)))
    return top.select("rank", "neighborhood", "property_count",
                      format_currency(F.col("avg_price")).alias("avg_price"),
                      format_currency(F.col("avg_price_per_m2")).alias("avg_price_per_m2"))


def formatted_overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    stats = report.overall_stats(clean(spark, folder))
    return stats.select("total_properties",
                        format_currency(F.col("avg_price")).alias("avg_price"),
                        format_decimal(F.col("avg_area_m2"), 1).alias("avg_area_m2"),
                        format_currency(F.col("avg_price_per_m2")).alias("avg_price_per_m2"))


# ---------------------------------------------------------------------------
# Per-file reports: the report of each arriving file over its own rows.
#
# A file's report depends on that file's rows alone, so grouping by file name
# gives exactly what a one-file-per-batch stream reports, in one pass.  Rows
# are not hash-partitioned by file up front: a file holding a large share of
# the rows would then sit in one task.  The (file, neighborhood) aggregates
# combine map-side first, and only those small rows move for the ranking.

def _incoming_clean(spark: SparkSession, folder: str) -> DataFrame:
    rows = rows_of_files(listing_rows(spark, folder), incoming_files(spark, folder))
    return clean_listings(rows, keep=["file_name"])


def per_file_neighborhood_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return report.neighborhood_metrics(_incoming_clean(spark, folder), by=["file_name"])


def per_file_neighborhoods_by_count(spark: SparkSession, folder: str) -> DataFrame:
    metrics = report.neighborhood_metrics(_incoming_clean(spark, folder), by=["file_name"])
    return report.neighborhoods_by_count(metrics, by=["file_name"])


def per_file_top_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    metrics = report.neighborhood_metrics(_incoming_clean(spark, folder), by=["file_name"])
    return report.top_neighborhoods(metrics, by=["file_name"])


def per_file_overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    return report.overall_stats(_incoming_clean(spark, folder), by=["file_name"])


def per_file_price_range(spark: SparkSession, folder: str) -> DataFrame:
    return report.price_range(_incoming_clean(spark, folder), by=["file_name"])


def per_file_featured_listings(spark: SparkSession, folder: str) -> DataFrame:
    return report.featured_listings(_incoming_clean(spark, folder), by=["file_name"])


def per_file_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and valid row counts of each incoming file, with its arrival time.

    Rows are counted per file before the join, so the join sees one row per
    file; header-only files get zero from the outer side.
    """
    counts = (listing_rows(spark, folder).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count(F.when(is_valid(), 1)).alias("valid_rows")))
    files = incoming_files(spark, folder).select("file_name", "arrived_at")
    joined = files.join(counts, "file_name", "left")
    return joined.select("file_name", "arrived_at",
                         F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                         F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"))


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per logged file (0 when header-only), plus a null-named total.

    The total counts every row, also rows whose file is missing from the log.
    """
    per_file = listing_rows(spark, folder).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_rows"))
    files = listing_files(spark, folder).select("file_name")
    logged = (files.join(per_file, "file_name", "left")
              .select("file_name", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows")))
    total = per_file.agg(F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"))
    return logged.unionByName(total.select(F.lit(None).cast("string").alias("file_name"),
                                           "raw_rows"))


def publisher_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings per publisher, spellings that differ in case or accents merged."""
    return listings.publisher_activity(clean(spark, folder))


def relisted_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Listings seen in several sightings (same URL) at more than one price."""
    return listings.relisted_price_changes(listing_rows(spark, folder))


def price_per_m2_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings per neighborhood and band of a million pesos per m²."""
    return report.price_per_m2_bands(clean(spark, folder))


def printed_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five report tables as display text, one row for each printed line.

    The tables come from a stored summary by neighborhood, so the listings are
    read once.
    """
    path = os.path.join(run_dir(spark, "printed-report"), "summary")
    report.neighborhood_summary(clean(spark, folder)).write.parquet(path)
    tables = report.report_tables(spark.read.parquet(path))
    first = F.lit(1).alias("rank")
    featured = tables["featured"].select(
        F.when(F.col("kind") == report.CHEAPEST, 1).otherwise(2).alias("rank"),
        "title", "price", "neighborhood", "area_m2", "price_per_m2", "publisher")
    printed = [report.neighborhoods_by_count(tables["by_neighborhood"]), tables["overall"].select(first, "*"),
               tables["price_range"].select(first, "*"), tables["top_neighborhoods"], featured]
    lines = [display_table(table).select(
        F.lit(number).alias("table_no"), F.col("rank").alias("line"),
        F.array(*(F.col(name).cast("string") for name in table.columns[1:])).alias("cells"))
        for number, table in enumerate(printed, 1)]
    return reduce(DataFrame.union, lines)
