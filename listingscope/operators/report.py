"""The market report: five tables over clean listings.

1. by neighborhood: count, mean price, mean price per m² (mean of row ratios)
2. overall: count and the means of price, area and price per m²
3. price range: lowest, highest and their difference
4. top neighborhoods: the five highest mean prices
5. featured listings: the cheapest and the most expensive listing

Every function takes ``by``, extra grouping columns in front of the
neighborhood (a file name for per-file reports), so one implementation
serves the whole-table report, the per-file report and each stream batch.

All aggregates here are algebraic (count, sum, min, max, ``min_by``), so
Spark aggregates partially before the shuffle.  A hot neighborhood that holds
a large share of the rows therefore costs one partial row per task, not a
skewed reduce.  Top-k uses ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import CLEAN_COLUMNS
from .clean import clean_row

# Rows shown in the by-neighborhood table and in the top table.
BY_COUNT_ROWS = 20
TOP_ROWS = 5

# Tie-break columns for the featured listings, after the price.
TIE_BREAK_COLUMNS = ["title", "neighborhood", "area_m2", "publisher", "price_per_m2"]

CHEAPEST = "cheapest"
MOST_EXPENSIVE = "most_expensive"

def neighborhood_metrics(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report 1: one row per neighborhood text (and ``by`` group)."""
    return clean.groupBy(*by, "neighborhood").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.avg("price").alias("avg_price"),
        F.avg("price_per_m2").alias("avg_price_per_m2"),
    )


def overall_stats(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report 2: count and means over rows (not over neighborhoods).

    With no clean rows there is no row: the report is skipped.
    """
    stats = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.avg("price").alias("avg_price"),
        F.avg("area_m2").alias("avg_area_m2"),
        F.avg("price_per_m2").alias("avg_price_per_m2"),
    )
    return stats.filter(F.col("total_properties") > 0)


def price_range(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report 3: lowest and highest clean price and their difference."""
    bounds = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return (bounds.filter(F.col("n") > 0)
            .select(*by, "min_price", "max_price",
                    (F.col("max_price") - F.col("min_price")).alias("price_range")))


def ranked(metrics: DataFrame, order: list[Column], k: int,
           by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` group), with ``rank`` from 1."""
    if not by:
        top = metrics.orderBy(*order).limit(k)
        rank = F.row_number().over(Window.orderBy(*order))
        return top.select(rank.alias("rank").cast("int"), *metrics.columns)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    rest = [c for c in metrics.columns if c not in by]
    return (metrics.withColumn("rank", rank.cast("int"))
            .filter(F.col("rank") <= k)
            .select(*by, "rank", *rest))


def neighborhoods_by_count(metrics: DataFrame, n: int = BY_COUNT_ROWS,
                           by: Sequence[str] = ()) -> DataFrame:
    """Most listings first; ties by neighborhood in binary order."""
    return ranked(metrics, [F.desc("property_count"), F.asc("neighborhood")], n, by)


def top_neighborhoods(metrics: DataFrame, k: int = TOP_ROWS,
                      by: Sequence[str] = ()) -> DataFrame:
    """Report 4: highest mean price first; no minimum group size."""
    return ranked(metrics, [F.desc("avg_price"), F.asc("neighborhood")], k, by)


def _order_key(highest: bool) -> Column:
    price = -F.col("price") if highest else F.col("price")
    return F.struct(price.alias("p"), *[F.col(c) for c in TIE_BREAK_COLUMNS])


def extreme_listings(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cheapest and most expensive clean row per group, as two structs.

    Ties go to the row smallest by the tie-break columns, nulls first,
    which is how Spark orders structs.  ``min_by`` keeps one candidate per
    group in each partial aggregate, so no group is ever gathered whole.
    """
    return clean.groupBy(*by).agg(
        F.min_by(clean_row(), _order_key(False)).alias(CHEAPEST),
        F.min_by(clean_row(), _order_key(True)).alias(MOST_EXPENSIVE),
    ).filter(F.col(CHEAPEST).isNotNull())


def cheapest_listing(clean: DataFrame) -> DataFrame:
    """The single cheapest clean listing; none when there are no clean rows."""
    return extreme_listings(clean).select(f"{CHEAPEST}.*")


def most_expensive_listing(clean: DataFrame) -> DataFrame:
    """The single most expensive clean listing."""
    return extreme_listings(clean).select(f"{MOST_EXPENSIVE}.*")


def featured_listings(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report 5: ``kind`` then the clean row; a lone listing appears twice."""
    return featured_from_extremes(extreme_listings(clean, by), by)


def featured_from_extremes(extremes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    pair = F.array(
        F.struct(F.lit(CHEAPEST).alias("kind"), *[F.col(f"{CHEAPEST}.{c}").alias(c)
                                                  for c in CLEAN_COLUMNS]),
        F.struct(F.lit(MOST_EXPENSIVE).alias("kind"),
                 *[F.col(f"{MOST_EXPENSIVE}.{c}").alias(c) for c in CLEAN_COLUMNS]),
    )
    return extremes.select(*by, F.inline(pair))


def rows_at_extreme_price(clean: DataFrame) -> DataFrame:
    """Every clean row priced at the minimum or the maximum, ``is_max`` first.

    The two bounds come from one scalar subquery: Spark computes it once
    (one extra scan, aggregated partially) and compares each row with the
    two values, with no join and nothing collected by the caller.
    """
    bounds = clean.select(F.struct(F.min("price").alias("low"),
                                   F.max("price").alias("high"))).scalar()
    low, high = bounds.getField("low"), bounds.getField("high")
    return (clean.filter((F.col("price") == low) | (F.col("price") == high))
            .select((F.col("price") == high).alias("is_max"), *CLEAN_COLUMNS))


# Width of a price-per-m² band, in pesos per square metre.
PRICE_PER_M2_BAND = 1_000_000.0


def price_per_m2_bands(clean: DataFrame, width: float = PRICE_PER_M2_BAND) -> DataFrame:
    """Clean listings per neighborhood and price-per-m² band ``[low, low + width)``."""
    low = F.floor(F.col("price_per_m2") / F.lit(width)) * F.lit(width)
    return (clean.groupBy("neighborhood", low.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("listings"))
            .select("neighborhood", F.col("band_low").cast("double").alias("band_low"),
                    (F.col("band_low") + F.lit(width)).cast("double").alias("band_high"),
                    "listings"))


# ---------------------------------------------------------------------------
# One summary, five tables.

def neighborhood_summary(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable per-neighborhood summary from which all five tables follow.

    Sums rather than means, so groups combine exactly; the extreme rows are
    kept as structs.  Its size grows with neighborhoods, not listings.
    """
    return clean.groupBy(*by, "neighborhood").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.sum("price").alias("price_sum"),
        F.sum("area_m2").alias("area_sum"),
        F.sum("price_per_m2").alias("price_per_m2_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by(clean_row(), _order_key(False)).alias(CHEAPEST),
        F.min_by(clean_row(), _order_key(True)).alias(MOST_EXPENSIVE),
    )


def _extremes_of_summaries() -> list[Column]:
    """The cheapest and the most expensive row among the extreme rows of summaries."""
    def key(name: str, price: Column) -> Column:
        return F.struct(price.alias("p"), *[F.col(f"{name}.{c}") for c in TIE_BREAK_COLUMNS])

    return [F.min_by(CHEAPEST, key(CHEAPEST, F.col(f"{CHEAPEST}.price"))).alias(CHEAPEST),
            F.min_by(MOST_EXPENSIVE, key(MOST_EXPENSIVE, -F.col(f"{MOST_EXPENSIVE}.price"))).alias(MOST_EXPENSIVE)]


def merged_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One summary from those of parts of the rows, such as files."""
    return summaries.groupBy(*by, "neighborhood").agg(
        *[F.sum(name).alias(name) for name in ("property_count", "price_sum", "area_sum", "price_per_m2_sum")],
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"), *_extremes_of_summaries())


def report_tables(summary: DataFrame, by: Sequence[str] = (),
                  top_k: int = TOP_ROWS) -> dict[str, DataFrame]:
    """The five report tables derived from a neighborhood summary."""
    metrics = summary.select(
        *by, "neighborhood", "property_count",
        (F.col("price_sum") / F.col("property_count")).alias("avg_price"),
        (F.col("price_per_m2_sum") / F.col("property_count")).alias("avg_price_per_m2"),
    )
    totals = summary.groupBy(*by).agg(
        F.sum("property_count").alias("n"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("area_sum").alias("area_sum"),
        F.sum("price_per_m2_sum").alias("price_per_m2_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        *_extremes_of_summaries(),
    ).filter(F.col("n") > 0)
    overall = totals.select(
        *by, F.col("n").alias("total_properties"),
        (F.col("price_sum") / F.col("n")).alias("avg_price"),
        (F.col("area_sum") / F.col("n")).alias("avg_area_m2"),
        (F.col("price_per_m2_sum") / F.col("n")).alias("avg_price_per_m2"),
    )
    price_rng = totals.select(*by, "min_price", "max_price",
                              (F.col("max_price") - F.col("min_price")).alias("price_range"))
    return {
        "by_neighborhood": metrics,
        "overall": overall,
        "price_range": price_rng,
        "top_neighborhoods": top_neighborhoods(metrics, top_k, by),
        "featured": featured_from_extremes(totals, by),
    }
