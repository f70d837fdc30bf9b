"""Queries on prices by place and on the health of the scraped fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import health, prices
from ..sources.tables import crawl_seeds, listing_files, listing_rows


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return prices.file_places(listing_files(spark, folder), crawl_seeds(spark, folder))


def listing_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with the price that comparable houses in its neighborhood suggest."""
    listings = prices.current_listings(listing_rows(spark, folder))
    return prices.value_listings(listings.join(_places(spark, folder), "file_name", "left"))


def neighborhood_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Median price per m² of every neighborhood by week, with its change."""
    return prices.weekly_price_trend(listing_rows(spark, folder), _places(spark, folder))


def portal_field_health(spark: SparkSession, folder: str) -> DataFrame:
    """Share of missing values of every field by portal and day."""
    return health.field_health(listing_rows(spark, folder), _places(spark, folder))
