"""Queries on housing supply: what is on the market, advertised twice, priced by what, and exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import adverts, drivers, export_audit, supply
from ..operators.html_cards import count_cards
from ..operators.prices import file_places
from ..sources.tables import crawl_seeds, listing_files, listing_rows, result_pages


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return file_places(listing_files(spark, folder), crawl_seeds(spark, folder))


def market_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Listings on the market, new and gone, for every city and day."""
    return supply.daily_inventory(listing_rows(spark, folder), _places(spark, folder))


def house_advert_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts of houses that have more than one, so that each house can be counted once."""
    return adverts.advert_groups(adverts.current_adverts(listing_rows(spark, folder), _places(spark, folder)))


def price_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of area, rooms and bathrooms on the price in every city."""
    return drivers.price_effects(listing_rows(spark, folder), _places(spark, folder))


def page_export_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which file exported each fetched page, and whether listings are missing from it."""
    fetches = result_pages(spark, folder).filter("http_status < 400 and html is not null")
    return export_audit.audit_exports(fetches, count_cards(fetches), listing_files(spark, folder), listing_rows(spark, folder))
