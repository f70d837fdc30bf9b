"""Listing-level analytics: publishers and relisted listings."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import MISSING


def _fold(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Name without case, accents or extra spaces: ``INMOBILIARIA FÉNIX`` and
    ``inmobiliaria fenix`` fold alike.  Spark has no Unicode normalisation,
    so this one step runs in Python, on Arrow batches."""
    return names.map(_fold, na_action="ignore")


def publisher_activity(clean: DataFrame) -> DataFrame:
    """Per publisher (folded name): listings, mean price, neighborhoods, spellings.

    Clean rows are first reduced to one row per raw publisher spelling and
    neighborhood, so the Python fold runs once per distinct pair rather than
    once per listing, and a publisher with a large share of the listings is
    aggregated partially before any shuffle.
    """
    pairs = (clean.filter(F.col("publisher").isNotNull() & (F.col("publisher") != MISSING))
             .groupBy("publisher", "neighborhood")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum")))
    keyed = pairs.withColumn("publisher_key", fold_name(F.col("publisher")))
    return keyed.groupBy("publisher_key").agg(
        F.sum("n").alias("listings"),
        (F.sum("price_sum") / F.sum("n")).alias("avg_price"),
        F.countDistinct("neighborhood").alias("neighborhoods"),
        F.countDistinct("publisher").alias("spellings"),
    )


def _known_url() -> Column:
    url = F.col("url")
    return url.isNotNull() & (url != MISSING)


def relisted_price_changes(rows: DataFrame) -> DataFrame:
    """Listings seen more than once (same URL) whose price changed.

    First and last sighting by scrape time (ties by file name, then price),
    with their prices, the number of sightings and of distinct prices.
    Rows with no URL or no price are left out.  One aggregate per URL with
    ``min_by``/``max_by``, so no listing's sightings are gathered whole.
    """
    seen = rows.filter(_known_url() & F.col("price").isNotNull() & ~F.isnan("price"))
    order = F.struct("scraped_at", "file_name", "price")
    per_url = seen.groupBy("url").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min_by(F.struct("scraped_at", "price"), order).alias("first"),
        F.max_by(F.struct("scraped_at", "price"), order).alias("last"),
    )
    return per_url.filter(F.col("distinct_prices") > 1).select(
        "url", F.col("first.scraped_at").alias("first_scraped_at"),
        F.col("first.price").alias("first_price"),
        F.col("last.scraped_at").alias("last_scraped_at"),
        F.col("last.price").alias("last_price"), "sightings", "distinct_prices")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
