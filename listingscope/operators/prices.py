"""House prices by place: what comparable houses cost, and how prices change from week to week."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .clean import clean_listings
from .medians import group_medians
from .text import utc_day

# Listings can be compared when their areas differ by at most a tenth, so an
# area and those it is compared with lie in the same band or in neighbouring ones.
AREA_BAND = math.log(1.25)

# Price levels to a doubling of the price.
PRICE_LEVELS = 32


def file_places(files: DataFrame, seeds: DataFrame) -> DataFrame:
    """``file_name, city, portal`` of the files that export a crawl seed's page."""
    return files.join(seeds, "seed_id").select("file_name", "city", "portal")


def current_listings(rows: DataFrame) -> DataFrame:
    """The newest clean row of every URL: ``url, file_name, neighborhood, price, area_m2``."""
    clean = clean_listings(rows, keep=["url", "file_name", "scraped_at"])
    newest = F.max(F.struct("scraped_at", "file_name", "price", "area_m2", "neighborhood")).alias("newest")
    return (clean.filter(~F.col("url").isin("", "N/A")).groupBy("url").agg(newest)
            .select("url", "newest.file_name", "newest.neighborhood", "newest.price", "newest.area_m2"))


def _band(area: Column) -> Column:
    return F.floor(F.least(F.log(area) / AREA_BAND, F.lit(10_000.0)))


def _level(price: Column) -> Column:
    """A whole number that never falls as the price rises."""
    return F.floor(F.greatest(F.least(F.log2(price) * PRICE_LEVELS, F.lit(1e6)), F.lit(-1e6)))


def _middle_levels(compared: DataFrame) -> DataFrame:
    """``place, area, lowest, highest``: the price levels that hold the middle prices of an area's comparables."""
    counted = compared.groupBy("place", "area", "level").agg(F.sum("times").alias("times"))
    group = Window.partitionBy("place", "area")
    placed = counted.withColumns({"size": F.sum("times").over(group), "end": F.sum("times").over(group.orderBy("level"))})
    middle = placed.filter((2 * F.col("end") >= F.col("size")) & (2 * (F.col("end") - F.col("times")) <= F.col("size")))
    return middle.groupBy("place", "area").agg(F.min("level").alias("lowest"), F.max("level").alias("highest"))


def value_listings(listings: DataFrame) -> DataFrame:
    """Listings with what houses of similar area in their city and neighborhood suggest as a price.

    ``listings`` has ``url, city, neighborhood, price, area_m2``; a null city
    is a place like any other.  Listings of one place and area have the same
    comparables, so areas are joined rather than listings: each listing meets
    the few dozen areas near its own, not all its neighbours.  Prices far from
    an area's median only count as lower or higher, so they are added up before
    they move between tasks.
    """
    place = ["city", "neighborhood"]
    listings = listings.select("url", *place, "price", "area_m2")
    keyed = listings.withColumn("place", F.struct(*place))
    priced = (keyed.groupBy("place", "area_m2", (F.col("price") / F.col("area_m2")).alias("price_per_m2"))
              .agg(F.count("*").alias("times")))
    priced = priced.withColumn("level", _level(F.col("price_per_m2")))
    near = F.sequence(_band(F.col("area_m2") / 1.1000001), _band(F.col("area_m2") / 0.8999999))
    areas = keyed.select("place", F.col("area_m2").alias("area")).distinct().withColumn("band", _band(F.col("area")))

    def compared(offers: DataFrame, areas: DataFrame) -> DataFrame:
        return (offers.withColumn("band", F.explode(near)).join(areas, ["place", "band"])
                .filter((F.col("area") == F.col("area_m2")) | (10 * F.abs(F.col("area") - F.col("area_m2")) <= F.col("area"))))

    levels = priced.groupBy("place", "area_m2", "level").agg(F.sum("times").alias("times"))
    middle = _middle_levels(compared(levels, areas)).withColumn("band", _band(F.col("area")))
    price = (F.when(F.col("level") < F.col("lowest"), -math.inf).when(F.col("level") > F.col("highest"), math.inf)
             .otherwise(F.col("price_per_m2")))
    medians = group_medians(compared(priced, middle).withColumn("price_per_m2", price), ["place", "area"], "price_per_m2", F.col("times"))
    expected = F.col("median") * F.col("area_m2")
    return (keyed.join(medians.withColumnRenamed("area", "area_m2"), ["place", "area_m2"])
            .select("url", *(f"place.{name}" for name in place), "price", "area_m2", F.col("size").alias("comparables"),
                    F.col("median").alias("median_price_per_m2"), expected.alias("expected_price"),
                    (F.col("price") / expected).alias("price_ratio")))


def weekly_price_trend(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Median price per m² by city, neighborhood and week, and its change since the latest earlier week with rows.

    ``rows`` are raw listing rows, ``places`` comes from ``file_places``.  Weeks start on Monday in UTC.
    """
    clean = clean_listings(rows, keep=["file_name", "scraped_at"]).join(places, "file_name")
    week = F.date_sub(F.next_day(utc_day(F.col("scraped_at")), "MON"), 7)
    keys = ["city", "neighborhood", "week_start"]
    medians = group_medians(clean.withColumn("week_start", week), keys, "price_per_m2")
    previous = F.lag("median").over(Window.partitionBy("city", "neighborhood").orderBy("week_start"))
    return (medians.withColumn("previous_median", previous)
            .select(*keys, F.col("size").alias("listings"), F.col("median").alias("median_price_per_m2"),
                    "previous_median", (F.col("median") / F.col("previous_median")).alias("change")))
