"""Housing supply: how many listings are on the market each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MISSING
from .text import utc_day


def daily_inventory(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``city, day, active_listings, new_listings, gone_listings`` without gaps between a city's days.

    A URL is on the market in a city from the first day it was seen there to
    the last.  It is new on its first day and gone on the day after its last.
    ``rows`` are raw listing rows, ``places`` comes from ``prices.file_places``.
    """
    day = utc_day(F.col("scraped_at"))
    listed = (rows.filter(~F.col("url").isin("", MISSING)).select("file_name", "url", day.alias("day"))
              .join(places, "file_name").groupBy("city", "url").agg(F.min("day").alias("first"), F.max("day").alias("last")))
    # Few rows from here on: listings of a city that came and went on the same days count together.
    spans = listed.groupBy("city", "first", "last").agg(F.count("*").alias("listings"))
    calendar = (spans.groupBy("city").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                .select("city", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("new"), F.lit(0).alias("gone")))
    changes = (spans.select("city", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.col("listings").alias("new"), F.lit(0).alias("gone")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(0).alias("new"), F.col("listings").alias("gone"))))))
    daily = (calendar.unionByName(changes).groupBy("city", "day")
             .agg(F.sum("new").alias("new_listings"), F.sum("gone").alias("gone_listings")))
    so_far = Window.partitionBy("city").orderBy("day")
    active = F.sum(F.col("new_listings") - F.col("gone_listings")).over(so_far)
    final = F.max("day").over(Window.partitionBy("city"))
    # The last listings are gone on the day after the calendar ends.
    return (daily.select("city", "day", active.alias("active_listings"), "new_listings", "gone_listings", final.alias("final"))
            .filter("day < final").drop("final"))
