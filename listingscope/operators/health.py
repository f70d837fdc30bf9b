"""Watching the scraper: how often each field is missing, portal by portal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MISSING, RECORD_COLUMNS
from .text import utc_day


def is_missing(field: str) -> Column:
    """Whether a raw row lacks the field, in any of the ways the scraper writes that."""
    value = F.col(field)
    if field == "price":
        return value.isNull() | F.isnan(value) | (value == 0)
    return value.isNull() | value.isin("", MISSING)


def field_health(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Share of missing values by portal, day and field, beside the share over all earlier days.

    ``rows`` are raw listing rows, ``places`` gives ``portal`` by ``file_name``.
    Counts are added up by file and day before anything is joined.
    """
    counts = [F.count(F.when(is_missing(field), 1)).alias(field) for field in RECORD_COLUMNS]
    by_file = rows.groupBy("file_name", utc_day(F.col("scraped_at")).alias("day")).agg(F.count("*").alias("total_rows"), *counts)
    days = (by_file.join(places.select("file_name", "portal"), "file_name").groupBy("portal", "day")
            .agg(*(F.sum(name).alias(name) for name in ["total_rows", *RECORD_COLUMNS])))
    fields = F.array(*(F.struct(F.lit(field).alias("field"), F.col(field).alias("missing")) for field in RECORD_COLUMNS))
    earlier = (Window.partitionBy("portal", "field").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return (days.select("portal", "day", "total_rows", F.inline(fields))
            .select("portal", "day", "field", "total_rows", "missing",
                    (F.col("missing") / F.col("total_rows")).alias("missing_share"),
                    (F.sum("missing").over(earlier) / F.sum("total_rows").over(earlier)).alias("earlier_share")))
