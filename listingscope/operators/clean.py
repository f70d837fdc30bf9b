"""Cleaning: raw listing rows to the clean listings every report uses.

A clean listing has a neighborhood (lower-cased, not trimmed, not ``n/a``
and not empty), a positive price that is not NaN, and an area that is a
positive whole number written with ASCII digits only.  Repeated rows are
kept: the reports count every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CLEAN_COLUMNS

# Rejection reasons, in the order the rules are tested.
NO_NEIGHBORHOOD = "no_neighborhood"
BAD_PRICE = "bad_price"
BAD_AREA = "bad_area"


def guarded_area(area: Column) -> Column:
    """The area as a double when its text is only ASCII digits, else null.

    Tested on the text so that an integer, double or string column behaves
    the same: ``95.5``, ``N/A`` and ``-5`` all give null.
    """
    text = area.cast("string")
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("double"))


def _lowered_neighborhood() -> Column:
    return F.lower(F.col("neighborhood"))


def _neighborhood_ok(n: Column) -> Column:
    return n.isNotNull() & (n != "n/a") & (n != "")


def _price_ok(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p) & (p > 0)


def _area_ok(a: Column) -> Column:
    return a.isNotNull() & (a > 0)


def clean_listings(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean listings: ``title, price, neighborhood, area_m2, publisher, price_per_m2``.

    ``keep`` names extra input columns carried in front (a file name, for
    per-file reports).  All rules are native expressions, so the filter runs
    in the scan's code-generated stage right after the Parquet reader.
    """
    keep = keep or []
    price = F.col("price").cast("double")
    projected = rows.select(
        *keep,
        F.col("title"),
        price.alias("price"),
        _lowered_neighborhood().alias("neighborhood"),
        guarded_area(F.col("area_m2")).alias("area_m2"),
        F.col("publisher"),
    )
    kept = projected.filter(_neighborhood_ok(F.col("neighborhood"))
                            & _price_ok(F.col("price"))
                            & _area_ok(F.col("area_m2")))
    return kept.withColumn("price_per_m2", F.col("price") / F.col("area_m2"))


def rejection_reason() -> Column:
    """The first cleaning rule a raw row fails, or null when it is clean."""
    n = _lowered_neighborhood()
    p = F.col("price").cast("double")
    a = guarded_area(F.col("area_m2"))
    return (F.when(~_neighborhood_ok(n), F.lit(NO_NEIGHBORHOOD))
            .when(~_price_ok(p), F.lit(BAD_PRICE))
            .when(~_area_ok(a), F.lit(BAD_AREA)))


def rejected_listings(rows: DataFrame) -> DataFrame:
    """Quarantine of the rows cleaning drops: ``file_name, url, title, reason``.

    Every row is either clean or here, because both use the same rules.
    """
    return (rows.select("file_name", "url", "title", rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def is_valid() -> Column:
    """True for a raw row that cleaning keeps."""
    return rejection_reason().isNull()


def clean_row() -> Column:
    """A clean listing as one struct, in clean-column order."""
    return F.struct(*[F.col(c) for c in CLEAN_COLUMNS])
