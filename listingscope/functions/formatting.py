"""Display formatting for report tables.

Formatting is the last step of a report: sort and limit on the numbers
first, then turn them into text.  Values round half away from zero and null
stays null (``format_string`` alone would print ``$null``-like text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(value: Column) -> Column:
    """``$`` and a whole number with comma thousands: 1234567.5 gives ``$1,234,568``."""
    number = value.cast("double")
    return F.when(number.isNotNull(), F.format_string("$%,.0f", number))


def format_decimal(value: Column, decimals: int = 2) -> Column:
    """Comma thousands and a fixed number of decimals: ``1,234.5`` for one."""
    number = value.cast("double")
    return F.when(number.isNotNull(), F.format_string(f"%,.{int(decimals)}f", number))


# Columns shown as money and as areas in the display form of a report table.
MONEY_COLUMNS = {"avg_price", "avg_price_per_m2", "min_price", "max_price", "price_range",
                 "price", "price_per_m2"}
AREA_COLUMNS = {"avg_area_m2", "area_m2"}


def display_table(table):
    """A report table as display text: money as currency, areas with one decimal.

    Sort and limit before calling this; the text no longer orders as numbers.
    """
    return table.select(*[
        format_currency(F.col(c)).alias(c) if c in MONEY_COLUMNS
        else format_decimal(F.col(c), 1).alias(c) if c in AREA_COLUMNS
        else F.col(c)
        for c in table.columns])
