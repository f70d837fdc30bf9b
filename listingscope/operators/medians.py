"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import with_running


def group_medians(rows: DataFrame, keys: Sequence[str], value: str, times: Column | None = None) -> DataFrame:
    """``keys``, ``size`` and ``median`` of ``value`` for every group, the mean of the middle two if even.

    A row counts ``times`` times (once by default).  Equal values are added up
    first, and the rest is sorted across all tasks, so that no task holds a
    whole group.  Null keys are keys like any other; null values don't count.
    """
    counted = (rows.filter(F.col(value).isNotNull()).groupBy(*keys, value)
               .agg(F.sum(F.lit(1) if times is None else times).alias("_times")))
    # Where each value ends in one long row of all groups.
    placed = (with_running(counted, [*keys, value], {"_end": ("_times", "sum")}, position=None)
              .withColumn("_group", F.struct(*keys)))
    groups = placed.groupBy("_group").agg(F.sum("_times").alias("size"), F.max("_end").alias("_last"))
    joined = placed.join(groups, "_group").withColumn("_end", F.col("_end") - F.col("_last") + F.col("size"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_end") >= place) & (F.col("_end") - F.col("_times") < place), F.col(value)))

    half = F.floor(F.col("size") / 2)
    middle = joined.filter((F.col("_end") >= F.col("size") - half) & (F.col("_end") - F.col("_times") <= half))
    return (middle.groupBy("_group", "size")
            .agg(((at(F.col("size") - half) + at(half + 1)) / 2).alias("median"))
            .select("_group.*", F.col("size").cast("long").alias("size"), "median"))
