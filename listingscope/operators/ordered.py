"""Exact positions and running totals in a global order, without one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a
single task.  Here the rows are range-partitioned by the order instead, the
scan runs inside each partition, and each partition adds the totals of the
partitions before it, taken from a table with one row per partition.

The range partitioning is sampled, so it is stored with ``checkpoint()``
(in the shared checkpoint folder) before it is used twice; both uses then
see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

# Running aggregates this module can combine across partitions.
RUNNING_KINDS = ("sum", "max")


def _range_stored(df: DataFrame, order: Sequence[str | Column],
                  partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def with_running(df: DataFrame, order: Sequence[str], running: dict[str, tuple[str, str]],
                 position: str | None = "position", partitions: int | None = None) -> DataFrame:
    """Add ``position`` (0-based, in ``order``) and running aggregates.

    ``running`` maps an output name to ``(input column, kind)``, kind being
    ``sum`` or ``max``; each covers the rows up to and including the row.
    ``order`` must be a total order (add a unique column to break ties).
    """
    for _, kind in running.values():
        if kind not in RUNNING_KINDS:
            raise ValueError(f"running aggregate must be one of {RUNNING_KINDS}: {kind}")
    staged = _range_stored(df, order, partitions)
    upto = (Window.partitionBy("_part").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    agg = {"sum": F.sum, "max": F.max}
    local = staged.select(
        "*", (F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
        .alias("_index"),
        *[agg[kind](F.col(src)).over(upto).alias(f"_run_{name}")
          for name, (src, kind) in running.items()])
    totals = staged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[agg[kind](F.col(src)).alias(f"_all_{name}") for name, (src, kind) in running.items()])
    # One row per partition: a window over it is tiny.
    before = (Window.orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base_rows"),
        *[agg[kind](F.col(f"_all_{name}")).over(before).alias(f"_base_{name}")
          for name, (_, kind) in running.items()])
    joined = local.join(F.broadcast(offsets), "_part")
    out = []
    if position:
        out.append((F.col("_base_rows") + F.col("_index")).cast("bigint").alias(position))
    for name, (_, kind) in running.items():
        base, run = F.col(f"_base_{name}"), F.col(f"_run_{name}")
        combined = (F.greatest(base, run) if kind == "max"
                    else F.when(base.isNull(), run).when(run.isNull(), base)
                    .otherwise(base + run))
        out.append(combined.alias(name))
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add each row's 0-based position in ``order``."""
    return with_running(df, order, {}, position=name, partitions=partitions)
