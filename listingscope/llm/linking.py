"""Comparing rows within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LARGE_KEYS = 200_000


def in_tiles(rows: DataFrame, key: str, spread: Column, tile_rows: int,
             weight: str | None = None, tile_weight: int = 1) -> DataFrame:
    """The rows with ``unit`` (long) and ``across``: any two rows of a key share a unit.

    A key with up to ``tile_rows`` rows, and ``tile_weight`` of ``weight`` if given, is one unit.  A larger one is cut into
    tiles by ``spread``, and each pair of tiles is a unit, so no task ever
    needs more than two tiles at once.  ``across`` marks units of two tiles,
    where only pairs from different ``tile``s are new.  ``rows`` should be stored, since they
    are counted first.
    """
    tiles = F.count("*") / tile_rows
    if weight:
        tiles = F.greatest(tiles, F.least(F.sum(weight) / tile_weight, F.count("*")))
    large = (rows.groupBy(key).agg(F.ceil(tiles).cast("int").alias("tiles")).filter("tiles > 1").checkpoint())
    if large.count() <= MOST_LARGE_KEYS:  # some MB at most
        large = F.broadcast(large)
    tiled = (rows.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(spread, F.col("tiles")).cast("int")))
    return (tiled.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("unit", F.xxhash64(key, F.least("tile", "_other"), F.greatest("tile", "_other")))
            .withColumn("across", F.col("tile") != F.col("_other")).drop("_other", "tiles"))


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``count`` rows, fewer than rows.

    ``linked(i, others)`` tells which of the others row ``i`` links with.  Rows
    already known to be connected are not compared again.
    """
    group, links = np.arange(count), []
    for i in range(count - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        if not len(others):
            if (group == group[i]).all():
                break
            continue
        hits = others[linked(i, others)]
        for j in hits[np.unique(group[hits], return_index=True)[1]]:
            links.append((i, int(j)))
            group[group == group[j]] = group[i]
    return links
