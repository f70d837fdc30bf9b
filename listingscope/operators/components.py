"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, and then its smaller neighbours.  The
    number of steps grows with the logarithm of a component's size.
    """
    work_dir(links.sparkSession)

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = edges.filter("u != v").distinct().checkpoint()
        return edges, tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least))
        before = state
        edges, state = stored(small)
        if state == before:
            break
    tops = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(tops)
