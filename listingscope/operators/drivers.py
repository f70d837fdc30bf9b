"""What drives house prices: a regression for each city, with neighborhoods held equal."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .clean import clean_listings, guarded_area

DRIVERS = {"area_effect": "log_area", "room_effect": "rooms", "bathroom_effect": "bathrooms"}
_PAIRS = list(combinations_with_replacement([*DRIVERS.values(), "log_price"], 2))

# Drivers whose correlations leave less than this share of variation in some direction can't be told apart.
LEAST_VARIATION = 1e-12


def _solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Effects and fit of each city from its sums of products within neighborhoods."""
    names = list(DRIVERS.values())
    for cities in batches:
        fits = np.full((len(cities), 4), np.nan)
        for row, city in enumerate(cities.to_dict("records")):
            inner = np.array([[city["_".join(sorted((a, b), key=[*names, "log_price"].index))]
                               for b in [*names, "log_price"]] for a in names])
            scale = np.sqrt(np.diag(inner))
            if city["one_price"] or not np.isfinite(inner).all() or not scale.all():
                continue
            alike = inner[:, :3] / np.outer(scale, scale)
            if np.linalg.eigvalsh(alike)[0] > LEAST_VARIATION:
                effects = np.linalg.solve(alike, inner[:, 3] / scale) / scale
                unexplained = city["log_price_log_price"] - effects @ inner[:, 3]
                fits[row] = *effects, 1 - unexplained / city["total"]
        found = pd.DataFrame(fits, columns=[*DRIVERS, "r_squared"]).astype(object)
        yield pd.concat([cities[["city", "listings", "neighborhoods"]], found.where(found.notna(), None)], axis=1)


def price_effects(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``city, listings, neighborhoods``, the three effects and ``r_squared`` of every city with usable rows.

    Least squares fits the logarithm of the price by a constant for each
    neighborhood, the logarithm of the area, rooms and bathrooms.  Deviations
    from the neighborhood's means give the same effects as its constant would,
    so each neighborhood comes down to a row of sums, and each city to a system
    of three equations.  Effects and fit are null where the rows don't
    determine them.  ``places`` comes from ``prices.file_places``.
    """
    clean = clean_listings(rows, keep=["file_name", "rooms", "bathrooms"]).join(places, "file_name")
    usable = clean.select("city", "neighborhood", "price", F.log("price").alias("log_price"), F.log("area_m2").alias("log_area"),
                          *(guarded_area(F.col(name)).alias(name) for name in ("rooms", "bathrooms")))
    usable = usable.filter("price < double('infinity') and rooms is not null and bathrooms is not null")
    inner = usable.groupBy("city", "neighborhood").agg(
        F.count("*").alias("n"), F.avg("log_price").alias("mean"), F.min("price").alias("least"), F.max("price").alias("most"),
        *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in _PAIRS))
    city = Window.partitionBy("city")
    between = F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(city) / F.sum("n").over(city)
    sums = inner.withColumn("between", between).groupBy("city").agg(
        F.sum("n").alias("listings"), F.count("*").alias("neighborhoods"), (F.min("least") == F.max("most")).alias("one_price"),
        F.sum(F.col("n") * (F.col("log_price_log_price") + F.col("between") ** 2)).alias("total"),
        *(F.sum(F.col("n") * F.col(f"{a}_{b}")).alias(f"{a}_{b}") for a, b in _PAIRS))
    effects = ", ".join(f"{name} double" for name in [*DRIVERS, "r_squared"])
    return sums.mapInPandas(_solved, f"city string, listings long, neighborhoods long, {effects}")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
