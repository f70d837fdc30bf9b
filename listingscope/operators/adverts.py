"""Houses that are advertised more than once: several URLs, agencies or portals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MISSING
from ..session import work_dir
from .clean import guarded_area

HOUSE = ["city", "area_m2", "rooms", "bathrooms"]


def current_adverts(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The newest usable row of every URL: ``url``, the ``HOUSE`` columns, ``neighborhood`` and ``price``.

    Usable rows have a URL, a positive finite price, and area, rooms and
    bathrooms in digits.  An unknown neighborhood is ``''``.  ``places`` comes
    from ``prices.file_places``.
    """
    neighborhood = F.lower(F.coalesce("neighborhood", F.lit("")))
    usable = rows.filter(~F.col("url").isin("", MISSING)).select(
        "url", "scraped_at", "file_name", F.col("price").cast("double").alias("price"),
        *(guarded_area(F.col(name)).alias(name) for name in HOUSE[1:]),
        F.when(neighborhood == "n/a", "").otherwise(neighborhood).alias("neighborhood"),
    ).filter("price > 0 and price < double('infinity') and area_m2 > 0 and rooms is not null and bathrooms is not null")
    order = F.struct("scraped_at", "file_name", "price", *HOUSE[1:], "neighborhood", "city")
    return (usable.join(places, "file_name").groupBy("url").agg(F.max(order).alias("newest"))
            .select("url", *(f"newest.{name}" for name in [*HOUSE, "neighborhood", "price"])))


def _near(a: Column, b: Column) -> Column:
    """Whether two runs of prices overlap or are at most a fiftieth of the higher price apart."""
    higher = F.greatest(a["lowest"], b["lowest"])
    return a.isNotNull() & (50 * (higher - F.least(a["highest"], b["highest"])) <= higher)


def _priced_runs(offers: DataFrame) -> DataFrame:
    """Offers with the ``run`` they belong to: prices of one house and neighborhood without a gap between them."""
    by_price = Window.partitionBy(*HOUSE, "neighborhood").orderBy("price")
    below = F.lag("price").over(by_price)
    gap = F.when(50 * (F.col("price") - below) > F.col("price"), 1).otherwise(0)
    return offers.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_price)).drop("gap")


def _joined_runs(runs: DataFrame) -> DataFrame:
    """Runs with the ``group`` of those that match directly or through others.

    Only runs of an unknown neighborhood match runs of other neighborhoods.  In
    order of price, the unknown runs that one run matches follow each other, so
    the first and the last of them say which ones it connects.  Runs that
    reach into each other's unknown runs form a group, found in one pass over
    a house's runs.
    """
    span = F.struct("lowest", "highest")
    unknown = F.when(F.col("neighborhood") == "", span)
    is_known = F.col("neighborhood") != ""

    def matched(nearer: Column, farther: Column) -> Column:
        return F.when(_near(nearer, span), nearer["lowest"]).when(_near(farther, span), farther["lowest"])

    def around(place: Column) -> tuple[Column, Column]:
        """The unknown runs that begin last up to a price, and first after it."""
        order = Window.partitionBy(*HOUSE).orderBy(place, is_known)
        return (F.last(unknown, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
                F.last(unknown, ignorenulls=True).over(
                    Window.partitionBy(*HOUSE).orderBy(place.desc(), is_known.desc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    before_low, after_low = around(F.col("lowest"))
    before_high, after_high = around(F.when(is_known, F.col("highest")).otherwise(F.col("lowest")))
    reach = (runs.withColumns({"before_low": before_low, "after_low": after_low, "before_high": before_high, "after_high": after_high})
             .withColumns({"first": matched(F.col("before_low"), F.col("after_low")),
                           "last": matched(F.col("after_high"), F.col("before_high"))}))
    # A run that matches no unknown one is a group of its own.
    alone = F.when(F.col("first").isNull(), F.struct("neighborhood", "run"))
    by_first = Window.partitionBy(*HOUSE, "alone").orderBy("first", "last", "neighborhood", "run")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first") > reached, 1).otherwise(0)
    return (reach.withColumn("alone", alone).withColumn("starts", starts)
            .withColumn("group", F.struct("alone", F.sum("starts").over(by_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("number")))
            .select(*HOUSE, "neighborhood", "run", "offer", "adverts", "group"))


def advert_groups(adverts: DataFrame) -> DataFrame:
    """``url, house_url, price, adverts`` of every advert whose house has two or more.

    ``adverts`` comes from ``current_adverts``.  Two match if their ``HOUSE``
    columns are equal, their neighborhoods are equal or one is unknown, and
    their prices are within a fiftieth of the higher one.  Matches connect
    adverts directly or through others; ``house_url`` is the smallest URL.
    """
    work_dir(adverts.sparkSession)
    adverts = adverts.checkpoint()
    same = [*HOUSE, "neighborhood", "price"]
    offers = _priced_runs(adverts.groupBy(*same).agg(F.min("url").alias("offer"), F.count("*").alias("adverts"))).checkpoint()
    run = [*HOUSE, "neighborhood", "run"]
    runs = offers.groupBy(*run).agg(F.min("price").alias("lowest"), F.max("price").alias("highest"),
                                    F.min("offer").alias("offer"), F.sum("adverts").alias("adverts"))
    house = Window.partitionBy(*HOUSE, "group")
    houses = (_joined_runs(runs).withColumns({"house_url": F.min("offer").over(house), "adverts": F.sum("adverts").over(house)})
              .filter("adverts > 1").select(*run, "house_url", "adverts"))
    return (adverts.join(offers.select(*same, "run").join(houses, run), same)
            .select("url", "house_url", "price", "adverts"))
