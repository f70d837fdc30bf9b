"""Medians, valuations, price trends and field health on made-up rows and the test tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from listingscope.operators import health, medians, prices
from listingscope.plans import prices as plans
from listingscope.plans import prices_sql

from .conftest import assert_same
from .test_streams import ROWS, listing


@pytest.mark.parametrize("query, sql", [
    (plans.listing_valuation, prices_sql.LISTING_VALUATION_SQL),
    (plans.neighborhood_price_trend, prices_sql.NEIGHBORHOOD_PRICE_TREND_SQL),
    (plans.portal_field_health, prices_sql.PORTAL_FIELD_HEALTH_SQL),
])
def test_queries_match_their_sql(spark, small, odd, query, sql):
    for folder in (small, odd):
        assert_same(query(spark, folder), folder, sql)


def test_group_medians(spark):
    rng = random.Random(7)
    rows = [(key, rng.choice([None, 1.0, 2.5, rng.random()])) for key in [None, "hot", "hot", "a", "b"] for _ in range(rng.randint(1, 90))]
    rows += [("one", 3.0), ("two", 3.0), ("two", 4.0), ("none", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    found = medians.group_medians(spark.createDataFrame(rows, "key string, value double"), ["key"], "value").collect()
    assert {r.key: r.size for r in found} == {key: len(values) for key, values in groups.items()}
    assert {r.key: r.median for r in found} == pytest.approx({key: statistics.median(values) for key, values in groups.items()})


def test_valuation_of_a_crowded_neighborhood(spark):
    rng = random.Random(3)
    rows = [(f"u{i}", rng.choice(["Tunja", "Tunja", None]), "centro", rng.randint(1, 60) * 1e7,
             float(rng.choice([9, 10, 11, 90, 99, 100, 110, 111, 5000, rng.randint(1, 300)]))) for i in range(900)]
    found = prices.value_listings(spark.createDataFrame(rows, "url string, city string, neighborhood string, price double, area_m2 double"))
    found = {r.url: r for r in found.collect()}
    assert len(found) == len(rows)
    for url, city, _, price, area in rows:
        near = [p / a for _, c, _, p, a in rows if c == city and 10 * abs(a - area) <= area]
        assert found[url].city == city and found[url].comparables == len(near)
        assert found[url].median_price_per_m2 == pytest.approx(statistics.median(near))
        assert found[url].price_ratio == pytest.approx(price / (statistics.median(near) * area))


def test_trend_skips_weeks_without_rows(spark):
    week, monday = 7 * 86_400, 4 * 86_400  # 1970-01-05 was a Monday
    rows = spark.createDataFrame([
        listing("a", monday, "x", 100.0), listing("a", monday + week - 1, "x", 300.0), listing("a", monday + 4 * week, "x", 500.0),
        listing("b", monday + week, "x", 900.0), listing("none", monday, "x", 1.0)], ROWS)
    places = spark.createDataFrame([("a", "Tunja", "p"), ("b", "Paipa", "p")], "file_name string, city string, portal string")
    found = [tuple(r) for r in prices.weekly_price_trend(rows, places).orderBy("city", "week_start").collect()]
    assert found == [("Paipa", "norte", dt.date(1970, 1, 12), 1, 90.0, None, None),
                     ("Tunja", "norte", dt.date(1970, 1, 5), 2, 20.0, None, None),
                     ("Tunja", "norte", dt.date(1970, 2, 2), 1, 50.0, 20.0, 2.5)]


def test_earlier_share_weighs_days_by_their_rows(spark):
    day = 86_400
    titles = [(0, "N/A"), (0, "x"), (0, " "), (0, "n/a"), (day, ""), (3 * day, None)]
    rows = spark.createDataFrame([listing("a", at + i, title, 0.0) for i, (at, title) in enumerate(titles)], ROWS)
    places = spark.createDataFrame([("a", "p")], "file_name string, portal string")
    found = health.field_health(rows, places).filter("field = 'title'").orderBy("day").collect()
    assert [(r.missing, r.missing_share, r.earlier_share) for r in found] == [(1, 0.25, None), (1, 1.0, 0.25), (1, 1.0, 0.4)]
    assert {r.missing_share for r in health.field_health(rows, places).filter("field = 'price'").collect()} == {1.0}


def test_only_prices_near_the_median_are_sorted_one_by_one(spark, monkeypatch):
    # Made-up listings of one place: each area has many prices, and compares with all other areas.
    made_up = [(f"u{i}", None, "norte", float(1000 + 7 * i * i % 90_001), float(96 + i % 8)) for i in range(800)]
    listings = spark.createDataFrame(made_up, "url string, city string, neighborhood string, price double, area_m2 double")
    sorted_rows = []

    def counted(rows, keys, value, times):
        sorted_rows.append(rows.select(*keys, value).distinct().count())
        return medians.group_medians(rows, keys, value, times)

    monkeypatch.setattr(prices, "group_medians", counted)
    per_m2 = [price / area for *_, price, area in made_up]
    for row in prices.value_listings(listings).collect():
        assert row.comparables == 800 and row.median_price_per_m2 == pytest.approx(statistics.median(per_m2))
    assert sorted_rows[0] < 8 * len(set(per_m2)) / 4
