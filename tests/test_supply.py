"""Supply, repeated adverts, price drivers and the export audit on made-up rows and the test tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from listingscope.operators import adverts, drivers, export_audit, supply
from listingscope.plans import cards
from listingscope.plans import supply as plans
from listingscope.plans import supply_sql
from listingscope.operators.prices import file_places
from listingscope.sources import tables

from .conftest import assert_rows_close, assert_same, rows_of, spark_rows
from .test_streams import ROWS, at, listing

PLACES = "file_name string, city string, portal string"


@pytest.mark.parametrize("query, sql", [
    (plans.market_inventory, supply_sql.MARKET_INVENTORY_SQL),
    (plans.house_advert_groups, supply_sql.HOUSE_ADVERT_GROUPS_SQL),
])
def test_queries_match_their_sql(spark, small, odd, query, sql):
    for folder in (small, odd):
        assert_same(query(spark, folder), folder, sql)


def test_inventory_fills_days_without_sightings(spark):
    day = 86_400
    seen = [(0, "a"), (3 * day, "a"), (3 * day, "b"), (3 * day + 1, "b"), (5 * day - 1, "c"), (9 * day, "N/A"), (9 * day, None)]
    rows = spark.createDataFrame([listing("f", when, "x")[:-1] + (url,) for when, url in seen], ROWS)
    found = supply.daily_inventory(rows, spark.createDataFrame([("f", "Tunja", "p")], PLACES)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 1, 0), (1, 0, 0), (1, 0, 0), (2, 1, 0), (1, 1, 2)]


def test_adverts_of_one_house_by_all_pairs(spark):
    rng = random.Random(5)
    rows = [(f"u{i:03}", "Tunja", 90.0, 3.0, float(rng.choice([1, 1, 2])), rng.choice(["", "norte", "sur", "centro"]),
             round(1e8 * 1.012 ** rng.randint(0, 150))) for i in range(260)]
    rows += [("v1", "Paipa", 90.0, 3.0, 1.0, "norte", 98), ("v2", "Paipa", 90.0, 3.0, 1.0, "norte", 100),
             ("v3", "Paipa", 90.0, 3.0, 1.0, "norte", 103), ("v4", "Paipa", 90.0, 3.0, 1.0, "sur", 100)]
    house = {r[0]: r[0] for r in rows}
    for _ in rows:  # smallest URL within reach
        before = dict(house)
        for a in rows:
            for b in rows:
                if a[1:5] == b[1:5] and (a[5] == b[5] or "" in (a[5], b[5])) and 50 * abs(a[6] - b[6]) <= max(a[6], b[6]):
                    house[a[0]] = min(house[a[0]], house[b[0]])
        if house == before:
            break
    members = defaultdict(list)
    for url, first in house.items():
        members[first].append(url)
    columns = "url string, city string, area_m2 double, rooms double, bathrooms double, neighborhood string, price double"
    found = adverts.advert_groups(spark.createDataFrame([(*r[:6], float(r[6])) for r in rows], columns)).collect()
    assert {(r.url, r.house_url, r.adverts) for r in found} == {
        (url, first, len(urls)) for first, urls in members.items() if len(urls) > 1 for url in urls}
    assert len({r.house_url for r in found}) > 5 and {r.url for r in found if r.url[0] == "v"} == {"v1", "v2"}


def test_a_long_chain_of_prices_takes_no_more_steps(spark):
    columns = "url string, city string, area_m2 double, rooms double, bathrooms double, neighborhood string, price double"

    def jobs(n: int) -> int:
        chain = [(f"u{i:03}", "Tunja", 90.0, 3.0, 1.0, "norte" if i % 3 else "", 1e6 * 1.01 ** i) for i in range(n)]
        group = f"chain of {n}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            found = adverts.advert_groups(spark.createDataFrame(chain, columns)).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {(r.house_url, r.adverts) for r in found} == {("u000", n)} and len(found) == n
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(400) == jobs(4)


def fitted(rows):
    """Effects and fit by least squares with a column for each neighborhood, or nulls."""
    hoods = sorted({r.neighborhood for r in rows})
    x = np.array([[np.log(r.area), r.rooms, r.bathrooms, *(r.neighborhood == h for h in hoods)] for r in rows], float)
    y = np.log([r.price for r in rows])
    if np.linalg.matrix_rank(x) < x.shape[1] or len({r.price for r in rows}) == 1:
        return [None] * 4
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    return [*beta[:3], 1 - ((y - x @ beta) ** 2).sum() / ((y - y.mean()) ** 2).sum()]


def test_price_drivers_equal_a_regression_with_all_neighborhoods(spark, small, odd):
    for folder in (small, odd):
        places = file_places(tables.listing_files(spark, folder), tables.crawl_seeds(spark, folder))
        used = tables.listing_rows(spark, folder).join(places, "file_name").filter(
            "price > 0 and price < double('infinity') and lower(neighborhood) not in ('', 'n/a')").filter(
            " and ".join(rf"{name} rlike '^[0-9]+\\z'" for name in ("area_m2", "rooms", "bathrooms"))).select(
            "city", "price", F.lower("neighborhood").alias("neighborhood"), F.expr("double(area_m2)").alias("area"),
            F.expr("int(rooms)").alias("rooms"), F.expr("int(bathrooms)").alias("bathrooms")).filter("area > 0")
        cities = defaultdict(list)
        for row in used.collect():
            cities[row.city].append(row)
        want = [(city, len(rows), len({r.neighborhood for r in rows}), *fitted(rows)) for city, rows in cities.items()]
        assert want
        assert_rows_close(spark_rows(plans.price_drivers(spark, folder)), rows_of(want))


def test_price_drivers_that_rows_do_not_determine(spark):
    def house(name, price, area, rooms, baths, hood="norte"):
        return (name, at(0), "x", price, "", hood, str(rooms), str(baths), str(area), "", "u")

    rng = random.Random(1)
    rows = [house("same", 5e7, rng.randint(40, 90), rng.randint(1, 5), rng.randint(1, 4)) for _ in range(20)]
    rows += [house("alike", rng.random() * 1e8, rng.randint(40, 90), n, 2 * n + 1) for n in (1, 2, 3, 4, 5, 6)]
    rows += [house("apart", rng.random() * 1e8, 50 + i, i, 7 - i % 3, f"hood {i}") for i in range(9)]
    exact = [(rng.randint(40, 90), rng.randint(1, 5), rng.randint(1, 4), rng.choice(["norte", "sur"])) for _ in range(30)]
    rows += [house("exact", a ** 0.8 * np.exp(0.1 * r - 0.05 * b + (h == "sur")).item(), a, r, b, h) for a, r, b, h in exact]
    rows += [house("none", 5e7, 60, "N/A", 2)]
    places = spark.createDataFrame([(name, name, "p") for name in ("same", "alike", "apart", "exact", "none")], PLACES)
    found = {r.city: tuple(r)[1:] for r in drivers.price_effects(spark.createDataFrame(rows, ROWS), places).collect()}
    none = (None,) * 4
    assert found.pop("exact") == pytest.approx((30, 2, 0.8, 0.1, -0.05, 1.0))
    assert found == {"same": (20, 1, *none), "alike": (6, 1, *none), "apart": (9, 9, *none)}


def test_export_audit_by_a_plain_search(spark, small, odd):
    for folder in (small, odd):
        counted = {r.page_id: r.cards for r in cards.per_page_listing_counts(spark, folder).collect()}
        fetches = tables.result_pages(spark, folder).filter("http_status < 400 and html is not null").drop("html").collect()
        files = sorted(tables.listing_files(spark, folder).collect(), key=lambda f: (f.arrived_at, f.file_name))
        sizes = {r.file_name: r["count"] for r in tables.listing_rows(spark, folder).groupBy("file_name").count().collect()}
        want = []
        for fetch in fetches:
            later = [f.fetched_at for f in fetches if (f.seed_id, f.page_no) == (fetch.seed_id, fetch.page_no)
                     and (f.fetched_at, f.page_id) > (fetch.fetched_at, fetch.page_id)]
            file = next((f for f in files if (f.seed_id, f.page_no) == (fetch.seed_id, fetch.page_no)
                         and f.arrived_at >= fetch.fetched_at and (not later or f.arrived_at < min(later))), None)
            size, n = file and sizes.get(file.file_name, 0), counted[fetch.page_id]
            status = "nothing_to_export" if n == 0 else "missing" if file is None else "incomplete" if size < n else "complete"
            want.append((fetch.page_id, n, file and file.file_name, file and file.arrived_at, size, status))
        assert_rows_close(spark_rows(plans.page_export_audit(spark, folder)), rows_of(want))


def test_a_file_exports_the_latest_fetch_before_it(spark):
    fetches = spark.createDataFrame([(1, 1, 1, at(0)), (2, 1, 1, at(10)), (3, 1, 1, at(10)), (4, 1, 2, at(0)), (5, 2, 1, at(50))],
                                    "page_id long, seed_id long, page_no int, fetched_at timestamp")
    files = spark.createDataFrame([("b", 1, 1, at(10)), ("a", 1, 1, at(10)), ("c", 1, 1, at(9)), ("d", 2, 1, at(49)),
                                   ("e", None, None, at(60)), ("f", 1, 3, at(60))],
                                  "file_name string, seed_id long, page_no int, arrived_at timestamp")
    found = export_audit.page_exports(fetches, files).collect()
    assert {(r.page_id, r.file_name) for r in found} == {(1, "c"), (3, "a")}
