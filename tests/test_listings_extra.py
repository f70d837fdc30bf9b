"""Publisher folding, relisting and schema inference on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from listingscope.operators.listings import publisher_activity, relisted_price_changes
from listingscope.schema import CLEAN_COLUMNS
from listingscope.sources.csv_files import infer_text_schema

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_publisher_names_fold_over_case_accents_and_spaces(spark):
    # Made-up agency names.
    clean = spark.createDataFrame([
        ("a", 100.0, "centro", 10.0, "INMOBILIARIA FÉNIX", 10.0),
        ("b", 300.0, "norte", 10.0, "inmobiliaria  fenix", 30.0),
        ("c", 200.0, "centro", 10.0, "Inmobiliaria Fénix", 20.0),
        ("d", 50.0, "sur", 5.0, "N/A", 10.0),
        ("e", 70.0, "sur", 7.0, None, 10.0),
    ], ", ".join(f"{c} {'string' if c in ('title', 'neighborhood', 'publisher') else 'double'}"
                 for c in CLEAN_COLUMNS))
    got = [tuple(r) for r in publisher_activity(clean).collect()]
    assert got == [("inmobiliaria fenix", 3, 200.0, 2, 3)]


def test_relisted_listing_keeps_first_and_last_price(spark):
    rows = spark.createDataFrame([
        ("f1", T0, "u1", 100.0), ("f2", T0 + dt.timedelta(days=1), "u1", 120.0),
        ("f3", T0 + dt.timedelta(days=1), "u1", 110.0),   # same time: later file name wins
        ("f1", T0, "u2", 50.0), ("f2", T0 + dt.timedelta(days=2), "u2", 50.0),
        ("f1", T0, "N/A", 1.0), ("f2", T0, "N/A", 2.0),
    ], "file_name string, scraped_at timestamp, url string, price double")
    got = [(r.url, r.first_price, r.last_price, r.sightings, r.distinct_prices)
           for r in relisted_price_changes(rows).collect()]
    assert got == [("u1", 100.0, 110.0, 3, 3)]


def test_inferred_types_at_their_boundaries(spark):
    rows = spark.createDataFrame([
        ("1", "2147483648", "1.5", "-3", None, "x"),
        ("+2", "5", "1e5", "0", "", "7"),
        (None, "-9223372036854775808", ".5", None, None, None),
    ], "a string, b string, c string, d string, e string, f string")
    got = {r.column_name: r.data_type
           for r in infer_text_schema(rows, ["a", "b", "c", "d", "e", "f"]).collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "int", "e": "string",
                   "f": "string"}
    positions = [r.position for r in infer_text_schema(rows, ["a", "b"]).orderBy("position")
                 .select(F.col("position")).collect()]
    assert positions == [1, 2]


def test_page_manifest_edges(spark):
    from listingscope.sources.pages import page_manifest
    # Made-up seeds.
    seeds = spark.createDataFrame([
        (1, "https://h.example/casas/a/", 3), (2, "http://h.example/b", 1),
        (3, "https://h.example/c", 0), (4, "https://h.example/d", -2), (5, "https://h.example/e", None),
    ], "seed_id long, base_url string, pages int")
    got = sorted(tuple(r) for r in page_manifest(seeds).collect())
    assert got == [(1, 1, "https://h.example/casas/a/"), (1, 2, "https://h.example/casas/a/pagina2"),
                   (1, 3, "https://h.example/casas/a/pagina3"), (2, 1, "http://h.example/b")]


def test_archive_number_takes_text_after_the_last_marker(spark):
    from listingscope.sources.pages import archive_number
    urls = spark.createDataFrame([("https://h/x/pagina12",), ("https://h/x",),
                                  ("https://paginas.example/y/pagina3",), ("https://h/pagina1",)],
                                 "url string")
    got = [r.n for r in urls.select(archive_number(F.col("url")).alias("n")).collect()]
    assert got == ["12", "1", "3", "1"]


def test_record_counts_with_header_only_and_unlogged_files(spark, tmp_path):
    from listingscope.plans import market
    # Made-up tables: one logged file with two rows, one header-only file,
    # and a row whose file is missing from the log.
    folder = str(tmp_path)
    spark.createDataFrame([
        ("a.csv", "incoming", T0), ("empty.csv", "incoming", T0 + dt.timedelta(hours=1)),
    ], "file_name string, watch_dir string, arrived_at timestamp").write.parquet(
        f"{folder}/listing_files.parquet")
    row = ("t", 100.0, "Tunja", "Norte", "3", "2", "10", "p", "u")
    spark.createDataFrame([("a.csv", T0) + row, ("a.csv", T0) + row, ("lost.csv", T0) + row],
                          "file_name string, scraped_at timestamp, title string, price double, "
                          "location string, neighborhood string, rooms string, bathrooms string, "
                          "area_m2 string, publisher string, url string").write.parquet(
        f"{folder}/listing_rows.parquet")
    got = sorted((r.file_name or "", r.raw_rows) for r in market.record_counts(spark, folder).collect())
    assert got == [("", 3), ("a.csv", 2), ("empty.csv", 0)]
    per_file = {r.file_name: (r.raw_rows, r.valid_rows)
                for r in market.per_file_record_counts(spark, folder).collect()}
    assert per_file == {"a.csv": (2, 2), "empty.csv": (0, 0)}


def test_typed_loading_lists_values_that_do_not_fit(spark):
    from listingscope.sources.csv_files import quarantined, typed_listings
    # Made-up rows: signs, overflow, a decimal area, 'N/A' and null.
    rows = spark.createDataFrame([
        ("f", "t", 1.0, "l", "n", "+3", "2", "95", "p", "u"),
        ("f", "t", 1.0, "l", "n", "N/A", "99999999999", "95.5", "p", "u"),
        ("f", "t", 1.0, "l", "n", None, "-2", None, "p", "u"),
    ], "file_name string, title string, price double, location string, neighborhood string, "
       "rooms string, bathrooms string, area_m2 string, publisher string, url string")
    typed = typed_listings(rows, "file_name")
    got = [(r.rooms, r.bathrooms, r.area_m2, r.bad_fields) for r in typed.collect()]
    assert got == [(3, 2, 95, []), (None, None, None, ["rooms", "bathrooms", "area_m2"]),
                   (None, -2, None, [])]
    assert quarantined(typed).count() == 1
