"""Text, crawl bookkeeping and CSV queries against their expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from listingscope.plans import crawl, crawl_sql, exports, exports_sql, text, text_sql
from listingscope.schema import LISTING_TEXT_SCHEMA
from listingscope.sources import csv_files

from .conftest import assert_same, duck, spark_rows

CASES = [
    ("title_words", text.title_words, text_sql.TITLE_WORDS_SQL),
    ("title_digit_words", text.title_digit_words, text_sql.TITLE_DIGIT_WORDS_SQL),
    ("text_column_words", text.text_column_words, text_sql.TEXT_COLUMN_WORDS_SQL),
    ("distinct_digit_words", text.distinct_digit_words, text_sql.DISTINCT_DIGIT_WORDS_SQL),
    ("window_word_counts", text.window_word_counts, text_sql.WINDOW_WORD_COUNTS_SQL),
    ("normalize_names", text.normalize_neighborhood_names,
     text_sql.NORMALIZE_NEIGHBORHOOD_NAMES_SQL),
    ("page_manifest", crawl.page_manifest, crawl_sql.PAGE_MANIFEST_SQL),
    ("page_archive_latest", crawl.page_archive_latest, crawl_sql.PAGE_ARCHIVE_LATEST_SQL),
    ("crawl_page_archive", crawl.crawl_page_archive, crawl_sql.CRAWL_PAGE_ARCHIVE_SQL),
    ("recrawl_queue", crawl.recrawl_queue, crawl_sql.RECRAWL_QUEUE_SQL),
    ("infer_schema", exports.infer_listing_schema, exports_sql.INFER_LISTING_SCHEMA_SQL),
    ("ingest", exports.listing_csv_ingest, exports_sql.LISTING_CSV_INGEST_SQL),
    ("consolidated", exports.csv_consolidated_export, exports_sql.CSV_CONSOLIDATED_EXPORT_SQL),
    ("per_page", exports.csv_per_page_export, exports_sql.CSV_PER_PAGE_EXPORT_SQL),
]


@pytest.mark.parametrize("name,query,expected_sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, small, odd, name, query, expected_sql):
    for folder in (small, odd):
        assert_same(query(spark, folder), folder, expected_sql)


def test_distinct_estimate_within_bound(spark, small, odd):
    for folder in (small, odd):
        exact = dict(duck(folder).execute(text_sql.EXACT_DISTINCT_DIGIT_WORDS_PER_DAY_SQL).fetchall())
        got = {r.day: r.distinct_words for r in text.approx_distinct_digit_words(spark, folder).collect()}
        assert set(got) == set(exact)
        for day, n in exact.items():
            assert abs(got[day] - n) <= 0.05 * n + 1, (day, got[day], n)


def test_words_edge_cases(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), (None,), ("x\ty1",)], "title string")
    from listingscope.operators.text import word_counts
    got = sorted((r.word, r.occurrences) for r in word_counts(df).collect())
    # Leading and trailing white space give an empty word at each end; null gives none.
    assert got == [("", 3), ("a", 1), ("b", 1), ("x", 1), ("y1", 1)]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up listing rows with the characters CSV has to protect.
    rows = [
        ('Casa "La Colina", norte', 1.5e8, " Tunja, Boyaca ", "Centro ", "3", "N/A", "95.5",
         "INMOBILIARIA FÉNIX", "https://x.example/casa-en-venta/1"),
        ("", None, None, "N/A", None, "2", "0", "", "N/A"),
        ("línea\nnueva", float("nan"), "a,b", "Ñandú", "1", "1", "1", "p", "u"),
    ]
    df = spark.createDataFrame(rows, LISTING_TEXT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-rt-"), "out")
    assert csv_files.write_listing_csv(df, path)
    back = csv_files.read_listing_csv(spark, path, LISTING_TEXT_SCHEMA)
    assert spark_rows(back) == spark_rows(df)


def test_empty_export_writes_nothing(spark):
    df = spark.createDataFrame([], LISTING_TEXT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-empty-"), "out")
    assert not csv_files.write_listing_csv(df, path)
    assert not os.path.exists(path)


def test_schema_inference_of_empty_input_fails(spark):
    df = spark.createDataFrame([], LISTING_TEXT_SCHEMA)
    with pytest.raises(Exception, match="no listing rows"):
        csv_files.infer_text_schema(df).collect()


def test_page_archive_rerun_replaces_only_refetched_pages(spark):
    from listingscope.sources import pages
    t = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame(
        [(1, 7, 1, "http://h/x", t, 200, "<p>a</p>"), (2, 7, 2, "http://h/x/pagina2", t, 200, "<p>b</p>")],
        "page_id long, seed_id long, page_no int, url string, fetched_at timestamp, "
        "http_status int, html string")
    later = spark.createDataFrame(
        [(3, 7, 2, "http://h/x/pagina2", t + dt.timedelta(hours=1), 200, "<p>c</p>")],
        first.schema)
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "a")
    pages.update_page_archive(pages.latest_pages(first), path)
    pages.update_page_archive(pages.latest_pages(later), path)
    stored = pages.read_page_archive(spark, path)
    assert sorted((r.archive_no, r.html) for r in stored.collect()) == [("1", "<p>a</p>"),
                                                                         ("2", "<p>c</p>")]


NAME_CASES = [
    ("san-josé", "San-José"),
    ("(ñandú)", "Ñandú"),
    ("5a", "5A"),
    ("  ", None),
    ("...", None),
    ("CENTRO ", "Centro "),
    ("el trébol sur", "El Trébol Sur"),
]


def test_spark_schema_inference_of_a_csv_folder(spark):
    from pyspark.sql import types as T
    # Made-up listing rows: 'N/A' in rooms makes that column text.
    rows = [("Casa, norte", 1.5e8, "Tunja", "Centro", "3", "2", "95", "P", "u"),
            ("Lote", 2.0e8, "Tunja", "N/A", "N/A", "1", "120", "Q", "v")]
    path = os.path.join(tempfile.mkdtemp(prefix="infer-"), "csv")
    csv_files.write_listing_csv(spark.createDataFrame(rows, LISTING_TEXT_SCHEMA), path)
    schema = csv_files.infer_csv_schema(spark, path)
    kinds = {f.name: type(f.dataType) for f in schema.fields}
    assert kinds["price"] is T.DoubleType
    assert kinds["rooms"] is T.StringType
    assert kinds["area_m2"] is T.IntegerType
    with pytest.raises(ValueError):
        csv_files.infer_csv_schema(spark, os.path.join(tempfile.mkdtemp(), "none"))
