"""The stored archive of result pages, updated run by run."""

from __future__ import annotations

import os

from listingscope.sources import pages

FETCHES = "page_id long, seed_id long, url string, fetched_at timestamp, html string"


def fetched(spark, *rows):
    """Fetches made up for the test, given as id, URL, minute and HTML."""
    return spark.createDataFrame([(i, 1, url, minute, html) for i, url, minute, html in rows],
                                 FETCHES.replace("timestamp", "int")).selectExpr(
        "page_id", "seed_id", "url", "timestamp_seconds(60 * fetched_at) fetched_at", "html")


def stored(spark, path: str) -> dict:
    return {r.archive_no: (r.page_id, r.html) for r in pages.read_page_archive(spark, path).collect()}


def folder_times(path: str) -> dict:
    return {name: max(os.stat(os.path.join(path, name, file)).st_mtime_ns for file in os.listdir(os.path.join(path, name)))
            for name in os.listdir(path) if name.startswith("bucket=")}


def test_a_run_replaces_only_the_pages_it_fetched(spark, tmp_path):
    path = str(tmp_path / "archive")
    many = [(n, f"http://x/pagina{n}", 5, f"old {n}") for n in range(2, 90)]
    first = fetched(spark, (1, "http://x", 5, "one"), (900, "http://x/pagina", 5, "none"), *many)
    pages.update_page_archive(pages.latest_pages(first), path)
    before, written = stored(spark, path), folder_times(path)
    assert len(written) <= pages.ARCHIVE_BUCKETS and len(before) == 90
    assert before[""] == (900, "none") and before["1"] == (1, "one")

    again = fetched(spark, (901, "http://x/pagina7", 9, "new"), (902, "http://x/pagina8", 1, "late"),
                    (903, "http://x/pagina", 9, None))
    pages.update_page_archive(pages.latest_pages(again), path)
    assert stored(spark, path) == before | {"7": (901, "new")}
    assert 1 <= sum(written[name] != time for name, time in folder_times(path).items()) <= 2


def test_an_update_without_pages_changes_nothing(spark, tmp_path):
    path, one = str(tmp_path / "archive"), fetched(spark, (1, "http://x", 5, "one"))
    pages.update_page_archive(pages.latest_pages(one), path)
    pages.update_page_archive(pages.latest_pages(one.limit(0)), path)
    pages.update_page_archive(pages.latest_pages(one), path)
    assert stored(spark, path) == {"1": (1, "one")}
