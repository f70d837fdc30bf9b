"""Checking that the listings of every fetched result page were exported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import with_running


def page_exports(fetches: DataFrame, files: DataFrame) -> DataFrame:
    """``page_id, file_name, arrived_at`` of the first file that exports each fetch, for those that have one.

    A file exports the latest fetch of its page (``seed_id`` and ``page_no``)
    up to its arrival.  ``fetches`` has ``page_id``, the page and ``fetched_at``.
    Fetches and files are sorted together across all tasks, so a page may have any number of them.
    """
    page = ["seed_id", "page_no"]
    fetched = fetches.select(*page, F.col("fetched_at").alias("at"), "page_id", F.lit("").alias("file_name"))
    arrived = (files.dropna(subset=page)
               .select(*page, F.col("arrived_at").alias("at"), F.lit(None).cast("long").alias("page_id"), "file_name"))
    # At equal times the fetch comes first, since its file may arrive at once.
    events = fetched.unionByName(arrived).withColumns({
        "is_file": F.col("page_id").isNull(),
        "fetch": F.when(F.col("page_id").isNotNull(), F.struct(*page, "at", "page_id"))})
    latest = with_running(events, [*page, "at", "is_file", "page_id", "file_name"], {"latest": ("fetch", "max")}, position=None)
    own = latest.filter(F.col("is_file") & (F.col("latest.seed_id") == F.col("seed_id"))
                        & (F.col("latest.page_no") == F.col("page_no")))
    return (own.groupBy("latest.page_id").agg(F.min(F.struct("at", "file_name")).alias("first"))
            .select("page_id", "first.file_name", F.col("first.at").alias("arrived_at")))


def audit_exports(fetches: DataFrame, cards: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every fetch with its number of ``cards``, its export and a ``status``.

    ``cards`` has ``page_id, cards`` for each fetch.  The status is
    ``nothing_to_export`` for a page without cards, ``missing`` without an
    export, ``incomplete`` if that has fewer rows than the page has cards, and
    otherwise ``complete``.
    """
    counts = rows.groupBy("file_name").agg(F.count("*").alias("rows"))
    exports = page_exports(fetches, files).join(counts, "file_name", "left").withColumn("exported_rows", F.coalesce("rows", F.lit(0)))
    status = (F.when(F.col("cards") == 0, "nothing_to_export").when(F.col("file_name").isNull(), "missing")
              .when(F.col("exported_rows") < F.col("cards"), "incomplete").otherwise("complete"))
    return (cards.join(exports, "page_id", "left")
            .select("page_id", "cards", "file_name", "arrived_at", "exported_rows", status.alias("status")))
