"""Queries over the listing cards of fetched result pages.

Every card query parses the pages once with ``extract_cards`` and then works
with native Spark expressions on the raw field text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from ..functions import fields
from ..operators import report
from ..operators.clean import clean_listings
from ..operators.html_cards import count_cards, extract_cards, spread
from ..schema import RECORD_COLUMNS
from ..session import bounded_listing, run_dir
from ..sources import csv_files
from ..sources import pages as page_archive
from ..sources.tables import crawl_seeds, result_pages


def raw_cards(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"),
              from_scan: bool = True) -> DataFrame:
    """Cards that extracted cleanly, keeping the page URL for links."""
    cards = extract_cards(pages, keep=keep, spread_scan=from_scan)
    return cards.filter(F.col("error").isNull()).drop("error")


def cards_table(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, card_pos`` and the raw text of each field of every card."""
    return raw_cards(result_pages(spark, folder)).select(
        "page_id", "card_pos", "title", "price_text", "location", "typology_text",
        "publisher", "href")


def card_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos",
                        *[fields.or_missing(F.col(c)).alias(c)
                          for c in ("title", "location", "publisher")])


def parse_card_prices(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos", fields.parse_price(F.col("price_text")).alias("price"))


def parse_card_typology(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    t = F.col("typology_text")
    return cards.select("page_id", "card_pos", fields.parse_rooms(t).alias("rooms"),
                        fields.parse_bathrooms(t).alias("bathrooms"),
                        fields.parse_area(t).alias("area_m2"))


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos",
                        fields.listing_url(F.col("url"), F.col("href")).alias("url"))


def neighborhood_from_title(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos",
                        fields.title_candidate(F.col("title")).alias("candidate"))


def neighborhood_from_location(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos",
                        fields.location_candidate(F.col("location")).alias("candidate"))


def strip_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos",
                        fields.strip_stop_words(F.col("title")).alias("text"))


def derive_card_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    cards = raw_cards(result_pages(spark, folder))
    return cards.select("page_id", "card_pos",
                        fields.derive_neighborhood(F.col("title"), F.col("location"))
                        .alias("neighborhood"))


def extract_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Pages or cards whose extraction failed: ``page_id, url, card_pos, error``.

    Failures are kept apart from the cards, so one bad page never stops the
    job; ``card_pos`` is null when the whole page failed.
    """
    cards = extract_cards(result_pages(spark, folder), keep=("page_id", "url"))
    return cards.filter(F.col("error").isNotNull()).select("page_id", "url", "card_pos", "error")


def per_page_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards found on each fetched page (0 for a failed fetch)."""
    counted = count_cards(result_pages(spark, folder), keep=("page_id", "url"))
    return counted.select("page_id", "url", "cards")


def pages_without_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched pages that yield no card, which the per-page export skips."""
    pages = result_pages(spark, folder).withColumn("has_html", F.col("html").isNotNull())
    counted = count_cards(pages, keep=("page_id", "url", "http_status", "has_html"))
    return (counted.filter(F.col("cards") == 0)
            .select("page_id", "url", "http_status", "has_html"))


# ---------------------------------------------------------------------------
# Cards to listing records.

def listing_records(cards: DataFrame, *carry: str) -> DataFrame:
    """The nine-column listing record of each card, as the crawler exports it.

    Missing text becomes ``N/A``; an unreadable price is 0; rooms, bathrooms
    and area stay digit text, as in the crawler's CSV.
    """
    t = F.col("typology_text")

    def digits(col):
        return fields.or_missing(col.cast("string"))

    neighborhood = fields.derive_neighborhood(F.col("title"), F.col("location"))
    return cards.select(
        *carry,
        fields.or_missing(F.col("title")).alias("title"),
        fields.parse_price(F.col("price_text")).alias("price"),
        fields.or_missing(F.col("location")).alias("location"),
        fields.or_missing(neighborhood).alias("neighborhood"),
        digits(fields.parse_rooms(t)).alias("rooms"),
        digits(fields.parse_bathrooms(t)).alias("bathrooms"),
        digits(fields.parse_area(t)).alias("area_m2"),
        fields.or_missing(F.col("publisher")).alias("publisher"),
        fields.or_missing(fields.listing_url(F.col("url"), F.col("href"))).alias("url"),
    )


def archived_page_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of the latest fetch of every result page.

    Re-fetches of a page are reduced to the latest before parsing, so a
    page fetched twice is counted once.
    """
    latest = page_archive.latest_pages(spread(result_pages(spark, folder)))
    return listing_records(raw_cards(latest, from_scan=False), "page_id", "card_pos")


def pages_to_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """From raw result pages to the by-neighborhood market report."""
    listings = archived_page_listings(spark, folder)
    return report.neighborhood_metrics(clean_listings(listings))



EXPORT_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c == "price" else T.StringType()) for c in RECORD_COLUMNS
] + [T.StructField("seed_id", T.LongType()), T.StructField("page_no", T.IntegerType())])


def scrape_pages_to_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The crawler's export, from stored result pages to listing CSV.

    The seeds' manifest picks the pages, the latest successful fetch of each
    is parsed, and its cards become nine-column records.  They are written
    as one CSV per page (folders ``seed_id=/page_no=``, each replaced on its
    own) and, from those files rather than a second parse, as one
    consolidated data set.  Returns the per-page rows as written.
    """
    manifest = page_archive.page_manifest(crawl_seeds(spark, folder))
    latest = page_archive.latest_pages(spread(result_pages(spark, folder)))
    archived = page_archive.seed_page_archive(manifest, latest)
    cards = raw_cards(archived, keep=("seed_id", "page_no", "page_id", "url"), from_scan=False)
    records = listing_records(cards, "seed_id", "page_no")
    base = run_dir(spark, "crawl-export")
    per_page = os.path.join(base, "pages")
    if not csv_files.write_listing_csv(records, per_page, partition_by=["seed_id", "page_no"]):
        return spark.createDataFrame([], EXPORT_SCHEMA).select("seed_id", "page_no",
                                                               *RECORD_COLUMNS)
    with bounded_listing(spark):
        written = csv_files.read_listing_csv(spark, per_page, EXPORT_SCHEMA)
    csv_files.write_listing_csv(written.select(*RECORD_COLUMNS),
                                os.path.join(base, "listings_all"))
    return written.select("seed_id", "page_no", *RECORD_COLUMNS)
