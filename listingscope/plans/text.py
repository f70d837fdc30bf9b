"""Text analytics queries over the listing rows table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.fields import normalize_name
from ..operators import text
from ..sources.tables import listing_rows


def title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every title word, case-sensitive."""
    return text.word_counts(listing_rows(spark, folder), "title")


def title_digit_words(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of title words that hold an ASCII digit."""
    return text.digit_word_counts(listing_rows(spark, folder), "title")


def text_column_words(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per text column and word, from one scan of the rows."""
    return text.text_column_word_counts(listing_rows(spark, folder))


def distinct_digit_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct digit-bearing words of any text column."""
    return text.distinct_digit_words(listing_rows(spark, folder))


def approx_distinct_digit_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct digit words per UTC day of scrape time."""
    return text.approx_distinct_digit_words(listing_rows(spark, folder))


def window_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Title word counts in 10 s windows sliding by 5 s over scrape time."""
    timed = text.words(listing_rows(spark, folder), "title", "scraped_at")
    return text.windowed_word_counts(timed, "scraped_at")


def normalize_neighborhood_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display form of each distinct raw neighborhood text.

    Names are deduplicated before the per-character title-casing runs, so
    the expensive expression runs once per distinct name.
    """
    raw = (listing_rows(spark, folder).select(F.col("neighborhood").alias("raw"))
           .filter(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", normalize_name(F.col("raw")).alias("name"))
