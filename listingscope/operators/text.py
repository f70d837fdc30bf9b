"""Text analytics over listing rows: word counts, digit words, time windows.

The same functions feed the streaming jobs; they only use operators that
Structured Streaming supports (explode, filter, window, groupBy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.words import column_words, has_ascii_digit, split_words
from ..schema import TEXT_COLUMNS

# Sliding windows of the text job: 10 s long, starting every 5 s.
WINDOW_LENGTH = "10 seconds"
WINDOW_SLIDE = "5 seconds"
WATERMARK_DELAY = "30 seconds"

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_SKETCH_RSD = 0.01


def words(df: DataFrame, column: str = "title", *carry: str) -> DataFrame:
    """One row per word of ``column``, carrying the named columns along."""
    return df.select(*carry, F.explode(split_words(F.col(column))).alias("word"))


def word_counts(df: DataFrame, column: str = "title") -> DataFrame:
    """``word, occurrences`` over all rows, repeats counted, case-sensitive."""
    return words(df, column).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def digit_word_counts(df: DataFrame, column: str = "title") -> DataFrame:
    """Counts of the words that contain an ASCII digit."""
    w = words(df, column)
    return (w.filter(has_ascii_digit(F.col("word")))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def text_column_words(df: DataFrame, columns: list[str] | None = None,
                      *carry: str) -> DataFrame:
    """``column_name, word`` per word occurrence of every text column.

    One scan: the columns' word arrays are concatenated and exploded once.
    """
    columns = columns or [c for c in TEXT_COLUMNS if c in df.columns]
    return (df.select(*carry, F.inline(column_words(columns))))


def text_column_word_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Occurrences per ``(column_name, word)``."""
    return (text_column_words(df, columns).groupBy("column_name", "word")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def digit_words(df: DataFrame, columns: list[str] | None = None, *carry: str) -> DataFrame:
    """Every occurrence of a digit-bearing word in any text column."""
    return (text_column_words(df, columns, *carry)
            .filter(has_ascii_digit(F.col("word"))))


def distinct_digit_words(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct digit-bearing words of every text column (exact)."""
    return digit_words(df, columns).select("word").distinct()


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_digit_words(df: DataFrame, time_column: str = "scraped_at",
                                rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Estimated distinct digit words per UTC day, with a HyperLogLog++ sketch.

    Memory per day is the sketch, whatever the number of words.
    """
    w = digit_words(df, None, time_column)
    return (w.groupBy(utc_day(F.col(time_column)).alias("day"))
            .agg(F.approx_count_distinct("word", rsd).alias("distinct_words")))


def windowed_word_counts(timed_words: DataFrame, time_column: str,
                         length: str = WINDOW_LENGTH,
                         slide: str = WINDOW_SLIDE) -> DataFrame:
    """Counts per sliding window and word: ``window_start, window_end, word, count``.

    Windows start at multiples of the slide since the UTC epoch, so with a
    10 s window sliding by 5 s each row lands in two windows.
    """
    counted = (timed_words
               .groupBy(F.window(F.col(time_column), length, slide).alias("window"),
                        F.col("word"))
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"),
                          "word", "count")
