"""Word splitting shared by the batch and streaming text jobs.

Words are the pieces between runs of ASCII white space.  Case, accents and
punctuation stay, a leading or trailing run gives an empty word at that end,
and null text gives no words.  A URL is a single word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"

# At least one ASCII digit.
ASCII_DIGIT = r"[0-9]"


def split_words(text: Column) -> Column:
    """Array of the words of ``text``; null for null text."""
    return F.split(text, ASCII_SPACE_RUN, -1)


def has_ascii_digit(word: Column) -> Column:
    """True when the word holds an ASCII digit 0-9."""
    return word.rlike(ASCII_DIGIT)


def column_words(columns: list[str]) -> Column:
    """One ``(column_name, word)`` struct per word of each named column.

    Explode the result once to get the words of several columns from a
    single scan instead of a union of one scan per column.
    """
    def tagged(c: str) -> Column:
        name = F.lit(c).alias("column_name")
        return F.transform(F.coalesce(split_words(F.col(c)), F.array().cast("array<string>")),
                           lambda w: F.struct(name, w.alias("word")))

    return F.flatten(F.array(*[tagged(c) for c in columns]))
