"""Schemas of the listing record and the relations derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a listing record, in export order.
RECORD_COLUMNS = ["title", "price", "location", "neighborhood", "rooms",
                  "bathrooms", "area_m2", "publisher", "url"]

# Text columns of the record, in record order.
TEXT_COLUMNS = ["title", "location", "neighborhood", "publisher", "url"]

# Integer columns of the declared schema.
INT_COLUMNS = ["rooms", "bathrooms", "area_m2"]

# Marker the crawler writes for a missing text value.
MISSING = "N/A"

# The declared schema: how the report and text jobs read listing CSV files.
LISTING_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("area_m2", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("url", T.StringType()),
])

# Text form of the scrape time in listing files: ISO 8601 with microseconds
# and the UTC offset, so the instant reads back exactly.
SCRAPED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# The record as the crawler writes it: every column text except the price.
LISTING_TEXT_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c == "price" else T.StringType())
    for c in RECORD_COLUMNS
])

# A listing file line as the streams read it: the record and the time its card
# was scraped, the event time of the text streams.  Numbers but the price stay
# text, so that the digit rules see what the file says.
TIMED_LISTING_SCHEMA = T.StructType(
    list(LISTING_TEXT_SCHEMA.fields) + [T.StructField("scraped_at", T.TimestampType())])

# Columns of a clean listing, the input of every market report.
CLEAN_COLUMNS = ["title", "price", "neighborhood", "area_m2", "publisher",
                 "price_per_m2"]

# Raw fields of one listing card as extracted from a result page.
CARD_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("typology_text", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("href", T.StringType()),
])
