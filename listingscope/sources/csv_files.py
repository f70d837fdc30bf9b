"""Listing CSV files: reading, writing, schema inference and typed loading.

The crawler's CSV has a header row, quotes only where needed and doubles a
quote inside a quoted field.  Spark's CSV reader escapes with a backslash by
default, which shifts columns on such rows, so both sides here set the
escape to ``"``.  Spark's writer trims white space by default; that is
turned off so ``Centro `` keeps its trailing space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.fields import or_missing
from ..schema import (INT_COLUMNS, LISTING_SCHEMA, RECORD_COLUMNS,
                      SCRAPED_AT_FORMAT, TEXT_COLUMNS)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Reading adds two things.  An unquoted empty field is null and a quoted
# empty field ``""`` is an empty text: Spark maps both to null unless the
# null marker differs from the empty text, so it is set to a character that
# never occurs in listing text.  Quoted fields may span lines.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true",
                "timestampFormat": SCRAPED_AT_FORMAT}


def read_listing_csv(spark: SparkSession, path: str,
                     schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Read a folder of listing CSV files under a fixed schema.

    With the declared schema, a value that does not fit its column (``N/A``
    in an integer column) reads as null and the row is kept.
    """
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def infer_csv_schema(spark: SparkSession, path: str) -> T.StructType:
    """Spark's inferred schema of every file in the folder.

    Raises ``ValueError`` when there are no files or no rows.
    """
    try:
        sample = spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)
        if sample.isEmpty():
            raise ValueError(f"no listing rows under {path}")
    except AnalysisException as exc:
        raise ValueError(f"cannot infer a schema under {path}: {exc}") from exc
    return sample.schema


def write_listing_csv(listings: DataFrame, path: str, partition_by: list[str] | None = None,
                      mode: str = "overwrite") -> bool:
    """Write listings as CSV with a header; returns False and writes nothing
    when there are no rows.

    With ``partition_by`` each partition folder is replaced on its own
    (dynamic overwrite), and rows are first clustered by those columns so
    each folder gets one file.
    """
    if listings.isEmpty():
        return False
    writer_df = listings
    if partition_by:
        writer_df = listings.repartition(*partition_by)
    writer = writer_df.write.options(**CSV_OPTIONS).mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)
    return True


def export_record(rows: DataFrame, *carry: str) -> DataFrame:
    """The nine record columns as the crawler exports them: missing text is ``N/A``."""
    return rows.select(*carry, *[or_missing(F.col(c)).alias(c) if c in TEXT_COLUMNS
                                 or c in INT_COLUMNS else F.col(c)
                                 for c in RECORD_COLUMNS])


# ---------------------------------------------------------------------------
# Schema inference from the CSV text of each column.

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def csv_text(column: str, data_type: T.DataType) -> Column:
    """The text a CSV writer puts in the file for a value (null for an empty field)."""
    c = F.col(column)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    else:
        text = c.cast("string")
    return F.when(text != "", text)


def infer_text_schema(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``position, column_name, data_type`` inferred from every row's CSV text.

    A column is ``int`` when every non-empty value is an optionally signed
    run of ASCII digits within int range, else ``bigint`` within long range,
    else ``double`` when every value is a decimal number, else ``string``;
    with no non-empty value it is ``string``.  One aggregate with partial
    counts per task; an input with no rows fails when evaluated.
    """
    columns = columns or RECORD_COLUMNS
    types = dict((f.name, f.dataType) for f in rows.schema.fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        text = csv_text(c, types[c])
        present = text.isNotNull()
        digits = text.rlike(_INT_TEXT)

        def failing(fits):
            # Empty fields say nothing about the type; only present values count.
            return F.count(F.when(present & ~fits, 1))

        aggs += [
            F.count(text).alias(f"{c}__n"),
            failing(digits & text.try_cast("int").isNotNull()).alias(f"{c}__not_int"),
            failing(digits & text.try_cast("bigint").isNotNull()).alias(f"{c}__not_long"),
            failing(text.rlike(_DECIMAL_TEXT)).alias(f"{c}__not_dec"),
        ]
    counts = rows.agg(*aggs)
    # Evaluated with every entry, so an empty input fails instead of
    # silently inferring ``string`` for every column.
    check = F.coalesce(F.assert_true(F.col("rows") > 0,
                                     F.lit("no listing rows to infer a schema from"))
                       .cast("int"), F.lit(0))
    entries = []
    for i, c in enumerate(columns, start=1):
        kind = (F.when(F.col(f"{c}__n") == 0, "string")
                .when(F.col(f"{c}__not_int") == 0, "int")
                .when(F.col(f"{c}__not_long") == 0, "bigint")
                .when(F.col(f"{c}__not_dec") == 0, "double")
                .otherwise("string"))
        entries.append(F.struct((F.lit(i) + check).cast("int").alias("position"),
                                F.lit(c).alias("column_name"), kind.alias("data_type")))
    return counts.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# Typed loading with a quarantine of values that do not fit.

def to_int(text: Column) -> Column:
    """Integer from an optionally signed run of ASCII digits in int range, else null."""
    s = text.cast("string")
    return F.when(s.rlike(_INT_TEXT), s.try_cast("int"))


def typed_listings(rows: DataFrame, *carry: str) -> DataFrame:
    """Listing rows under the declared schema, with ``bad_fields``.

    ``bad_fields`` lists, in column order, the integer columns whose
    non-null text did not convert; it is empty when every value fits.
    """
    typed = [to_int(F.col(c)).alias(c) if c in INT_COLUMNS
             else F.col(c).cast(LISTING_SCHEMA[c].dataType).alias(c)
             for c in RECORD_COLUMNS]
    bad = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & to_int(F.col(c)).isNull(), F.lit(c)) for c in INT_COLUMNS]))
    return rows.select(*carry, *typed, bad.alias("bad_fields"))


def quarantined(typed: DataFrame) -> DataFrame:
    """Rows with at least one value that did not fit its declared type."""
    return typed.filter(F.size("bad_fields") > 0)

