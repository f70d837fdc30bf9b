"""Result-page manifest and the archive of fetched result pages.

The crawler expands each seed into page URLs (page 1 is the seed's base URL,
page n is ``<base>/pagina<n>``) and stores the raw HTML of every fetched page
under its page number, a later fetch replacing an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import exists, work_dir

# Marker in a result-page URL that precedes the page number.
PAGE_MARKER = "pagina"

# Folders of a stored archive.
ARCHIVE_BUCKETS = 16

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("seed_id", T.LongType()),
    T.StructField("archive_no", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])


def page_manifest(seeds: DataFrame) -> DataFrame:
    """``seed_id, page_no, url`` for pages 1..pages of every seed.

    Seeds with a null, zero or negative page count give no pages.  The
    explode runs inside the scan stage: no shuffle.
    """
    valid = seeds.filter(F.col("pages") >= 1)
    pages = valid.select("seed_id", "base_url",
                         F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page_no"))
    base = F.regexp_replace(F.col("base_url"), "/+$", "")
    url = (F.when(F.col("page_no") == 1, F.col("base_url"))
           .otherwise(F.concat(base, F.lit(f"/{PAGE_MARKER}"), F.col("page_no").cast("string"))))
    return pages.select("seed_id", F.col("page_no").cast("int").alias("page_no"),
                        url.alias("url"))


def archive_number(url: Column) -> Column:
    """Page number a fetched URL is stored under: the text after the last
    ``pagina`` when the URL holds it, else ``1``."""
    return (F.when(url.contains(PAGE_MARKER), F.substring_index(url, PAGE_MARKER, -1))
            .otherwise(F.lit("1")))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch per ``(seed_id, archive_no)``.

    Latest by fetch time, ties by the larger page id.  HTML is most of the
    data, so it is not shuffled to pick the winners: they are found from
    narrow columns, and a semi-join keeps their rows.  There is one winner for
    each page however often it is fetched, so adaptive execution can broadcast
    them after measuring their size.
    """
    fetched = pages.filter(F.col("html").isNotNull())
    winners = (fetched.groupBy("seed_id", archive_number(F.col("url")))
               .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")))
    latest = fetched.join(winners.select("page_id"), "page_id", "left_semi")
    return latest.select("seed_id", archive_number(F.col("url")).alias("archive_no"),
                         "page_id", "url", "fetched_at", "html")


def update_page_archive(pages: DataFrame, path: str, buckets: int = ARCHIVE_BUCKETS) -> None:
    """Store fetched pages in the archive at ``path``, each replacing its earlier fetch.

    Pages are kept by seed and page number in ``buckets`` hash buckets, so the
    archive has few folders however many pages it holds.  Only the buckets that
    this run's pages fall into are written again; a page stays as it is when
    its stored fetch is newer.  An archive keeps its number of buckets.  Runs
    must come one after another.
    """
    spark = pages.sparkSession
    pages = pages.select(*ARCHIVE_SCHEMA.fieldNames())
    if exists(spark, path):
        work_dir(spark)
        bucketed = _with_bucket(pages, buckets)
        touched = [row.bucket for row in bucketed.select("bucket").distinct().collect()]  # at most one for each bucket
        stored = _stored_pages(spark, path).filter(F.col("bucket").isin(touched))
        same = ["seed_id", "archive_no"]
        newest = (bucketed.select(*same, "fetched_at", "page_id").union(stored.select(*same, "fetched_at", "page_id"))
                  .groupBy(*same).agg(F.max(F.struct("fetched_at", "page_id")).alias("newest")))
        # Stored first: the buckets it was read from are about to be replaced.
        pages = (bucketed.unionByName(stored).join(newest, same)
                 .filter(F.struct("fetched_at", "page_id") == F.col("newest"))
                 .drop("newest", "bucket").dropDuplicates(same).checkpoint())
    (_with_bucket(pages, buckets).repartition("bucket").write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("bucket").parquet(path))


def _with_bucket(pages: DataFrame, buckets: int) -> DataFrame:
    return pages.withColumn("bucket", F.pmod(F.xxhash64("seed_id", "archive_no"), F.lit(buckets)).cast("int"))


def _stored_pages(spark: SparkSession, path: str) -> DataFrame:
    """The archive's pages with their ``bucket``, the folder they are in."""
    return spark.read.schema(T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)


def read_page_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's pages: ``seed_id, archive_no, page_id, url, fetched_at, html``."""
    return _stored_pages(spark, path).drop("bucket")


def seed_page_archive(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Latest stored HTML of every manifest page; pages never fetched are left out."""
    joined = manifest.join(
        archive, (manifest.seed_id == archive.seed_id)
        & (manifest.page_no.cast("string") == archive.archive_no), "inner")
    return joined.select(manifest.seed_id, manifest.page_no, archive.page_id,
                         archive.url, archive.fetched_at, archive.html)


def recrawl_queue(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Manifest pages never fetched, or whose latest fetch failed.

    A fetch fails with a status of 400 or more, or without HTML.  ``failures``
    counts the fetches since the last good one.  All of those failed, so
    counting them needs only ids and times.
    """
    at = F.struct("fetched_at", "page_id")
    failed = (F.col("http_status") >= 400) | F.col("html").isNull()
    page = ["seed_id", "page_no"]
    state = pages.groupBy(*page).agg(
        F.max_by(F.struct("http_status", failed.alias("failed")), at).alias("last"),
        F.max(F.when(~failed, at)).alias("success"))
    broken = state.filter("last.failed")
    failures = (pages.select(*page, at.alias("at")).join(broken.select(*page, "success"), page)
                .filter(F.col("success").isNull() | (F.col("at") > F.col("success")))
                .groupBy(*page).agg(F.count("*").alias("failures")))
    return (manifest.join(state, page, "left").filter("last is null or last.failed")
            .join(failures, page, "left")
            .select(*page, "url", F.when(F.col("last").isNull(), "never_fetched").otherwise("failed").alias("reason"),
                    F.col("last.http_status").alias("last_status"),
                    F.col("success.fetched_at").alias("last_success_at"),
                    F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
