"""Expected-result SQL for the stream queries in ``streams.py``, for checking with DuckDB.

These state what each stream job's output must be once every replayed file
has been processed, in terms of the tables alone.
"""

from .market_sql import PER_FILE_NEIGHBORHOOD_METRICS_SQL
from .text_sql import _SPLIT

_INCOMING = "SELECT * FROM listing_files WHERE watch_dir = 'incoming'"
_BOTH = "SELECT * FROM listing_files WHERE watch_dir IN ('incoming', 'incoming_b')"


def _metrics_over(rows: str) -> str:
    return f"""
SELECT neighborhood, count(*) AS property_count, avg(price) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM (
  SELECT price, lower(neighborhood) AS neighborhood,
         price / CASE WHEN regexp_full_match(area_m2, '[0-9]+') THEN TRY_CAST(area_m2 AS DOUBLE) END
           AS price_per_m2,
         CASE WHEN regexp_full_match(area_m2, '[0-9]+') THEN TRY_CAST(area_m2 AS DOUBLE) END AS area
  FROM ({rows})
)
WHERE neighborhood IS NOT NULL AND neighborhood <> 'n/a' AND neighborhood <> ''
  AND price > 0 AND NOT isnan(price) AND area > 0
GROUP BY neighborhood
"""


PER_FILE_MARKET_REPORT_SQL = PER_FILE_NEIGHBORHOOD_METRICS_SQL

REPORT_STREAM_RESTART_SQL = PER_FILE_NEIGHBORHOOD_METRICS_SQL

CUMULATIVE_MARKET_REPORT_SQL = _metrics_over(
    f"SELECT * FROM listing_rows WHERE file_name IN (SELECT file_name FROM ({_INCOMING}))")

CUMULATIVE_REPORT_RESCAN_SQL = _metrics_over(f"""
SELECT * FROM listing_rows WHERE file_name IN (
  SELECT file_name FROM ({_INCOMING})
  WHERE arrived_at <= (SELECT max(arrived_at) FROM ({_INCOMING}))
    AND (deleted_at IS NULL OR deleted_at > (SELECT max(arrived_at) FROM ({_INCOMING}))))""")

_FILE_TOTALS = f"""
SELECT f.file_name, f.arrived_at, coalesce(c.raw_rows, 0) AS raw_rows,
       coalesce(c.n, 0) AS n, c.price_sum, c.area_sum, c.ppm2_sum
FROM ({_INCOMING}) f LEFT JOIN (
  SELECT file_name, count(*) AS raw_rows,
         count(*) FILTER (WHERE ok) AS n,
         sum(price) FILTER (WHERE ok) AS price_sum,
         sum(area) FILTER (WHERE ok) AS area_sum,
         sum(price / area) FILTER (WHERE ok) AS ppm2_sum
  FROM (
    SELECT file_name, price, area,
           coalesce(lower(neighborhood) NOT IN ('n/a', '') AND price > 0 AND NOT isnan(price)
                    AND area > 0, false) AS ok
    FROM (SELECT *, CASE WHEN regexp_full_match(area_m2, '[0-9]+')
                         THEN TRY_CAST(area_m2 AS DOUBLE) END AS area FROM listing_rows)
  ) GROUP BY file_name
) c ON f.file_name = c.file_name
"""

STREAM_ONE_FILE_PER_BATCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY arrived_at, file_name) - 1 AS BIGINT) AS batch_id,
       file_name, CAST(raw_rows AS BIGINT) AS raw_rows
FROM ({_FILE_TOTALS})
"""

CUMULATIVE_REPORT_HISTORY_SQL = f"""
SELECT batch_id, file_name, CAST(n AS BIGINT) AS total_properties, p / n AS avg_price,
       a / n AS avg_area_m2, q / n AS avg_price_per_m2
FROM (
  SELECT CAST(row_number() OVER w - 1 AS BIGINT) AS batch_id, file_name, raw_rows,
         sum(n) OVER w AS n, sum(price_sum) OVER w AS p, sum(area_sum) OVER w AS a,
         sum(ppm2_sum) OVER w AS q
  FROM ({_FILE_TOTALS})
  WINDOW w AS (ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE raw_rows > 0 AND n > 0
"""


def _to_int(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({column} AS INTEGER) END")


STREAM_LISTING_INGEST_SQL = f"""
SELECT file_name, title, price, location, neighborhood, {_to_int('rooms')} AS rooms,
       {_to_int('bathrooms')} AS bathrooms, {_to_int('area_m2')} AS area_m2, publisher, url
FROM listing_rows WHERE file_name IN (SELECT file_name FROM ({_BOTH}))
"""

_INCOMING_ROWS = f"SELECT * FROM listing_rows WHERE file_name IN (SELECT file_name FROM ({_INCOMING}))"

STREAM_DISTINCT_DIGIT_WORDS_SQL = "SELECT DISTINCT word FROM (" + " UNION ALL ".join(
    f"SELECT unnest({_SPLIT.format(col=c)}) AS word FROM ({_INCOMING_ROWS})"
    for c in ["title", "location", "neighborhood", "publisher", "url"]
) + ") WHERE regexp_matches(word, '[0-9]')"


def _late(files: str) -> str:
    """Rows at or before the watermark of their one-file batch."""
    return f"""
SELECT r.file_name, r.scraped_at, r.title, r.scraped_at <= b.watermark AS late
FROM listing_rows r JOIN (
  SELECT file_name,
         max(file_max) OVER (ORDER BY arrived_at, file_name
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 30 SECOND AS watermark
  FROM (SELECT f.file_name, f.arrived_at, m.file_max FROM ({files}) f
        LEFT JOIN (SELECT file_name, max(scraped_at) AS file_max FROM listing_rows
                   GROUP BY file_name) m ON f.file_name = m.file_name)
) b ON r.file_name = b.file_name
"""


WATERMARK_LATE_ROWS_SQL = f"""
SELECT file_name, scraped_at, title FROM ({_late(_INCOMING)}) WHERE late
"""


def _closed_windows(files: str) -> str:
    return f"""
WITH accepted AS (SELECT * FROM ({_late(files)}) WHERE late IS NOT TRUE),
w AS (
  SELECT unnest({_SPLIT.format(col='title')}) AS word,
         CAST(floor(epoch_us(scraped_at) / 5000000) AS BIGINT) * 5000000 AS s
  FROM accepted
), starts AS (SELECT word, s AS start_us FROM w UNION ALL SELECT word, s - 5000000 FROM w)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 10000000) AS window_end,
       word, count(*) AS count
FROM starts
GROUP BY start_us, word
HAVING start_us + 10000000 <= (SELECT epoch_us(max(scraped_at)) FROM accepted) - 30000000
"""


STREAM_WINDOW_WORD_COUNTS_SQL = _closed_windows(_INCOMING)

STREAM_UNION_WORD_COUNTS_SQL = _closed_windows(_BOTH)

STREAM_LISTING_CATALOG_SQL = """
SELECT url, title, price, location, neighborhood, rooms, bathrooms, area_m2, publisher, first_seen, last_seen, files
FROM (
  SELECT r.*, min(scraped_at) OVER listing AS first_seen, max(scraped_at) OVER listing AS last_seen,
         count(DISTINCT file_name) OVER listing AS files,
         row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, arrived_at DESC, file_name DESC,
           title DESC NULLS LAST, price DESC NULLS LAST, location DESC NULLS LAST, neighborhood DESC NULLS LAST,
           rooms DESC NULLS LAST, bathrooms DESC NULLS LAST, area_m2 DESC NULLS LAST, publisher DESC NULLS LAST) AS back
  FROM listing_rows r JOIN listing_files USING (file_name)
  WHERE url NOT IN ('', 'N/A')
  WINDOW listing AS (PARTITION BY url)
) WHERE back = 1
"""

BARGAIN_ALERTS_SQL = """
WITH clean AS (
  SELECT url, file_name, arrived_at, lower(neighborhood) AS neighborhood, price, CAST(area_m2 AS DOUBLE) AS area_m2,
         price / CAST(area_m2 AS DOUBLE) AS price_per_m2
  FROM listing_rows JOIN listing_files USING (file_name)
  WHERE watch_dir = 'incoming' AND lower(neighborhood) NOT IN ('', 'n/a') AND price > 0 AND NOT isnan(price)
    AND regexp_full_match(area_m2, '[0-9]+') AND CAST(area_m2 AS DOUBLE) > 0
), means AS (
  SELECT neighborhood, file_name, sum(sum(price_per_m2)) OVER earlier / sum(count(*)) OVER earlier AS avg_price_per_m2
  FROM clean GROUP BY neighborhood, file_name, arrived_at
  WINDOW earlier AS (PARTITION BY neighborhood ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT url, file_name, neighborhood, price, area_m2, price_per_m2, avg_price_per_m2
FROM clean JOIN means USING (neighborhood, file_name)
WHERE url NOT IN ('', 'N/A') AND price_per_m2 < avg_price_per_m2 / 2
QUALIFY row_number() OVER (PARTITION BY url ORDER BY arrived_at, file_name, price_per_m2, price, neighborhood) = 1
"""
