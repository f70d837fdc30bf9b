"""Expected-result SQL for the market report queries, for checking them with DuckDB.

Each constant states in plain SQL what the query of the same name in
``market.py`` returns, over the tables registered as views under their own
names.  Tests run both and compare.
"""

# Clean listings: the filter every report starts from.
CLEAN_LISTINGS_SQL = """
SELECT * FROM (
  SELECT title, price, lower(neighborhood) AS neighborhood,
         CASE WHEN regexp_full_match(area_m2, '[0-9]+') THEN TRY_CAST(area_m2 AS DOUBLE) END AS area_m2,
         publisher,
         price / CASE WHEN regexp_full_match(area_m2, '[0-9]+') THEN TRY_CAST(area_m2 AS DOUBLE) END
           AS price_per_m2
  FROM listing_rows
)
WHERE neighborhood IS NOT NULL AND neighborhood <> 'n/a' AND neighborhood <> ''
  AND price > 0 AND NOT isnan(price) AND area_m2 > 0
"""

_INCOMING_ROWS = """
(SELECT * FROM listing_rows
 WHERE file_name IN (SELECT file_name FROM listing_files WHERE watch_dir = 'incoming'))
"""

# Clean listings of incoming files, with their file name.
INCOMING_CLEAN_SQL = f"""
SELECT * FROM (
  SELECT file_name, title, price, lower(neighborhood) AS neighborhood,
         CASE WHEN regexp_full_match(area_m2, '[0-9]+') THEN TRY_CAST(area_m2 AS DOUBLE) END AS area_m2,
         publisher,
         price / CASE WHEN regexp_full_match(area_m2, '[0-9]+') THEN TRY_CAST(area_m2 AS DOUBLE) END
           AS price_per_m2
  FROM {_INCOMING_ROWS}
)
WHERE neighborhood IS NOT NULL AND neighborhood <> 'n/a' AND neighborhood <> ''
  AND price > 0 AND NOT isnan(price) AND area_m2 > 0
"""

REJECTED_LISTING_ROWS_SQL = """
SELECT * FROM (
  SELECT file_name, url, title,
    CASE
      WHEN lower(neighborhood) IS NULL OR lower(neighborhood) IN ('n/a', '') THEN 'no_neighborhood'
      WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'bad_price'
      WHEN NOT coalesce(regexp_full_match(area_m2, '[0-9]+'), false)
           OR TRY_CAST(area_m2 AS DOUBLE) <= 0 THEN 'bad_area'
    END AS reason
  FROM listing_rows
) WHERE reason IS NOT NULL
"""

NEIGHBORHOOD_METRICS_SQL = f"""
SELECT neighborhood, count(*) AS property_count, avg(price) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY neighborhood
"""

OVERALL_STATS_SQL = f"""
SELECT count(*) AS total_properties, avg(price) AS avg_price, avg(area_m2) AS avg_area_m2,
       avg(price_per_m2) AS avg_price_per_m2
FROM ({CLEAN_LISTINGS_SQL}) HAVING count(*) > 0
"""

PRICE_RANGE_SQL = f"""
SELECT min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS price_range
FROM ({CLEAN_LISTINGS_SQL}) HAVING count(*) > 0
"""

NEIGHBORHOODS_BY_COUNT_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY property_count DESC, neighborhood) AS INTEGER) AS rank, *
  FROM ({NEIGHBORHOOD_METRICS_SQL})
) WHERE rank <= 20
"""

TOP_NEIGHBORHOODS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, neighborhood) AS INTEGER) AS rank, *
  FROM ({NEIGHBORHOOD_METRICS_SQL})
) WHERE rank <= 5
"""

_TIES = ("title NULLS FIRST, neighborhood NULLS FIRST, area_m2 NULLS FIRST, "
         "publisher NULLS FIRST, price_per_m2 NULLS FIRST")

CHEAPEST_LISTING_SQL = f"""
SELECT * FROM ({CLEAN_LISTINGS_SQL}) ORDER BY price, {_TIES} LIMIT 1
"""

MOST_EXPENSIVE_LISTING_SQL = f"""
SELECT * FROM ({CLEAN_LISTINGS_SQL}) ORDER BY price DESC, {_TIES} LIMIT 1
"""

FEATURED_LISTINGS_SQL = f"""
SELECT 'cheapest' AS kind, * FROM ({CHEAPEST_LISTING_SQL})
UNION ALL
SELECT 'most_expensive' AS kind, * FROM ({MOST_EXPENSIVE_LISTING_SQL})
"""

ROWS_AT_EXTREME_PRICE_SQL = f"""
WITH c AS ({CLEAN_LISTINGS_SQL})
SELECT price = (SELECT max(price) FROM c) AS is_max, *
FROM c WHERE price = (SELECT min(price) FROM c) OR price = (SELECT max(price) FROM c)
"""

FORMATTED_MARKET_REPORT_SQL = f"""
SELECT rank, neighborhood, property_count,
       '$' || format('{{:,.0f}}', round(avg_price)) AS avg_price,
       '$' || format('{{:,.0f}}', round(avg_price_per_m2)) AS avg_price_per_m2
FROM ({NEIGHBORHOODS_BY_COUNT_SQL})
"""

FORMATTED_OVERALL_STATS_SQL = f"""
SELECT total_properties,
       '$' || format('{{:,.0f}}', round(avg_price)) AS avg_price,
       format('{{:,.1f}}', round(avg_area_m2, 1)) AS avg_area_m2,
       '$' || format('{{:,.0f}}', round(avg_price_per_m2)) AS avg_price_per_m2
FROM ({OVERALL_STATS_SQL})
"""

PER_FILE_NEIGHBORHOOD_METRICS_SQL = f"""
SELECT file_name, neighborhood, count(*) AS property_count, avg(price) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM ({INCOMING_CLEAN_SQL}) GROUP BY file_name, neighborhood
"""

PER_FILE_NEIGHBORHOODS_BY_COUNT_SQL = f"""
SELECT * FROM (
  SELECT file_name,
         CAST(row_number() OVER (PARTITION BY file_name
                                 ORDER BY property_count DESC, neighborhood) AS INTEGER) AS rank,
         neighborhood, property_count, avg_price, avg_price_per_m2
  FROM ({PER_FILE_NEIGHBORHOOD_METRICS_SQL})
) WHERE rank <= 20
"""

PER_FILE_TOP_NEIGHBORHOODS_SQL = f"""
SELECT * FROM (
  SELECT file_name,
         CAST(row_number() OVER (PARTITION BY file_name
                                 ORDER BY avg_price DESC, neighborhood) AS INTEGER) AS rank,
         neighborhood, property_count, avg_price, avg_price_per_m2
  FROM ({PER_FILE_NEIGHBORHOOD_METRICS_SQL})
) WHERE rank <= 5
"""

PER_FILE_OVERALL_STATS_SQL = f"""
SELECT file_name, count(*) AS total_properties, avg(price) AS avg_price,
       avg(area_m2) AS avg_area_m2, avg(price_per_m2) AS avg_price_per_m2
FROM ({INCOMING_CLEAN_SQL}) GROUP BY file_name
"""

PER_FILE_PRICE_RANGE_SQL = f"""
SELECT file_name, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS price_range
FROM ({INCOMING_CLEAN_SQL}) GROUP BY file_name
"""

PER_FILE_FEATURED_LISTINGS_SQL = f"""
SELECT file_name, kind, title, price, neighborhood, area_m2, publisher, price_per_m2 FROM (
  SELECT 'cheapest' AS kind, *,
         row_number() OVER (PARTITION BY file_name ORDER BY price, {_TIES}) AS r
  FROM ({INCOMING_CLEAN_SQL})
  UNION ALL
  SELECT 'most_expensive' AS kind, *,
         row_number() OVER (PARTITION BY file_name ORDER BY price DESC, {_TIES}) AS r
  FROM ({INCOMING_CLEAN_SQL})
) WHERE r = 1
"""

PER_FILE_RECORD_COUNTS_SQL = """
SELECT f.file_name, f.arrived_at,
       CAST(coalesce(c.raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(c.valid_rows, 0) AS BIGINT) AS valid_rows
FROM (SELECT file_name, arrived_at FROM listing_files WHERE watch_dir = 'incoming') f
LEFT JOIN (
  SELECT file_name, count(*) AS raw_rows,
         count(*) FILTER (WHERE lower(neighborhood) IS NOT NULL
                            AND lower(neighborhood) NOT IN ('n/a', '')
                            AND price > 0 AND NOT isnan(price)
                            AND regexp_full_match(area_m2, '[0-9]+')
                            AND TRY_CAST(area_m2 AS DOUBLE) > 0) AS valid_rows
  FROM listing_rows GROUP BY file_name
) c ON f.file_name = c.file_name
"""

RECORD_COUNTS_SQL = """
SELECT f.file_name, CAST(coalesce(c.n, 0) AS BIGINT) AS raw_rows
FROM listing_files f
LEFT JOIN (SELECT file_name, count(*) AS n FROM listing_rows GROUP BY file_name) c
  ON f.file_name = c.file_name
UNION ALL
SELECT NULL AS file_name, CAST(count(*) AS BIGINT) AS raw_rows FROM listing_rows
"""

PUBLISHER_ACTIVITY_SQL = f"""
SELECT publisher_key, sum(n) AS listings, sum(price_sum) / sum(n) AS avg_price,
       count(DISTINCT neighborhood) AS neighborhoods, count(DISTINCT publisher) AS spellings
FROM (
  SELECT publisher, neighborhood, count(*) AS n, sum(price) AS price_sum,
         trim(regexp_replace(lower(strip_accents(publisher)), '\\s+', ' ', 'g')) AS publisher_key
  FROM ({CLEAN_LISTINGS_SQL})
  WHERE publisher IS NOT NULL AND publisher <> 'N/A'
  GROUP BY publisher, neighborhood
) GROUP BY publisher_key
"""

RELISTED_PRICE_CHANGES_SQL = """
SELECT url,
       arg_min(scraped_at, (scraped_at, file_name, price)) AS first_scraped_at,
       arg_min(price, (scraped_at, file_name, price)) AS first_price,
       arg_max(scraped_at, (scraped_at, file_name, price)) AS last_scraped_at,
       arg_max(price, (scraped_at, file_name, price)) AS last_price,
       count(*) AS sightings, count(DISTINCT price) AS distinct_prices
FROM listing_rows
WHERE url IS NOT NULL AND url <> 'N/A' AND price IS NOT NULL AND NOT isnan(price)
GROUP BY url HAVING count(DISTINCT price) > 1
"""

PRICE_PER_M2_BANDS_SQL = f"""
SELECT neighborhood, CAST(floor(price_per_m2 / 1000000.0) * 1000000.0 AS DOUBLE) AS band_low,
       CAST(floor(price_per_m2 / 1000000.0) * 1000000.0 + 1000000.0 AS DOUBLE) AS band_high,
       count(*) AS listings
FROM ({CLEAN_LISTINGS_SQL})
GROUP BY neighborhood, floor(price_per_m2 / 1000000.0)
"""


def _money(column: str) -> str:
    return f"'$' || format('{{:,.0f}}', round({column}))"


PRINTED_MARKET_REPORT_SQL = f"""
SELECT 1 AS table_no, rank AS line,
       [neighborhood, CAST(property_count AS VARCHAR), avg_price, avg_price_per_m2] AS cells
FROM ({FORMATTED_MARKET_REPORT_SQL})
UNION ALL
SELECT 2, 1, [CAST(total_properties AS VARCHAR), avg_price, avg_area_m2, avg_price_per_m2]
FROM ({FORMATTED_OVERALL_STATS_SQL})
UNION ALL
SELECT 3, 1, [{_money("min_price")}, {_money("max_price")}, {_money("price_range")}] FROM ({PRICE_RANGE_SQL})
UNION ALL
SELECT 4, rank, [neighborhood, CAST(property_count AS VARCHAR), {_money("avg_price")}, {_money("avg_price_per_m2")}]
FROM ({TOP_NEIGHBORHOODS_SQL})
UNION ALL
SELECT 5, CASE WHEN kind = 'cheapest' THEN 1 ELSE 2 END,
       [title, {_money("price")}, neighborhood, format('{{:,.1f}}', round(area_m2, 1)), {_money("price_per_m2")}, publisher]
FROM ({FEATURED_LISTINGS_SQL})
"""
