"""Expected-result SQL for the queries in ``supply.py``, for checking with DuckDB."""

MARKET_INVENTORY_SQL = """
WITH spans AS (
  SELECT city, url, min(CAST(scraped_at AS DATE)) AS first_day, max(CAST(scraped_at AS DATE)) AS last_day
  FROM listing_rows JOIN listing_files USING (file_name) JOIN crawl_seeds USING (seed_id)
  WHERE url NOT IN ('', 'N/A') GROUP BY ALL
), days AS (
  SELECT city, CAST(unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans GROUP BY city
)
SELECT city, day, count(*) FILTER (day BETWEEN first_day AND last_day) AS active_listings,
       count(*) FILTER (day = first_day) AS new_listings, count(*) FILTER (day = last_day + 1) AS gone_listings
FROM days JOIN spans USING (city) GROUP BY ALL
"""

HOUSE_ADVERT_GROUPS_SQL = """
WITH RECURSIVE usable AS (
  SELECT url, scraped_at, file_name, price, city, CAST(area_m2 AS DOUBLE) AS area, CAST(rooms AS DOUBLE) AS rooms,
         CAST(bathrooms AS DOUBLE) AS baths, CASE WHEN lower(neighborhood) <> 'n/a' THEN lower(neighborhood) ELSE '' END AS hood
  FROM listing_rows JOIN listing_files USING (file_name) JOIN crawl_seeds USING (seed_id)
  WHERE url NOT IN ('', 'N/A') AND price > 0 AND isfinite(price) AND regexp_full_match(area_m2, '[0-9]+')
    AND regexp_full_match(rooms, '[0-9]+') AND regexp_full_match(bathrooms, '[0-9]+') AND CAST(area_m2 AS DOUBLE) > 0
), adverts AS MATERIALIZED (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, file_name DESC, price DESC, area DESC,
                             rooms DESC, baths DESC, hood DESC) = 1
), matches AS MATERIALIZED (
  SELECT a.url AS a, b.url AS b FROM adverts a JOIN adverts b USING (city, area, rooms, baths)
  WHERE (a.hood = b.hood OR a.hood = '' OR b.hood = '') AND 50 * abs(a.price - b.price) <= greatest(a.price, b.price)
), reach AS (
  SELECT a, b FROM matches UNION SELECT reach.a, matches.b FROM reach JOIN matches ON reach.b = matches.a
)
SELECT url, min(b) AS house_url, any_value(price) AS price, count(*) AS adverts
FROM reach JOIN adverts ON a = url GROUP BY url HAVING count(*) > 1
"""
