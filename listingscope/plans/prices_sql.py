"""Expected-result SQL for the queries in ``prices.py``, for checking with DuckDB."""

_CLEAN = """
SELECT r.url, r.file_name, r.scraped_at, lower(neighborhood) AS neighborhood, price, CAST(area_m2 AS DOUBLE) AS area_m2
FROM listing_rows r
WHERE lower(neighborhood) NOT IN ('', 'n/a') AND price > 0 AND NOT isnan(price)
  AND regexp_full_match(area_m2, '[0-9]+') AND CAST(area_m2 AS DOUBLE) > 0
"""

LISTING_VALUATION_SQL = f"""
WITH listings AS (
  SELECT l.*, s.city
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, file_name DESC, price DESC,
                                     area_m2 DESC, neighborhood DESC) AS back
        FROM ({_CLEAN}) WHERE url NOT IN ('', 'N/A')) l
  LEFT JOIN listing_files f USING (file_name) LEFT JOIN crawl_seeds s USING (seed_id) WHERE back = 1
)
SELECT *, median_price_per_m2 * area_m2 AS expected_price, price / (median_price_per_m2 * area_m2) AS price_ratio
FROM (
  SELECT a.url, a.city, a.neighborhood, a.price, a.area_m2, count(*) AS comparables,
         median(b.price / b.area_m2) AS median_price_per_m2
  FROM listings a JOIN listings b ON a.city IS NOT DISTINCT FROM b.city AND a.neighborhood = b.neighborhood
       AND 10 * abs(a.area_m2 - b.area_m2) <= a.area_m2
  GROUP BY ALL
)
"""

NEIGHBORHOOD_PRICE_TREND_SQL = f"""
SELECT *, median_price_per_m2 / previous_median AS change
FROM (
  SELECT *, lag(median_price_per_m2) OVER (PARTITION BY city, neighborhood ORDER BY week_start) AS previous_median
  FROM (SELECT city, neighborhood, CAST(date_trunc('week', scraped_at) AS DATE) AS week_start, count(*) AS listings,
               median(price / area_m2) AS median_price_per_m2
        FROM ({_CLEAN}) JOIN listing_files USING (file_name) JOIN crawl_seeds USING (seed_id)
        GROUP BY ALL)
)
"""

PORTAL_FIELD_HEALTH_SQL = """
WITH days AS (
  SELECT portal, CAST(scraped_at AS DATE) AS day, field, count(*) AS total_rows, count(*) FILTER (lacks) AS missing
  FROM (
    SELECT portal, scraped_at, unnest([
      {'field': 'price', 'lacks': price IS NULL OR isnan(price) OR price = 0},
      {'field': 'title', 'lacks': coalesce(title, '') IN ('', 'N/A')},
      {'field': 'location', 'lacks': coalesce(location, '') IN ('', 'N/A')},
      {'field': 'neighborhood', 'lacks': coalesce(neighborhood, '') IN ('', 'N/A')},
      {'field': 'rooms', 'lacks': coalesce(rooms, '') IN ('', 'N/A')},
      {'field': 'bathrooms', 'lacks': coalesce(bathrooms, '') IN ('', 'N/A')},
      {'field': 'area_m2', 'lacks': coalesce(area_m2, '') IN ('', 'N/A')},
      {'field': 'publisher', 'lacks': coalesce(publisher, '') IN ('', 'N/A')},
      {'field': 'url', 'lacks': coalesce(url, '') IN ('', 'N/A')}], recursive := true)
    FROM listing_rows JOIN listing_files USING (file_name) JOIN crawl_seeds USING (seed_id)
  ) GROUP BY ALL
)
SELECT *, missing / total_rows AS missing_share, sum(missing) OVER earlier / sum(total_rows) OVER earlier AS earlier_share
FROM days
WINDOW earlier AS (PARTITION BY portal, field ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
