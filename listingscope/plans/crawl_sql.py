"""Expected-result SQL for the crawl queries in ``crawl.py``, for checking with DuckDB."""

PAGE_MANIFEST_SQL = """
SELECT seed_id, CAST(page_no AS INTEGER) AS page_no,
       CASE WHEN page_no = 1 THEN base_url
            ELSE regexp_replace(base_url, '/+$', '') || '/pagina' || CAST(page_no AS VARCHAR) END AS url
FROM (SELECT seed_id, base_url, unnest(generate_series(1, pages)) AS page_no
      FROM crawl_seeds WHERE pages >= 1)
"""

PAGE_ARCHIVE_LATEST_SQL = """
SELECT seed_id, archive_no, page_id, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_id, archive_no
                               ORDER BY fetched_at DESC, page_id DESC) AS r
  FROM (SELECT *, CASE WHEN contains(url, 'pagina') THEN regexp_extract(url, '.*pagina(.*)$', 1)
                       ELSE '1' END AS archive_no
        FROM result_pages WHERE html IS NOT NULL)
) WHERE r = 1
"""

CRAWL_PAGE_ARCHIVE_SQL = f"""
SELECT m.seed_id, m.page_no, a.page_id, a.fetched_at, a.html
FROM ({PAGE_MANIFEST_SQL}) m
JOIN ({PAGE_ARCHIVE_LATEST_SQL}) a
  ON m.seed_id = a.seed_id AND CAST(m.page_no AS VARCHAR) = a.archive_no
"""

RECRAWL_QUEUE_SQL = f"""
SELECT seed_id, page_no, m.url, CASE WHEN s.failed IS NULL THEN 'never_fetched' ELSE 'failed' END AS reason,
       last_status, last_success_at, CAST(coalesce(failures, 0) AS BIGINT) AS failures
FROM ({PAGE_MANIFEST_SQL}) m
LEFT JOIN (
  SELECT seed_id, page_no, bool_or(back = 1 AND failed) AS failed,
         max(http_status) FILTER (back = 1) AS last_status,
         max(fetched_at) FILTER (NOT failed) AS last_success_at,
         coalesce(min(back) FILTER (NOT failed) - 1, count(*)) AS failures
  FROM (SELECT *, http_status >= 400 OR html IS NULL AS failed,
               row_number() OVER (PARTITION BY seed_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS back
        FROM result_pages)
  GROUP BY seed_id, page_no
) s USING (seed_id, page_no)
WHERE s.failed IS NULL OR s.failed
"""
