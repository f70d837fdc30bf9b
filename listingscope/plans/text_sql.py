"""Expected-result SQL for the text queries in ``text.py``, for checking with DuckDB."""

_SPLIT = "regexp_split_to_array({col}, '[ \\t\\n\\v\\f\\r]+')"

TITLE_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({_SPLIT.format(col='title')}) AS word FROM listing_rows)
GROUP BY word
"""

TITLE_DIGIT_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({_SPLIT.format(col='title')}) AS word FROM listing_rows)
WHERE regexp_matches(word, '[0-9]')
GROUP BY word
"""

_COLUMN_WORDS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, unnest({_SPLIT.format(col=c)}) AS word, scraped_at "
    f"FROM listing_rows"
    for c in ["title", "location", "neighborhood", "publisher", "url"])

TEXT_COLUMN_WORDS_SQL = f"""
SELECT column_name, word, count(*) AS occurrences FROM ({_COLUMN_WORDS})
GROUP BY column_name, word
"""

DISTINCT_DIGIT_WORDS_SQL = f"""
SELECT DISTINCT word FROM ({_COLUMN_WORDS}) WHERE regexp_matches(word, '[0-9]')
"""

# Exact distinct counts per UTC day; the query's estimate must be within its
# error bound of these.
EXACT_DISTINCT_DIGIT_WORDS_PER_DAY_SQL = f"""
SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT word) AS distinct_words
FROM ({_COLUMN_WORDS}) WHERE regexp_matches(word, '[0-9]')
GROUP BY day
"""

WINDOW_WORD_COUNTS_SQL = f"""
WITH w AS (
  SELECT unnest({_SPLIT.format(col='title')}) AS word,
         CAST(floor(epoch_us(scraped_at) / 5000000) AS BIGINT) * 5000000 AS s
  FROM listing_rows
), starts AS (
  SELECT word, s AS start_us FROM w UNION ALL SELECT word, s - 5000000 FROM w
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 10000000) AS window_end,
       word, count(*) AS count
FROM starts GROUP BY start_us, word
"""

NORMALIZE_NEIGHBORHOOD_NAMES_SQL = r"""
WITH raw AS (SELECT DISTINCT neighborhood AS raw FROM listing_rows WHERE neighborhood IS NOT NULL),
cased AS (
  SELECT raw, array_to_string(list_transform(string_split(raw, ''), lambda c, i:
           CASE WHEN i > 1 AND regexp_matches(string_split(raw, '')[i - 1], '^\p{L}')
                THEN lower(c) ELSE upper(c) END), '') AS t
  FROM raw
), stripped AS (
  SELECT raw, regexp_replace(t, '^[^\p{L}\p{N}_\s]+|[^\p{L}\p{N}_\s]+$', '', 'g') AS t FROM cased
)
SELECT raw, CASE WHEN regexp_full_match(t, '\s*') THEN NULL ELSE t END AS name FROM stripped
"""
