"""Expected-result SQL for the export and ingest queries in ``exports.py``."""

_RECORD = "title, price, location, neighborhood, rooms, bathrooms, area_m2, publisher, url"


def _inferred(position: int, column: str) -> str:
    text = f"nullif(CAST({column} AS VARCHAR), '')"
    digits = f"coalesce(regexp_full_match({text}, '[+-]?[0-9]+'), false)"
    return f"""
SELECT {position} AS position, '{column}' AS column_name,
  CASE WHEN count({text}) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE {text} IS NOT NULL
             AND NOT ({digits} AND TRY_CAST({text} AS INTEGER) IS NOT NULL)) = 0 THEN 'int'
       WHEN count(*) FILTER (WHERE {text} IS NOT NULL
             AND NOT ({digits} AND TRY_CAST({text} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
       WHEN count(*) FILTER (WHERE {text} IS NOT NULL AND NOT coalesce(regexp_full_match({text},
             '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)) = 0 THEN 'double'
       ELSE 'string' END AS data_type
FROM listing_rows"""


INFER_LISTING_SCHEMA_SQL = " UNION ALL ".join(
    _inferred(i, c) for i, c in enumerate(_RECORD.split(", "), start=1))


def _to_int(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({column} AS INTEGER) END")


LISTING_CSV_INGEST_SQL = f"""
SELECT file_name, title, price, location, neighborhood,
       {_to_int('rooms')} AS rooms, {_to_int('bathrooms')} AS bathrooms,
       {_to_int('area_m2')} AS area_m2, publisher, url,
       list_filter([
         CASE WHEN rooms IS NOT NULL AND ({_to_int('rooms')}) IS NULL THEN 'rooms' END,
         CASE WHEN bathrooms IS NOT NULL AND ({_to_int('bathrooms')}) IS NULL THEN 'bathrooms' END,
         CASE WHEN area_m2 IS NOT NULL AND ({_to_int('area_m2')}) IS NULL THEN 'area_m2' END
       ], lambda x: x IS NOT NULL) AS bad_fields
FROM listing_rows
"""

CSV_CONSOLIDATED_EXPORT_SQL = f"SELECT {_RECORD} FROM listing_rows"

CSV_PER_PAGE_EXPORT_SQL = """
WITH latest AS (
  SELECT seed_id, page_no, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY seed_id, page_no
                                 ORDER BY arrived_at DESC, file_name DESC) AS r
    FROM listing_files WHERE seed_id IS NOT NULL
  ) WHERE r = 1
)
SELECT l.seed_id, l.page_no,
       coalesce(r.title, 'N/A') AS title, r.price, coalesce(r.location, 'N/A') AS location,
       coalesce(r.neighborhood, 'N/A') AS neighborhood, coalesce(r.rooms, 'N/A') AS rooms,
       coalesce(r.bathrooms, 'N/A') AS bathrooms, coalesce(r.area_m2, 'N/A') AS area_m2,
       coalesce(r.publisher, 'N/A') AS publisher, coalesce(r.url, 'N/A') AS url
FROM listing_rows r JOIN latest l ON r.file_name = l.file_name
"""
