"""Jobs that correct stored messages: erase users, repair locations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import erasure, places, views
from geopulse.plans.history import CLASSIFIED_LINES_SQL, rebuilt_store
from geopulse.session import table_path
from geopulse.sources.lines import history_lines, in_flight, read_line_table


def erase_users(spark: SparkSession, tables_dir: str, ids: Iterable[int] = (42,)) -> DataFrame:
    """Erase every stored line that names one of ``ids``, correct the views, and return the lines that are left."""
    lines, store = read_line_table(spark, tables_dir), rebuilt_store(spark, tables_dir)
    erasure.erase_users(lines, spark.read.parquet(table_path(tables_dir, "users")), store, ids)
    return views.current_lines(lines, store).filter(~in_flight()).select("file_path", "value")


def repair_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover history messages that point to one coded county after all, and count them there."""
    lines, store = history_lines(spark, tables_dir), rebuilt_store(spark, tables_dir)
    codes = spark.read.parquet(table_path(tables_dir, "county_codes"))
    places.repair_store(lines, codes, store)
    return places.recovered_lines(lines, codes)


# Reference SQL (DuckDB dialect).
ERASE_USERS_SQL = """
WITH fields AS (
  SELECT file_path, value, unnest(['$.creatorID', '$.senderID', '$.sender_id']) AS field, row_number() OVER () AS line
  FROM message_lines WHERE file_path NOT LIKE '%._COPYING_'
),
ids AS (
  SELECT *, CASE WHEN NOT json_valid(value) THEN NULL WHEN json_type(value) = 'OBJECT' AND json_type(value, field) IN ('BIGINT', 'UBIGINT')
    THEN json_extract_string(value, field) END AS id
  FROM fields
)
SELECT any_value(file_path) AS file_path, any_value(value) AS value FROM ids GROUP BY line HAVING count(*) FILTER (WHERE id = '42') = 0
"""

REPAIR_LOCATIONS_SQL = CLASSIFIED_LINES_SQL + r"""
, codes AS (
  SELECT DISTINCT state, county, lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS s, lower(regexp_replace(county, '^\s+|\s+$', '', 'g')) AS c
  FROM county_codes
),
asked AS (
  SELECT row_number() OVER () AS line, file_path, value, ts,
    CASE WHEN json_type(value, '$.county') = 'ARRAY' THEN
      CASE WHEN json_array_length(value, '$.county') = 2 AND json_type(value, '$.county[0]') = 'VARCHAR' AND json_type(value, '$.county[1]') = 'VARCHAR'
        THEN [json_extract_string(value, '$.county[0]'), json_extract_string(value, '$.county[1]')] END
    ELSE [county, state] END AS said
  FROM classified
  WHERE reason = 'missing_location'
    OR (reason IS NULL AND NOT EXISTS (SELECT 1 FROM county_codes k WHERE k.state = classified.state AND k.county = classified.county))
),
plain AS (
  SELECT *, lower(regexp_replace(said[1], '^\s+|\s+$', '', 'g')) AS c, lower(regexp_replace(said[2], '^\s+|\s+$', '', 'g')) AS s FROM asked
),
fits AS (
  SELECT line, any_value(file_path) AS file_path, any_value(value) AS value, any_value(k.state) AS state, any_value(k.county) AS county,
    any_value(ts) AS ts, count(*) AS n
  FROM plain JOIN codes k ON k.c = plain.c AND (plain.s IS NULL OR k.s = plain.s) GROUP BY line
)
SELECT file_path, value, state, county, ts FROM fits WHERE n = 1
"""
