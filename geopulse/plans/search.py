"""Searches over all past messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import search
from geopulse.plans.history import CLASSIFIED_LINES_SQL
from geopulse.session import new_work_dir
from geopulse.sources.lines import history_lines

SEARCHES = ("lost dog", "Saturday, muddy TRAIL", "who's coming", "frisbee", "zeppelin")


def search_messages(spark: SparkSession, tables_dir: str, searches: Iterable[str] = SEARCHES) -> DataFrame:
    """Index the words of the history, then answer ``searches`` from the index, newest matches first."""
    index = new_work_dir(spark, "word_index")
    search.extend_index(history_lines(spark, tables_dir), index)
    return search.search_messages(spark, index, searches)


# Reference SQL (DuckDB dialect).
SEARCH_MESSAGES_SQL = CLASSIFIED_LINES_SQL + r"""
, asked(search, words) AS (VALUES ('lost dog', ['lost', 'dog']), ('Saturday, muddy TRAIL', ['saturday', 'muddy', 'trail']),
  ('who''s coming', ['who''s', 'coming']), ('frisbee', ['frisbee']), ('zeppelin', ['zeppelin'])),
texts AS (SELECT *, regexp_extract_all(lower(message), '[\p{L}\p{M}\p{Nd}'']+') AS held FROM messages WHERE message IS NOT NULL),
found AS (
  SELECT search, count(*) OVER (PARTITION BY search)::BIGINT AS hits, (rank() OVER (PARTITION BY search ORDER BY ts DESC))::INT AS rank,
    ts, state, county, sender_id, message
  FROM texts JOIN asked ON list_has_all(held, words)
)
SELECT * FROM found WHERE rank <= 10
"""
