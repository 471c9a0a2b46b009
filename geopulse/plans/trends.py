"""Reports on what people write about and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import trends
from geopulse.plans.history import CLASSIFIED_LINES_SQL, history_messages


def word_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word occurs per month, and how that moved from the month before."""
    return trends.word_trends(history_messages(spark, tables_dir))


def sender_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month's new senders, the share still writing in every later month."""
    return trends.sender_retention(history_messages(spark, tables_dir))


def meetup_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For which days people in each county plan to meet, from the days that their messages name."""
    return trends.meetup_calendar(history_messages(spark, tables_dir))


# Reference SQL (DuckDB dialect).
WORD_TRENDS_SQL = CLASSIFIED_LINES_SQL + r"""
, texts AS (SELECT ts, month, message FROM messages WHERE message IS NOT NULL),
totals AS (SELECT month, count(*) AS texts, any_value(date_trunc('month', ts)) AS start FROM texts GROUP BY month),
counted AS (
  SELECT month, word, count(*)::BIGINT AS messages FROM (
    SELECT month, unnest(list_distinct(list_filter(regexp_extract_all(lower(message), '[\p{L}\p{M}\p{Nd}'']+'), lambda w: regexp_matches(w, '[\p{L}\p{Nd}]')))) AS word
    FROM texts
  ) GROUP BY ALL
),
shares AS (
  SELECT c.month, c.word, c.messages, c.messages / t.texts AS share,
    CASE WHEN p.texts IS NOT NULL THEN coalesce(b.messages, 0) / p.texts END AS prev_share
  FROM counted c JOIN totals t USING (month)
  LEFT JOIN totals p ON p.start = t.start - INTERVAL 1 MONTH
  LEFT JOIN counted b ON b.month = p.month AND b.word = c.word
)
SELECT *, share - prev_share AS change FROM shares
"""

SENDER_RETENTION_SQL = CLASSIFIED_LINES_SQL + """
, months AS (SELECT DISTINCT sender_id, year(ts) * 12 + month(ts) AS number FROM messages WHERE sender_id IS NOT NULL),
firsts AS (SELECT sender_id, min(number) AS first FROM months GROUP BY sender_id),
sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first)
SELECT ((first - 1) // 12 * 100 + (first - 1) % 12 + 1)::INT AS cohort, (number - first)::INT AS month_no, size::BIGINT AS size,
  count(*)::BIGINT AS active, count(*) / size AS share
FROM months JOIN firsts USING (sender_id) JOIN sizes USING (first) GROUP BY first, number, size
"""

MEETUP_CALENDAR_SQL = CLASSIFIED_LINES_SQL + r"""
, texts AS (
  SELECT row_number() OVER () AS line, state, county, sender_id, ts::DATE AS day, regexp_extract_all(lower(message), '[\p{L}\p{M}\p{Nd}'']+') AS held
  FROM messages WHERE message IS NOT NULL
),
ahead AS (SELECT *, unnest(range(0, 7))::INT AS days FROM texts),
named AS (
  SELECT *, day + days AS named FROM ahead
  WHERE (days = 0 AND list_contains(held, 'today')) OR (days = 1 AND list_contains(held, 'tomorrow')) OR list_contains(held, lower(dayname(day + days)))
)
SELECT state, county, (year(named) * 10000 + month(named) * 100 + day(named))::INT AS date,
  count(*)::BIGINT AS messages, count(DISTINCT sender_id)::BIGINT AS senders
FROM named GROUP BY ALL
"""
