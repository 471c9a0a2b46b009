"""Jobs about senders and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.operators import people as P
from geopulse.plans.history import CLASSIFIED_LINES_SQL, history_messages
from geopulse.session import table_path


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "users"))


def distinct_senders_per_county_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct senders and messages per county and day."""
    return P.distinct_senders_per_day(history_messages(spark, tables_dir))


def top_senders_per_county(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The most active senders of every county."""
    return P.top_senders(history_messages(spark, tables_dir), n)


def sender_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: first and last message, count, counties reached, name."""
    return P.sender_activity(history_messages(spark, tables_dir), _users(spark, tables_dir))


def away_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: messages from senders whose home county is elsewhere."""
    return P.away_messages(history_messages(spark, tables_dir), _users(spark, tables_dir))


def unknown_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creator and sender ids that match no user."""
    return P.unknown_users(history_messages(spark, tables_dir), _users(spark, tables_dir))


def sender_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions of each sender."""
    return P.sender_sessions(history_messages(spark, tables_dir), gap_minutes)


def missed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: how much was written in their home county since they last wrote."""
    return P.missed_messages(history_messages(spark, tables_dir), _users(spark, tables_dir))


def encode_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users as JSON objects in the user wire format."""
    from geopulse.operators.encode import encode_users as encode

    return encode(_users(spark, tables_dir))


# Reference SQL (DuckDB dialect).
DISTINCT_SENDERS_PER_COUNTY_DAY_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INT AS date,
       count(DISTINCT sender_id)::BIGINT AS senders, count(*)::BIGINT AS messages
FROM messages GROUP BY ALL
"""

TOP_SENDERS_PER_COUNTY_SQL = CLASSIFIED_LINES_SQL + """
, s AS (SELECT state, county, sender_id, count(*)::BIGINT AS messages FROM messages WHERE sender_id IS NOT NULL GROUP BY ALL)
SELECT state, county, rn::INT AS rank, sender_id, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY messages DESC, sender_id) AS rn FROM s
) WHERE rn <= 3
"""

SENDER_ACTIVITY_SQL = CLASSIFIED_LINES_SQL + """
, s AS (
  SELECT sender_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*)::BIGINT AS messages,
         count(DISTINCT (state, county))::BIGINT AS counties
  FROM messages WHERE sender_id IS NOT NULL GROUP BY sender_id
)
SELECT s.*, u.name FROM s LEFT JOIN users u ON u.user_id = s.sender_id
"""

AWAY_MESSAGES_SQL = CLASSIFIED_LINES_SQL + """
, j AS (
  SELECT m.state, m.county, u.state AS hs, u.county AS hc,
         (u.state IS NOT NULL AND u.county IS NOT NULL) AS known
  FROM messages m LEFT JOIN users u ON u.user_id = m.sender_id
)
SELECT state, county, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE known)::BIGINT AS known,
       count(*) FILTER (WHERE known AND NOT (hs = state AND hc = county))::BIGINT AS away,
       CASE WHEN count(*) FILTER (WHERE known) > 0
            THEN count(*) FILTER (WHERE known AND NOT (hs = state AND hc = county)) / count(*) FILTER (WHERE known) END AS away_share
FROM j GROUP BY state, county
"""

UNKNOWN_USERS_SQL = CLASSIFIED_LINES_SQL + """
, r AS (
  SELECT 'creator' AS role, creator_id AS id FROM messages UNION ALL SELECT 'sender', sender_id FROM messages
)
SELECT role, id, count(*)::BIGINT AS messages FROM r
WHERE id IS NOT NULL AND id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY ALL
"""

SENDER_SESSIONS_SQL = CLASSIFIED_LINES_SQL + """
, o AS (
  SELECT sender_id, ts, state, county,
         CASE WHEN lag(ts) OVER (PARTITION BY sender_id ORDER BY ts) IS NULL
                OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY sender_id ORDER BY ts)) > 1800 THEN 1 ELSE 0 END AS s
  FROM messages WHERE sender_id IS NOT NULL
),
g AS (SELECT *, sum(s) OVER (PARTITION BY sender_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sender_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*)::BIGINT AS messages,
       count(DISTINCT (state, county))::BIGINT AS counties
FROM g GROUP BY sender_id, sid
"""

MISSED_MESSAGES_SQL = CLASSIFIED_LINES_SQL + """
, wrote AS (SELECT sender_id AS user_id, max(ts) AS last_ts FROM messages WHERE sender_id IS NOT NULL GROUP BY sender_id)
SELECT u.user_id, any_value(w.last_ts) AS last_ts, count(*)::BIGINT AS missed, count(DISTINCT m.sender_id)::BIGINT AS writers, max(m.ts) AS newest_ts
FROM users u LEFT JOIN wrote w USING (user_id)
JOIN messages m ON m.state = u.state AND m.county = u.county AND (w.last_ts IS NULL OR m.ts > w.last_ts)
GROUP BY u.user_id
"""
