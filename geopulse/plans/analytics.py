"""Reports over the message history: trends, rankings, profiles and quality.

Each job takes the folder of source tables and returns a DataFrame. Reports
that only need per-county period totals start from the daily or monthly view
so their windows and joins work on aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.operators import approx, periods, profiles, quality
from geopulse.operators.decode import classify, valid_messages
from geopulse.plans.history import (
    CLASSIFIED_LINES_SQL,
    classified_lines_sql,
    daily_view,
    history_messages,
    monthly_view,
)
from geopulse.session import table_path
from geopulse.sources.lines import HISTORY, in_folder, read_line_table


def _codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "county_codes"))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts at county, state and national level."""
    return periods.daily_rollup(daily_view(spark, tables_dir))


def top_counties_per_month(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The busiest counties of every month, ties at the cut kept."""
    return periods.top_per_period(monthly_view(spark, tables_dir), n)


def monthly_rank_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county's rank in its state per month and its move since last month."""
    return periods.monthly_rank_change(monthly_view(spark, tables_dir))


def rolling_7day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing totals per county."""
    return periods.rolling_sum(daily_view(spark, tables_dir), 7)


def cumulative_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per county by day."""
    return periods.running_total(daily_view(spark, tables_dir))


def daily_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County-days far above the county's previous four weeks."""
    return periods.anomaly_flags(daily_view(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per county and year with growth against the year before."""
    return periods.yearly_growth(monthly_view(spark, tables_dir))


def state_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's share of all messages per month."""
    return periods.state_share(monthly_view(spark, tables_dir))


def dense_daily_series(
    spark: SparkSession, tables_dir: str, first: int = 20140101, last: int = 20141231
) -> DataFrame:
    """Zero-filled daily series of every coded county over [first, last]."""
    return periods.dense_series(daily_view(spark, tables_dir), _codes(spark, tables_dir), first, last)


def quiet_counties_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded counties without any message in a month of the history."""
    monthly = monthly_view(spark, tables_dir)
    bounds = monthly.agg(F.min("date"), F.max("date")).first()
    if bounds is None or bounds[0] is None:
        return spark.createDataFrame([], "date int, county_code string, state string, county string")
    return periods.quiet_months(monthly, _codes(spark, tables_dir), int(bounds[0]), int(bounds[1]))


def latest_messages_history(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n latest messages of every county over all history."""
    ties = [F.col("message").desc_nulls_last(), F.col("sender_id").desc_nulls_last()]
    return profiles.latest_messages(history_messages(spark, tables_dir), n, order=ties).select(
        "state", "county", "rank", "ts", "message", "sender_id"
    )


def message_log_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log keyed by county and second, one message each."""
    return profiles.collapsed_log(history_messages(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday-hour volume per state with the share of the state's total."""
    return profiles.weekday_hour_profile(history_messages(spark, tables_dir))


def estimate_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, weekday and hour shares of all history messages."""
    return profiles.time_model(history_messages(spark, tables_dir))


def county_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County names that appear under more than one state."""
    return profiles.name_conflicts(history_messages(spark, tables_dir))


def unmatched_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message locations with no county code, with their volume."""
    return profiles.unmatched_locations(history_messages(spark, tables_dir), _codes(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated inside one complete file."""
    lines = read_line_table(spark, tables_dir)
    return quality.duplicate_lines(lines.filter(~F.col("file_path").endswith("._COPYING_")))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per message file, in-flight copies included."""
    return quality.file_manifest(classify(read_line_table(spark, tables_dir)))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived messages that landed over an hour after they were sent."""
    lines = in_folder(read_line_table(spark, tables_dir), HISTORY).filter(F.col("file_path").endswith(".dat"))
    messages = valid_messages(classify(lines))
    return quality.late_arrivals(messages)


def approx_senders_per_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct senders per state and month."""
    return approx.approx_senders(history_messages(spark, tables_dir))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per state."""
    return approx.length_quantiles(history_messages(spark, tables_dir))


def sample_messages_per_county(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """About ``fraction`` of each county's messages, at least one per county.

    A line is told apart by its file, its text and, for exact repeats, a running
    number, so the same seed gives the same rows however the lines are stored.
    """
    lines = in_folder(read_line_table(spark, tables_dir), HISTORY).withColumn("line", F.xxhash64("value"))
    repeats = Window.partitionBy("file_path", "line").orderBy("line")
    messages = valid_messages(classify(lines)).withColumn("repeat", F.row_number().over(repeats))
    sample = approx.stratified_sample(
        messages.select("state", "county", "ts", "sender_id", "message", "file_path", "line", "repeat"),
        identity=["file_path", "line", "repeat"],
        fraction=fraction,
        seed=seed,
    )
    return sample.select("state", "county", "ts", "sender_id", "message", "file_path")


# Reference SQL (DuckDB dialect) for the reports above.
DAILY_ROLLUP_SQL = CLASSIFIED_LINES_SQL + """
SELECT CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(county) = 1 THEN 'state' ELSE 'county' END AS level,
       state, county, date, sum(count)::BIGINT AS count
FROM daily GROUP BY GROUPING SETS ((state, county, date), (state, date), (date))
"""

TOP_COUNTIES_PER_MONTH_SQL = CLASSIFIED_LINES_SQL + """
SELECT date, rank::INT AS rank, state, county, count FROM (
  SELECT *, rank() OVER (PARTITION BY date ORDER BY count DESC) AS rank FROM monthly
) WHERE rank <= 10
"""

MONTHLY_RANK_CHANGE_SQL = CLASSIFIED_LINES_SQL + """
, ranked AS (
  SELECT *, (rank() OVER (PARTITION BY state, date ORDER BY count DESC))::INT AS rank FROM monthly
)
SELECT a.state, a.county, a.date, a.count, a.rank, b.rank AS prev_rank, (b.rank - a.rank)::INT AS change
FROM ranked a LEFT JOIN ranked b
  ON a.state = b.state AND a.county = b.county
 AND b.date = CASE WHEN a.date % 100 = 1 THEN a.date - 89 ELSE a.date - 1 END
"""

ROLLING_7DAY_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, date, count,
  (sum(count) OVER (PARTITION BY state, county ORDER BY strptime(date::VARCHAR, '%Y%m%d')
     RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS sum_7d
FROM daily
"""

CUMULATIVE_DAILY_COUNTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, date, count,
  (sum(count) OVER (PARTITION BY state, county ORDER BY date ROWS UNBOUNDED PRECEDING))::BIGINT AS running
FROM daily
"""

DAILY_ANOMALY_FLAGS_SQL = CLASSIFIED_LINES_SQL + """
, spans AS (
  SELECT state, county, min(strptime(date::VARCHAR, '%Y%m%d')) AS f, max(strptime(date::VARCHAR, '%Y%m%d')) AS l
  FROM daily GROUP BY ALL
),
dense AS (
  SELECT s.state, s.county, strftime(g.d, '%Y%m%d')::INT AS date, coalesce(v.count, 0) AS count
  FROM spans s, LATERAL generate_series(s.f, s.l, INTERVAL 1 DAY) AS g(d)
  LEFT JOIN daily v ON v.state = s.state AND v.county = s.county AND v.date = strftime(g.d, '%Y%m%d')::INT
),
scored AS (
  SELECT *, row_number() OVER w AS idx,
    avg(count) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean,
    stddev_pop(count) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd
  FROM dense WINDOW w AS (PARTITION BY state, county ORDER BY date)
)
SELECT state, county, date, count, mean, sd FROM scored
WHERE idx > 28 AND count > mean + 3 * sd AND count >= 10
"""

YEARLY_GROWTH_SQL = CLASSIFIED_LINES_SQL + """
, years AS (SELECT state, county, (date // 100)::INT AS year, sum(count)::BIGINT AS count FROM monthly GROUP BY ALL)
SELECT a.state, a.county, a.year, a.count, b.count AS prev, a.count / b.count - 1 AS growth
FROM years a LEFT JOIN years b ON a.state = b.state AND a.county = b.county AND b.year = a.year - 1
"""

STATE_MONTH_SHARE_SQL = CLASSIFIED_LINES_SQL + """
, s AS (SELECT state, date, sum(count)::BIGINT AS count FROM monthly GROUP BY ALL)
SELECT state, date, count, count / sum(count) OVER (PARTITION BY date) AS share FROM s
"""

DENSE_DAILY_SERIES_SQL = CLASSIFIED_LINES_SQL + """
SELECT c.county_code, strftime(g.d, '%Y%m%d')::INT AS date, coalesce(v.count, 0)::BIGINT AS count
FROM county_codes c, generate_series(DATE '2014-01-01', DATE '2014-12-31', INTERVAL 1 DAY) AS g(d)
LEFT JOIN daily v ON v.state = c.state AND v.county = c.county AND v.date = strftime(g.d, '%Y%m%d')::INT
"""

QUIET_COUNTIES_BY_MONTH_SQL = CLASSIFIED_LINES_SQL + """
, b AS (SELECT min(date) AS f, max(date) AS l FROM monthly),
months AS (
  SELECT (year(g.d) * 100 + month(g.d))::INT AS date
  FROM b, generate_series(make_date(b.f // 100, b.f % 100, 1), make_date(b.l // 100, b.l % 100, 1), INTERVAL 1 MONTH) AS g(d)
)
SELECT m.date, c.county_code, c.state, c.county FROM months m, county_codes c
WHERE NOT EXISTS (SELECT 1 FROM monthly v WHERE v.state = c.state AND v.county = c.county AND v.date = m.date)
"""

MESSAGE_LOG_COLLAPSED_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INT AS date,
       (hour(ts) * 10000 + minute(ts) * 100 + second(ts))::INT AS time,
       min(message) AS message, count(*)::BIGINT AS n
FROM messages GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE_SQL = CLASSIFIED_LINES_SQL + """
, c AS (SELECT state, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(*)::BIGINT AS count FROM messages GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY state) AS share FROM c
"""

ESTIMATE_TIME_MODEL_SQL = CLASSIFIED_LINES_SQL + """
, p AS (
  SELECT 'year' AS part, year(ts)::INT AS value FROM messages UNION ALL
  SELECT 'month', month(ts)::INT FROM messages UNION ALL
  SELECT 'weekday', isodow(ts)::INT FROM messages UNION ALL
  SELECT 'hour', hour(ts)::INT FROM messages
), c AS (SELECT part, value, count(*)::BIGINT AS count FROM p GROUP BY ALL)
SELECT *, count / sum(count) OVER (PARTITION BY part) AS share FROM c
"""

COUNTY_NAME_CONFLICTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT county, count(DISTINCT state)::BIGINT AS states, count(*)::BIGINT AS messages
FROM messages GROUP BY county HAVING count(DISTINCT state) >= 2
"""

UNMATCHED_LOCATIONS_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, count(*)::BIGINT AS messages FROM messages m
WHERE NOT EXISTS (SELECT 1 FROM county_codes c WHERE c.state = m.state AND c.county = m.county)
GROUP BY ALL
"""

LATEST_MESSAGES_HISTORY_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, rn::INT AS rank, ts, message, sender_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state, county ORDER BY ts DESC, message DESC NULLS LAST, sender_id DESC NULLS LAST) AS rn
  FROM messages
) WHERE rn <= 5
"""

DUPLICATE_LINES_SQL = """
SELECT file_path, value, count(*)::BIGINT AS copies FROM message_lines
WHERE file_path NOT LIKE '%._COPYING_' GROUP BY ALL HAVING count(*) > 1
"""

FILE_MANIFEST_SQL = classified_lines_sql("true") + """
SELECT file_path, split_part(file_path, '/', 1) AS folder, file_path LIKE '%._COPYING_' AS in_flight,
  max(file_time) AS file_time, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
  count(*) FILTER (WHERE reason = 'malformed')::BIGINT AS malformed,
  count(*) FILTER (WHERE reason = 'bad_timestamp')::BIGINT AS bad_timestamp,
  count(*) FILTER (WHERE reason = 'missing_location')::BIGINT AS missing_location,
  min(ts) FILTER (WHERE reason IS NULL) AS min_ts, max(ts) FILTER (WHERE reason IS NULL) AS max_ts
FROM classified GROUP BY file_path
"""

LATE_ARRIVAL_REPORT_SQL = CLASSIFIED_LINES_SQL + """
, d AS (
  SELECT *, epoch_us(file_time) - epoch_us(ts) AS delay_us FROM messages WHERE file_path LIKE '%.dat'
)
SELECT strftime(file_time AT TIME ZONE 'UTC', '%Y%m%d')::INT AS land_date,
       (year(ts) * 10000 + month(ts) * 100 + day(ts))::INT AS event_date,
       count(*)::BIGINT AS late, (max(delay_us) // 1000000)::BIGINT AS max_delay_s
FROM d WHERE delay_us > 3600000000 GROUP BY ALL
"""
