"""Jobs over the live topic.

Each job reads the topic's records as a stream, processes every micro-batch
and runs until the records present are drained (``availableNow``), then
returns what it stored. Pointing ``trigger`` at ``{"processingTime": "5
seconds"}`` and the source at a Kafka topic gives the continuous form; the
checkpoint lets a stopped job resume without losing or repeating records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, time_key
from geopulse.operators import counties as K
from geopulse.plans.history import DAILY_VIEW_SQL, MONTHLY_VIEW_SQL, classified_sql, rebuild_daily_view, rebuilt_store
from geopulse.session import new_work_dir, table_path
from geopulse.sources.topic import read_record_stream
from geopulse.streaming import flooding, live, sinks, topped
from geopulse.streaming.runner import drain, start_batches

DEFAULT_CODE = "us-ca-001"
LOCATION_COLUMNS = ("state", "county")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_record_stream(spark, table_path(tables_dir, "stream_records"))


def run_batches(spark: SparkSession, records: DataFrame, handler, work: str, trigger: dict | None = None) -> None:
    """Drive ``handler`` over the stream with a checkpoint under ``work``."""
    drain(start_batches(records, handler, f"{work}/checkpoint", trigger))


def live_counts_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with text per county and five-second arrival interval."""
    work = new_work_dir(spark, "live_counts_arrival")
    run_batches(spark, _records(spark, tables_dir), live.counts_handler(f"{work}/counts"), work)
    return live.read_counts(spark, f"{work}/counts")


def live_counts_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with text per county and five-second event-time window."""
    work = new_work_dir(spark, "live_counts_event")
    handler = live.counts_handler(f"{work}/counts", partials=live.event_partials)
    run_batches(spark, _records(spark, tables_dir), handler, work)
    return live.read_counts(spark, f"{work}/counts")


def maintain_live_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per county: its count in the latest interval it appeared in."""
    work = new_work_dir(spark, "live_view")
    run_batches(spark, _records(spark, tables_dir), live.live_view_handler(f"{work}/view"), work)
    return live.read_live_view(spark, f"{work}/view")


def activity_map(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Every coded county with its count in the latest arrival interval, or
    in the interval starting at ``as_of`` (epoch seconds) when given."""
    view = maintain_live_view(spark, tables_dir)
    codes = spark.read.parquet(table_path(tables_dir, "county_codes"))
    return live.activity_map(view, codes, as_of)


def activity_map_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map query over event time: every coded county with its message count
    (text only) in the newest five-second event-time window, else 0. Unlike
    the arrival-time map it can be replayed after an outage."""
    counts = live_counts_event(spark, tables_dir).select(*LOCATION_COLUMNS, "count", "interval_id")
    codes = spark.read.parquet(table_path(tables_dir, "county_codes"))
    return live.activity_map(counts, codes)


def latest_messages_stream(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each county's n latest messages from the live topic."""
    work = new_work_dir(spark, "latest_messages")
    run_batches(spark, _records(spark, tables_dir), live.latest_handler(f"{work}/top", n), work)
    return live.read_latest_messages(spark, f"{work}/top").drop("record_time")


def recent_messages(spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE, n: int = 5) -> DataFrame:
    """API query: the n latest messages of the county with ``code``; only its messages are ranked and stored."""
    work = new_work_dir(spark, "recent_messages")
    codes = spark.read.parquet(table_path(tables_dir, "county_codes"))
    handler = live.latest_handler(f"{work}/top", n, where=K.is_county(codes, code))
    run_batches(spark, _records(spark, tables_dir), handler, work)
    return recent_for(live.read_latest_messages(spark, f"{work}/top"), codes, code, n)


def recent_for(top: DataFrame, codes: DataFrame, code: str, n: int = 5) -> DataFrame:
    """The API answer from a stored latest-messages table: the n latest
    messages of the county with ``code``, with date and time keys."""
    picked = K.for_county(top, codes, code).filter(F.col("rank") <= n)
    return picked.select("rank", day_key("ts").alias("date"), time_key("ts").alias("time"), "message", "sender_id")


def live_topped_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and monthly counts up to this minute: the stored views plus live messages they lack."""
    work, store = new_work_dir(spark, "topped_views"), rebuilt_store(spark, tables_dir)
    handler = topped.topped_handler(f"{work}/files", f"{work}/live", store)
    run_batches(spark, _records(spark, tables_dir), handler, work)
    return topped.read_topped_views(spark, f"{work}/live", store)


def live_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties that are busier now than usual: shares of five-minute windows against shares of history."""
    work = new_work_dir(spark, "live_vs_usual")
    run_batches(spark, _records(spark, tables_dir), live.counts_handler(f"{work}/counts", live.window_partials), work)
    return live.busier_than_usual(live.read_counts(spark, f"{work}/counts"), rebuild_daily_view(spark, tables_dir))


def limit_flooders(spark: SparkSession, tables_dir: str, limit: int = 3, span_s: int = 300) -> DataFrame:
    """Let only ``limit`` of each sender's live messages through within ``span_s`` seconds."""
    work = new_work_dir(spark, "limit_flooders")
    run_batches(spark, _records(spark, tables_dir), flooding.message_handler(f"{work}/messages"), work)
    flooding.store_verdicts(spark, f"{work}/messages", f"{work}/verdicts", limit=limit, span_s=span_s)
    return flooding.read_verdicts(spark, f"{work}/verdicts")


def stream_late_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per five minutes of arrival: messages, late ones, early ones, worst lag."""
    work = new_work_dir(spark, "late_report")
    run_batches(spark, _records(spark, tables_dir), live.late_handler(f"{work}/late"), work)
    return live.read_late_report(spark, f"{work}/late")


def sliding_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, messages in one-minute windows sliding every five seconds."""
    work = new_work_dir(spark, "sliding")
    run_batches(spark, _records(spark, tables_dir), live.sliding_handler(f"{work}/windows"), work)
    return live.read_sliding(spark, f"{work}/windows")


def stream_dedup_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct payload with its first delivery and its copies."""
    work = new_work_dir(spark, "dedup")
    run_batches(spark, _records(spark, tables_dir), live.seen_handler(f"{work}/seen"), work)
    return live.read_first_deliveries(spark, f"{work}/seen")


def heavy_hitter_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties with at least about 1% of live messages, in bounded memory."""
    work = new_work_dir(spark, "heavy_hitters")
    run_batches(spark, _records(spark, tables_dir), live.hitters_handler(f"{work}/summary"), work)
    return live.read_heavy_hitters(spark, f"{work}/summary")


def message_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-county message log filled from the live topic."""
    work = new_work_dir(spark, "message_log")
    drain(sinks.start_message_log(_records(spark, tables_dir), f"{work}/log", f"{work}/checkpoint"))
    return sinks.read_message_log(spark, f"{work}/log").select(
        "state", "county", F.col("date").cast("int").alias("date"), "time", "message", "sender_id",
        "topic_partition", "record_offset",
    )


def stream_typed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages decoded from the topic (quarantine kept beside them)."""
    work = new_work_dir(spark, "typed_ingest")
    drain(sinks.start_typed_ingest(_records(spark, tables_dir), f"{work}/ingest", f"{work}/checkpoint"))
    return sinks.read_typed(spark, f"{work}/ingest")


def archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic verbatim into a history and a pending folder."""
    work = new_work_dir(spark, "archive")
    handler = sinks.archive_handler(f"{work}/history", f"{work}/pending")
    run_batches(spark, _records(spark, tables_dir), handler, work)
    return sinks.read_archive(spark, f"{work}/history").select(F.lit("history").alias("folder"), "value").unionByName(
        sinks.read_archive(spark, f"{work}/pending").select(F.lit("pending").alias("folder"), "value")
    )


def stream_sql_per_batch(spark: SparkSession, tables_dir: str, query: str = sinks.COUNTY_COUNTS_SQL) -> DataFrame:
    """Run a caller-given SQL query over each micro-batch and keep each result."""
    work = new_work_dir(spark, "sql_per_batch")
    run_batches(spark, _records(spark, tables_dir), sinks.sql_handler(query, f"{work}/results"), work)
    return sinks.read_sql_results(spark, f"{work}/results")


def live_counts_event_watermark(spark: SparkSession, tables_dir: str, delay: str = "1 minute") -> DataFrame:
    """Five-second event-time counts of windows closed by the watermark."""
    work = new_work_dir(spark, "watermarked")
    q = sinks.start_watermarked_counts(_records(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint", delay=delay)
    drain(q)
    return spark.read.schema("interval_id long, state string, county string, count long").parquet(f"{work}/counts")


# Reference SQL (DuckDB dialect) over the records as a table.
_RECORDS_SQL = classified_sql(
    "SELECT topic_partition, record_offset, record_time, value FROM stream_records",
    "topic_partition, record_offset, record_time, value",
    live_first=True,
)

_ARRIVAL_CTE = """
, arrival AS (
  SELECT (floor(epoch(record_time))::BIGINT // 5 * 5) AS interval_id, state, county, count(message)::BIGINT AS count
  FROM classified WHERE state IS NOT NULL AND county IS NOT NULL
  GROUP BY ALL
),
view AS (
  SELECT state, county, count, interval_id FROM (
    SELECT *, row_number() OVER (PARTITION BY state, county ORDER BY interval_id DESC) AS rn FROM arrival
  ) WHERE rn = 1
)
"""

LIVE_COUNTS_ARRIVAL_SQL = _RECORDS_SQL + _ARRIVAL_CTE + """
SELECT * FROM arrival
"""

LIVE_COUNTS_EVENT_SQL = _RECORDS_SQL + """
SELECT (epoch(ts)::BIGINT // 5 * 5) AS interval_id, state, county, count(message)::BIGINT AS count
FROM messages GROUP BY ALL
"""

MAINTAIN_LIVE_VIEW_SQL = _RECORDS_SQL + _ARRIVAL_CTE + """
SELECT * FROM view
"""

ACTIVITY_MAP_SQL = _RECORDS_SQL + _ARRIVAL_CTE + """
SELECT c.county_code, c.state, c.county,
       coalesce(CASE WHEN v.interval_id = (SELECT max(interval_id) FROM view) THEN v.count END, 0)::BIGINT AS count
FROM county_codes c LEFT JOIN view v ON v.state = c.state AND v.county = c.county
"""

LATEST_MESSAGES_STREAM_SQL = _RECORDS_SQL + """
SELECT state, county, rn::INT AS rank, ts, message, sender_id, topic_partition, record_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY state, county
    ORDER BY ts DESC, record_time DESC, topic_partition DESC, record_offset DESC) AS rn FROM messages
) WHERE rn <= 5
"""

RECENT_MESSAGES_SQL = _RECORDS_SQL + """
, top AS (
  SELECT state, county, rn::INT AS rank, ts, message, sender_id FROM (
    SELECT *, row_number() OVER (PARTITION BY state, county
      ORDER BY ts DESC, record_time DESC, topic_partition DESC, record_offset DESC) AS rn FROM messages
  ) WHERE rn <= 5
)
SELECT t.rank, (year(t.ts) * 10000 + month(t.ts) * 100 + day(t.ts))::INT AS date,
       (hour(t.ts) * 10000 + minute(t.ts) * 100 + second(t.ts))::INT AS time, t.message, t.sender_id
FROM top t JOIN county_codes c ON c.state = t.state AND c.county = t.county WHERE c.county_code = 'us-ca-001'
"""

STREAM_LATE_REPORT_SQL = _RECORDS_SQL + """
, l AS (SELECT *, epoch_us(record_time) - epoch_us(ts) AS lag_us FROM messages)
SELECT to_timestamp(floor(epoch(record_time))::BIGINT // 300 * 300) AS bucket_start, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE lag_us > 60000000)::BIGINT AS late, count(*) FILTER (WHERE lag_us < 0)::BIGINT AS ahead,
       floor(max(lag_us) / 1000000)::BIGINT AS max_lag_s
FROM l GROUP BY 1
"""

SLIDING_MINUTE_COUNTS_SQL = _RECORDS_SQL + """
, w AS (
  SELECT state, unnest(generate_series(epoch(ts)::BIGINT // 5 * 5 - 55, epoch(ts)::BIGINT // 5 * 5, 5)) AS window_start
  FROM messages
)
SELECT window_start, state, count(*)::BIGINT AS count FROM w GROUP BY ALL
"""

STREAM_DEDUP_REDELIVERED_SQL = """
SELECT value, arg_min(topic_partition, (record_time, topic_partition, record_offset)) AS topic_partition,
       arg_min(record_offset, (record_time, topic_partition, record_offset)) AS record_offset, count(*)::BIGINT AS copies
FROM stream_records GROUP BY value
"""

MESSAGE_LOG_STREAM_SQL = _RECORDS_SQL + """
SELECT state, county, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INT AS date,
       (hour(ts) * 10000 + minute(ts) * 100 + second(ts))::INT AS time, message, sender_id, topic_partition, record_offset
FROM messages
"""

STREAM_TYPED_INGEST_SQL = _RECORDS_SQL + """
SELECT topic_partition, record_offset, record_time, state, county, ts, creator_id, sender_id, message,
       (year(ts) * 10000 + month(ts) * 100 + day(ts))::INT AS date
FROM messages
"""

ARCHIVE_STREAM_SQL = """
SELECT 'history' AS folder, value FROM stream_records UNION ALL SELECT 'pending', value FROM stream_records
"""

ACTIVITY_MAP_EVENT_SQL = _RECORDS_SQL + """
, ev AS (
  SELECT (epoch(ts)::BIGINT // 5 * 5) AS interval_id, state, county, count(message)::BIGINT AS count
  FROM messages GROUP BY ALL
)
SELECT c.county_code, c.state, c.county, coalesce(e.count, 0)::BIGINT AS count
FROM county_codes c
LEFT JOIN ev e ON e.state = c.state AND e.county = c.county AND e.interval_id = (SELECT max(interval_id) FROM ev)
"""

_STREAM_MESSAGES = classified_sql("SELECT value FROM stream_records", "value", live_first=True)

LIVE_TOPPED_VIEWS_SQL = f"""
WITH stored AS (SELECT 'day' AS grain, * FROM ({DAILY_VIEW_SQL}) UNION ALL SELECT 'month', * FROM ({MONTHLY_VIEW_SQL})),
live AS ({_STREAM_MESSAGES} SELECT 'day' AS grain, * FROM daily UNION ALL SELECT 'month', * FROM monthly)
SELECT grain, state, county, date, coalesce(stored.count, 0)::BIGINT AS archived, coalesce(live.count, 0)::BIGINT AS live,
  (coalesce(stored.count, 0) + coalesce(live.count, 0))::BIGINT AS count
FROM stored FULL JOIN live USING (grain, state, county, date)
"""

LIVE_VS_USUAL_SQL = f"""
WITH history AS (SELECT state, county, sum(count) AS past FROM ({DAILY_VIEW_SQL}) GROUP BY ALL),
live AS ({_STREAM_MESSAGES} SELECT floor(epoch(ts) / 300)::BIGINT * 300 AS window_start, state, county, count(*)::BIGINT AS count FROM messages GROUP BY ALL),
shares AS (
  SELECT live.*, live.count / sum(live.count) OVER (PARTITION BY window_start) AS share,
    coalesce(past / (SELECT sum(past) FROM history), 0)::DOUBLE AS usual
  FROM live LEFT JOIN history USING (state, county)
)
SELECT *, CASE WHEN usual > 0 THEN share / usual END AS lift FROM shares
"""
