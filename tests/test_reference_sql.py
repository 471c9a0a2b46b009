"""Each query against its reference SQL, run by DuckDB over the same tables.

The SQL states every rule independently of the Spark code, so a pass means
two different engines agree on the result. Runs on the smallest tables and
on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import duckdb
import pytest

from frames import diff
from geopulse.plans import analytics, corrections, counties, history, live, people, pipeline, reports, search, trends

TABLES = ["message_lines", "stream_records", "users", "county_report", "county_codes", "phrases"]

CASES = [
    (history, "message_rejects", history.MESSAGE_REJECTS_SQL),
    (history, "rebuild_daily_view", history.DAILY_VIEW_SQL),
    (history, "rebuild_monthly_view", history.MONTHLY_VIEW_SQL),
    (history, "history_typed_copy", history.HISTORY_TYPED_COPY_SQL),
    (history, "county_message_totals", history.COUNTY_MESSAGE_TOTALS_SQL),
    (analytics, "daily_rollup", analytics.DAILY_ROLLUP_SQL),
    (analytics, "top_counties_per_month", analytics.TOP_COUNTIES_PER_MONTH_SQL),
    (analytics, "monthly_rank_change", analytics.MONTHLY_RANK_CHANGE_SQL),
    (analytics, "rolling_7day_counts", analytics.ROLLING_7DAY_COUNTS_SQL),
    (analytics, "cumulative_daily_counts", analytics.CUMULATIVE_DAILY_COUNTS_SQL),
    (analytics, "daily_anomaly_flags", analytics.DAILY_ANOMALY_FLAGS_SQL),
    (analytics, "yearly_growth", analytics.YEARLY_GROWTH_SQL),
    (analytics, "state_month_share", analytics.STATE_MONTH_SHARE_SQL),
    (analytics, "dense_daily_series", analytics.DENSE_DAILY_SERIES_SQL),
    (analytics, "quiet_counties_by_month", analytics.QUIET_COUNTIES_BY_MONTH_SQL),
    (analytics, "message_log_collapsed", analytics.MESSAGE_LOG_COLLAPSED_SQL),
    (analytics, "weekday_hour_profile", analytics.WEEKDAY_HOUR_PROFILE_SQL),
    (analytics, "estimate_time_model", analytics.ESTIMATE_TIME_MODEL_SQL),
    (analytics, "county_name_conflicts", analytics.COUNTY_NAME_CONFLICTS_SQL),
    (analytics, "unmatched_locations", analytics.UNMATCHED_LOCATIONS_SQL),
    (analytics, "latest_messages_history", analytics.LATEST_MESSAGES_HISTORY_SQL),
    (analytics, "duplicate_lines", analytics.DUPLICATE_LINES_SQL),
    (analytics, "file_manifest", analytics.FILE_MANIFEST_SQL),
    (analytics, "late_arrival_report", analytics.LATE_ARRIVAL_REPORT_SQL),
    (counties, "county_weights", counties.COUNTY_WEIGHTS_SQL),
    (counties, "county_dimension", counties.COUNTY_DIMENSION_SQL),
    (counties, "county_series_day", counties.COUNTY_SERIES_DAY_SQL),
    (counties, "county_series_month", counties.COUNTY_SERIES_MONTH_SQL),
    (people, "distinct_senders_per_county_day", people.DISTINCT_SENDERS_PER_COUNTY_DAY_SQL),
    (people, "top_senders_per_county", people.TOP_SENDERS_PER_COUNTY_SQL),
    (people, "sender_activity", people.SENDER_ACTIVITY_SQL),
    (people, "away_messages", people.AWAY_MESSAGES_SQL),
    (people, "unknown_users", people.UNKNOWN_USERS_SQL),
    (people, "sender_sessions", people.SENDER_SESSIONS_SQL),
    (history, "period_counts", history.PERIOD_COUNTS_SQL),
    (live, "live_counts_arrival", live.LIVE_COUNTS_ARRIVAL_SQL),
    (live, "live_counts_event", live.LIVE_COUNTS_EVENT_SQL),
    (live, "maintain_live_view", live.MAINTAIN_LIVE_VIEW_SQL),
    (live, "activity_map", live.ACTIVITY_MAP_SQL),
    (live, "activity_map_event", live.ACTIVITY_MAP_EVENT_SQL),
    (live, "latest_messages_stream", live.LATEST_MESSAGES_STREAM_SQL),
    (live, "recent_messages", live.RECENT_MESSAGES_SQL),
    (live, "stream_late_report", live.STREAM_LATE_REPORT_SQL),
    (live, "sliding_minute_counts", live.SLIDING_MINUTE_COUNTS_SQL),
    (live, "stream_dedup_redelivered", live.STREAM_DEDUP_REDELIVERED_SQL),
    (live, "message_log_stream", live.MESSAGE_LOG_STREAM_SQL),
    (live, "stream_typed_ingest", live.STREAM_TYPED_INGEST_SQL),
    (live, "archive_stream", live.ARCHIVE_STREAM_SQL),
    (pipeline, "file_manifest_pending", pipeline.FILE_MANIFEST_PENDING_SQL),
    (reports, "reports_from_typed_copy", reports.REPORTS_FROM_TYPED_COPY_SQL),
    (pipeline, "refresh_from_archive", pipeline.REFRESH_FROM_ARCHIVE_SQL),
    (live, "live_topped_views", live.LIVE_TOPPED_VIEWS_SQL),
    (live, "live_vs_usual", live.LIVE_VS_USUAL_SQL),
    (corrections, "erase_users", corrections.ERASE_USERS_SQL),
    (corrections, "repair_locations", corrections.REPAIR_LOCATIONS_SQL),
    (trends, "word_trends", trends.WORD_TRENDS_SQL),
    (trends, "sender_retention", trends.SENDER_RETENTION_SQL),
    (trends, "meetup_calendar", trends.MEETUP_CALENDAR_SQL),
    (people, "missed_messages", people.MISSED_MESSAGES_SQL),
    (counties, "messages_per_capita", counties.MESSAGES_PER_CAPITA_SQL),
    (search, "search_messages", search.SEARCH_MESSAGES_SQL),
]


def _duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, request, folder, module, name, sql):
    tables_dir = request.getfixturevalue(folder)
    got = getattr(module, name)(spark, tables_dir).toPandas()
    expected = _duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    missing, extra = diff(got, expected)
    assert not missing and not extra, f"missing={missing[:3]} extra={extra[:3]}"
