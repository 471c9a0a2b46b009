"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

from geopulse.plans import analytics, counties, history, people


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_hot_paths(spark, small_dir):
    for df in [
        history.rebuild_daily_view(spark, small_dir),
        analytics.latest_messages_history(spark, small_dir),
        people.sender_sessions(spark, small_dir),
        counties.weighted_county_sample(spark, small_dir, n=1000),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(analytics.latest_messages_history(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_weighted_draw_uses_an_equi_join(spark, small_dir):
    plan = _plan(counties.weighted_county_sample(spark, small_dir, n=1000))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(history.county_message_totals(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "file_time" not in scan
    assert "StringStartsWith(file_path,history/)" in scan


def test_period_counts_scans_once(spark, small_dir):
    plan = _final_plan(history.period_counts(spark, small_dir))
    assert plan.count("FileScan") == 1 or "Reused" in plan


def test_keyed_read_of_a_stored_view_is_pushed_down(spark, small_dir):
    from geopulse.plans.counties import county_series

    view = history.rebuild_daily_view(spark, small_dir)
    codes = spark.read.parquet(f"{small_dir}/county_codes.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(county_series(view, codes, "us-ca-001"))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "EqualTo(state,CA)" in scan and "EqualTo(county," in scan
    assert county_series(view, codes, "no-such-code").count() == 0


def test_county_series_counts_one_county_only(spark, small_dir):
    from geopulse.plans.counties import county_series_day

    plan = _plan(county_series_day(spark, small_dir, "us-ca-001"))
    assert plan.rindex("HashAggregate") < plan.index("= CA)")  # a plan prints inputs below what reads them


def test_meetup_calendar_splits_each_text_once(spark):
    from datetime import datetime

    from geopulse.operators.trends import meetup_calendar

    row = ("s", "c", 1, datetime(2015, 1, 1, 10), "Today or MONDAY, not fridays")
    rows = spark.createDataFrame([row], "state string, county string, sender_id long, ts timestamp_ntz, message string")
    found = meetup_calendar(rows)
    assert sorted(r["date"] for r in found.collect()) == [20150101, 20150105]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_missed_messages_read_the_messages_once(spark):
    from pyspark.sql import functions as F

    from geopulse.operators.people import missed_messages

    read = spark.sparkContext.accumulator(0)

    def count(_) -> bool:
        read.add(1)
        return True

    rows = spark.range(30).selectExpr("'s' AS state", "'c' AS county", "id % 3 AS sender_id", "timestamp_ntz'2015-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS ts")
    users = spark.range(4).selectExpr("id AS user_id", "'s' AS state", "'c' AS county")
    found = missed_messages(rows.filter(F.udf(count, "boolean")("ts")), users).collect()
    assert {r["user_id"]: (r["missed"], r["writers"]) for r in found} == {0: (2, 2), 1: (1, 1), 3: (30, 3)}
    assert read.value == 30
