"""Stream jobs across micro-batches, restarts and replayed batches.

The topic's records are split by record time into several Parquet files
(test input built here); the stream reads one file per micro-batch. A
"restart" runs the same job twice on one checkpoint, with the second half
of the files arriving in between.
"""

from __future__ import annotations

import json
import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import diff
from geopulse.session import table_path
from geopulse.sources.lines import read_line_files
from geopulse.sources.topic import read_record_stream, read_records
from geopulse.streaming import live, sinks
from geopulse.streaming.runner import drain, start_batches

PARTS = 6


@pytest.fixture(scope="module")
def record_files(spark, small_dir, tmp_root):
    """The records split by record time into PARTS files."""
    out = f"{tmp_root}/record_parts"
    raw = spark.read.parquet(table_path(small_dir, "stream_records"))
    raw.repartitionByRange(PARTS, "record_time").write.mode("overwrite").parquet(out)
    return sorted(f"{out}/{f}" for f in os.listdir(out) if f.endswith(".parquet"))


def _stage(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def _run_in_two_halves(spark, files, folder, handler, checkpoint):
    half = len(files) // 2
    for chunk in (files[:half], files[half:]):
        _stage(chunk, folder)
        stream = read_record_stream(spark, folder, max_files_per_trigger=1)
        drain(start_batches(stream, handler, checkpoint))


def _one_batch(spark, small_dir, handler):
    batch = read_records(spark, table_path(small_dir, "stream_records"))
    handler(batch, 0)


def test_live_view_restart_equals_one_batch(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/lv"
    _run_in_two_halves(spark, record_files, f"{base}/src", live.live_view_handler(f"{base}/view"), f"{base}/ck")
    _one_batch(spark, small_dir, live.live_view_handler(f"{base}/view1"))
    got = live.read_live_view(spark, f"{base}/view").toPandas()
    want = live.read_live_view(spark, f"{base}/view1").toPandas()
    assert len(got) > 0
    assert diff(got, want) == ([], [])


def test_counts_restart_equals_one_batch(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/cnt"
    _run_in_two_halves(spark, record_files, f"{base}/src", live.counts_handler(f"{base}/c"), f"{base}/ck")
    _one_batch(spark, small_dir, live.counts_handler(f"{base}/c1"))
    got = live.read_counts(spark, f"{base}/c").toPandas()
    want = live.read_counts(spark, f"{base}/c1").toPandas()
    assert diff(got, want) == ([], [])


def test_latest_messages_restart_equals_one_batch(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/top"
    _run_in_two_halves(spark, record_files, f"{base}/src", live.latest_handler(f"{base}/t"), f"{base}/ck")
    _one_batch(spark, small_dir, live.latest_handler(f"{base}/t1"))
    got = live.read_latest_messages(spark, f"{base}/t").toPandas()
    want = live.read_latest_messages(spark, f"{base}/t1").toPandas()
    assert diff(got, want) == ([], [])


def test_replayed_batch_changes_nothing(spark, record_files, tmp_root):
    base = f"{tmp_root}/replay"
    handler = live.live_view_handler(f"{base}/view")
    b0 = spark.read.parquet(record_files[0])
    b1 = spark.read.parquet(record_files[1])
    from geopulse.functions.keys import with_instant

    b0, b1 = with_instant(b0, "record_time"), with_instant(b1, "record_time")
    handler(b0, 0)
    handler(b1, 1)
    once = live.read_live_view(spark, f"{base}/view").toPandas()
    handler(b1, 1)
    handler(b0, 0)
    handler(b1, 1)
    again = live.read_live_view(spark, f"{base}/view").toPandas()
    assert diff(again, once) == ([], [])


def test_dedup_and_late_report_restart(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/dd"
    _run_in_two_halves(spark, record_files, f"{base}/src", live.seen_handler(f"{base}/s"), f"{base}/ck")
    got = live.read_first_deliveries(spark, f"{base}/s")
    raw = read_records(spark, table_path(small_dir, "stream_records"))
    assert got.count() == raw.select("value").distinct().count()
    assert got.agg(F.sum("copies")).first()[0] == raw.count()


def test_message_log_restart_writes_each_row_once(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/log"
    half = len(record_files) // 2
    for chunk in (record_files[:half], record_files[half:]):
        _stage(chunk, f"{base}/src")
        stream = read_record_stream(spark, f"{base}/src", max_files_per_trigger=1)
        drain(sinks.start_message_log(stream, f"{base}/out", f"{base}/ck"))
    log = spark.read.parquet(f"{base}/out")
    keys = log.select("topic_partition", "record_offset")
    assert keys.count() == keys.distinct().count()
    expected = live.valid_records(read_records(spark, table_path(small_dir, "stream_records"))).count()
    assert log.count() == expected


def test_archive_restart_keeps_every_line_once(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/arch"
    handler = sinks.archive_handler(f"{base}/history", f"{base}/pending")
    _run_in_two_halves(spark, record_files, f"{base}/src", handler, f"{base}/ck")
    raw = sorted(r[0] for r in read_records(spark, table_path(small_dir, "stream_records")).select("value").collect())
    for folder in ("history", "pending"):
        lines = sorted(r[0] for r in sinks.read_archive(spark, f"{base}/{folder}").collect())
        assert lines == raw


def _archived(folder):
    return {path.name: path.read_bytes() for path in Path(folder).rglob("*.dat")}


def test_archive_keeps_line_breaks_and_rolls_files_by_bytes(spark, tmp_root):
    base = f"{tmp_root}/odd_arch"
    # Made-up record values: line breaks, the wrapping mark, nulls and uneven lengths.
    values = ["a\rb", "a\nb", "a\r\n", "\x1eplain", "\x1e", "", None, '{"a": "\\n"}', "same", "same", "x" * 900, "é" * 300]
    values += [f"{i}" * (i % 40) for i in range(200)]
    rows = [(0, i, value) for i, value in enumerate(values)]
    batch = spark.createDataFrame(rows, "topic_partition int, record_offset long, value string")
    handle = sinks.archive_handler(f"{base}/history", f"{base}/cached", file_bytes=1000)
    handle(batch, 0)
    handle(batch, 0)
    history, pending = _archived(f"{base}/history"), _archived(f"{base}/cached")
    assert len(history) > 4 and history == pending
    for content in history.values():
        last = content.rstrip(b"\n").rfind(b"\n") + 1
        assert last <= 1000
    key = lambda value: (value is not None, value or "")
    for read in (sinks.read_archive(spark, f"{base}/cached"), read_line_files(spark, base, ("cached",)).select("value")):
        assert sorted((r[0] for r in read.collect()), key=key) == sorted(values, key=key)


def test_watermark_counts_never_exceed_exact(spark, small_dir, tmp_root):
    base = f"{tmp_root}/wm"
    stream = read_record_stream(spark, table_path(small_dir, "stream_records"))
    drain(sinks.start_watermarked_counts(stream, f"{base}/out", f"{base}/ck"))
    got = spark.read.parquet(f"{base}/out")
    exact = live.event_partials(read_records(spark, table_path(small_dir, "stream_records")))
    joined = got.join(exact.withColumnRenamed("count", "exact"), ["interval_id", "state", "county"], "left")
    assert joined.filter(F.col("exact").isNull() | (F.col("count") > F.col("exact"))).count() == 0


def _record_folder(spark, folder, batches):
    """One Parquet file per batch of record values."""
    rows = "topic_partition int, record_offset long, record_time timestamp, record_key string, value string"
    offset = 0
    for values in batches:
        records = [(0, offset + i, datetime(2015, 2, 9), None, value) for i, value in enumerate(values)]
        spark.createDataFrame(records, rows).coalesce(1).write.mode("append").parquet(folder)
        offset += len(values)
    return read_record_stream(spark, folder, max_files_per_trigger=1)


def _message(minute, second, **more):
    """A made-up message of one county."""
    fields = {"state": "Ohio", "county": "Ross", "timestamp": [2015, 2, 9, 10, minute, second], "message": "hi"}
    return json.dumps(fields | more)


def test_watermark_drops_messages_of_closed_windows(spark, tmp_root):
    base = f"{tmp_root}/late"
    batches = [[_message(0, 0)], [_message(10, 0), _message(10, 4)], [_message(20, 0)], [_message(0, 1), _message(20, 1)], [_message(40, 0)]]
    stream = _record_folder(spark, f"{base}/src", batches)
    drain(sinks.start_watermarked_counts(stream, f"{base}/out", f"{base}/ck"))
    windows = spark.read.parquet(f"{base}/out").select(F.col("interval_id") % 3600, "count").collect()
    assert sorted(tuple(row) for row in windows) == [(0, 1), (600, 2), (1200, 2)]


def test_payload_fields_outside_the_typed_columns(spark, tmp_root):
    base = f"{tmp_root}/payload"
    stream = _record_folder(spark, f"{base}/src", [[_message(0, 0, client="web"), _message(0, 1), "broken"], [_message(0, 2, app="7")]])
    drain(sinks.start_typed_ingest(stream, f"{base}/out", f"{base}/ck"))
    extra = sinks.read_payload_fields(spark, f"{base}/out", {"client": "string", "app": "string"})
    assert sorted(map(tuple, extra.collect()), key=str) == [(0, 0, "web", None), (0, 1, None, None), (0, 3, None, "7")]


def test_sql_per_batch_sums_to_whole_stream(spark, small_dir, record_files, tmp_root):
    base = f"{tmp_root}/sql"
    _run_in_two_halves(
        spark, record_files, f"{base}/src", sinks.sql_handler(sinks.COUNTY_COUNTS_SQL, f"{base}/r"), f"{base}/ck"
    )
    got = sinks.read_sql_results(spark, f"{base}/r")
    assert got.select("batch_id").distinct().count() == PARTS
    summed = got.groupBy("state", "county").agg(F.sum("count").alias("count")).toPandas()
    records = live.valid_records(read_records(spark, table_path(small_dir, "stream_records")))
    whole = records.groupBy("state", "county").agg(F.count("message").alias("count")).toPandas()
    assert diff(summed, whole) == ([], [])


def test_typed_ingest_keeps_extra_fields_queryable(spark, small_dir, tmp_root):
    base = f"{tmp_root}/ingest"
    stream = read_record_stream(spark, table_path(small_dir, "stream_records"))
    drain(sinks.start_typed_ingest(stream, f"{base}/out", f"{base}/ck"))
    typed = sinks.read_typed(spark, f"{base}/out")
    extra = sinks.read_payload_fields(spark, f"{base}/out", {"client": "string", "app": "string", "state": "string"})
    assert extra.count() == typed.count()
    joined = typed.join(extra.withColumnRenamed("state", "payload_state"), ["topic_partition", "record_offset"])
    assert joined.filter(F.col("state") != F.col("payload_state")).count() == 0
    raw = read_records(spark, table_path(small_dir, "stream_records"))
    with_client = raw.filter(F.col("value").contains('"client"')).count() + raw.filter(F.col("value").contains('"app"')).count()
    assert extra.filter(F.col("client").isNotNull() | F.col("app").isNotNull()).count() <= with_client
    quarantined = sinks.read_quarantine(spark, f"{base}/out")
    assert typed.count() + quarantined.count() == raw.count()


def test_activity_map_as_of_an_idle_interval(spark, small_dir):
    from geopulse.plans import live as live_jobs

    latest = live_jobs.activity_map(spark, small_dir).agg(F.sum("count")).first()[0]
    idle = live_jobs.activity_map(spark, small_dir, as_of=0)
    assert idle.agg(F.sum("count")).first()[0] == 0
    assert idle.count() == spark.read.parquet(table_path(small_dir, "county_codes")).count()
    assert latest > 0
