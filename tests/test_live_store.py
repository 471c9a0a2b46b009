"""Live counts on top of stored views, county pages and window shares, on small made-up topics."""

from __future__ import annotations

import datetime as dt
import json
from geopulse.plans import live, pages

SCHEMA = "topic_partition int, record_offset bigint, record_time timestamp, record_key string, value string, topic string"


def _send(spark, folder: str, first: int, counties_: list[str]) -> None:
    """Append records to a topic folder; a county of None is a broken record."""
    rows = []
    for offset, county in enumerate(counties_, first):
        value = json.dumps({"state": "CA", "county": county, "timestamp": [2015, 2, 9, 12, 0, offset % 60], "sender_id": 1}) if county else "{"
        rows.append((0, offset, dt.datetime(2015, 2, 9, 12, 0, offset % 60), None, value, "messages"))
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_window_shares_sum_to_one(spark, small_dir):
    shares = live.live_vs_usual(spark, small_dir).groupBy("window_start").agg({"share": "sum"}).collect()
    assert shares and all(abs(r[1] - 1) < 1e-9 for r in shares)
