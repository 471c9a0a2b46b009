"""Small hand-checked cases: latest messages, the collapsed log, time keys
and event-time windows. The messages are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from geopulse.operators.decode import decode_messages
from geopulse.operators.profiles import collapsed_log, latest_messages, message_log
from geopulse.streaming.live import event_partials

LINES = [
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,39],"creatorID":11,"messageID":0,"senderID":1,"message":"park at two"}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,39],"creatorID":12,"messageID":1,"senderID":2,"message":"same second"}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,40],"creatorID":13,"messageID":2,"senderID":3,"message":null}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,1,31,23,59,59],"creatorID":14,"messageID":3,"senderID":4,"message":"month end"}',
    '{"county":"District of Columbia","state":"DC","rank":0,"timestamp":[2012,2,29,0,5,9],"creatorID":17,"messageID":2,"senderID":7,"message":"leap\\nday"}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,18,0,0],"creatorID":19,"sender_id":9,"message":"Hi."}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,10,8,0,0],"creatorID":20,"sender_id":10,"message":"Go."}',
]


def _messages(spark):
    return decode_messages(spark.createDataFrame([(v,) for v in LINES], "value string"))


def test_latest_five_with_ties(spark):
    ties = [F.col("message").desc_nulls_last(), F.col("sender_id").desc_nulls_last()]
    top = latest_messages(_messages(spark).filter("state = 'CA'"), 5, order=ties).orderBy("rank").collect()
    assert [r["sender_id"] for r in top] == [10, 9, 3, 2, 1]


def test_collapsed_log_keeps_one_per_second(spark):
    log = collapsed_log(_messages(spark).filter("state = 'CA'")).orderBy(F.desc("date"), F.desc("time")).collect()
    assert [(r["date"], r["time"], r["n"]) for r in log][:4] == [
        (20150210, 80000, 1),
        (20150209, 180000, 1),
        (20150209, 120540, 1),
        (20150209, 120539, 2),
    ]
    assert log[3]["message"] == "park at two"
    assert log[2]["message"] is None


def test_time_keys(spark):
    keys = {r["sender_id"]: (r["date"], r["time"]) for r in message_log(_messages(spark)).collect()}
    assert keys[1] == (20150209, 120539)
    assert keys[7] == (20120229, 509)


def test_event_windows_count_text_only(spark):
    counts = event_partials(spark.createDataFrame([(v,) for v in LINES], "value string"))
    rows = {r["interval_id"]: r["count"] for r in counts.filter("state = 'CA'").collect()}
    # 2015-02-09 12:05:35 and 12:05:40 UTC in epoch seconds.
    assert rows[1423483535] == 2 and rows[1423483540] == 0
