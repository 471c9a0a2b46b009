"""View store: rebuild, additive and replacing refresh, reruns and restarts.

The message lines here are made up for the test: a small history and a
pending delta in both wire shapes, with a null text, two messages in one
second and one county name used in two states.
"""

from __future__ import annotations

import datetime as dt

import pytest

T = dt.datetime(2015, 2, 10)

HISTORY = [
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,39],"creatorID":11,"messageID":0,"senderID":1,"message":"park at two"}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,39],"creatorID":12,"messageID":1,"senderID":2,"message":"same second"}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,40],"creatorID":13,"messageID":2,"senderID":3,"message":null}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,1,31,23,59,59],"creatorID":14,"messageID":3,"senderID":4,"message":"month end"}',
    '{"county":"Dallas County","state":"TX","rank":0,"timestamp":[2014,5,16,7,0,0],"creatorID":15,"messageID":0,"senderID":5,"message":"id reused"}',
    '{"county":"Dallas County","state":"AL","rank":0,"timestamp":[2014,5,16,7,0,0],"creatorID":16,"messageID":1,"senderID":6,"message":"other state"}',
]
DELTA = [
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,18,0,0],"creatorID":19,"sender_id":9,"message":"Hi."}',
    '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,10,8,0,0],"creatorID":20,"sender_id":10,"message":"Go."}',
    "{broken",
]


def _lines(spark, with_delta=True, in_flight=False):
    rows = [("history/a.txt", v, T) for v in HISTORY]
    if with_delta:
        rows += [("cached/b.dat", v, T) for v in DELTA]
        rows += [("history/b.dat", v, T) for v in DELTA]
    if in_flight:
        rows += [("cached/c.dat._COPYING_", DELTA[0], T)]
    return spark.createDataFrame(rows, "file_path string, value string, file_time timestamp")


def test_typed_copy_decodes_each_file_once(spark, tmp_root):
    from geopulse.plans.reports import extend_typed_copy
    from geopulse.streaming.state import committed_versions

    # Made-up messages of two files.
    line = '{"state": "Ohio", "county": "Ross", "timestamp": [2014, 1, 2, 3, 4, 5], "message": "hi"}'
    rows = [("history/a.dat", line, None), ("history/b.dat", line, None), ("history/b.dat", "broken", None)]
    lines = spark.createDataFrame(rows, "file_path string, value string, file_time timestamp")
    root = f"{tmp_root}/typed_copy"
    assert extend_typed_copy(lines.limit(0), root).count() == 0
    assert extend_typed_copy(lines.filter("file_path like '%a.dat'"), root).count() == 1
    assert extend_typed_copy(lines, root).count() == 2
    assert extend_typed_copy(lines, root).count() == 2
    assert committed_versions(spark, f"{root}/files") == [0, 1, 2]
