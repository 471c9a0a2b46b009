"""Decoder rules on hand-written lines.

All lines below are made up for the test; they mimic the wire shapes and
the kinds of damage seen in archived files.
"""

from __future__ import annotations

import datetime as dt

import pytest

from geopulse.operators.decode import classify

GOOD = '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,12,5,39],"creatorID":11,"messageID":0,"senderID":1,"message":"park at two"}'
LIVE = '{"county":"San Mateo County","state":"CA","rank":0,"timestamp":[2015,2,9,18,0,0],"creatorID":19,"sender_id":9,"message":"Hi."}'

CASES = [
    (GOOD, None),
    (LIVE, None),
    ('{"a":', "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[1]", "malformed"),
    (GOOD.replace("[2015,2,9,12,5,39]", '"2015-02-09"'), "malformed"),
    (GOOD.replace(',"timestamp":[2015,2,9,12,5,39]', ""), "bad_timestamp"),
    (GOOD.replace("[2015,2,9,12,5,39]", "[2015,2,9]"), "bad_timestamp"),
    (GOOD.replace("[2015,2,9,12,5,39]", "[2015,2,30,0,0,0]"), "bad_timestamp"),
    (GOOD.replace("[2015,2,9,12,5,39]", "[2015,2,9,12,5,61]"), "bad_timestamp"),
    (GOOD.replace("[2015,2,9,12,5,39]", "[2015,2,9,24,5,1]"), "bad_timestamp"),
    (GOOD.replace("[2015,2,9,12,5,39]", "[2015,2,9,12,5,39.5]"), "bad_timestamp"),
    (GOOD.replace('"state":"CA",', ""), "missing_location"),
    (GOOD.replace('"county":"San Mateo County"', '"county":null'), "missing_location"),
    (GOOD.replace('"county":"San Mateo County","state":"CA"', '"county":["Dallas County","TX"]'), "missing_location"),
    (GOOD.replace("[2015,2,9,12,5,39]", "[2015,6,30,23,59,60]"), None),
    (GOOD.replace("San Mateo County", 'Harlan, \\"North\\" County'), None),
    (GOOD.replace('"message":"park at two"', '"message":"x","client":"bulk-1"'), None),
    ("  " + GOOD, None),
    ('{"state": "CA"} x', "malformed"),
    (GOOD + " " + GOOD, "malformed"),
    (GOOD + ", " + GOOD, "malformed"),
    (GOOD + "}", "malformed"),
    (GOOD + ",", "malformed"),
    (GOOD + " ", None),
    (GOOD + "]", "malformed"),
    (GOOD + "] garbage", "malformed"),
    (GOOD + " ] [", "malformed"),
    (GOOD.replace('"rank":0', '"rank":[{"a":1}]'), None),
    (GOOD.replace('"rank":0', '"client":"a","client":"b","rank":0'), None),
    (GOOD.replace('"state":"CA"', '"state":"TX","state":"CA"'), None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, value string")
    return {r["i"]: r for r in classify(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(decoded, i):
    assert decoded[i]["reason"] == CASES[i][1], CASES[i][0]


def test_fields_of_a_good_line(decoded):
    r = decoded[0]
    assert (r["state"], r["county"], r["rank"], r["creator_id"], r["message_id"], r["sender_id"], r["message"]) == (
        "CA", "San Mateo County", 0, 11, 0, 1, "park at two"
    )
    assert r["ts"] == dt.datetime(2015, 2, 9, 12, 5, 39)


def test_live_shape_sender(decoded):
    assert decoded[1]["sender_id"] == 9 and decoded[1]["message_id"] is None


def test_second_sixty_reads_as_fifty_nine(decoded):
    assert decoded[16]["ts"] == dt.datetime(2015, 6, 30, 23, 59, 59)


def test_names_are_kept_exactly(decoded):
    assert decoded[17]["county"] == 'Harlan, "North" County'


def test_live_sender_first(spark):
    both = GOOD.replace('"senderID":1', '"senderID":1,"sender_id":2')
    df = spark.createDataFrame([(both,)], "value string")
    assert classify(df).first()["sender_id"] == 1
    assert classify(df, live_sender_first=True).first()["sender_id"] == 2


def test_each_field_is_looked_up_once(spark):
    from geopulse.operators.decode import classify

    # A line made up for the test.
    lines = spark.createDataFrame([('{"state":"s","county":"c","timestamp":[2015,1,2,3,4,5]}',)], "value string")
    plan = classify(lines).select("state", "county", "ts", "reason")._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"$[0].{name},") for name in ("state", "county", "timestamp")] == [1, 1, 1]
