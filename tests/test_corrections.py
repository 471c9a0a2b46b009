"""Erasing users and repairing locations in a view store, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

LANDED = dt.datetime(2015, 2, 10)
LINES = "file_path string, value string, file_time timestamp"


def _line(county, state="CA", sender=1, creator=2, day=1, **more) -> str:
    return json.dumps({"county": county, "state": state, "timestamp": [2015, 1, day, 0, 0, 0], "creatorID": creator, "senderID": sender, **more})


def _lines(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(path, value, LANDED) for path, values in files.items() for value in values], LINES)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_only_lines_that_may_name_a_user_are_parsed(spark):
    from geopulse.operators.erasure import may_name

    # Lines made up for the test.
    asked = ['{"creatorID":42}', '{"senderID" : \t42 , "rank":1}', '{"sender_id":-42}']
    others = ['{"creatorID":420}', '{"creatorID":142}', '{"timestamp":[2015,1,2,3,4,42]}', '{"message":"42"}']
    rows = spark.createDataFrame([(line,) for line in asked + others], "value string")
    assert {r["value"] for r in rows.filter(may_name(rows["value"], [7, 42])).collect()} == set(asked)
