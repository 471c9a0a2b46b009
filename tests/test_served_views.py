"""Retired pending files, published view changes and the word index, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from geopulse.operators import search

LANDED = dt.datetime(2015, 2, 10)


def _line(county="Ross", day=1, message="hi") -> str:
    return json.dumps({"county": county, "state": "CA", "timestamp": [2015, 1, day, 0, 0, 0], "senderID": 1, "message": message})


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, value, LANDED) for path, values in files.items() for value in values]
    return spark.createDataFrame(rows, "file_path string, value string, file_time timestamp")


def test_index_grows_by_new_files_only(spark, tmp_root):
    index = f"{tmp_root}/word_index"
    files = {"history/a": [_line(message="Lost DOG, brown"), _line(message="dog"), _line(message="dogs lost"), _line(message=None)]}
    assert search.search_messages(spark, index, ["dog"]).count() == 0
    assert search.extend_index(_lines(spark, files), index) == 0
    assert search.extend_index(_lines(spark, files), index) == 0
    files["history/b"] = [_line(day=d, message=f"dog {d} lost") for d in (2, 3, 3)]
    assert search.extend_index(_lines(spark, files), index) == 1
    found = search.search_messages(spark, index, ["dog lost", "dog lost", "!?", "cat", "LOST-dog brown"], n=1).collect()
    assert sorted((r["search"], r["hits"], r["rank"], r["message"]) for r in found) == [
        ("LOST-dog brown", 1, 1, "Lost DOG, brown"), ("dog lost", 4, 1, "dog 3 lost"), ("dog lost", 4, 1, "dog 3 lost")
    ]
