"""The Spark decoder against the reference SQL's classification, on random
lines. Every generated line is made up for the test: valid messages, broken
JSON, wrong field types, impossible dates and leap seconds."""

from __future__ import annotations

import json

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from frames import diff
from geopulse.operators.decode import classify
from geopulse.plans.history import classified_sql

names = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)
numbers = st.integers(min_value=-5, max_value=70)
years = st.integers(min_value=1990, max_value=2030)
stamps = st.one_of(
    st.tuples(years, st.lists(numbers, min_size=5, max_size=5)).map(lambda t: [t[0], *t[1]]),
    st.lists(st.integers(min_value=2011, max_value=2016), min_size=1, max_size=1).map(
        lambda y: [y[0], 2, 29, 23, 59, 60]
    ),
    st.lists(numbers, max_size=7).map(lambda xs: [2014, *xs[1:]] if len(xs) == 6 else xs),
    st.just("2015-02-09"),
    st.just(None),
    st.just([2015, 2, 9, 12, 5, 39.5]),
)
values = st.one_of(names, st.none(), st.integers(-3, 3), st.lists(names, max_size=2))


@st.composite
def lines(draw):
    kind = draw(st.sampled_from(["message", "message", "message", "junk"]))
    if kind == "junk":
        return draw(st.sampled_from(["", "null", "[1]", '{"a":', "  ", '{"state": "CA"} x', "{}"]))
    obj = {}
    for key, strategy in [
        ("county", values),
        ("state", values),
        ("rank", st.one_of(st.integers(0, 3), st.just("0"))),
        ("timestamp", stamps),
        ("creatorID", st.one_of(st.integers(0, 10**12), st.none(), st.just(1.5))),
        ("senderID", st.one_of(st.integers(0, 10**12), st.none())),
        ("sender_id", st.integers(0, 10**6)),
        ("message", st.one_of(names, st.none(), st.just(""))),
    ]:
        if draw(st.booleans()) or key in ("county", "state", "timestamp"):
            obj[key] = draw(strategy)
    if draw(st.booleans()):
        obj.pop(draw(st.sampled_from(["county", "state", "timestamp"])), None)
    return json.dumps(obj, ensure_ascii=draw(st.booleans()))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=40, max_size=80))
def test_decoder_agrees_with_reference_sql(spark, batch):
    rows = [(i, v) for i, v in enumerate(batch)]
    got = classify(spark.createDataFrame(rows, "i int, value string")).toPandas()
    got["ts"] = got["ts"].astype(str).replace({"NaT": None, "None": None})
    con = duckdb.connect()
    con.register("lines_df", __import__("pandas").DataFrame(rows, columns=["i", "value"]))
    sql = classified_sql("SELECT i, value FROM lines_df", "i, value") + "SELECT * FROM classified"
    expected = con.execute(sql).df()
    expected["ts"] = expected["ts"].astype(str).replace({"NaT": None, "None": None})
    cols = ["i", "reason"]
    assert diff(got, expected, cols) == ([], [])
    ok = expected[expected["reason"].isna()]["i"].tolist()
    fields = ["i", "state", "county", "ts", "rank", "creator_id", "message_id", "sender_id", "message"]
    assert diff(got[got["i"].isin(ok)], expected[expected["i"].isin(ok)], fields) == ([], [])
