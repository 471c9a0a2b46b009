"""Sender sessions on made-up message times, against a brute-force split."""

from __future__ import annotations

import datetime as dt
import random

from geopulse.operators.people import sender_sessions


def _brute(rows, gap_s=1800):
    out = {}
    by_sender = {}
    for sender, ts, state, county in rows:
        by_sender.setdefault(sender, []).append((ts, state, county))
    for sender, items in by_sender.items():
        items.sort()
        start = prev = None
        places: set = set()
        n = 0
        for ts, state, county in items:
            if prev is not None and (ts - prev).total_seconds() > gap_s:
                out[(sender, start)] = (prev, n, len(places))
                start, places, n = None, set(), 0
            if start is None:
                start = ts
            places.add((state, county))
            n += 1
            prev = ts
        out[(sender, start)] = (prev, n, len(places))
    return out


def test_sessions_cross_midnight_and_match_brute_force(spark):
    base = dt.datetime(2014, 3, 1, 23, 50, 0)
    # Made-up activity: sender 1 crosses midnight inside one session, then
    # pauses 40 minutes; sender 2 is a very busy sender with random gaps.
    rows = [
        (1, base, "CA", "A County"),
        (1, base + dt.timedelta(minutes=20), "CA", "B County"),
        (1, base + dt.timedelta(minutes=60), "CA", "A County"),
        (1, base + dt.timedelta(days=3), "TX", "A County"),
        (1, base + dt.timedelta(days=3), "TX", "A County"),
    ]
    rng = random.Random(5)
    t = base
    for _ in range(3000):
        t += dt.timedelta(seconds=rng.choice([0, 1, 5, 60, 600, 1799, 1800, 1801, 7200, 86400]))
        rows.append((2, t, "CA", rng.choice(["A County", "B County", "C County"])))
    rows.append((None, base, "CA", "A County"))
    df = spark.createDataFrame(rows, "sender_id bigint, ts timestamp_ntz, state string, county string")
    got = {
        (r["sender_id"], r["start_ts"]): (r["end_ts"], r["messages"], r["counties"])
        for r in sender_sessions(df).collect()
    }
    assert got == _brute([r for r in rows if r[0] is not None])
    assert got[(1, base)] == (base + dt.timedelta(minutes=20), 2, 2)


def test_sessions_send_no_growing_table_to_the_driver(spark):
    from geopulse.operators.people import sender_sessions

    rows = spark.range(100).selectExpr("'s' AS state", "'c' AS county", "id % 7 AS sender_id", "timestamp_ntz'2015-01-01 00:00:00' + make_interval(0, 0, 0, 0, id) AS ts")
    assert "Broadcast" not in sender_sessions(rows)._jdf.queryExecution().executedPlan().toString()
