"""Approximate and sampled queries against exact brute-force answers."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from geopulse.plans import analytics, history, live
from geopulse.plans.history import CLASSIFIED_LINES_SQL


def _duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ["message_lines", "stream_records"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_senders_within_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = analytics.approx_senders_per_state_month(spark, tables).toPandas()
    exact = _duck(tables).execute(
        CLASSIFIED_LINES_SQL + "SELECT state, month AS date, count(DISTINCT sender_id) AS n FROM messages GROUP BY ALL"
    ).df()
    merged = got.merge(exact, on=["state", "date"], how="outer")
    assert len(merged) == len(exact) == len(got)
    rel = (merged["senders_est"] - merged["n"]).abs() / merged["n"].clip(lower=1)
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15
    assert not ((merged["n"] > 0) & (merged["senders_est"] == 0)).any()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_length_quantiles_rank_error(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = analytics.approx_message_length_quantiles(spark, tables).toPandas().set_index("state")
    lengths = _duck(tables).execute(
        CLASSIFIED_LINES_SQL + "SELECT state, length(message) AS n FROM messages WHERE message IS NOT NULL"
    ).df()
    assert set(got.index) == set(lengths["state"])
    for state, group in lengths.groupby("state"):
        values = np.sort(group["n"].to_numpy())
        n = len(values)
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = got.loc[state, col]
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n + 1, (state, col, v)


def test_sample_is_reproducible_and_bounded(spark, small_dir):
    a = analytics.sample_messages_per_county(spark, small_dir, fraction=0.2, seed=5)
    b = analytics.sample_messages_per_county(spark, small_dir, fraction=0.2, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = a.groupBy("state", "county").count().toPandas()
    totals = history.county_message_totals(spark, small_dir)
    m = history.history_messages(spark, small_dir).groupBy("state", "county").count().toPandas()
    merged = m.merge(per, on=["state", "county"], how="left", suffixes=("_all", "_kept"))
    assert merged["count_kept"].notna().all()
    bound = 0.2 * merged["count_all"] + 4 * np.sqrt(merged["count_all"] * 0.2) + 1
    assert (merged["count_kept"] <= bound).all()
    assert totals.count() == len(merged)


def test_heavy_hitters_bounds(spark, small_dir):
    got = live.heavy_hitter_counties(spark, small_dir).toPandas()
    from geopulse.plans.live import _RECORDS_SQL

    exact = _duck(small_dir).execute(_RECORDS_SQL + "SELECT state, county, count(*) AS n FROM messages GROUP BY ALL").df()
    total = exact["n"].sum()
    merged = exact.merge(got, on=["state", "county"], how="left")
    must = merged[merged["n"] >= 0.01 * total]
    assert must["est"].notna().all()
    assert merged[merged["n"] < 0.009 * total]["est"].isna().all()
    shown = merged[merged["est"].notna()]
    assert ((shown["est"] - shown["n"]).abs() <= 0.001 * total + 1e-9).all()


def test_heavy_hitter_summary_is_bounded(spark):
    from geopulse.streaming.live import HITTER_SCHEMA, merge_summary

    # Made-up counts: 50 keys with decreasing weight.
    counts = spark.createDataFrame([("S", f"c{i}", 100 - i) for i in range(50)], "state string, county string, c long")
    empty = spark.createDataFrame([], HITTER_SCHEMA)
    summary = merge_summary(empty, counts, capacity=10).collect()
    assert len(summary) <= 10
    exact = {f"c{i}": 100 - i for i in range(50)}
    total = sum(exact.values())
    for row in summary:
        assert exact[row["county"]] - total / 11 <= row["est"] <= exact[row["county"]]
