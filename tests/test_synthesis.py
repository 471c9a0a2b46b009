"""Synthesis, weighted sampling and wire-format round trips."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from geopulse.operators import counties as K
from geopulse.operators import synthesis
from geopulse.operators.decode import decode_messages
from geopulse.plans import counties, history, people, synthetic


def test_weighted_sample_matches_weights(spark, small_dir):
    n = 200_000
    got = counties.weighted_county_sample(spark, small_dir, n=n, seed=3)
    weights = counties.county_weights(spark, small_dir).toPandas()
    drawn = got.groupBy("state", "county").count().toPandas()
    merged = weights.merge(drawn, on=["state", "county"], how="outer")
    assert merged["weight"].notna().all(), "every drawn county exists in the weights"
    merged["count"] = merged["count"].fillna(0)
    p = merged["weight"] / merged["weight"].sum()
    share = merged["count"] / n
    assert ((share - p).abs() <= 4 * np.sqrt(p * (1 - p) / n) + 1 / n).all()
    assert got.count() == n and got.select("row_id").distinct().count() == n


def test_weighted_sample_ignores_partitioning(spark, small_dir):
    weights = counties.county_weights(spark, small_dir)
    a = K.weighted_sample(spark.range(0, 5000, 1, 1).withColumnRenamed("id", "row_id"), weights, 9)
    b = K.weighted_sample(spark.range(0, 5000, 1, 7).withColumnRenamed("id", "row_id"), weights, 9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_seasonal_times_follow_the_model(spark):
    rows = spark.range(100_000).withColumnRenamed("id", "row_id")
    ts = synthesis.seasonal_times(rows, seed=4).select(
        F.year("ts").alias("y"), F.month("ts").alias("m"), F.weekday("ts").alias("w"), F.hour("ts").alias("h")
    ).toPandas()
    n = len(ts)
    for col, weights, offset in [
        ("m", synthesis.SEASONAL_MONTHS, 1),
        ("w", synthesis.SEASONAL_WEEKDAYS, 0),
        ("h", synthesis.SEASONAL_HOURS, 0),
    ]:
        p = np.array(weights) / sum(weights)
        counts = ts[col].value_counts().reindex(range(offset, offset + len(weights)), fill_value=0).to_numpy()
        assert (np.abs(counts / n - p) <= 4 * np.sqrt(p * (1 - p) / n) + 1 / n).all(), col
    years = ts["y"].value_counts(normalize=True).to_dict()
    assert abs(years[2014] - 4 / 7) < 0.01 and abs(years[2012] - 1 / 7) < 0.01


def test_uniform_times_stay_in_range(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    t = synthesis.uniform_times(rows, seed=2).agg(F.min("ts"), F.max("ts")).first()
    assert t[0] >= synthesis.UNIFORM_START and t[1] < synthesis.UNIFORM_END


def test_synthesize_is_reproducible_and_written(spark, small_dir, tmp_root):
    a = synthetic.synthesize_messages(spark, small_dir, files=2, rows_per_file=500, num_users=1000, seed=8,
                                      out=f"{tmp_root}/synth_a")
    b = synthetic.synthesize_messages(spark, small_dir, files=2, rows_per_file=500, num_users=1000, seed=8,
                                      out=f"{tmp_root}/synth_b")
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert len(rows_a) == 1000
    pdf = a.toPandas()
    assert sorted(pdf.groupby("file_no").size().tolist()) == [500, 500]
    assert (pdf.groupby("file_no")["message_id"].nunique() == 500).all()
    assert pdf["creator_id"].between(0, 999).all() and pdf["sender_id"].between(0, 999).all()
    phrases = set(spark.read.parquet(f"{small_dir}/phrases.parquet").toPandas()["body"])
    assert set(pdf["message"]) <= phrases
    files = spark.read.text(f"{tmp_root}/synth_a").select(F.input_file_name()).distinct().count()
    assert files == 2


def test_encode_messages_round_trip(spark, small_dir):
    typed = history.history_typed_copy(spark, small_dir)
    cols = ["state", "county", "ts", "rank", "creator_id", "message_id", "sender_id", "message"]
    back = decode_messages(synthetic.encode_messages_job(spark, small_dir)).select(*cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, typed.select(*cols).collect()), key=str)


def test_publish_round_trip(spark, small_dir, tmp_root):
    typed = history.history_typed_copy(spark, small_dir)
    cols = ["state", "county", "ts", "rank", "creator_id", "sender_id", "message"]
    values = synthetic.publish_messages(spark, small_dir, topic="t1", out=f"{tmp_root}/pub")
    back = decode_messages(values, live_sender_first=True).select(*cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, typed.select(*cols).collect()), key=str)
    assert all("messageID" not in json.loads(r["value"]) for r in values.limit(20).collect())


def test_encode_users_round_trip(spark, odd_dir):
    users = spark.read.parquet(f"{odd_dir}/users.parquet").toPandas()
    encoded = people.encode_users(spark, odd_dir).toPandas()
    assert len(encoded) == len(users)
    by_id = users.set_index("user_id")
    for row in encoded.itertuples():
        obj = json.loads(row.value)
        assert set(obj) == {"name", "county", "state", "userID"} and obj["userID"] == row.user_id
        for k in ["name", "county", "state"]:
            want = by_id.loc[row.user_id, k]
            assert obj[k] == (None if want is None or want != want else want)


def test_infer_messages_exposes_extra_fields(spark, small_dir):
    df = synthetic.infer_messages(spark, small_dir)
    assert {"client", "app", "state", "county", "timestamp"} <= set(df.columns)
    assert df.count() == history.history_messages(spark, small_dir).count()


def test_history_files_and_report_round_trip(spark, small_dir, tmp_root):
    from geopulse.operators.counties import county_weights, read_county_report
    from geopulse.sources.lines import read_files, read_line_files

    typed = history.history_typed_copy(spark, small_dir)
    synthetic.append_history(typed, f"{tmp_root}/hist/history", rows_per_file=100)
    lines = read_line_files(spark, f"{tmp_root}/hist", ["history"])
    assert lines.count() == typed.count()
    assert lines.groupBy("file_path").count().agg(F.max("count")).first()[0] <= 100
    some = [r[0] for r in spark.read.text(f"{tmp_root}/hist/history").select(F.input_file_name()).distinct().collect()]
    listed = read_files(spark, some[:2] + [some[0] + "._COPYING_"], root=f"{tmp_root}/hist")
    assert listed.filter(~F.col("file_path").startswith("history/")).count() == 0
    report = spark.read.parquet(f"{small_dir}/county_report.parquet").orderBy("line_no").select("line")
    report.coalesce(1).write.text(f"{tmp_root}/report")
    a = sorted(map(tuple, county_weights(read_county_report(spark, f"{tmp_root}/report")).collect()))
    b = sorted(map(tuple, county_weights(report).collect()))
    assert a == b


def test_history_is_imitated_with_its_own_or_a_given_time_model(spark, small_dir, tmp_root):
    from geopulse.operators import profiles

    n = 60_000
    past = history.history_messages(spark, small_dir)
    made = synthetic.synthesize_like_history(spark, small_dir, n=n, rows_per_file=25_000, out=f"{tmp_root}/like")
    for count in (profiles.time_model, lambda m: m.groupBy("state", "county").count()):
        real, fake = (count(m).toPandas() for m in (past, made))
        keys = [c for c in real.columns if c not in ("count", "share")]
        both = real.merge(fake, on=keys, how="outer", suffixes=("", "_made"))
        assert both["count"].notna().all(), "nothing occurs that history lacks"
        expected = both["count"] / (real["count"].sum() / (4 if "part" in keys else 1)) * n
        assert ((both["count_made"].fillna(0) - expected).abs() <= 6 * np.sqrt(expected) + 6).all()
    assert made.agg(F.min("message_id"), F.max("message_id"), F.countDistinct("message_id")).first()[:] == (0, n - 1, n)

    noon = synthetic.synthesize_like_history(
        spark, small_dir, n=50, time_model=lambda rows, seed: rows.withColumn("ts", F.expr("timestamp_ntz'2020-02-29 12:00:00'"))
    )
    assert [str(r["ts"]) for r in noon.select("ts").distinct().collect()] == ["2020-02-29 12:00:00"]
