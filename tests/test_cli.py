"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

import json

from geopulse import cli


def test_lists_jobs():
    names = cli.jobs()
    for expected in ["rebuild_daily_view", "live_counts_arrival", "county_weights", "refresh_from_archive"]:
        assert expected in names


def test_runs_a_job(spark, small_dir, tmp_root):
    out = f"{tmp_root}/cli_weights"
    assert cli.main(["run", "county_weights", small_dir, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_live_job_drains_records(spark, small_dir, tmp_root):
    from geopulse.streaming import live

    out = f"{tmp_root}/cli_live_view"
    records = f"{small_dir}/stream_records.parquet"
    assert cli.main(["live", "live_view", out, "--records", records, "--once"]) == 0
    view = live.read_live_view(spark, f"{out}/data")
    assert view.count() > 0
    # A second run on the same checkpoint finds nothing new and keeps the view.
    assert cli.main(["live", "live_view", out, "--records", records, "--once"]) == 0
    assert live.read_live_view(spark, f"{out}/data").count() == view.count()


def _answers(capsys, *args: str) -> list[dict]:
    capsys.readouterr()
    assert cli.main(list(args)) == 0
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_live_job_runs_sql_over_each_batch(spark, small_dir, tmp_root):
    from geopulse.plans import live

    out, records = f"{tmp_root}/cli_sql", f"{small_dir}/stream_records.parquet"
    query = "SELECT count(*) AS n FROM {msgs}"
    assert cli.main(["live", "sql_per_batch", out, "--records", records, "--once", "--sql", query]) == 0
    typed = live.stream_typed_ingest(spark, small_dir).count()
    assert sum(r["n"] for r in spark.read.parquet(f"{out}/data").collect()) == typed > 0
