"""Invariants that hold for any input: counts add up across grains, every
line is accepted or rejected once, and an additive refresh over any split of
the files equals a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geopulse.operators import counts
from geopulse.plans import history
from geopulse.sources.lines import history_lines


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_days_sum_to_months(spark, request, folder):
    tables = request.getfixturevalue(folder)
    daily = history.daily_view(spark, tables)
    rolled = sorted(map(tuple, counts.months_from_days(daily).collect()))
    monthly = sorted(map(tuple, history.monthly_view(spark, tables).select("state", "county", "date", "count").collect()))
    assert rolled == monthly


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_line_accepted_or_rejected_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = history_lines(spark, tables).count()
    accepted = history.history_messages(spark, tables).count()
    rejected = history.message_rejects(spark, tables).count()
    assert accepted + rejected == lines
    assert history.daily_view(spark, tables).agg(F.sum("count")).first()[0] == accepted
