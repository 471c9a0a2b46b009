"""The limit on busy senders against a plain version that looks at every earlier message."""

from __future__ import annotations

import random

import pytest

from geopulse.operators.decode import classify
from geopulse.plans import live
from geopulse.session import table_path
from geopulse.streaming import flooding


def _plain(rows, limit: int = 3, span: int = 300_000_000) -> dict:
    """Verdicts by topic partition and offset; ``rows`` are (micros, partition, offset, sender)."""
    shown, verdicts = {}, {}
    for micros, partition, offset, sender in sorted(rows, key=lambda r: r[:3]):
        near = [t for t in shown.get(sender, []) if micros - t < span]
        verdicts[partition, offset] = sender is None or len(near) < limit
        if verdicts[partition, offset]:
            shown.setdefault(sender, []).append(micros)
    return verdicts


def test_verdicts_of_made_up_messages(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(4000) * 1_000_000, i % 3, i, rng.choice([None, 1, 1, 1, 2, 3])) for i in range(600)]
    rows += [(10**10 + t * 100_000_000, 0, 1000 + t, 9) for t in range(8)]  # steps that meet the span exactly
    messages = spark.createDataFrame([(p, o, s, "CA", "Ross", m) for m, p, o, s in rows], flooding.MESSAGES_SCHEMA)
    got = {(r["topic_partition"], r["record_offset"]): r["shown"] for r in flooding.judge(messages).collect()}
    assert got == _plain(rows) and not all(got.values())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_verdicts_of_the_topic(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = live.limit_flooders(spark, tables).collect()
    valid = classify(spark.read.parquet(table_path(tables, "stream_records"))).filter("reason is null")
    rows = valid.selectExpr("unix_micros(cast(record_time as timestamp))", "topic_partition", "record_offset", "sender_id").collect()
    assert {(r["topic_partition"], r["record_offset"]): r["shown"] for r in found} == _plain(map(tuple, rows))
    assert len(found) == len(rows)
