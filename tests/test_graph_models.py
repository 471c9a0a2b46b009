"""User graph and county models against brute-force answers."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from geopulse.operators import graph
from geopulse.plans import history


def _edges(spark, tables):
    m = history.history_messages(spark, tables).filter(F.col("creator_id").isNotNull() & F.col("sender_id").isNotNull())
    return [(r[0], r[1]) for r in m.select("creator_id", "sender_id").collect()]


def test_components_of_a_long_path_in_mixed_order(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)), "src long, dst long")
    labels = graph.connected_components(edges)
    assert labels.count() == 1000 and [r["label"] for r in labels.select("label").distinct().collect()] == [0]


def test_graph_jobs_send_no_growing_table_to_the_driver(spark, monkeypatch):
    from geopulse.operators import graph
    from geopulse.session import checkpoint_root

    checkpoint_root(spark)
    edges = spark.range(20).selectExpr("id AS src", "id % 5 AS dst", "1.0D AS weight")
    plans, usual = [], type(edges).checkpoint

    def checkpoint(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return usual(self, *args, **kwargs)

    monkeypatch.setattr(type(edges), "checkpoint", checkpoint)
    assert graph.pagerank(edges).count() == graph.connected_components(edges).count() == 20
    assert plans and not [p for p in plans if "Broadcast" in p]
