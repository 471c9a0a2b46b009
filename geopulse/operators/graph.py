"""Graph algorithms over the user graph, as iterated DataFrame joins.

Each iteration is a join plus an aggregation; lineage is cut with
``checkpoint()`` (the session's checkpoint folder) so long runs stay cheap to
plan and survive lost executors. Both sides of a join grow with the number of
users, so all are merge joins: none is sent through the driver. Adaptive execution
splits skewed keys (a very active user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has ``src`` and ``dst``; edges are undirected. Rounds alternate
    between linking a node's larger neighbours and its smaller ones to the
    smallest id among them. Both keep components whole and flatten them to stars
    in a number of rounds that grows with the logarithm of their size, long
    chains included. Ends when nothing changes and raises an error if
    that takes more than ``max_rounds``.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("id")).filter(F.col("id").isNotNull()).distinct()
    links = edges.filter(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to"))
    links = links.distinct().checkpoint()
    seen = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        links = _link(both, F.col("to") > F.col("node"), both)
        links = _link(links, F.lit(True), links).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return nodes.join(links.withColumnRenamed("node", "id").hint("merge"), "id", "left").select("id", F.coalesce("to", "id").alias("label"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _link(links: DataFrame, which, around: DataFrame) -> DataFrame:
    """Link each node and those neighbours that meet ``which`` to the smallest id around the node."""
    least = around.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("least", "node"))
    moved = links.filter(which).join(least.hint("merge"), "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    own = least.select("node", F.col("least").alias("to"))
    return moved.unionByName(own).filter(F.col("node") != F.col("to")).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 200,
) -> DataFrame:
    """PageRank over weighted directed edges (``src``, ``dst``, ``weight``).

    Edges of weight 0 only declare their nodes.

    Out-weights are normalised per source; the rank of nodes without out
    edges is spread uniformly; ranks sum to 1. Iterates until the total
    change is below ``tol`` and raises an error if that takes more than
    ``max_iter`` rounds.
    """
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    edges = edges.filter(F.col("weight") > 0)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    nodes = nodes.join(out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out")).hint("merge"), "id", "left")
    nodes = nodes.select("id", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    links = edges.join(out_w.hint("merge"), "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint()
    ranks = nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    for _ in range(max_iter):
        flow = (
            links.join(ranks.select(F.col("id").alias("src"), "rank").hint("merge"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        fresh = nodes.join(flow.withColumnRenamed("dst", "id").hint("merge"), "id", "left").select(
            "id", "has_out", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        ).checkpoint()
        stats = fresh.join(ranks.select("id", F.col("rank").alias("old")).hint("merge"), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks, dangling = fresh, stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select("id", "rank")
    raise RuntimeError(f"ranks did not settle in {max_iter} rounds")
