"""Nearest neighbours by inner product with vantage-point trees.

Vectors are spread over shards of bounded size and each shard gets one tree.
An extra coordinate makes all vectors equally long, so that the largest inner
product is the smallest distance and the triangle inequality can prune.
Queries are brought to the same length, which changes no order.
``reach`` scales the distance within which the far side of a node is searched:
1 is exact, less is faster. Queries visit every shard in blocks.

Vectors that are null, empty, zero, of another length than most, or that hold null
or non-finite components take no part. Trees hold each different vector once, with
the ``k + 1`` smallest of its ids: no others can be among a query's ``k`` nearest.
Ids are added after the search, so that of equal vectors the smallest ids win; of
different vectors with equal products those with the smallest ids are found first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.llm.tables import read, stored

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF = 256


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = v.filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    common = v.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return v.filter(F.size("vector") == (common["n"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def build(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Order of the points and the nodes ``(start, middle, end, vantage, radius)`` over it, parents first."""
    rng = np.random.default_rng(seed)
    order, nodes, todo = np.arange(len(points)), [], [(0, len(points))]
    while todo:
        start, end = todo.pop()
        if end - start <= LEAF:
            continue
        vantage = order[rng.integers(start, end)]
        distance = np.linalg.norm(points[order[start:end]] - points[vantage], axis=1)
        middle = (end - start) // 2
        by = np.argpartition(distance, middle)
        order[start:end] = order[start:end][by]
        nodes.append((start, start + middle, end, vantage, distance[by[middle]]))
        todo += [(start, start + middle), (start + middle, end)]
    return order, np.array(nodes, float).reshape(-1, 5)


def search(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, queries: np.ndarray, k: int, reach: float) -> np.ndarray:
    """Rows of the ``k`` nearest points to each query, in any order; of equally near ones the first rows.

    All points and queries have length 1. A point's squared distance and its row make one
    integer, so the smallest integers are the nearest points, and the first of those that tie.
    """
    at = {(int(n[0]), int(n[2])): n for n in nodes}
    bits = len(points).bit_length()
    unit = float(1 << (60 - bits))
    best = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(start: int, end: int, who: np.ndarray) -> None:
        if not len(who):
            return
        node = at.get((start, end))
        if node is None:
            rows = order[start:end]
            near = np.maximum(2 - 2 * queries[who] @ points[rows].T, 0)
            near = np.rint(near * unit).astype(np.int64) << bits | rows
            best[who] = np.partition(np.hstack([best[who], near]), k - 1, axis=1)[:, :k]
            return
        middle, radius = int(node[1]), node[4]
        gap = np.linalg.norm(queries[who] - points[int(node[3])], axis=1) - radius
        halves = ((start, middle), (middle, end))
        for side, mine in ((0, gap < 0), (1, gap >= 0)):
            visit(*halves[side], who[mine])
            worst = np.sqrt(((best[who].max(axis=1) >> bits) + 1) / unit)
            visit(*halves[1 - side], who[mine & (np.abs(gap) <= reach * worst + 1e-9)])

    visit(0, len(points), np.arange(len(queries)))
    return best & ((1 << bits) - 1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, reach: float = 0.8) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors to each query but itself.

    Both inputs are results of ``usable``.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    points = vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    points = stored(points.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "search_points")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    n, longest = points.agg(F.count(F.lit(1)), F.max(length)).first()
    longest = longest or 0.0
    shards = max(1, -(-n // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))

    def index(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(pc.list_element(table.column("ids"), 0)))
        x = _matrix(table.column("vector"))
        extra = np.sqrt(np.maximum(longest - (x**2).sum(axis=1), 0))
        order, nodes = build(np.column_stack([x, extra]))
        ids = table.column("ids").combine_chunks()
        copies = ids.value_lengths().to_numpy().astype(np.int64)
        parts = (ids.flatten().to_numpy(), copies, np.column_stack([x, extra]), order, nodes)
        names = ("ids", "copies", "points", "order", "nodes")
        return pa.table({"shard": table.column("shard")[:1], **{c: [p.tobytes()] for c, p in zip(names, parts, strict=True)}})

    trees = points.withColumn("shard", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int")).groupBy("shard")
    trees = stored(trees.applyInArrow(index, "shard int, ids binary, copies binary, points binary, order binary, nodes binary"), "search_trees")

    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy("block")
    asked = asked.agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def answer(table: pa.Table) -> pa.Table:
        row = {c: table.column(c)[0] for c in table.column_names}
        block = row["asked"].values
        who, q = block.field("vec_id").to_numpy(), np.stack(block.field("vector").to_numpy(zero_copy_only=False))
        ids, copies = (np.frombuffer(row[c].as_py(), np.int64) for c in ("ids", "copies"))
        x = np.frombuffer(row["points"].as_py()).reshape(len(copies), -1)
        order, nodes = np.frombuffer(row["order"].as_py(), np.int64), np.frombuffer(row["nodes"].as_py()).reshape(-1, 5)
        length = np.sqrt(longest)
        unit = np.column_stack([q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros(len(q))])
        # A few more than asked for, as distances and products round differently.
        some = min(len(x), k + 5)
        hit = search(x / length, order, nodes / [1, 1, 1, 1, length], unit, some, reach).ravel()
        query = np.repeat(np.arange(len(q)), some)
        score = (x[hit, :-1] * q[query]).sum(axis=1)
        times = copies[hit]
        at = np.repeat((np.cumsum(copies) - copies)[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        asker, near, score = np.repeat(who[query], times), ids[at], np.repeat(score, times)
        other = near != asker
        return pa.table({"query_id": asker[other], "vec_id": near[other], "score": score[other]})

    found = asked.join(trees, "shard").groupBy("shard", "block").applyInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by ``every``."""
    vectors = stored(usable(read(spark, tables_dir, "embeddings")), "search_vectors")
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0))
