"""Membership filters of a fixed size for values that occur in several documents.

A repeated passage is looked for in two steps. Few values of each document go
through a shuffle that finds those of more than one document; these set bits in
a map of ``FILTER_BITS`` bits that every task receives. The map may let other
values through, never hold one back, so results stay exact and only what
passes is compared in full. Its size does not grow with the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def broadcast_filter(values: DataFrame, column: str) -> Broadcast:
    """Bits of all values of a LONG column, as a broadcast byte array."""
    bit = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1  # Spark numbers bits from 1
    parts = values.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in parts.toLocalIterator():
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return values.sparkSession.sparkContext.broadcast(bits)


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values (unsigned) have their bit set."""
    bit = values & np.uint64(FILTER_BITS - 1)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def once(hashes: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    """Each hash of some whole documents once, and whether several of them have it."""
    order = np.argsort(hashes, kind="stable")
    hashes, documents = hashes[order], documents[order]
    heads = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else order
    several = np.minimum.reduceat(documents, heads) != np.maximum.reduceat(documents, heads) if len(hashes) else np.zeros(0, bool)
    return pa.RecordBatch.from_arrays([pa.array(hashes[heads].view(np.int64)), pa.array(several)], names=["hash", "several"])


def in_several(rows: DataFrame) -> DataFrame:
    """Hashes that occur in more than one document, from rows made by ``once``."""
    found = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("times"), F.max("several").alias("several"))
    return found.filter(F.col("several") | (F.col("times") > 1)).select("hash")


def may_hold(shared: Broadcast, column: Column) -> Column:
    """Whether a LONG column's value may be in a filter; only that column leaves the JVM."""

    @F.pandas_udf("boolean")
    def look_up(values: pd.Series) -> pd.Series:
        return pd.Series(passes(shared.value, values.to_numpy(np.int64).view(np.uint64)))

    return look_up(column)


def join_some(docs: DataFrame, some: DataFrame) -> DataFrame:
    """Left join of ``docs`` with a stored table that has rows (``of``) for some documents.

    Documents that surely have none stay where they are, so their texts are not shuffled.
    """
    shared = broadcast_filter(some.select(F.xxhash64("of").alias("hash")), "hash")
    marked = docs.withColumn("maybe", may_hold(shared, F.xxhash64(F.col("doc_id").cast("long"))))
    joined = marked.filter("maybe").join(some, F.col("doc_id") == F.col("of"), "left")
    alone = marked.filter(~F.col("maybe"))
    return joined.unionByName(alone, allowMissingColumns=True).drop("maybe", "of")
