"""Sharding by fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots and never leaves it.
Bytes are summed per slot, and a small versioned table maps slots to shards.
Rebalancing writes the next version of that table: it moves as few slots as
the new loads need, and no record is hashed again. Everything runs as
DataFrame expressions; only the map, whose size is fixed, is ever broadcast.

Null ids hash like any other value, null texts have no bytes, and repeated rows
share a slot but get places of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.llm.tables import read, stored
from geopulse.session import new_work_dir

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def virtual_slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot, empty ones included, from ``(virtual_slot, size)``."""
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    every = records.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(used, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def place(slots: DataFrame, shards: int) -> DataFrame:
    """Give each slot without a shard the shard that has the fewest bytes, largest slots first.

    ``slots`` has ``virtual_slot``, ``bytes`` and ``shard`` (null: free). The
    fold runs over one row of ``SLOTS`` numbers, whatever the data's size.
    """
    free = F.collect_list(F.when(F.col("shard").isNull(), F.struct((-F.col("bytes")).alias("b"), F.col("virtual_slot").alias("v"))))
    fixed = F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("shard", "bytes", "virtual_slot")))
    row = slots.agg(F.array_sort(free).alias("free"), fixed.alias("fixed"))
    loads = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate("fixed", F.lit(0).cast("long"), lambda a, x: a + F.when(x["shard"] == s, x["bytes"]).otherwise(F.lit(0))),
    )
    start = F.struct(loads.alias("loads"), F.array().cast("array<int>").alias("to"))

    def step(state, item):
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == least, x - item["b"]).otherwise(x)).alias("loads"),
            F.concat(state["to"], F.array(least)).alias("to"),
        )

    placed = row.select("fixed", F.arrays_zip(F.col("free.v").alias("virtual_slot"), F.aggregate("free", start, step)["to"].alias("shard")).alias("new"))
    kept = F.transform("fixed", lambda x: F.struct(x["virtual_slot"].alias("virtual_slot"), x["shard"].alias("shard")))
    return placed.select(F.explode(F.concat(F.col("new"), kept)).alias("s")).select("s.virtual_slot", "s.shard")


def rebalance(current: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """Edit a slot map for new loads or another number of shards.

    A shard keeps its slots, largest first, as long as they fit its equal part
    of all bytes; the others, and those of removed shards, are placed anew.
    """
    held = loads.join(current, "virtual_slot", "left")
    order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    part = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)) <= part)
    return place(held.select("virtual_slot", "bytes", F.when(stays, F.col("shard")).alias("shard")), shards)


def write_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store one version of a map beside its earlier versions."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return slot_map.sparkSession.read.parquet(f"{path}/version={version}")


def shard(records: DataFrame, shards: int, map_path: str | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard counted from 0.

    ``records`` has ``doc_id``, ``size`` and ``virtual_slot``. Places come from
    the slots' row counts and an order within each slot, so no shard is sorted
    as a whole.
    """
    loads = stored(slot_loads(records), "slot_loads")
    path = map_path or new_work_dir(records.sparkSession, "slot_map")
    slot_map = write_map(place(loads.withColumn("shard", F.lit(None).cast("int")), shards), path, 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = loads.join(slot_map, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size"))
    placed = records.withColumn("within", within).join(F.broadcast(offsets), "virtual_slot")
    return placed.withColumn("slot", F.col("offset") + F.col("within") - 1).drop("within", "offset")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Put all documents into shards of nearly equal bytes."""
    return sharded(read(spark, tables_dir, "documents"), shards)


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard, place and size of each document; texts stay where they are."""
    text = F.coalesce("text", F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        virtual_slot(F.col("doc_id")).alias("virtual_slot"),
    )
    return shard(stored(records, "shard_records"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def with_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """All columns of ``docs`` and the ``shard`` of each row; no text is shuffled."""
    placed = docs.select(F.struct(*docs.columns).alias("doc"), virtual_slot(F.col("doc_id")).alias("virtual_slot"))
    size = F.octet_length(F.coalesce("doc.text", F.lit(""))) + RECORD_BYTES
    loads = stored(slot_loads(placed.withColumn("size", size)), "slot_loads")
    path = new_work_dir(docs.sparkSession, "slot_map")
    slot_map = write_map(place(loads.withColumn("shard", F.lit(None).cast("int")), shards), path, 1)
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"]
    return placed.join(F.broadcast(slot_map), "virtual_slot").select(*columns, "shard")
