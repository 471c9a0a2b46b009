"""Show only a few of each sender's live messages at a time.

Every micro-batch stores its messages in a batch log, so a restart repeats and loses
none. Verdicts follow from the order of arrival alone, not from how the records were
dealt to batches: a record that another topic partition delivers late is judged in its place.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators.decode import classify
from geopulse.streaming import state
from geopulse.streaming.live import skip_empty

ORDER = ("micros", "topic_partition", "record_offset")
COLUMNS = ("topic_partition", "record_offset", "sender_id", "state", "county")
MESSAGES_SCHEMA = "topic_partition int, record_offset bigint, sender_id bigint, state string, county string, micros bigint"
VERDICTS_SCHEMA = "topic_partition int, record_offset bigint, sender_id bigint, state string, county string, shown boolean"


def message_handler(out: str):
    """Handler that logs who wrote each valid message, where and when it arrived."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = classify(batch).filter(F.col("reason").isNull())
        state.write_batch(messages.select(*COLUMNS, F.unix_micros("record_time").alias("micros")), out, batch_id)

    return skip_empty(handle)


def judge(messages: DataFrame, limit: int = 3, span_s: int = 300) -> DataFrame:
    """``messages`` with ``shown``: fewer than ``limit`` shown ones of the sender arrived within ``span_s`` seconds before.

    Messages that are held back do not use up the limit; those without a sender are always
    shown. A pause of ``span_s`` clears a sender's past, so the bursts between pauses are
    judged in different tasks, each row by row with ``limit`` times in memory.
    """
    span = span_s * 1_000_000
    by_sender = Window.partitionBy("sender_id").orderBy(*ORDER)
    known = messages.filter(F.col("sender_id").isNotNull()).withColumn("pause", F.col("micros") - F.lag("micros").over(by_sender))
    known = known.withColumn("burst", F.count_if(F.col("pause") >= span).over(by_sender)).select(*COLUMNS, "micros", "burst")
    known = known.repartition("sender_id", "burst").sortWithinPartitions("sender_id", "burst", *ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, past = None, deque(maxlen=limit)
        for batch in batches:
            shown = []
            for sender, burst, micros in zip(*(batch.column(c).to_pylist() for c in ("sender_id", "burst", "micros")), strict=True):
                if of != (sender, burst):
                    of, past = (sender, burst), deque(maxlen=limit)
                shown.append(len(past) < limit or micros - past[0] >= span)
                if shown[-1]:
                    past.append(micros)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in COLUMNS), pa.array(shown, pa.bool_())], names=[*COLUMNS, "shown"])

    unknown = messages.filter(F.col("sender_id").isNull()).select(*COLUMNS, F.lit(True).alias("shown"))
    return known.mapInArrow(run, VERDICTS_SCHEMA).unionByName(unknown)


def store_verdicts(spark: SparkSession, log: str, out: str, **limits: int) -> None:
    """Judge all logged messages; those held back get a folder of their own for review."""
    judged = judge(state.read_batches(spark, log, MESSAGES_SCHEMA), **limits)
    judged.write.mode("overwrite").partitionBy("shown").parquet(out)


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """Every message and whether it is shown; filter ``not shown`` for those held back."""
    return spark.read.schema(VERDICTS_SCHEMA).parquet(out)
