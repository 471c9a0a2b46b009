"""Per-message analytics: latest messages, the message log, time profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, time_key, weekday_iso

LOCATION = ("state", "county")


def latest_messages(
    messages: DataFrame,
    n: int = 5,
    keys: Sequence[str] = LOCATION,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The ``n`` most recent messages per key with ``rank`` 1 for the latest.

    ``order`` breaks ties after ``ts`` (descending columns). The filter on
    ``row_number`` lets Spark keep only the top ``n`` per key in each task
    before the shuffle, so a county with a huge share of traffic sends at
    most ``n`` rows per task to its partition.
    """
    order = [F.desc("ts"), *(order or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return messages.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def message_log(messages: DataFrame) -> DataFrame:
    """Messages with yyyymmdd date and HHMMSS time keys."""
    return messages.withColumn("date", day_key("ts")).withColumn("time", time_key("ts"))


def collapsed_log(messages: DataFrame) -> DataFrame:
    """One row per county and second: the smallest non-null text and the
    number of messages in that second."""
    return (
        message_log(messages)
        .groupBy(*LOCATION, "date", "time")
        .agg(F.min("message").alias("message"), F.count(F.lit(1)).alias("n"))
    )


def weekday_hour_profile(messages: DataFrame) -> DataFrame:
    """Messages per state, ISO weekday and hour, with the share of the state."""
    counts = messages.groupBy(
        "state", weekday_iso("ts").alias("weekday"), F.hour("ts").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("state"))
    return counts.withColumn("share", F.col("count") / total)


def time_model(messages: DataFrame) -> DataFrame:
    """Counts and shares of year, month, weekday and hour over all messages.

    One scan: each message yields four (part, value) pairs that are counted
    together.
    """
    pairs = F.array(
        F.struct(F.lit("year").alias("part"), F.year("ts").alias("value")),
        F.struct(F.lit("month").alias("part"), F.month("ts").alias("value")),
        F.struct(F.lit("weekday").alias("part"), weekday_iso("ts").alias("value")),
        F.struct(F.lit("hour").alias("part"), F.hour("ts").alias("value")),
    )
    counts = (
        messages.select(F.inline(pairs))
        .groupBy("part", F.col("value").cast("int").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("part"))
    return counts.withColumn("share", F.col("count") / total)


def name_conflicts(messages: DataFrame) -> DataFrame:
    """County names used under two or more states."""
    per_state = messages.groupBy("county", "state").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_state.groupBy("county")
        .agg(F.count(F.lit(1)).alias("states"), F.sum("n").cast("bigint").alias("messages"))
        .filter(F.col("states") >= 2)
    )


def unmatched_locations(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Message locations without a county code, with their volume."""
    volume = messages.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("messages"))
    return volume.join(codes.select(*LOCATION), list(LOCATION), "left_anti")
