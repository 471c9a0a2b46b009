"""Message counts per county and period.

Counting is the core of every view: a partial count runs before the shuffle
(map-side combine), so a county holding a large share of traffic is reduced
in each task before its rows meet in one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, month_key

LOCATION = ("state", "county")


def daily_counts(messages: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """All messages per key and day: (keys..., date yyyymmdd, count)."""
    return (
        messages.groupBy(*keys, day_key("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_counts(messages: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """All messages per key and month: (keys..., date yyyymm, count)."""
    return (
        messages.groupBy(*keys, month_key("ts").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def months_from_days(daily: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Roll a daily view up to months without rereading messages."""
    return daily.groupBy(*keys, (F.col("date") / 100).cast("int").alias("date")).agg(
        F.sum("count").alias("count")
    )


def period_counts(messages: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Day and month counts from one pass: (grain, keys..., date, count).

    Messages are counted per day once; each daily row then yields a day row
    and a month row that are summed again. The input is scanned once and the
    second shuffle carries only daily aggregates.
    """
    return both_grains(daily_counts(messages, keys), keys)


def both_grains(daily: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Day and month rows of daily counts: (grain, keys..., date, count)."""
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("date").alias("date")),
        F.struct(F.lit("month").alias("grain"), (F.col("date") / 100).cast("int").alias("date")),
    )
    both = daily.select(*keys, "count", F.inline(grains))
    return both.groupBy("grain", *keys, "date").agg(F.sum("count").cast("bigint").alias("count")).select(
        "grain", *keys, "date", "count"
    )


def county_counts(messages: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Messages with text per key: null text is not counted, empty text is."""
    return messages.groupBy(*keys).agg(F.count("message").alias("count"))
