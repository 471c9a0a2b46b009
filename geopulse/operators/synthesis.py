"""Reproducible synthetic message histories, generated in parallel.

Every random choice is a hash of (seed, purpose, row id), so the same seed
gives the same rows however the work is split across tasks.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.draws import uniform_int
from geopulse.operators.counties import weighted_sample

#: Adds ``ts`` to rows with a ``row_id``, drawn from a seed.
TimeModel = Callable[[DataFrame, int], DataFrame]

# Default seasonal model: relative weights of each year, month (January
# first), weekday (Monday first) and hour of day (0 to 23).
SEASONAL_YEARS = {2012: 1, 2013: 2, 2014: 4}
SEASONAL_MONTHS = [1, 4, 8, 9, 7, 5, 4, 6, 8, 12, 10, 6]
SEASONAL_WEEKDAYS = [2, 1, 1, 2, 4, 8, 3]
SEASONAL_HOURS = [1, 1, 1, 1, 1, 1, 2, 9, 7, 5, 2, 1, 1, 2, 2, 3, 4, 14, 10, 8, 6, 3, 1, 1]

# Default span of the uniform model: [start, end).
UNIFORM_START = dt.datetime(2013, 1, 1)
UNIFORM_END = dt.datetime(2015, 2, 4)


def _pick(weights: list[int], seed: int, purpose: str, row: Column) -> Column:
    """0-based index drawn with probability weight / total."""
    bounds = list(itertools.accumulate(weights))
    draw = uniform_int(seed, purpose, bounds[-1], row)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= draw)).cast("int")


def uniform_times(rows: DataFrame, seed: int, start: dt.datetime = UNIFORM_START, end: dt.datetime = UNIFORM_END,
                  id_col: str = "row_id") -> DataFrame:
    """Add ``ts`` uniform over whole seconds in [start, end)."""
    span = int((end - start).total_seconds())
    offset = uniform_int(seed, "second", span, F.col(id_col))
    base = F.make_timestamp_ntz(
        F.lit(start.year), F.lit(start.month), F.lit(start.day), F.lit(start.hour), F.lit(start.minute), F.lit(start.second)
    )
    return rows.withColumn("ts", F.timestamp_add("SECOND", offset, base))


def seasonal_times(rows: DataFrame, seed: int, years: dict[int, int] | None = None,
                   months: list[int] | None = None, weekdays: list[int] | None = None,
                   hours: list[int] | None = None, id_col: str = "row_id") -> DataFrame:
    """Add ``ts`` from independent weighted year, month, weekday and hour
    draws; the day is uniform among that weekday's dates in the month, and
    minute and second are uniform."""
    years = years or SEASONAL_YEARS
    months = months or SEASONAL_MONTHS
    weekdays = weekdays or SEASONAL_WEEKDAYS
    hours = hours or SEASONAL_HOURS
    row = F.col(id_col)
    year_list = sorted(years)
    year = F.element_at(F.array(*[F.lit(y) for y in year_list]), _pick([years[y] for y in year_list], seed, "year", row) + 1)
    month = _pick(months, seed, "month", row) + 1
    weekday = _pick(weekdays, seed, "weekday", row)
    first_of_month = F.make_date(year, month, F.lit(1))
    first = F.lit(1) + F.pmod(weekday - F.weekday(first_of_month), F.lit(7))
    choices = F.floor((F.dayofmonth(F.last_day(first_of_month)) - first) / 7) + 1
    day = first + 7 * uniform_int(seed, "day", choices, row)
    hour = _pick(hours, seed, "hour", row)
    minute = uniform_int(seed, "minute", 60, row)
    second = uniform_int(seed, "sec", 60, row)
    return rows.withColumn(
        "ts", F.make_timestamp_ntz(year, month, day.cast("int"), hour, minute.cast("int"), second.cast("int"))
    )


def fitted_times(shares: DataFrame, id_col: str = "row_id") -> TimeModel:
    """A time model that draws year, month, weekday and hour as often as a history has them.

    ``shares`` is what ``profiles.time_model`` returns for the history: a row for each year
    and at most 43 more, so it is read to where the job starts.
    """
    counts: dict[str, dict[int, int]] = {part: {} for part in ("year", "month", "weekday", "hour")}
    for row in shares.select("part", "value", "count").collect():
        counts[row["part"]][row["value"]] = row["count"]
    months, weekdays, hours = (
        [counts[part].get(value, 0) for value in values]
        for part, values in (("month", range(1, 13)), ("weekday", range(1, 8)), ("hour", range(24)))
    )
    return lambda rows, seed: seasonal_times(rows, seed, counts["year"], months, weekdays, hours, id_col)


def dense_index(df: DataFrame, key: str, buckets: int = 64) -> DataFrame:
    """Number the rows 0..n-1 (``_idx``) without ordering the whole table in
    one task: rows are numbered within hash buckets, then offset by the
    running total of the bucket sizes."""
    b = df.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    b = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    sizes = b.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return b.join(F.broadcast(offsets.select("_b", "_off")), "_b").select(
        *df.columns, (F.col("_off") + F.col("_rn") - 1).cast("long").alias("_idx")
    )


def synthesize(
    spark,
    n: int,
    weights: DataFrame,
    phrases: DataFrame,
    seed: int = 1,
    rows_per_file: int = 375_000,
    num_users: int = 1_000_000,
    time_model: str | TimeModel = "seasonal",
) -> DataFrame:
    """``n`` synthetic messages: file_no, state, county, ts, rank, creator_id,
    message_id, sender_id, message.

    ``time_model`` is ``seasonal``, ``uniform`` or a function of rows and seed that adds ``ts``.
    """
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    rows = weighted_sample(rows, weights, seed)
    model = {"uniform": uniform_times, "seasonal": seasonal_times}.get(time_model, time_model)
    if not callable(model):
        raise ValueError(f"unknown time model {time_model!r}")
    rows = model(rows, seed)
    texts = dense_index(phrases.select("phrase_id", "body"), "phrase_id").persist()
    count = texts.count()
    if count == 0:
        texts.unpersist()
        raise ValueError("the phrase pool is empty")
    rows = rows.withColumn("_idx", uniform_int(seed, "phrase", count, F.col("row_id")))
    rows = rows.join(texts.select("_idx", F.col("body").alias("message")), "_idx")
    return rows.select(
        (F.col("row_id") / rows_per_file).cast("int").alias("file_no"),
        "state",
        "county",
        "ts",
        F.lit(0).alias("rank"),
        uniform_int(seed, "creator", num_users, F.col("row_id")).alias("creator_id"),
        (F.col("row_id") % rows_per_file).cast("long").alias("message_id"),
        uniform_int(seed, "sender", num_users, F.col("row_id")).alias("sender_id"),
        "message",
    )
