"""Analytics over the daily and monthly views.

These work on the aggregated views (one row per county and period), never on
raw messages, so their windows and self-joins see at most a few thousand rows
per county however large the history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.keys import date_of_key, key_of_date, previous_month_key

LOCATION = ("state", "county")


def daily_rollup(daily: DataFrame) -> DataFrame:
    """County, state and national daily totals in one result (grouping sets)."""
    return daily.sparkSession.sql(
        """
        SELECT CASE WHEN grouping(state) = 1 THEN 'all'
                    WHEN grouping(county) = 1 THEN 'state'
                    ELSE 'county' END AS level,
               state, county, date, sum(count) AS count
        FROM {daily}
        GROUP BY GROUPING SETS ((state, county, date), (state, date), (date))
        """,
        daily=daily,
    ).select("level", "state", "county", "date", F.col("count").cast("bigint").alias("count"))


def top_per_period(view: DataFrame, n: int = 10) -> DataFrame:
    """Counties ranked by count within each period; ties share a rank and all
    rows at the cut are kept."""
    w = Window.partitionBy("date").orderBy(F.desc("count"))
    return (
        view.withColumn("rank", F.rank().over(w))
        .filter(F.col("rank") <= n)
        .select("date", F.col("rank").cast("int").alias("rank"), "state", "county", "count")
    )


def monthly_rank_change(monthly: DataFrame) -> DataFrame:
    """Rank within the state each month and the move since the month before."""
    w = Window.partitionBy("state", "date").orderBy(F.desc("count"))
    ranked = monthly.withColumn("rank", F.rank().over(w).cast("int"))
    prev = ranked.select(
        *LOCATION, F.col("date").alias("prev_month"), F.col("rank").alias("prev_rank")
    )
    return (
        ranked.withColumn("prev_month", previous_month_key("date"))
        .join(prev, [*LOCATION, "prev_month"], "left")
        .select(
            *LOCATION,
            "date",
            "count",
            "rank",
            "prev_rank",
            (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"),
        )
    )


def _day_number(col: str = "date"):
    return F.unix_date(date_of_key(col))


def rolling_sum(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing total over ``days`` calendar days ending on each row's date."""
    w = (
        Window.partitionBy(*LOCATION)
        .orderBy(_day_number())
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn(f"sum_{days}d", F.sum("count").over(w).cast("bigint"))


def running_total(daily: DataFrame) -> DataFrame:
    """Running total per county by date since its first message."""
    w = Window.partitionBy(*LOCATION).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running", F.sum("count").over(w).cast("bigint"))


def dense_days(daily: DataFrame) -> DataFrame:
    """Each county's days from its first to last date, zero-filled.

    The calendar comes from ``sequence`` per county (not a join), so the work
    per county is bounded by its date span.
    """
    spans = daily.groupBy(*LOCATION).agg(
        F.min(_day_number()).alias("first"), F.max(_day_number()).alias("last")
    )
    days = spans.select(*LOCATION, F.explode(F.sequence("first", "last")).alias("day_no"))
    days = days.withColumn("date", key_of_date(F.date_from_unix_date("day_no")))
    return days.join(daily, [*LOCATION, "date"], "left").select(
        *LOCATION, "date", "day_no", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def anomaly_flags(daily: DataFrame, history: int = 28, sigmas: float = 3.0, min_count: int = 10) -> DataFrame:
    """County-days whose count exceeds mean + sigmas * sd of the previous
    ``history`` days (population sd), and at least ``min_count``."""
    dense = dense_days(daily)
    order = Window.partitionBy(*LOCATION).orderBy("day_no")
    prior = order.rowsBetween(-history, -1)
    scored = (
        dense.withColumn("idx", F.row_number().over(order))
        .withColumn("mean", F.avg("count").over(prior))
        .withColumn("sd", F.stddev_pop("count").over(prior))
    )
    return scored.filter(
        (F.col("idx") > history)
        & (F.col("count") > F.col("mean") + sigmas * F.col("sd"))
        & (F.col("count") >= min_count)
    ).select(*LOCATION, "date", "count", "mean", "sd")


def yearly_growth(monthly: DataFrame) -> DataFrame:
    """Messages per county and year with growth against the year before."""
    years = monthly.groupBy(*LOCATION, (F.col("date") / 100).cast("int").alias("year")).agg(
        F.sum("count").cast("bigint").alias("count")
    )
    prev = years.select(*LOCATION, (F.col("year") + 1).alias("year"), F.col("count").alias("prev"))
    return years.join(prev, [*LOCATION, "year"], "left").select(
        *LOCATION,
        "year",
        "count",
        "prev",
        (F.col("count") / F.col("prev") - 1).alias("growth"),
    )


def state_share(monthly: DataFrame) -> DataFrame:
    """Each state's count and share of all messages per month."""
    states = monthly.groupBy("state", "date").agg(F.sum("count").cast("bigint").alias("count"))
    totals = states.groupBy("date").agg(F.sum("count").alias("total"))
    return states.join(totals, "date").select(
        "state", "date", "count", (F.col("count") / F.col("total")).alias("share")
    )


def dense_series(daily: DataFrame, codes: DataFrame, first: int, last: int) -> DataFrame:
    """Every coded county and calendar day in [first, last] (yyyymmdd keys),
    with the view's count or 0."""
    days = codes.select(
        "county_code",
        "state",
        "county",
        F.explode(F.sequence(date_of_key(F.lit(first)), date_of_key(F.lit(last)))).alias("day"),
    ).withColumn("date", key_of_date("day"))
    return days.join(daily, [*LOCATION, "date"], "left").select(
        "county_code", "date", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def month_keys_between(first: int, last: int):
    """Column of yyyymm keys from ``first`` to ``last`` inclusive (exploded)."""
    start = F.make_date(F.lit(first // 100), F.lit(first % 100), F.lit(1))
    stop = F.make_date(F.lit(last // 100), F.lit(last % 100), F.lit(1))
    months = F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH")))
    return months


def quiet_months(monthly: DataFrame, codes: DataFrame, first: int, last: int) -> DataFrame:
    """Coded counties with no message in a month, for months first..last."""
    grid = codes.select("county_code", "state", "county", month_keys_between(first, last).alias("m"))
    grid = grid.withColumn("date", (F.year("m") * 100 + F.month("m")).cast("int"))
    return grid.join(monthly.select(*LOCATION, "date"), [*LOCATION, "date"], "left_anti").select(
        "date", "county_code", "state", "county"
    )
