"""The county dimension: report parsing, weights, codes and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.draws import uniform_int
from geopulse.functions.report import grouped_int, line_weight, report_fields, split_area

LOCATION = ("state", "county")


def read_county_report(spark, path: str) -> DataFrame:
    """A labor-force report stored as a text file, one ``line`` per row."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def report_figures(report: DataFrame) -> DataFrame:
    """``state, county, period, n`` of each body line of the labor-force report.

    A body line has at least six pipe-separated fields and a whole number in
    field 5; every other line (headers, rulers, blanks, footers, ``(n)``) is
    skipped by shape, not by position.
    """
    fields = report.select(report_fields(F.col("line")).alias("f"))
    body = fields.filter(F.size("f") >= 6).select(
        F.get("f", 3).alias("title"), F.trim(F.get("f", 4)).alias("period"), grouped_int(F.get("f", 5)).alias("n")
    ).filter(F.col("n").isNotNull())
    county, state = split_area(F.col("title"))
    return body.select(state.alias("state"), county.alias("county"), "period", "n")


def messages_per_capita(monthly: DataFrame, report: DataFrame) -> DataFrame:
    """Monthly messages per 1,000 of labor force, for every county of the report in every month with messages.

    A county's labor force is the mean over its periods; a repeated line counts once.
    """
    force = report_figures(report).distinct().groupBy(*LOCATION).agg(F.avg("n").alias("labor_force"))
    months = monthly.select("date").distinct()  # one row per calendar month
    counted = force.crossJoin(F.broadcast(months)).join(monthly, [*LOCATION, "date"], "left")
    count = F.coalesce("count", F.lit(0)).cast("bigint")
    rate = F.when(F.col("labor_force") != 0, 1000 * count / F.col("labor_force"))
    return counted.select(*LOCATION, "date", count.alias("count"), "labor_force", rate.alias("rate"))


def county_weights(report: DataFrame, divisor: int = 1000) -> DataFrame:
    """One weight per (state, county) from the labor-force report.

    Each line's weight is floored before the sum, so repeated lines each count.
    """
    return (
        report_figures(report).select(*LOCATION, line_weight(F.col("n"), divisor).alias("w"))
        .groupBy(*LOCATION)
        .agg(F.sum("w").cast("bigint").alias("weight"))
    )


def county_dimension(weights: DataFrame, codes: DataFrame) -> DataFrame:
    """Weights with the county code of the exactly equal (state, county)."""
    return weights.join(codes.select(*LOCATION, "county_code"), list(LOCATION), "left").select(
        *LOCATION, "weight", "county_code"
    )


def resolve_code(codes: DataFrame, code: str) -> DataFrame:
    """The (state, county) of one county code (zero or one row)."""
    return codes.filter(F.col("county_code") == F.lit(code)).select(*LOCATION)


def is_county(codes: DataFrame, code: str) -> Column:
    """Whether a row belongs to the county with ``code``, matched exactly.

    County codes are unique, so the code resolves to at most one (state,
    county) pair; it becomes a literal filter that a stored view sorted by
    county can answer from the matching row groups only.
    """
    found = resolve_code(codes, code).limit(2).collect()
    if len(found) != 1:
        return F.lit(False)
    state, county = found[0]["state"], found[0]["county"]
    return (F.col("state") == F.lit(state)) & (F.col("county") == F.lit(county))


def for_county(view: DataFrame, codes: DataFrame, code: str) -> DataFrame:
    """Rows of ``view`` for the county with ``code``."""
    return view.filter(is_county(codes, code))


def cumulative_ranges(weights: DataFrame, weight_col: str = "weight", buckets: int = 64) -> DataFrame:
    """Give each row a half-open range [lo, hi) of width ``weight`` so the
    ranges tile [0, total).

    The running sum is computed in two levels (within hash buckets, then over
    bucket totals), so no step orders the whole table in one task.
    """
    b = weights.withColumn("_b", F.pmod(F.xxhash64(*LOCATION), F.lit(buckets)))
    inner = Window.partitionBy("_b").orderBy(*LOCATION).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_hi_in", F.sum(weight_col).over(inner))
    totals = b.groupBy("_b").agg(F.sum(weight_col).alias("_bt"))
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_bt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_b", "_off")
    ranged = b.join(F.broadcast(offsets), "_b")
    return ranged.select(
        *[c for c in weights.columns],
        (F.col("_off") + F.col("_hi_in") - F.col(weight_col)).cast("bigint").alias("lo"),
        (F.col("_off") + F.col("_hi_in")).cast("bigint").alias("hi"),
    )


def weighted_sample(rows: DataFrame, weights: DataFrame, seed: int, id_col: str = "row_id", slots: int = 4096) -> DataFrame:
    """Give every row a (state, county) drawn with probability weight / total.

    Each row draws an integer in [0, total) from a hash of its id; the county
    whose range holds it is found with an equi-join on a coarse slot number followed by a
    range filter, so no nested-loop join is needed.
    """
    ranged = cumulative_ranges(weights).persist()
    stats = ranged.agg(F.max("hi").alias("total")).first()
    total = int(stats["total"] or 0)
    if total <= 0:
        ranged.unpersist()
        raise ValueError("the county weights are empty")
    width = max(1, -(-total // slots))
    spans = ranged.select(
        *LOCATION,
        "lo",
        "hi",
        F.explode(F.sequence((F.col("lo") / width).cast("long"), ((F.col("hi") - 1) / width).cast("long"))).alias(
            "_slot"
        ),
    )
    drawn = rows.withColumn("_draw", uniform_int(seed, "county", total, F.col(id_col))).withColumn(
        "_slot", (F.col("_draw") / width).cast("long")
    )
    out = drawn.join(spans, "_slot").filter((F.col("_draw") >= F.col("lo")) & (F.col("_draw") < F.col("hi")))
    return out.drop("_slot", "_draw", "lo", "hi")
