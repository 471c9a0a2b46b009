"""Approximate aggregates and reproducible sampling.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged across tasks with fixed memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.draws import uniform01
from geopulse.functions.keys import month_key

LOCATION = ("state", "county")


def approx_senders(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null senders per state and month."""
    return messages.groupBy("state", month_key("ts").alias("date")).agg(
        F.approx_count_distinct("sender_id", rsd).alias("senders_est")
    )


def length_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of message length (code points) per state."""
    q = F.percentile_approx(F.char_length("message"), [0.5, 0.9, 0.99], accuracy)
    return (
        messages.filter(F.col("message").isNotNull())
        .groupBy("state")
        .agg(q.alias("q"))
        .select(
            "state",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def stratified_sample(
    messages: DataFrame,
    identity: list[str],
    fraction: float = 0.01,
    seed: int = 7,
    keys: tuple[str, ...] = LOCATION,
) -> DataFrame:
    """Keep each message with probability ``fraction``; a county with no kept
    message keeps its message with the smallest draw.

    The draw hashes ``identity`` (columns that tell messages apart, plus an
    occurrence number for exact repeats), so the same seed gives the same rows
    under any partitioning. The fallback is found with a ``min_by`` aggregate,
    which combines per task before the shuffle.
    """
    u = uniform01(seed, "sample", *[F.col(c) for c in identity])
    drawn = messages.withColumn("_u", u)
    kept = drawn.filter(F.col("_u") < fraction)
    cols = [c for c in messages.columns]
    best = drawn.groupBy(*keys).agg(
        F.min("_u").alias("_min_u"),
        F.min_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("_u")).alias("_row"),
    )
    fallback = best.filter(F.col("_min_u") >= fraction).select(*keys, "_row.*")
    return kept.select(*cols).unionByName(fallback.select(*cols))
