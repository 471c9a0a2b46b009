"""Data-quality reports over message files: duplicates, manifests, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, epoch_micros_ntz, utc_day_key
from geopulse.schema import BAD_TIMESTAMP, MALFORMED, MISSING_LOCATION
from geopulse.sources.lines import folder_of, in_flight


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines repeated inside one file, with their number of copies."""
    return (
        lines.groupBy("file_path", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def file_manifest(classified: DataFrame) -> DataFrame:
    """One summary row per file: lines, valid and rejected counts, time range."""
    reason = F.col("reason")
    valid = reason.isNull()
    return classified.groupBy("file_path").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(reason == MALFORMED).alias("malformed"),
        F.count_if(reason == BAD_TIMESTAMP).alias("bad_timestamp"),
        F.count_if(reason == MISSING_LOCATION).alias("missing_location"),
        F.min(F.when(valid, F.col("ts"))).alias("min_ts"),
        F.max(F.when(valid, F.col("ts"))).alias("max_ts"),
    ).select(
        "file_path",
        folder_of("file_path").alias("folder"),
        in_flight("file_path").alias("in_flight"),
        "file_time",
        "lines",
        "valid",
        "malformed",
        "bad_timestamp",
        "missing_location",
        "min_ts",
        "max_ts",
    )


def consumption_manifest(classified: DataFrame, consumed: DataFrame) -> DataFrame:
    """One summary row per file, with whether it is in ``consumed`` (file_path)."""
    files = file_manifest(classified).join(consumed.select("file_path", F.lit(True).alias("consumed")), "file_path", "left")
    rejected = F.col("lines") - F.col("valid")
    return files.select(
        "file_path",
        "file_time",
        "in_flight",
        "lines",
        "valid",
        rejected.alias("rejected"),
        F.coalesce("consumed", F.lit(False)).alias("consumed"),
    )


def late_arrivals(messages: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Messages that landed more than ``threshold_s`` after they were sent,
    per landing day and event day. Message times are read as UTC."""
    delay_us = F.unix_micros("file_time") - epoch_micros_ntz("ts")
    late = messages.withColumn("delay_us", delay_us).filter(F.col("delay_us") > threshold_s * 1_000_000)
    return late.groupBy(utc_day_key("file_time").alias("land_date"), day_key("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("late"),
        F.floor(F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_s"),
    )
