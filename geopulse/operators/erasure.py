"""Erase the message lines that name given users.

Erasing is one more version of a view store: files that lose lines are written anew
without them, the views are recounted for just these files, and all of it becomes
valid with the version's marker. A run that stops earlier changes nothing, and a second
run finds nothing left to erase.

The library deletes no file that it did not write in the same run. After an erasure
``superseded_files`` lists the original files that still hold erased lines, with the
number of lines but not their content; whoever runs the storage deletes them, together
with older versions of the store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import views
from geopulse.operators.decode import classify
from geopulse.sources.lines import in_flight
from geopulse.streaming import state


def may_name(value: Column, ids: list[int]) -> Column:
    """Whether a line has one of ``ids`` as the whole number after a colon."""
    numbers = "|".join(str(abs(i)) for i in ids)
    return value.rlike(rf":[ \t\r\n]*-?(?:{numbers})(?![0-9])") if ids else F.lit(False)


def names_user(lines: DataFrame, ids: Iterable[int]) -> DataFrame:
    """``lines`` with ``named``: whether a line is a JSON object whose creator or sender is one of ``ids``.

    Numbers in message texts and ids written as strings do not count. Only lines that
    may name a user are parsed.
    """
    ids = sorted({int(i) for i in ids})
    parsed = classify(lines.withColumn("_asked", F.when(may_name(F.col("value"), ids), F.col("value"))), "_asked", extra=["user_ids"])
    wanted = F.array(*(F.lit(i).cast("bigint") for i in ids)).cast("array<bigint>")
    return parsed.select(*lines.columns, F.coalesce(F.arrays_overlap("user_ids", wanted), F.lit(False)).alias("named"))


def current_users(users: DataFrame, store: str) -> DataFrame:
    """``users`` without those that were erased."""
    spark = users.sparkSession
    erasures = views.erasures(spark, store)
    if not erasures:
        return users
    gone = spark.read.schema("user_id bigint").parquet(*(f"{store}/erased_users/version={v}" for v in erasures))
    return users.join(gone.distinct(), "user_id", "left_anti").select(*users.columns)


def erase_users(lines: DataFrame, users: DataFrame, store: str, ids: Iterable[int]) -> int | None:
    """Erase all lines of complete files that name one of ``ids``, and their rows of ``users``.

    Returns the version of ``store`` after the run, which is unchanged if there was
    nothing to erase. Later rebuilds and refreshes of the store leave the lines out.
    """
    spark, ids = lines.sparkSession, list(ids)
    base, version = views.next_version(spark, store)
    marked = names_user(views.current_lines(lines, store).filter(~in_flight()), ids)
    found, left = f"{store}/erased/version={version}", f"{store}/remaining/version={version}"
    marked.filter("named").groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(found)
    erased = spark.read.schema(views.ERASED_SCHEMA).parquet(found)
    gone = current_users(users, store).select("user_id").filter(F.col("user_id").isin(ids))
    if erased.isEmpty() and gone.isEmpty():
        return base
    gone.write.mode("overwrite").parquet(f"{store}/erased_users/version={version}")
    rest = marked.join(erased, "file_path", "left_semi").filter("not named").select("file_path", "value", "file_time")
    rest.write.mode("overwrite").parquet(left)
    rest = spark.read.schema(views.LINES_SCHEMA).parquet(left)
    held = views.covered_files(spark, store, base).filter("home is not null").join(erased, "file_path", "left_semi")
    counted = views.keep_counted(classify(rest.join(held, "file_path", "left_semi")), store, version)
    return views.recount_files(held, counted, store, erased=True)


def superseded_files(spark: SparkSession, store: str) -> DataFrame:
    """Files that were written anew, with the number of lines erased from each."""
    erasures = views.erasures(spark, store)
    if not erasures or not state.path_exists(spark, f"{store}/erased"):
        return spark.createDataFrame([], views.ERASED_SCHEMA)
    erased = spark.read.schema(views.ERASED_SCHEMA).parquet(*(f"{store}/erased/version={v}" for v in erasures))
    return erased.groupBy("file_path").agg(F.sum("lines").alias("lines"))
