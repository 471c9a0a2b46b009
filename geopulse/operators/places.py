"""Find the county of messages whose location was rejected or has no county code.

A location is looked up in an index of the codes' names, without regard to case or to
white space around them. It answers only where exactly one county fits, so a name
that several states use is never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.operators import views
from geopulse.operators.decode import classify
from geopulse.schema import MISSING_LOCATION


def plain_name(name: Column) -> Column:
    """A name in lower case without white space of any kind around it."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def name_index(codes: DataFrame) -> DataFrame:
    """The only coded county for each pair of names, and for each county name without a state."""
    known = codes.select("state", "county").distinct()
    known = known.select("*", plain_name(F.col("state")).alias("in_state"), plain_name(F.col("county")).alias("name"))
    place = F.first(F.struct("state", "county")).alias("place")
    pairs = known.groupBy("in_state", "name").agg(F.count(F.lit(1)).alias("fits"), place)
    names = known.groupBy(F.lit(None).cast("string").alias("in_state"), "name").agg(F.count(F.lit(1)).alias("fits"), place)
    return pairs.unionByName(names).filter("fits = 1").drop("fits")


def place_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Decode ``lines`` and give those without a coded county the one they point to.

    Adds ``recovered``. A recovered line has the county as ``codes`` spells it and no reject
    reason; all others are as ``classify`` returns them. Every line stays, once. ``codes``
    should be small, so that lines need not be shuffled to meet it.
    """
    decoded = classify(lines, extra=["county_pair"])
    exact = codes.select("state", "county", F.lit(True).alias("coded")).distinct()
    pair, missing = F.col("county_pair"), F.coalesce(F.col("reason") == MISSING_LOCATION, F.lit(False))
    open_ = missing | (F.col("reason").isNull() & F.col("coded").isNull())
    asked = decoded.join(exact, ["state", "county"], "left").select(
        "*",
        F.when(open_, plain_name(F.coalesce(F.get(pair, 0), "county"))).alias("asked_name"),
        F.when(open_, plain_name(F.when(pair.isNotNull(), F.get(pair, 1)).otherwise(F.col("state")))).alias("asked_state"),
    )
    index = name_index(codes)
    found = asked.join(index, (F.col("asked_name") == F.col("name")) & F.col("asked_state").eqNullSafe(F.col("in_state")), "left")
    placed = F.col("place").isNotNull()
    return found.select(
        *lines.columns,
        "ts",
        *(F.when(placed, F.col(f"place.{c}")).otherwise(F.col(c)).alias(c) for c in ("state", "county")),
        F.when(~placed, F.col("reason")).alias("reason"),
        placed.alias("recovered"),
    )


def recovered_lines(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """The lines whose county was found, with the county and their time."""
    return place_lines(lines, codes).filter("recovered").select("file_path", "value", "state", "county", "ts")


def repair_store(lines: DataFrame, codes: DataFrame, store: str) -> int | None:
    """Count recovered messages of a view store under their repaired county.

    Takes the files that the store counted since the last repair or rebuild; a second run
    changes nothing. A rebuild counts locations as written again, until the next repair.
    Lines that stay rejected remain in the store's quarantine.
    """
    spark = lines.sparkSession
    base, version = views.next_version(spark, store)
    files = views.covered_files(spark, store, base).filter("home is not null and not placed")
    if files.isEmpty():
        return base
    taken = views.current_lines(lines, store).join(files, "file_path", "left_semi")
    counted = views.keep_counted(place_lines(taken, codes), store, version)
    return views.recount_files(files, counted, store, placed=True)
