"""Column functions for the labor-force report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_fields(line: Column) -> Column:
    """Pipe-separated fields of a report line (ARRAY<STRING>)."""
    return F.split(line, r"\|", -1)


def grouped_int(text: Column) -> Column:
    """A whole number written with optional thousands separators, else NULL."""
    cleaned = F.regexp_replace(F.trim(text), ",", "")
    return F.when(cleaned.rlike(r"^[0-9]+$"), cleaned.try_cast("bigint"))


def line_weight(n: Column, divisor: int = 1000) -> Column:
    """Weight of one report line: n integer-divided by ``divisor``, at least 1."""
    return F.greatest(F.floor(n / F.lit(divisor)).cast("bigint"), F.lit(1).cast("bigint"))


def split_area(title: Column) -> tuple[Column, Column]:
    """(county, state) from an area title such as ``San Mateo County, CA``.

    The title is split on commas and trimmed; part 0 is the county and part 1
    the state. A title without a comma is a district and belongs to ``DC``.
    """
    parts = F.split(title, ",", -1)
    has_comma = F.size(parts) > 1
    county = F.when(has_comma, F.trim(F.get(parts, 0))).otherwise(F.trim(title))
    state = F.when(has_comma, F.trim(F.get(parts, 1))).otherwise(F.lit("DC"))
    return county, state
