"""Integer date and time keys and zone-free epoch arithmetic.

Message times are wall-clock times without a zone (TIMESTAMP_NTZ). Every
conversion here is independent of the session time zone: a wall-clock time is
read as UTC when it has to become epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(ts: Column | str) -> Column:
    """yyyymmdd as an INT, e.g. 20150209."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def month_key(ts: Column | str) -> Column:
    """yyyymm as an INT, e.g. 201502."""
    t = _col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def time_key(ts: Column | str) -> Column:
    """HHMMSS as an INT, so 00:05:09 is 509."""
    t = _col(ts)
    return (F.hour(t) * 10000 + F.minute(t) * 100 + F.second(t)).cast("int")


def date_of_key(key: Column | str) -> Column:
    """DATE from a yyyymmdd INT key."""
    k = _col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def key_of_date(d: Column | str) -> Column:
    """yyyymmdd INT key from a DATE."""
    return day_key(d)


def previous_month_key(key: Column | str) -> Column:
    """The yyyymm key of the calendar month before."""
    k = _col(key)
    return F.when(k % 100 == 1, k - 89).otherwise(k - 1).cast("int")


def weekday_iso(ts: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Epoch seconds (whole, BIGINT) of a wall-clock time read as UTC.

    Built from the calendar fields, which do not depend on the session time
    zone (casting TIMESTAMP_NTZ to TIMESTAMP would).
    """
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.second(t).cast("long")
    )


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Epoch microseconds (BIGINT) of a wall-clock time read as UTC."""
    t = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )


def floor_to(seconds: Column, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    return seconds - F.pmod(seconds, F.lit(step))


def utc_day_key(instant: Column | str) -> Column:
    """yyyymmdd of an instant (TIMESTAMP) on the UTC calendar."""
    d = F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / 86400000000).cast("int"))
    return day_key(d)


def instant_from_wall_clock(ts: Column | str) -> Column:
    """The instant (TIMESTAMP) whose UTC wall clock is the given TIMESTAMP_NTZ."""
    return F.timestamp_micros(epoch_micros_ntz(ts))


def with_instant(df, name: str):
    """Make column ``name`` a TIMESTAMP instant.

    Files that store times without a zone are read as TIMESTAMP_NTZ; those
    wall-clock times are UTC and become instants here, independent of the
    session time zone.
    """
    from pyspark.sql.types import TimestampNTZType

    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return df.withColumn(name, instant_from_wall_clock(name))
    return df
