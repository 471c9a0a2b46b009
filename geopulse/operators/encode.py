"""Encode typed rows back into wire JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.keys import _col

_KEEP_NULLS = {"ignoreNullFields": "false"}


def timestamp_parts(ts: Column | str) -> Column:
    """[year, month, day, hour, minute, second] of a time."""
    t = _col(ts)
    return F.array(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def bulk_json() -> Column:
    """A typed message as a bulk-shape JSON line: county, state, rank,
    timestamp, creatorID, messageID, senderID, message; nulls are written as
    JSON null."""
    body = F.struct(
        F.col("county"),
        F.col("state"),
        F.col("rank"),
        timestamp_parts("ts").alias("timestamp"),
        F.col("creator_id").alias("creatorID"),
        F.col("message_id").alias("messageID"),
        F.col("sender_id").alias("senderID"),
        F.col("message"),
    )
    return F.to_json(body, _KEEP_NULLS)


def encode_messages(messages: DataFrame) -> DataFrame:
    """Bulk-shape JSON lines of typed messages."""
    return messages.select(bulk_json().alias("value"))


def encode_live_messages(messages: DataFrame) -> DataFrame:
    """Live-shape JSON values: no messageID, sender spelled ``sender_id``."""
    body = F.struct(
        F.col("county"),
        F.col("state"),
        F.col("rank"),
        timestamp_parts("ts").alias("timestamp"),
        F.col("creator_id").alias("creatorID"),
        F.col("sender_id").alias("sender_id"),
        F.col("message"),
    )
    return messages.select(F.to_json(body, _KEEP_NULLS).alias("value"))


def encode_users(users: DataFrame) -> DataFrame:
    """Users as JSON objects: name, county, state, userID."""
    body = F.struct(F.col("name"), F.col("county"), F.col("state"), F.col("user_id").alias("userID"))
    return users.select("user_id", F.to_json(body, _KEEP_NULLS).alias("value"))
