"""Decode JSON message lines into typed messages, or reject them with a reason.

Each line is parsed once into a VARIANT; every field is then looked up once
and type-checked inside generated code. A line is a message when it is a JSON
object whose ``state`` and ``county`` are strings and whose ``timestamp`` is
six integers forming a real date-time (second 60 is read as 59). Of a repeated
key the last value counts. Both wire shapes are accepted: bulk files spell the sender ``senderID``, live traffic
``sender_id``. Number fields that are missing or not integers become NULL.
Rejected lines keep the raw text and get one reason:

* ``malformed``: not a JSON object, or a ``timestamp`` that is present but not
  an array;
* ``bad_timestamp``: ``timestamp`` missing, not six integers, or not a real
  date-time;
* ``missing_location``: ``state`` or ``county`` missing, null or not a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.schema import BAD_TIMESTAMP, MALFORMED, MISSING_LOCATION

_JSON_SPACE = " \t\r\n"


def _f(name: str) -> str:
    return f"_gp_f_{name}"


def _k(name: str) -> str:
    return f"_gp_k_{name}"


def _typed(name: str, kind: str, target: str) -> Column:
    """Field ``name`` as ``target`` when its JSON type is ``kind``, else NULL."""
    return F.when(F.col(_k(name)).eqNullSafe(kind), F.try_variant_get(F.col(_f(name)), "$", target))


def _timestamp() -> Column:
    parts = F.col("_gp_parts")
    sec = F.get(parts, 5)
    sec = F.when(sec == 60, F.lit(59)).otherwise(sec)
    return F.when(
        F.size(parts) == 6,
        F.try_make_timestamp_ntz(
            F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), F.get(parts, 3), F.get(parts, 4), sec
        ),
    )


def classify(
    lines: DataFrame, value_col: str = "value", live_sender_first: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Add the message columns and ``reason`` (NULL for a valid message).

    ``sender_id`` takes ``senderID`` and falls back to ``sender_id``; with
    ``live_sender_first`` the order is reversed, as for topic records.
    ``extra`` names further columns to add: ``is_object``, whether the line is a JSON
    object at all; ``user_ids``, the integers in its creator and sender fields; and
    ``county_pair``, a county given as a list of two strings.

    The parse and the fields that decide validity (state, county, timestamp)
    are produced by generators (one row in, one row out). Filters on the
    result, such as ``reason IS NULL``, cannot be pushed below a generator,
    so each line is parsed exactly once. The other fields are plain
    projections of the parsed value, which the optimizer drops when a query
    does not use them.
    """
    value = F.col(value_col)
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The line is parsed wrapped in brackets: a valid line is an array of
    # exactly one element. This one parse also rejects text after the
    # object (a second value, a stray brace or comma), which a plain parse
    # would ignore.
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    parsed = lines.select("*", F.explode(F.array(wrapped)).alias("_gp_json"))

    def field(n: str) -> Column:
        return F.expr(f"variant_get(_gp_json, '$[0].{n}')")

    # A line starting with "{" whose bracketed parse succeeded has an object
    # as its first element; a second element means text after the object.
    # A stray bracket after the object would close the wrapper early, but it
    # cannot close an object wrapper as well.
    closed = ~value.rlike(r"\}\s*\]") | F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}"))).isNotNull()
    single = F.col("_gp_json").isNotNull() & F.expr("variant_get(_gp_json, '$[1]')").isNull() & closed
    core = ("state", "county", "timestamp")
    # Looked up before the generator, which would do so for each mention.
    parsed = parsed.select("*", *[field(n).alias(_f(n)) for n in core])
    ts_kind = F.schema_of_variant(F.col(_f("timestamp")))
    looked_up = F.struct(
        (single & F.ltrim(value, F.lit(_JSON_SPACE)).startswith("{")).alias("_gp_object"),
        *[F.schema_of_variant(F.col(_f(n))).alias(_k(n)) for n in core],
        F.when(ts_kind.eqNullSafe("ARRAY<BIGINT>"), F.try_variant_get(F.col(_f("timestamp")), "$", "array<int>")).alias(
            "_gp_parts"
        ),
    )
    staged = parsed.select("*", F.inline(F.array(looked_up)))
    rest = ("rank", "creatorID", "messageID", "senderID", "sender_id", "message")
    staged = staged.select("*", *[field(n).alias(_f(n)) for n in rest])
    staged = staged.select("*", *[F.schema_of_variant(F.col(_f(n))).alias(_k(n)) for n in rest])
    ts_present = F.col(_f("timestamp")).isNotNull() & ~F.col(_k("timestamp")).eqNullSafe("VOID")
    senders = [_typed("senderID", "BIGINT", "bigint"), _typed("sender_id", "BIGINT", "bigint")]
    if live_sender_first:
        senders.reverse()
    typed = staged.select(
        "*",
        _typed("state", "STRING", "string").alias("state"),
        _typed("county", "STRING", "string").alias("county"),
        _timestamp().alias("ts"),
        _typed("rank", "BIGINT", "int").alias("rank"),
        _typed("creatorID", "BIGINT", "bigint").alias("creator_id"),
        _typed("messageID", "BIGINT", "bigint").alias("message_id"),
        F.coalesce(*senders).alias("sender_id"),
        _typed("message", "STRING", "string").alias("message"),
    )
    ts_array = F.coalesce(F.col(_k("timestamp")).startswith("ARRAY"), F.lit(False))
    reason = (
        F.when(~F.col("_gp_object") | (ts_present & ~ts_array), F.lit(MALFORMED))
        .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("state").isNull() | F.col("county").isNull(), F.lit(MISSING_LOCATION))
    )
    helpers = [c for c in typed.columns if c.startswith("_gp_")]
    typed = typed.withColumn("reason", reason)
    pair = F.when(F.col(_k("county")).eqNullSafe("ARRAY<STRING>"), F.try_variant_get(F.col(_f("county")), "$", "array<string>"))
    offered = {
        "is_object": F.coalesce("_gp_object", F.lit(False)),
        "user_ids": F.when(F.col("_gp_object"), F.array_compact(F.array(F.col("creator_id"), *senders))),
        "county_pair": F.when((F.size(pair) == 2) & F.get(pair, 0).isNotNull() & F.get(pair, 1).isNotNull(), pair),
    }
    return typed.withColumns({name: offered[name] for name in extra}).drop(*helpers)


def valid_messages(classified: DataFrame) -> DataFrame:
    """Rows that decoded to a message."""
    return classified.filter(F.col("reason").isNull()).drop("reason")


def rejected_lines(classified: DataFrame, keep: tuple[str, ...] = ("file_path", "value")) -> DataFrame:
    """Rows that did not decode, with the raw line and the reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def decode_messages(lines: DataFrame, value_col: str = "value", live_sender_first: bool = False) -> DataFrame:
    """Valid messages of a line frame; other input columns are kept."""
    return valid_messages(classify(lines, value_col, live_sender_first))
