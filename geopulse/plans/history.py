"""Jobs over the message history: decode, quarantine, rebuild the views.

Every job takes the folder of source tables and reads the message lines
from it. Outputs that a job stores go under a fresh folder in the session's
checkpoint folder unless the caller names one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import month_key
from geopulse.operators import counts as C
from geopulse.operators import views
from geopulse.operators.decode import classify, rejected_lines, valid_messages
from geopulse.session import checkpoint_root, new_work_dir
from geopulse.sources.lines import history_lines

TYPED_COLUMNS = [
    "state",
    "county",
    "ts",
    "rank",
    "creator_id",
    "message_id",
    "sender_id",
    "message",
    "file_path",
    "month",
]


def classified_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines with message columns and a reject reason."""
    return classify(history_lines(spark, tables_dir))


def history_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid history messages with their file and month."""
    return valid_messages(classified_history(spark, tables_dir)).withColumn("month", month_key("ts"))


def history_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history line that is not a valid message, with one reason."""
    return rejected_lines(classified_history(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected history lines: file_path, value, reason."""
    return history_rejects(spark, tables_dir)


def write_typed_copy(classified: DataFrame, out: str) -> tuple[str, str]:
    """Write valid rows partitioned by month and rejects to a quarantine table,
    in one pass over the input.

    Rows are tagged ``kind=message`` or ``kind=rejected`` and written as one
    partitioned table; the rebalance lets adaptive execution split a busy
    month into several files instead of sending it to one task. The write
    replaces earlier output, so a rerun never duplicates rows. Returns the
    (typed, quarantine) paths.
    """
    _tagged(classified).hint("rebalance", "kind", "month").write.mode("overwrite").partitionBy("kind", "month").parquet(out)
    return f"{out}/kind=message", f"{out}/kind=rejected"


def _tagged(classified: DataFrame) -> DataFrame:
    ok = F.col("reason").isNull()
    return classified.select(
        F.when(ok, F.lit("message")).otherwise(F.lit("rejected")).alias("kind"),
        *[c for c in TYPED_COLUMNS if c != "month"],
        F.when(ok, month_key("ts")).alias("month"),
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
    )


def _stored(spark: SparkSession, out: str, *parts: str) -> DataFrame:
    """The table at ``out``, or only some folders of it; it may hold no row."""
    empty = spark.createDataFrame([], "file_path string, value string, file_time timestamp")
    reader = spark.read.schema(_tagged(classify(empty)).schema).option("basePath", out)
    return reader.parquet(*[f"{out}/{part}" for part in parts] or [out])


def read_typed_copy(spark: SparkSession, out: str, *parts: str) -> DataFrame:
    """Typed messages that ``write_typed_copy`` wrote to ``out``, or to folders in it."""
    return _stored(spark, out, *parts).filter(F.col("kind") == "message").select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines of a table written by ``write_typed_copy``."""
    return _stored(spark, out).filter(F.col("kind") == "rejected").select("file_path", "value", "reason")


def history_typed_copy(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode all history once into a typed table partitioned by month."""
    out = out or new_work_dir(spark, "history_typed_copy")
    write_typed_copy(classified_history(spark, tables_dir), out)
    return read_typed_copy(spark, out)


def daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily view of all history, materialised in the checkpoint folder.

    The view is small (one row per county and day) and reports often read it
    more than once (self-joins, bounds, zero-filling); materialising it means
    the history is decoded once per report.
    """
    checkpoint_root(spark)
    return C.daily_counts(history_messages(spark, tables_dir)).checkpoint()


def monthly_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly view of all history, materialised in the checkpoint folder."""
    checkpoint_root(spark)
    return C.monthly_counts(history_messages(spark, tables_dir)).checkpoint()


def rebuilt_store(spark: SparkSession, tables_dir: str) -> str:
    """A new view store that counts all history, and its path."""
    store = new_work_dir(spark, "views")
    views.rebuild_store(history_lines(spark, tables_dir), store)
    return store


def rebuilt_view(spark: SparkSession, tables_dir: str, grain: str) -> DataFrame:
    """One grain of the views, recounted from all history and stored."""
    stored = views.read_store(spark, rebuilt_store(spark, tables_dir))
    return stored.filter(F.col("grain") == grain).select("state", "county", "date", "count")


def rebuild_daily_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored daily view from all history and return it."""
    return rebuilt_view(spark, tables_dir, "day")


def rebuild_monthly_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored monthly view from all history and return it."""
    return rebuilt_view(spark, tables_dir, "month")


def county_message_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with text per county over all history."""
    return C.county_counts(history_messages(spark, tables_dir))


def period_counts(spark: SparkSession, tables_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Both grains from one read of the given files (default: pending files)."""
    from geopulse.sources.lines import pending_lines, read_line_table

    if paths is None:
        lines = pending_lines(spark, tables_dir)
    else:
        lines = read_line_table(spark, tables_dir).filter(F.col("file_path").isin(list(paths)))
    return C.period_counts(valid_messages(classify(lines)))


# Reference SQL (DuckDB dialect) over the same tables registered as views.
# CLASSIFIED_LINES_SQL states the decoding rules independently of the Spark
# decoder; the query-specific statements below build on it.
def classified_lines_sql(where: str) -> str:
    """Reference SQL that classifies the message lines matching ``where``."""
    return classified_sql("SELECT file_path, value, file_time FROM message_lines WHERE " + where, "file_path, value, file_time")


def classified_sql(source: str, keep: str, live_first: bool = False) -> str:
    """Reference SQL that classifies the rows of ``source`` (a SELECT with a
    ``value`` column), keeping the ``keep`` columns. With ``live_first`` the
    live spelling ``sender_id`` wins over ``senderID``."""
    senders = ["'$.senderID'", "'$.sender_id'"]
    if live_first:
        senders.reverse()
    return (
        _CLASSIFY_TEMPLATE.replace("{source}", source)
        .replace("{keep}", keep)
        .replace("{sender_a}", senders[0])
        .replace("{sender_b}", senders[1])
    )


_CLASSIFY_TEMPLATE = """
WITH src AS ({source}),
typed AS (
  SELECT *,
    CASE WHEN json_valid(value) THEN json_type(value) END AS jt,
    CASE WHEN json_valid(value) THEN json_type(value, '$.timestamp') END AS tt
  FROM src
),
parts AS (
  SELECT *,
    CASE WHEN jt = 'OBJECT' AND tt = 'ARRAY' AND json_array_length(value, '$.timestamp') = 6
          AND json_type(value, '$.timestamp[0]') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.timestamp[1]') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.timestamp[2]') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.timestamp[3]') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.timestamp[4]') IN ('BIGINT', 'UBIGINT')
          AND json_type(value, '$.timestamp[5]') IN ('BIGINT', 'UBIGINT')
      THEN [json_extract(value, '$.timestamp[0]')::BIGINT, json_extract(value, '$.timestamp[1]')::BIGINT,
            json_extract(value, '$.timestamp[2]')::BIGINT, json_extract(value, '$.timestamp[3]')::BIGINT,
            json_extract(value, '$.timestamp[4]')::BIGINT, json_extract(value, '$.timestamp[5]')::BIGINT]
    END AS p
  FROM typed
),
stamped AS (
  SELECT *,
    CASE WHEN p[4] BETWEEN 0 AND 23 AND p[5] BETWEEN 0 AND 59 AND p[6] BETWEEN 0 AND 60
      THEN try(make_timestamp(p[1], p[2], p[3], p[4], p[5], CASE WHEN p[6] = 60 THEN 59 ELSE p[6] END))
    END AS ts
  FROM parts
),
classified AS (
  SELECT {keep},
    CASE WHEN jt = 'OBJECT' AND json_type(value, '$.state') = 'VARCHAR' THEN json_extract_string(value, '$.state') END AS state,
    CASE WHEN jt = 'OBJECT' AND json_type(value, '$.county') = 'VARCHAR' THEN json_extract_string(value, '$.county') END AS county,
    ts,
    CASE WHEN jt = 'OBJECT' AND json_type(value, '$.rank') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.rank')::INT END AS rank,
    CASE WHEN jt = 'OBJECT' AND json_type(value, '$.creatorID') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.creatorID')::BIGINT END AS creator_id,
    CASE WHEN jt = 'OBJECT' AND json_type(value, '$.messageID') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.messageID')::BIGINT END AS message_id,
    coalesce(
      CASE WHEN jt = 'OBJECT' AND json_type(value, {sender_a}) IN ('BIGINT', 'UBIGINT') THEN json_extract(value, {sender_a})::BIGINT END,
      CASE WHEN jt = 'OBJECT' AND json_type(value, {sender_b}) IN ('BIGINT', 'UBIGINT') THEN json_extract(value, {sender_b})::BIGINT END
    ) AS sender_id,
    CASE WHEN jt = 'OBJECT' AND json_type(value, '$.message') = 'VARCHAR' THEN json_extract_string(value, '$.message') END AS message,
    CASE
      WHEN jt IS DISTINCT FROM 'OBJECT' OR (tt IS NOT NULL AND tt <> 'NULL' AND tt <> 'ARRAY') THEN 'malformed'
      WHEN ts IS NULL THEN 'bad_timestamp'
      WHEN json_type(value, '$.state') IS DISTINCT FROM 'VARCHAR' OR json_type(value, '$.county') IS DISTINCT FROM 'VARCHAR' THEN 'missing_location'
    END AS reason
  FROM stamped
),
messages AS (
  SELECT *, (year(ts) * 100 + month(ts))::INT AS month FROM classified WHERE reason IS NULL
),
daily AS (
  SELECT state, county, (year(ts) * 10000 + month(ts) * 100 + day(ts))::INT AS date, count(*)::BIGINT AS count
  FROM messages GROUP BY ALL
),
monthly AS (
  SELECT state, county, month AS date, count(*)::BIGINT AS count FROM messages GROUP BY ALL
)
"""

CLASSIFIED_LINES_SQL = classified_lines_sql(
    "file_path LIKE 'history/%' AND file_path NOT LIKE '%._COPYING_'"
)

MESSAGE_REJECTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_path, value, reason FROM classified WHERE reason IS NOT NULL
"""

DAILY_VIEW_SQL = CLASSIFIED_LINES_SQL + """
SELECT * FROM daily
"""

MONTHLY_VIEW_SQL = CLASSIFIED_LINES_SQL + """
SELECT * FROM monthly
"""

COUNTY_MESSAGE_TOTALS_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, count(message)::BIGINT AS count FROM messages GROUP BY ALL
"""

HISTORY_TYPED_COPY_SQL = CLASSIFIED_LINES_SQL + """
SELECT state, county, ts, rank, creator_id, message_id, sender_id, message, file_path, month FROM messages
"""

PERIOD_COUNTS_SQL = classified_lines_sql("file_path LIKE 'cached/%' AND file_path NOT LIKE '%._COPYING_'") + """
SELECT 'day' AS grain, state, county, date, count FROM daily
UNION ALL SELECT 'month', state, county, date, count FROM monthly
"""
