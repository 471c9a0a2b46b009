"""Append-only outputs of the live topic: the message log, the typed ingest
table, the verbatim archive, per-batch SQL results and watermarked counts.

The log and the ingest table use Spark's file sink, whose metadata log makes
each micro-batch's files visible exactly once. The archive publishes each batch
in both of its folders under the batch id, so a replay adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.functions.keys import day_key, epoch_seconds_ntz, time_key
from geopulse.sources.lines import as_line, from_line
from geopulse.streaming import state
from geopulse.streaming.live import decode_records, skip_empty, valid_records

ARCHIVE_FILE_BYTES = 20_000_000


def _start_files(frame: DataFrame, out: str, checkpoint: str, partition_by: list[str], trigger: dict | None):
    writer = (
        frame.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .partitionBy(*partition_by)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def log_rows(records: DataFrame) -> DataFrame:
    """Message-log rows: every valid message with date and time keys."""
    m = valid_records(records)
    return m.select(
        "state",
        "county",
        day_key("ts").alias("date"),
        time_key("ts").alias("time"),
        "message",
        "sender_id",
        "topic_partition",
        "record_offset",
    )


def start_message_log(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the per-county message log, partitioned by date."""
    return _start_files(log_rows(records), out, checkpoint, ["date"], trigger)


def ingest_rows(records: DataFrame) -> DataFrame:
    """Typed rows for messages and quarantine rows (raw value, reason) for the
    rest, told apart by ``kind``. Messages also keep their parsed payload as
    a VARIANT, so fields outside the typed columns stay queryable."""
    c = decode_records(records)
    ok = F.col("reason").isNull()
    return c.select(
        F.when(ok, F.lit("message")).otherwise(F.lit("rejected")).alias("kind"),
        "topic_partition",
        "record_offset",
        "record_time",
        "state",
        "county",
        "ts",
        "creator_id",
        "sender_id",
        "message",
        F.when(ok, day_key("ts")).alias("date"),
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
        F.when(ok, F.try_parse_json("value")).alias("payload"),
    )


def start_typed_ingest(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the topic into one table partitioned by kind and date: typed
    messages under ``kind=message``, quarantined records under ``kind=rejected``."""
    return _start_files(ingest_rows(records), out, checkpoint, ["kind", "date"], trigger)


def _ingested(spark: SparkSession, out: str) -> DataFrame:
    """The ingest table, which may hold no row yet."""
    empty = spark.createDataFrame([], "topic_partition int, record_offset long, record_time timestamp, value string")
    return spark.read.schema(ingest_rows(empty).schema).parquet(out)


def read_message_log(spark: SparkSession, out: str) -> DataFrame:
    """The message log, which may hold no row yet."""
    empty = spark.createDataFrame([], "topic_partition int, record_offset long, record_time timestamp, value string")
    return spark.read.schema(log_rows(empty).schema).parquet(out)


def read_typed(spark: SparkSession, out: str) -> DataFrame:
    return _ingested(spark, out).filter(F.col("kind") == "message").select(
        "topic_partition",
        "record_offset",
        "record_time",
        "state",
        "county",
        "ts",
        "creator_id",
        "sender_id",
        "message",
        F.col("date").cast("int").alias("date"),
    )


def read_payload_fields(spark: SparkSession, out: str, fields: dict[str, str]) -> DataFrame:
    """Fields of the stored message payloads that the typed columns do not
    carry, e.g. ``{"client": "string"}``: one column per field, with the
    record's partition and offset."""
    typed = _ingested(spark, out).filter(F.col("kind") == "message")
    return typed.select(
        "topic_partition",
        "record_offset",
        *[F.try_variant_get("payload", f"$.{name}", kind).alias(name) for name, kind in fields.items()],
    )


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return _ingested(spark, out).filter(F.col("kind") == "rejected").select(
        "topic_partition", "record_offset", "value", "reason"
    )


def archive_files(batch: DataFrame, file_bytes: int) -> DataFrame:
    """The lines of a batch and the ``file`` each goes to.

    Rows are dealt over groups of about one file. Within a group a file is
    closed once it holds ``file_bytes``, so only its last line can go beyond. The same
    rows always give the same files, in the same order.
    """
    order = ["topic_partition", "record_offset"]
    lines = batch.select(*order, as_line(F.col("value")).alias("value"))
    size = F.octet_length("value") + 1
    total = lines.select(F.sum(size.cast("bigint"))).first()[0] or 0
    groups = max(1, -(-total // file_bytes))
    before = F.sum(size.cast("bigint")).over(Window.partitionBy("group").orderBy(*order)) - size
    dealt = lines.withColumn("group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    file = F.format_string("%06d-%03d", "group", F.floor(before / file_bytes))
    return dealt.withColumn("file", file).sortWithinPartitions("file", *order).select("value", "file")


def archive_name(batch_id: int) -> tuple[str, str]:
    """The folder of a batch in an archive, and how its file names begin."""
    name = f"{batch_id:012d}"
    return f"batch={name}", f"messages-{name}-"


def archive_handler(history: str, pending: str, file_bytes: int = ARCHIVE_FILE_BYTES):
    """Write every record value as a text line into both folders.

    Each batch appears as a whole in ``<folder>/batch=<id>/``, with files of the
    same names and contents in both folders. A replayed batch leaves a folder that
    already has it as it is.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = archive_files(batch, file_bytes)
        name, prefix = archive_name(batch_id)
        for folder in (history, pending):
            if not state.path_exists(batch.sparkSession, f"{folder}/{name}"):
                state.publish_text(files, "file", folder, name, prefix, ".dat")

    return skip_empty(handle)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Record values of an archive folder."""
    if not state.path_exists(spark, folder):
        return spark.createDataFrame([], "value string")
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select(from_line(F.col("value")).alias("value"))


# Reference per-batch query: messages with text per county in the batch.
COUNTY_COUNTS_SQL = "SELECT state, county, CAST(count(message) AS BIGINT) AS count FROM {msgs} GROUP BY state, county"


def sql_handler(query: str, out: str):
    """Run ``query`` over each batch's decoded messages (``{msgs}``) and log
    its result under the batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = batch.sparkSession.sql(query, msgs=valid_records(batch))
        state.write_batch(result, out, batch_id)

    return skip_empty(handle)


def read_sql_results(spark: SparkSession, out: str) -> DataFrame:
    if not state.path_exists(spark, out):
        return spark.createDataFrame([], "batch_id bigint")
    return spark.read.parquet(out)


def watermarked_counts(records: DataFrame, step: str = "5 seconds", delay: str = "1 minute") -> DataFrame:
    """Event-time counts that close each window once the watermark passes it.

    Message times are wall-clock times read as UTC; the watermark needs an
    instant, so they are converted first. Records older than the watermark
    are dropped by Spark and never counted.
    """
    m = valid_records(records).withColumn("event_time", F.timestamp_seconds(epoch_seconds_ntz("ts")))
    counts = (
        m.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", step), "state", "county")
        .agg(F.count("message").alias("count"))
    )
    return counts.select(
        F.unix_seconds(F.col("window.start")).alias("interval_id"), "state", "county", "count"
    )


def start_watermarked_counts(
    records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, delay: str = "1 minute"
) -> StreamingQuery:
    """Append closed windows to a Parquet table."""
    return _start_files(watermarked_counts(records, delay=delay), out, checkpoint, [], trigger)
