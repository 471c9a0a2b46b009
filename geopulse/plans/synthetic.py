"""Synthetic history, wire encoding, topic publishing and schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import profiles, synthesis
from geopulse.operators.counties import county_weights
from geopulse.operators.decode import classify, decode_messages
from geopulse.operators.encode import bulk_json, encode_live_messages, encode_messages
from geopulse.plans.history import history_messages
from geopulse.session import new_work_dir, table_path
from geopulse.sources.lines import history_lines


def write_history_files(messages: DataFrame, out: str) -> None:
    """Write bulk-shape JSON lines, one text file per ``file_no``.

    Each file number gets its own folder ``file_no=<n>`` holding one file;
    the output committer publishes files only once they are complete. Use a
    folder that no stream writes to: a stream's sink folder is read through
    its own log and would ignore these files.
    """
    (
        messages.select("file_no", bulk_json().alias("value"))
        .repartition("file_no")
        .write.mode("overwrite")
        .partitionBy("file_no")
        .text(out)
    )


def append_history(messages: DataFrame, out: str, rows_per_file: int = 375_000) -> None:
    """Add bulk-shape JSON-line files of at most ``rows_per_file`` lines to a
    history folder (one that no stream writes to)."""
    (
        messages.select(bulk_json().alias("value"))
        .write.mode("append")
        .option("maxRecordsPerFile", rows_per_file)
        .text(out)
    )


def synthesize_messages(
    spark: SparkSession,
    tables_dir: str,
    files: int = 1,
    rows_per_file: int = 375_000,
    num_users: int = 1_000_000,
    time_model: str | synthesis.TimeModel = "seasonal",
    seed: int = 1,
    out: str | None = None,
) -> DataFrame:
    """Generate ``files * rows_per_file`` messages, write them as JSON-line
    files and return the rows read back from those files."""
    weights = county_weights(spark.read.parquet(table_path(tables_dir, "county_report")))
    phrases = spark.read.parquet(table_path(tables_dir, "phrases"))
    rows = synthesis.synthesize(
        spark, files * rows_per_file, weights, phrases, seed, rows_per_file, num_users, time_model
    )
    out = out or new_work_dir(spark, "synthetic_history")
    write_history_files(rows, out)
    lines = spark.read.text(out).select(F.col("file_no").cast("int").alias("file_no"), "value")
    decoded = decode_messages(lines)
    return decoded.select("file_no", "state", "county", "ts", "rank", "creator_id", "message_id", "sender_id", "message")


def synthesize_like_history(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    num_users: int = 1_000_000,
    time_model: str | synthesis.TimeModel | None = None,
    seed: int = 1,
    rows_per_file: int = 375_000,
    out: str | None = None,
) -> DataFrame:
    """A synthetic history with the seasons and counties of the real one, by default as long.

    History is decoded once, to days, hours and counties. ``time_model`` may replace the
    seasons. The messages are written as JSON-line files and read back from them.
    """
    work = new_work_dir(spark, "like_history")
    history_messages(spark, tables_dir).select("state", "county", "ts").write.parquet(f"{work}/times")
    past = spark.read.parquet(f"{work}/times")
    weights = past.groupBy("state", "county").agg(F.count(F.lit(1)).alias("weight"))
    model = time_model or synthesis.fitted_times(profiles.time_model(past))
    phrases = spark.read.parquet(table_path(tables_dir, "phrases"))
    rows = synthesis.synthesize(spark, past.count() if n is None else n, weights, phrases, seed, rows_per_file, num_users, model)
    out = out or f"{work}/files"
    write_history_files(rows, out)
    made = decode_messages(spark.read.schema("value string, file_no int").text(out))
    number = F.col("file_no").cast("bigint") * rows_per_file + F.col("message_id")
    return made.select(number.alias("message_id"), "state", "county", "ts", "rank", "creator_id", "sender_id", "message")


def encode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed history back into bulk-shape JSON lines."""
    return encode_messages(history_messages(spark, tables_dir))


def publish_messages(
    spark: SparkSession,
    tables_dir: str,
    topic: str = "messages",
    servers: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Publish typed history as unkeyed live-shape JSON values to ``topic``.

    With ``servers`` the values go to that Kafka cluster; otherwise they are
    written as text under ``<out>/<topic>``. Returns the published values.
    """
    values = encode_live_messages(history_messages(spark, tables_dir))
    if servers:
        (
            values.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return values
    out = out or new_work_dir(spark, "published")
    values.write.mode("overwrite").text(f"{out}/{topic}")
    return spark.read.text(f"{out}/{topic}")


def inferred_schema(lines: DataFrame) -> str:
    """The schema of all JSON-object lines, merged across rows (DDL text).

    Fields whose type differs between rows become VARIANT, so every field of
    every line stays queryable.
    """
    objects = lines.filter(F.ltrim("value").startswith("{")).select(F.try_parse_json("value").alias("j"))
    row = objects.agg(F.schema_of_variant_agg("j").alias("s")).first()
    text = row["s"] if row and row["s"] else "OBJECT<>"
    return text.replace("OBJECT<", "STRUCT<")


def infer_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines decoded with a schema inferred from the data, so that
    unexpected fields (such as ``client`` or ``app``) can be queried."""
    lines = history_lines(spark, tables_dir)
    valid = classify(lines).filter(F.col("reason").isNull()).select("file_path", "value")
    schema = inferred_schema(valid)
    decoded = valid.select("file_path", F.from_json("value", schema).alias("m"))
    return decoded.select("file_path", "m.*")
