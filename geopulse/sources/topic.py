"""The live message topic, read as a stream or as a batch.

Records carry ``topic_partition``, ``record_offset``, ``record_time`` (broker
append time), ``record_key`` and ``value`` (the JSON payload as text). With a
Kafka source the broker columns are renamed into that shape; offline the same
shape is read from Parquet files of records, one micro-batch per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import with_instant
from geopulse.schema import RECORD


def read_record_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over Parquet record files (a file or a folder)."""
    folder, pattern = _folder_and_pattern(spark, path)
    reader = spark.readStream.schema(_file_schema(spark, path))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_instant(reader.parquet(folder), "record_time")


def _folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder; a single file becomes its folder plus
    a file-name filter."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent()), p.getName()
    return path, None


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A streaming DataFrame over a Kafka topic, in the record shape.

    ``minPartitions`` defaults to the cluster's parallelism, so a topic
    partition that carries a large share of the traffic (one busy county
    is keyed to one partition) is split by offset range over several tasks.
    """
    options.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The same records as a batch DataFrame."""
    return with_instant(spark.read.parquet(path).select(*RECORD.fieldNames()), "record_time")


def _file_schema(spark: SparkSession, path: str):
    """Schema of the record files: the record shape, with ``record_time``
    typed as the files store it (with or without a zone)."""
    stored = spark.read.parquet(path).schema
    fields = [stored[f.name] if f.name in stored.fieldNames() else f for f in RECORD.fields]
    from pyspark.sql.types import StructType

    return StructType(fields)
