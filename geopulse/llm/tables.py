"""Reading the tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.session import new_work_dir, table_path

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result is computed once, has no lineage to recompute and survives the
    loss of any executor. ``batch_rows`` bounds the rows that Python tasks get at
    a time, for tables with large rows.
    """
    spark, key = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path, usual = new_work_dir(spark, name), spark.conf.get(key)
    spark.conf.set(key, str(batch_rows or usual))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(key, usual)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text) -> F.col:
    """A text column as its UTF-8 bytes; null counts as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))
