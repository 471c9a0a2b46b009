"""Message lines: the text lines of message files, with their file and landing time.

A line frame has the columns ``file_path`` (folder and file name relative to
the store root, e.g. ``history/x.dat``), ``value`` (the raw line) and
``file_time`` (when the file landed). It can come from real text files or from
a Parquet table that already holds lines in that shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import with_instant
from geopulse.session import table_path

IN_FLIGHT_SUFFIX = "._COPYING_"
WRAPPED = "\x1e"
HISTORY = "history"
PENDING = "cached"


def read_line_table(spark: SparkSession, tables_dir: str, name: str = "message_lines") -> DataFrame:
    """Lines stored as a Parquet table (file_path, value, file_time).
    """
    table = spark.read.parquet(table_path(tables_dir, name))
    return spread(with_instant(table.select("file_path", "value", "file_time"), "file_time"))


def spread(df: DataFrame) -> DataFrame:
    """Give a coarse input at least as many partitions as the cluster has cores.

    Decoding JSON is CPU-bound, so an input stored in a few large row groups
    would leave most cores idle. Large inputs already have many more splits
    than cores and pass through unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def as_line(value: Column) -> Column:
    """A value as one line of a text file.

    Values are written unchanged, except for those a line cannot hold: nulls and
    values with line breaks become the ``WRAPPED`` mark and a JSON array of the
    value. So do values that start with the mark, which keeps ``from_line`` exact.
    """
    whole = value.isNotNull() & ~value.contains("\n") & ~value.contains("\r") & ~value.startswith(WRAPPED)
    return F.when(whole, value).otherwise(F.concat(F.lit(WRAPPED), F.to_json(F.array(value))))


def from_line(line: Column) -> Column:
    """The value that ``as_line`` wrote."""
    wrapped = F.from_json(F.substring(line, 2, 2**31 - 1), "array<string>")[0]
    return F.when(line.startswith(WRAPPED), wrapped).otherwise(line)


def read_line_files(spark: SparkSession, root: str, folders: Iterable[str] = (HISTORY,)) -> DataFrame:
    """Lines of every text file under ``root/<folder>`` for each folder.

    Folder scans skip hidden and in-flight files (``_``/``.`` prefixes, and
    Hadoop's ``._COPYING_`` files are filtered below). ``file_path`` is made
    relative to ``root`` so it matches the table form.
    """
    root = root.rstrip("/")
    folders = [f for f in folders if _exists(spark, f"{root}/{f}")]
    if not folders:
        return spark.createDataFrame([], "file_path string, value string, file_time timestamp")
    paths = [f"{root}/{f}" for f in folders]
    raw = spark.read.option("recursiveFileLookup", "true").text(paths)
    names = "|".join(re.escape(f.strip("/")) for f in folders)
    rel = F.regexp_extract(F.col("_metadata.file_path"), rf"/((?:{names})/.*)$", 1)
    return raw.select(
        rel.alias("file_path"),
        from_line(F.col("value")).alias("value"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    ).filter(~F.col("file_path").endswith(IN_FLIGHT_SUFFIX))


def relative_path(root: str | None) -> Column:
    """Path of a row's file below ``root``, whatever file system ``root`` names."""
    full = F.col("_metadata.file_path")
    if root is None:
        return full
    plain = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/")
    return F.regexp_replace(full, "^.*?" + re.escape(plain) + "/", "")


def read_files(spark: SparkSession, paths: Iterable[str], root: str | None = None) -> DataFrame:
    """Lines of an explicit list of text files, fixed before the job starts.

    In-flight copies in the list are skipped. ``file_path`` is made relative
    to ``root`` when given.
    """
    paths = [p for p in paths if not p.endswith(IN_FLIGHT_SUFFIX)]
    if not paths:
        return spark.createDataFrame([], "file_path string, value string, file_time timestamp")
    return spark.read.text(paths).select(
        relative_path(root).alias("file_path"),
        from_line(F.col("value")).alias("value"),
        F.col("_metadata.file_modification_time").alias("file_time"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def folder_of(path: Column | str = "file_path") -> Column:
    """Text before the first '/' of a relative file path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", 1)


def in_flight(path: Column | str = "file_path") -> Column:
    """True for files still being copied."""
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(IN_FLIGHT_SUFFIX)


def in_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Complete files of one folder; in-flight copies are skipped."""
    return lines.filter(F.col("file_path").startswith(folder + "/") & ~in_flight())


def landed(lines: DataFrame, by: str) -> DataFrame:
    """Lines of the files that had landed at ``by`` (UTC); a file lands at its latest time."""
    files = lines.groupBy("file_path").agg(F.max("file_time").alias("landed"))
    there = files.filter(F.col("landed") <= F.to_timestamp(F.lit(f"{by}+00:00")))
    return lines.join(there, "file_path", "left_semi")


def file_name(path: Column | str = "file_path") -> Column:
    """Last path segment."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def history_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every complete history file."""
    return in_folder(read_line_table(spark, tables_dir), HISTORY)


def pending_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every complete file waiting in the pending (cached) folder."""
    return in_folder(read_line_table(spark, tables_dir), PENDING)
