"""Idempotent storage for micro-batch results.

Two layouts make every ``foreachBatch`` write safe to repeat when Spark
replays a batch after a failure:

* a **batch log**: each batch writes its partial result to
  ``<root>/batch_id=<id>``, replacing whatever an earlier attempt wrote there.
  Readers merge all batches (sum, min, max).
* **versioned state**: batch ``id`` reads the newest committed version
  ``<= id`` and writes version ``id + 1``. A replay recomputes the same
  version from the same base. A version is committed once Spark's job-commit
  marker (``_SUCCESS``) exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's partial result, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def publish_text(lines: DataFrame, by: str, root: str, folder: str, prefix: str, suffix: str) -> None:
    """Write ``lines`` as one text file per value of ``by``, named
    ``<prefix><value><suffix>``, and show them all at once as ``<root>/<folder>``.

    The files are prepared in a hidden folder of this call, which is removed
    afterwards. ``lines`` must hold all rows of one value in one partition.
    """
    spark = lines.sparkSession
    hidden = f"{root}/_prepared-{uuid.uuid4().hex}"
    lines.write.partitionBy(by).text(f"{hidden}/written")
    fs, base = _fs(spark, hidden)
    path = spark._jvm.org.apache.hadoop.fs.Path
    ready = path(base, "ready")
    fs.mkdirs(ready)
    for part in fs.globStatus(path(base, f"written/{by}=*/part-*")):
        value = part.getPath().getParent().getName().split("=", 1)[1]
        if not fs.rename(part.getPath(), path(ready, f"{prefix}{value}{suffix}")):
            raise OSError(f"could not name {part.getPath()}")
    if not fs.rename(ready, path(f"{root}/{folder}")):
        raise OSError(f"could not publish {root}/{folder}")
    fs.delete(base, True)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batch results (an empty frame if there are none)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    return spark.read.schema(schema + ", batch_id bigint").parquet(root)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has completed."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark._jvm
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def base_version(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest committed version a batch builds on (``<= batch_id``)."""
    older = [v for v in committed_versions(spark, root) if v <= batch_id]
    return older[-1] if older else None


def read_version(spark: SparkSession, root: str, version: int | None, schema: str) -> DataFrame:
    """One version of a state table (empty when ``version`` is None)."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={version}")


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest committed version of a state table."""
    versions = committed_versions(spark, root)
    return read_version(spark, root, versions[-1] if versions else None, schema)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write one version of a state table, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/version={version}")


class VersionedState:
    """Versioned state for one running stream handler.

    Remembers the version it committed last, so a batch finds its base
    without listing the folder, and removes versions that it wrote itself
    earlier in this run once newer ones are committed (keeping ``keep``).
    Versions written by earlier runs are left alone.
    """

    def __init__(self, root: str, schema: str, keep: int = 2):
        self.root, self.schema, self.keep = root, schema, keep
        self._last: int | None = None
        self._written: list[int] = []

    def base(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state a batch builds on: the newest committed version <= batch_id."""
        if self._last is not None and self._last <= batch_id:
            version = self._last
        else:
            version = base_version(spark, self.root, batch_id)
        return read_version(spark, self.root, version, self.schema)

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write the state after ``batch_id`` and drop this run's older versions."""
        version = batch_id + 1
        write_version(df, self.root, version)
        self._last = version
        if version not in self._written:
            self._written.append(version)
        spark = df.sparkSession
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            fs, p = _fs(spark, f"{self.root}/version={old}")
            fs.delete(p, True)
