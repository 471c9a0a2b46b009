"""Keep a served copy of the stored views equal to them by sending only what changed.

For each new version of a view store the changed rows are first written to an outbox as
a table of their own, then sent, then marked as sent. A run that stops in between sends
the unmarked tables again; they name whole keys and new counts, so sending one twice
does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import views
from geopulse.streaming import state

CHANGES_SCHEMA = "grain string, state string, county string, date int, change string, count int"
SERVED_SCHEMA = "grain string, state string, county string, date int, count int"


def view_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows to insert, update or delete to turn one state of the views into another.

    Counts are 32-bit integers, as the served tables hold them; a larger count raises an error.
    """
    keys = list(views.VIEW_KEYS)
    both = before.select(*keys, F.col("count").alias("old")).join(after.select(*keys, F.col("count").alias("new")), keys, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, change.alias("change"), F.col("new").cast("int").alias("count"))


def read_changes(spark: SparkSession, outbox: str, version: int) -> DataFrame:
    """The changes that one version of the views brought."""
    return state.read_version(spark, f"{outbox}/changes", version, CHANGES_SCHEMA)


def publish_changes(spark: SparkSession, store: str, outbox: str, send: Callable[[DataFrame, int], None]) -> list[int]:
    """Send all that the newest views have and the served copy lacks; returns the versions sent.

    ``send`` gets the changes and their version. For a database it writes them to a staging
    table and merges that by key.
    """
    newest = views.latest_version(spark, store)
    written = state.committed_versions(spark, f"{outbox}/changes")
    if newest is not None and newest not in written:
        before = views.read_store(spark, store, written[-1]) if written else spark.createDataFrame([], views.STORE_SCHEMA)
        state.write_version(view_changes(before, views.read_store(spark, store, newest)), f"{outbox}/changes", newest)
        written.append(newest)
    unsent = sorted(set(written) - set(state.committed_versions(spark, f"{outbox}/sent")))
    for version in unsent:
        send(read_changes(spark, outbox, version), version)
        state.write_version(spark.range(1).coalesce(1), f"{outbox}/sent", version)
    return unsent


def served_table(root: str) -> Callable[[DataFrame, int], None]:
    """A ``send`` that keeps the served copy as versions of a Parquet table under ``root``."""

    def send(changes: DataFrame, version: int) -> None:
        spark, keys = changes.sparkSession, list(views.VIEW_KEYS)
        older = [v for v in state.committed_versions(spark, root) if v < version]
        held = state.read_version(spark, root, older[-1] if older else None, SERVED_SCHEMA)
        kept = held.join(changes, keys, "left_anti").unionByName(changes.filter("change <> 'delete'").select(*keys, "count"))
        state.write_version(kept, root, version)

    return send


def read_served(spark: SparkSession, root: str) -> DataFrame:
    """The served copy that ``served_table`` keeps."""
    return state.read_latest(spark, root, SERVED_SCHEMA)
