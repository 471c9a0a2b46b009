"""Counts up to this minute: stored views topped up with live messages.

One job archives each micro-batch of the topic and counts its messages by the archive
file they went to. A message is live as long as the view store has not taken in its file.
The store lists its files in the same commit as its counts, so a refresh moves a
message from live to stored in one step, and none is counted twice or left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key
from geopulse.operators import views
from geopulse.operators.counts import both_grains
from geopulse.sources.lines import HISTORY, PENDING, from_line
from geopulse.streaming import state
from geopulse.streaming.live import skip_empty, valid_records
from geopulse.streaming.sinks import ARCHIVE_FILE_BYTES, archive_files, archive_handler, archive_name

LIVE_SCHEMA = "file_path string, state string, county string, date int, count bigint"


def topped_handler(root: str, live: str, store: str, file_bytes: int = ARCHIVE_FILE_BYTES):
    """Archive each batch under ``root`` and keep the counts of its files in ``live``.

    Counts of files that ``store`` has taken in are dropped, so what is kept depends on the
    traffic since the last refresh only.
    """
    archive = archive_handler(f"{root}/{HISTORY}", f"{root}/{PENDING}", file_bytes)
    kept = state.VersionedState(live, LIVE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        archive(batch, batch_id)
        spark = batch.sparkSession
        folder, prefix = archive_name(batch_id)
        path = F.concat(F.lit(f"{PENDING}/{folder}/{prefix}"), "file", F.lit(".dat"))
        messages = valid_records(archive_files(batch, file_bytes).select(path.alias("file_path"), from_line(F.col("value")).alias("value")))
        fresh = messages.groupBy("file_path", "state", "county", day_key("ts").alias("date")).agg(F.count(F.lit(1)).alias("count"))
        taken = views.consumed_files(spark, store, views.latest_version(spark, store))
        counts = kept.base(spark, batch_id).unionByName(fresh).join(taken, "file_path", "left_anti")
        kept.commit(counts.hint("rebalance"), batch_id)

    return skip_empty(handle)


def read_topped_views(spark: SparkSession, live: str, store: str) -> DataFrame:
    """Daily and monthly counts: stored (``archived``), not yet stored (``live``) and both together."""
    # The live counts are read first: what is missing there is in the store by then.
    kept = state.read_latest(spark, live, LIVE_SCHEMA)
    version = views.latest_version(spark, store)
    waiting = kept.join(views.consumed_files(spark, store, version), "file_path", "left_anti")
    days = waiting.groupBy("state", "county", "date").agg(F.sum("count").alias("count"))
    stored = views.read_store(spark, store, version).withColumnRenamed("count", "archived")
    archived, live_count = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("archived", "live"))
    joined = stored.join(both_grains(days).withColumnRenamed("count", "live"), list(views.VIEW_KEYS), "full")
    return joined.select(*views.VIEW_KEYS, archived.alias("archived"), live_count.alias("live"), (archived + live_count).alias("count"))
