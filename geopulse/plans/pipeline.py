"""End-to-end path from the live topic to the stored views.

The topic is archived verbatim into a history folder and a pending folder of
text files; the view store is then refreshed from the pending files it has
not consumed yet, read back through the text-file line reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import views
from geopulse.operators.decode import classify
from geopulse.operators.quality import consumption_manifest
from geopulse.plans.history import classified_lines_sql, classified_sql
from geopulse.session import new_work_dir, table_path
from geopulse.sources.lines import HISTORY, PENDING, landed, read_line_table
from geopulse.sources.topic import read_record_stream
from geopulse.streaming import sinks
from geopulse.streaming.runner import drain, start_batches


def archive_and_refresh(spark: SparkSession, records: DataFrame, root: str, store: str, mode: str = "add") -> int | None:
    """Archive a record stream under ``root`` and refresh ``store`` from it."""
    handler = sinks.archive_handler(f"{root}/{HISTORY}", f"{root}/{PENDING}")
    drain(start_batches(records, handler, f"{root}/_checkpoint"))
    # Only new pending files are read: a refresh costs the size of the
    # delta, not of the history or of files consumed before.
    lines = views.new_pending_lines(spark, root, store, PENDING)
    return views.refresh_store(lines, store, mode)


def refresh_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the live topic, refresh empty views from the pending copies,
    and return both grains of the refreshed views."""
    work = new_work_dir(spark, "archive_refresh")
    records = read_record_stream(spark, table_path(tables_dir, "stream_records"))
    archive_and_refresh(spark, records, f"{work}/files", f"{work}/store")
    return views.read_store(spark, f"{work}/store")


def file_manifest_pending(spark: SparkSession, tables_dir: str, at: str = "2015-02-09 08:30:00") -> DataFrame:
    """Every pending file with its line counts and whether a refresh at ``at`` (UTC) consumed it."""
    lines = read_line_table(spark, tables_dir).filter(F.col("file_path").startswith(PENDING + "/"))
    store = new_work_dir(spark, "pending_manifest")
    version = views.refresh_store(landed(lines, at), store)
    return consumption_manifest(classify(lines), views.consumed_files(spark, store, version))


FILE_MANIFEST_PENDING_SQL = classified_lines_sql("file_path LIKE 'cached/%'") + """
SELECT file_path, max(file_time) AS file_time, file_path LIKE '%._COPYING_' AS in_flight, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid, count(reason)::BIGINT AS rejected,
  file_path NOT LIKE '%._COPYING_' AND max(file_time) <= TIMESTAMP '2015-02-09 08:30:00' AS consumed
FROM classified GROUP BY file_path
"""

# Reference SQL (DuckDB dialect): both grains over the valid topic records.
REFRESH_FROM_ARCHIVE_SQL = classified_sql("SELECT value FROM stream_records", "value", live_first=True) + """
SELECT 'day' AS grain, state, county, date, count FROM daily
UNION ALL SELECT 'month', state, county, date, count FROM monthly
"""
