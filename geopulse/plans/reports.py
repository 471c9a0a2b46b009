"""History reports from one stored typed copy that grows by new files.

Raw lines are decoded once: each run adds the files that the copy lacks, and
every report reads only the columns it needs from the copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators import counts, people, periods, profiles
from geopulse.operators.decode import classify
from geopulse.plans.analytics import WEEKDAY_HOUR_PROFILE_SQL, YEARLY_GROWTH_SQL
from geopulse.plans.history import COUNTY_MESSAGE_TOTALS_SQL, DAILY_VIEW_SQL, MONTHLY_VIEW_SQL, read_typed_copy, write_typed_copy
from geopulse.plans.people import DISTINCT_SENDERS_PER_COUNTY_DAY_SQL
from geopulse.session import new_work_dir
from geopulse.sources.lines import history_lines
from geopulse.streaming import state

REPORT_SCHEMA = "report string, state string, county string, period int, value bigint"


def extend_typed_copy(lines: DataFrame, root: str) -> DataFrame:
    """Decode the files that the typed copy under ``root`` lacks and return all its messages.

    New files become the copy's next part. A part counts once its list of files
    is complete, so a run that stopped halfway is done again.
    """
    spark = lines.sparkSession
    parts = state.committed_versions(spark, f"{root}/files")
    new, part = lines, 0
    if parts:
        known = spark.read.schema("file_path string").parquet(*[f"{root}/files/version={n}" for n in parts])
        new, part = lines.join(known, "file_path", "left_anti"), parts[-1] + 1
    files = new.select("file_path").distinct()
    if not parts or not files.isEmpty():
        write_typed_copy(classify(new), f"{root}/rows/version={part}")
        files.write.mode("overwrite").parquet(f"{root}/files/version={part}")
        parts.append(part)
    return read_typed_copy(spark, f"{root}/rows", *[f"version={n}" for n in parts])


def _report(counted: DataFrame, county: str | Column, period: str | Column, value: str) -> DataFrame:
    columns = {"county": county, "period": period, "value": value}
    picked = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return counted.select("state", *picked)


def write_reports(messages: DataFrame, out: str) -> None:
    """Write each report as a table of its own under ``out``."""
    spark = messages.sparkSession
    none = F.lit(None)

    def write(name: str, report: DataFrame) -> DataFrame:
        path = f"{out}/report={name}"
        report.select("state", F.col("county").cast("string"), F.col("period").cast("int"), "value").write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).withColumnsRenamed({"period": "date", "value": "count"})

    days = write("day", _report(counts.daily_counts(messages), "county", "date", "count"))
    months = write("month", _report(counts.months_from_days(days), "county", "date", "count"))
    write("year", _report(periods.yearly_growth(months), "county", "year", "count"))
    write("senders", _report(people.distinct_senders_per_day(messages), "county", "date", "senders"))
    write("text", _report(counts.county_counts(messages), "county", none, "count"))
    hours = profiles.weekday_hour_profile(messages)
    write("hour", _report(hours, none, F.col("weekday") * 100 + F.col("hour"), "count"))


def reports_from_typed_copy(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the history reports from a typed copy, decoding only files it lacks."""
    root = root or new_work_dir(spark, "reports")
    write_reports(extend_typed_copy(history_lines(spark, tables_dir), f"{root}/typed"), f"{root}/reports")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports").select("report", "state", "county", "period", "value")


# Reference SQL (DuckDB dialect): each report is the query of the same purpose over raw lines.
REPORTS_FROM_TYPED_COPY_SQL = f"""
SELECT 'day' AS report, state, county, date AS period, count AS value FROM ({DAILY_VIEW_SQL})
UNION ALL SELECT 'month', state, county, date, count FROM ({MONTHLY_VIEW_SQL})
UNION ALL SELECT 'year', state, county, year, count FROM ({YEARLY_GROWTH_SQL})
UNION ALL SELECT 'senders', state, county, date, senders FROM ({DISTINCT_SENDERS_PER_COUNTY_DAY_SQL})
UNION ALL SELECT 'text', state, county, NULL, count FROM ({COUNTY_MESSAGE_TOTALS_SQL})
UNION ALL SELECT 'hour', state, NULL, weekday * 100 + hour, count FROM ({WEEKDAY_HOUR_PROFILE_SQL})
"""
