"""Jobs on the county dimension and the chart and map API queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.operators import counties as K
from geopulse.operators.counts import daily_counts, monthly_counts
from geopulse.plans.history import CLASSIFIED_LINES_SQL, history_messages
from geopulse.session import checkpoint_root, table_path

DEFAULT_CODE = "us-ca-001"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def county_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weight per county from the labor-force report."""
    return K.county_weights(_table(spark, tables_dir, "county_report"))


def county_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County weights with their county codes."""
    return K.county_dimension(county_weights(spark, tables_dir), _table(spark, tables_dir, "county_codes"))


def messages_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly messages per 1,000 of each county's labor force."""
    monthly = monthly_counts(history_messages(spark, tables_dir))
    checkpoint_root(spark)
    return K.messages_per_capita(monthly.checkpoint(), _table(spark, tables_dir, "county_report"))


def weighted_county_sample(
    spark: SparkSession, tables_dir: str, n: int = 1_000_000, seed: int = 11
) -> DataFrame:
    """n rows, each with a county drawn in proportion to its weight."""
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    return K.weighted_sample(rows, county_weights(spark, tables_dir), seed).select("row_id", "state", "county")


def county_series(view: DataFrame, codes: DataFrame, code: str) -> DataFrame:
    """One county's rows of a stored daily or monthly view, numbered in date
    order (the chart query; the view stays sparse)."""
    return _in_date_order(K.for_county(view, codes, code))


def _in_date_order(picked: DataFrame) -> DataFrame:
    w = Window.partitionBy("state", "county").orderBy("date")
    return picked.select(F.row_number().over(w).cast("int").alias("position"), "date", "count")


def _county_messages(spark: SparkSession, tables_dir: str, code: str) -> DataFrame:
    return K.for_county(history_messages(spark, tables_dir), _table(spark, tables_dir, "county_codes"), code)


def county_series_day(spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """One county's daily counts in date order, for the chart, counted from its history alone."""
    return _in_date_order(daily_counts(_county_messages(spark, tables_dir, code)))


def county_series_month(spark: SparkSession, tables_dir: str, code: str = DEFAULT_CODE) -> DataFrame:
    """One county's monthly counts in date order, for the chart, counted from its history alone."""
    return _in_date_order(monthly_counts(_county_messages(spark, tables_dir, code)))


# Reference SQL (DuckDB dialect).
COUNTY_WEIGHTS_SQL = """
WITH f AS (SELECT string_split(line, '|') AS f FROM county_report),
b AS (
  SELECT trim(f[4]) AS title, replace(trim(f[6]), ',', '') AS n FROM f WHERE len(f) >= 6
),
n AS (SELECT title, n::BIGINT AS n FROM b WHERE regexp_full_match(n, '[0-9]+')),
p AS (
  SELECT CASE WHEN strpos(title, ',') > 0 THEN trim(split_part(title, ',', 2)) ELSE 'DC' END AS state,
         CASE WHEN strpos(title, ',') > 0 THEN trim(split_part(title, ',', 1)) ELSE title END AS county,
         greatest(n // 1000, 1) AS w
  FROM n
)
SELECT state, county, sum(w)::BIGINT AS weight FROM p GROUP BY ALL
"""

COUNTY_DIMENSION_SQL = """
WITH w AS (""" + COUNTY_WEIGHTS_SQL + """)
SELECT w.state, w.county, w.weight, c.county_code FROM w
LEFT JOIN county_codes c ON c.state = w.state AND c.county = w.county
"""

COUNTY_SERIES_DAY_SQL = CLASSIFIED_LINES_SQL + """
SELECT (row_number() OVER (ORDER BY d.date))::INT AS position, d.date, d.count
FROM daily d JOIN county_codes c ON c.state = d.state AND c.county = d.county
WHERE c.county_code = 'us-ca-001'
"""

COUNTY_SERIES_MONTH_SQL = CLASSIFIED_LINES_SQL + """
SELECT (row_number() OVER (ORDER BY d.date))::INT AS position, d.date, d.count
FROM monthly d JOIN county_codes c ON c.state = d.state AND c.county = d.county
WHERE c.county_code = 'us-ca-001'
"""

MESSAGES_PER_CAPITA_SQL = CLASSIFIED_LINES_SQL + """
, split AS (SELECT string_split(line, '|') AS f FROM county_report),
body AS (SELECT trim(f[4]) AS title, trim(f[5]) AS period, replace(trim(f[6]), ',', '') AS n FROM split WHERE len(f) >= 6),
figures AS (
  SELECT DISTINCT CASE WHEN strpos(title, ',') > 0 THEN trim(split_part(title, ',', 2)) ELSE 'DC' END AS state,
    CASE WHEN strpos(title, ',') > 0 THEN trim(split_part(title, ',', 1)) ELSE title END AS county, period, n::BIGINT AS n
  FROM body WHERE regexp_full_match(n, '[0-9]+')
),
force AS (SELECT state, county, avg(n) AS labor_force FROM figures GROUP BY ALL)
SELECT f.state, f.county, t.date, coalesce(m.count, 0)::BIGINT AS count, labor_force,
  CASE WHEN labor_force <> 0 THEN 1000 * coalesce(m.count, 0) / labor_force END AS rate
FROM force f CROSS JOIN (SELECT DISTINCT date FROM monthly) t
LEFT JOIN monthly m ON m.state = f.state AND m.county = f.county AND m.date = t.date
"""
