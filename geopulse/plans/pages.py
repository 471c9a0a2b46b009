"""One stored page for each county code, with everything the web server shows of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, time_key
from geopulse.operators import views
from geopulse.plans.history import rebuilt_store
from geopulse.plans.live import run_batches
from geopulse.session import new_work_dir, table_path
from geopulse.sources.topic import read_record_stream
from geopulse.streaming import live

#: Pages are dealt over this many folders, of which a reader opens one.
FOLDERS = 64
PAGE_SCHEMA = (
    "county_code string, state string, county string, map_count bigint, "
    "latest array<struct<date: int, time: int, message: string, sender_id: bigint>>, "
    "months array<struct<date: int, count: bigint>>, days array<struct<date: int, count: bigint>>"
)


def _folder(code: Column) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(FOLDERS)).cast("int")


def write_pages(counts: DataFrame, live_view: DataFrame, latest: DataFrame, codes: DataFrame, out: str) -> None:
    """Build every county's page from stored views and write them to ``out``.

    ``counts`` is a view store, ``live_view`` and ``latest`` are what the live jobs keep. A page
    holds at most a county's days, so no list grows with the number of messages.
    """
    place = ["state", "county"]

    def series(grain: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("grain") == grain, F.struct("date", "count"))))

    coded = codes.select(*place).distinct()
    counted = counts.join(coded, place, "left_semi").groupBy(*place).agg(series("month").alias("months"), series("day").alias("days"))
    said = F.struct("rank", day_key("ts").alias("date"), time_key("ts").alias("time"), "message", "sender_id")
    lists = latest.join(coded, place, "left_semi").groupBy(*place).agg(F.sort_array(F.collect_list(said)).alias("ranked"))
    fields = ("date", "time", "message", "sender_id")
    newest = F.transform("ranked", lambda m: F.struct(*(m[f].alias(f) for f in fields))).alias("latest")
    shown = live.activity_map(live_view, codes).withColumnRenamed("count", "map_count")
    pages = shown.join(lists.select(*place, newest), place, "left").join(counted, place, "left")
    filled = [F.coalesce(c, F.array()).alias(c) for c in ("latest", "months", "days")]
    page = pages.select("county_code", *place, "map_count", *filled, _folder(F.col("county_code")).alias("folder"))
    page.repartition("folder").sortWithinPartitions("folder", "county_code").write.mode("overwrite").partitionBy("folder").parquet(out)


def read_pages(spark: SparkSession, out: str) -> DataFrame:
    """Every stored page."""
    return spark.read.schema(PAGE_SCHEMA + ", folder int").parquet(out).drop("folder")


def read_page(spark: SparkSession, out: str, code: str) -> DataFrame:
    """The page of one county code; only its folder is opened."""
    pages = spark.read.schema(PAGE_SCHEMA + ", folder int").parquet(out)
    return pages.filter((F.col("folder") == _folder(F.lit(code))) & (F.col("county_code") == code)).drop("folder")


def county_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily, monthly, live and latest-messages views and build every county's page from them."""
    work, store = new_work_dir(spark, "county_pages"), rebuilt_store(spark, tables_dir)
    handlers = [live.live_view_handler(f"{work}/live"), live.latest_handler(f"{work}/latest")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        for handler in handlers:
            handler(batch, batch_id)

    run_batches(spark, read_record_stream(spark, table_path(tables_dir, "stream_records")), handle, work)
    codes = spark.read.parquet(table_path(tables_dir, "county_codes")).select("county_code", "state", "county")
    live_view, latest = live.read_live_view(spark, f"{work}/live"), live.read_latest_messages(spark, f"{work}/latest")
    write_pages(views.read_store(spark, store), live_view, latest, codes, f"{work}/pages")
    return read_pages(spark, f"{work}/pages")
