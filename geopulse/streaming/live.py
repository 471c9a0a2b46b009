"""Live-topic jobs: per-interval counts, the live view, latest messages,
lateness, sliding windows, heavy hitters and redelivery.

Each job is a ``foreachBatch`` handler plus a reader for what it stores.
Handlers only write through ``geopulse.streaming.state``, so a replayed
micro-batch rewrites the same output instead of adding to it, and the
stream's checkpoint decides which records a batch holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.keys import epoch_micros_ntz, epoch_seconds_ntz, floor_to
from geopulse.operators.decode import classify
from geopulse.operators.profiles import latest_messages
from geopulse.streaming import state

LOCATION = ("state", "county")


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records with message columns and a reject reason."""
    return classify(records, live_sender_first=True)


def located_records(records: DataFrame) -> DataFrame:
    """Records that are JSON objects with string state and county, whatever
    their timestamp (what the arrival-time counts consult)."""
    decoded = classify(records, live_sender_first=True, extra=["is_object"])
    return decoded.filter(F.col("is_object") & F.col("state").isNotNull() & F.col("county").isNotNull()).drop("is_object")


def valid_records(records: DataFrame) -> DataFrame:
    """Records that are complete messages."""
    return decode_records(records).filter(F.col("reason").isNull()).drop("reason")


def arrival_interval(step: int = 5) -> Column:
    """Start of the arrival interval in epoch seconds."""
    return floor_to(F.unix_seconds("record_time"), step)


def event_interval(step: int = 5) -> Column:
    """Start of the event-time window in epoch seconds (message time as UTC)."""
    return floor_to(epoch_seconds_ntz("ts"), step)


def skip_empty(handler):
    """Wrap a batch handler: empty batches are skipped without writing, and
    each batch is read from the source once however often the handler
    uses it."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# Per-interval counts -------------------------------------------------------

COUNTS_SCHEMA = "interval_id bigint, state string, county string, count bigint"


def arrival_partials(batch: DataFrame, step: int = 5) -> DataFrame:
    """Messages with text per county and arrival interval in one batch."""
    return (
        located_records(batch)
        .groupBy(arrival_interval(step).alias("interval_id"), *LOCATION)
        .agg(F.count("message").alias("count"))
    )


def event_partials(batch: DataFrame, step: int = 5) -> DataFrame:
    """Messages with text per county and event-time window in one batch."""
    return (
        valid_records(batch)
        .groupBy(event_interval(step).alias("interval_id"), *LOCATION)
        .agg(F.count("message").alias("count"))
    )


def counts_handler(out: str, partials=arrival_partials):
    """Handler that logs each batch's interval counts."""
    return skip_empty(lambda batch, batch_id: state.write_batch(partials(batch), out, batch_id))


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Interval counts merged over all batches (an interval can span batches)."""
    return (
        state.read_batches(spark, out, COUNTS_SCHEMA)
        .groupBy("interval_id", *LOCATION)
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


# Live view -------------------------------------------------------------------

VIEW_SCHEMA = "state string, county string, count bigint, interval_id bigint"


def merge_live_view(view: DataFrame, partials: DataFrame) -> DataFrame:
    """Upsert per county: a newer interval replaces the row, the same interval
    adds to it (an interval split across batches), an older one is ignored."""
    newest = partials.groupBy(*LOCATION).agg(F.max(F.struct("interval_id", "count")).alias("b"))
    j = view.alias("v").join(newest, list(LOCATION), "full")
    vi, vc, bi, bc = F.col("v.interval_id"), F.col("v.count"), F.col("b.interval_id"), F.col("b.count")
    count = (
        F.when(bi.isNull(), vc)
        .when(vi.isNull() | (bi > vi), bc)
        .when(bi == vi, vc + bc)
        .otherwise(vc)
    )
    return j.select(*LOCATION, count.cast("bigint").alias("count"), F.greatest(vi, bi).alias("interval_id"))


def live_view_handler(root: str, step: int = 5):
    """Handler that keeps one row per county from its latest arrival interval."""

    store = state.VersionedState(root, VIEW_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged = merge_live_view(store.base(batch.sparkSession, batch_id), arrival_partials(batch, step))
        store.commit(merged.hint("rebalance"), batch_id)

    return skip_empty(handle)


def read_live_view(spark: SparkSession, root: str) -> DataFrame:
    return state.read_latest(spark, root, VIEW_SCHEMA)


def activity_map(view: DataFrame, codes: DataFrame, as_of: int | None = None) -> DataFrame:
    """Every coded county with its count in the latest interval, else 0.

    ``as_of`` names the interval to show (epoch seconds of its start); by
    default it is the newest interval in the view. Passing the current
    interval makes an idle stream show zeros instead of its last counts.
    """
    latest = as_of if as_of is not None else view.agg(F.max("interval_id").alias("latest")).first()["latest"]
    current = view.filter(F.col("interval_id") == F.lit(latest)).select(*LOCATION, "count")
    return codes.join(current, list(LOCATION), "left").select(
        "county_code", *LOCATION, F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


# Live traffic against the usual ----------------------------------------------


def window_partials(batch: DataFrame, size_s: int = 300) -> DataFrame:
    """All messages per county and event-time window in one batch, with or without text."""
    windows = valid_records(batch).groupBy(event_interval(size_s).alias("interval_id"), *LOCATION)
    return windows.agg(F.count(F.lit(1)).alias("count"))


def busier_than_usual(counts: DataFrame, daily: DataFrame) -> DataFrame:
    """Each county's share of a window's messages against its share of history.

    ``counts`` are merged window counts, so records that came late have raised both their
    county's count and the window's total. ``daily`` is a stored view of daily counts.
    """
    totals = counts.groupBy("interval_id").agg(F.sum("count").alias("total"))
    history = daily.groupBy(*LOCATION).agg(F.sum("count").alias("past"))
    everything = history.agg(F.sum("past").alias("all_past"))
    usual = F.coalesce(F.col("past") / F.col("all_past"), F.lit(0.0))
    share = F.col("count") / F.col("total")
    joined = counts.join(totals, "interval_id").join(history.join(F.broadcast(everything), F.lit(True)), list(LOCATION), "left")
    return joined.select(
        F.col("interval_id").alias("window_start"), *LOCATION, "count", share.alias("share"), usual.alias("usual"),
        F.when(usual > 0, share / usual).alias("lift"),
    )


# Latest messages -----------------------------------------------------------

TOP_SCHEMA = (
    "state string, county string, rank int, ts timestamp_ntz, message string, sender_id bigint, "
    "topic_partition int, record_offset bigint, record_time timestamp"
)


def _top_order() -> list[Column]:
    """Tie-breaks after message time: later arrival, higher partition, higher offset."""
    return [F.desc("record_time"), F.desc("topic_partition"), F.desc("record_offset")]


def latest_handler(root: str, n: int = 5, where: Column | None = None):
    """Handler that keeps each county's ``n`` latest messages, of all counties or those that ``where`` picks."""

    store = state.VersionedState(root, TOP_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        base = store.base(batch.sparkSession, batch_id)
        cols = ["state", "county", "ts", "message", "sender_id", "topic_partition", "record_offset", "record_time"]
        fresh = valid_records(batch).filter(F.lit(True) if where is None else where).select(*cols)
        top = latest_messages(base.select(*cols).unionByName(fresh), n, order=_top_order())
        store.commit(top.select(*[c.split()[0] for c in TOP_SCHEMA.split(", ")]), batch_id)

    return skip_empty(handle)


def read_latest_messages(spark: SparkSession, root: str) -> DataFrame:
    return state.read_latest(spark, root, TOP_SCHEMA)


# Lateness ------------------------------------------------------------------

LATE_SCHEMA = "bucket_s bigint, messages bigint, late bigint, ahead bigint, max_lag_us bigint"


def late_partials(batch: DataFrame, bucket_s: int = 300, late_s: int = 60) -> DataFrame:
    lag_us = F.unix_micros("record_time") - epoch_micros_ntz("ts")
    m = valid_records(batch).withColumn("lag_us", lag_us)
    return m.groupBy(floor_to(F.unix_seconds("record_time"), bucket_s).alias("bucket_s")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lag_us") > late_s * 1_000_000).alias("late"),
        F.count_if(F.col("lag_us") < 0).alias("ahead"),
        F.max("lag_us").alias("max_lag_us"),
    )


def late_handler(out: str):
    return skip_empty(lambda batch, batch_id: state.write_batch(late_partials(batch), out, batch_id))


def read_late_report(spark: SparkSession, out: str) -> DataFrame:
    return (
        state.read_batches(spark, out, LATE_SCHEMA)
        .groupBy("bucket_s")
        .agg(
            F.sum("messages").cast("bigint").alias("messages"),
            F.sum("late").cast("bigint").alias("late"),
            F.sum("ahead").cast("bigint").alias("ahead"),
            F.max("max_lag_us").alias("max_lag_us"),
        )
        .select(
            F.timestamp_seconds("bucket_s").alias("bucket_start"),
            "messages",
            "late",
            "ahead",
            F.floor(F.col("max_lag_us") / 1_000_000).cast("bigint").alias("max_lag_s"),
        )
    )


# Sliding windows -----------------------------------------------------------

SLIDING_SCHEMA = "window_start bigint, state string, count bigint"


def sliding_partials(batch: DataFrame, size_s: int = 60, slide_s: int = 5) -> DataFrame:
    """Per state, messages in every [s, s + size) window with s a multiple of
    ``slide_s``; each message lands in size/slide windows."""
    last = floor_to(epoch_seconds_ntz("ts"), slide_s)
    starts = F.sequence(last - (size_s - slide_s), last, F.lit(slide_s).cast("bigint"))
    return (
        valid_records(batch)
        .select("state", F.explode(starts).alias("window_start"))
        .groupBy("window_start", "state")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def sliding_handler(out: str, size_s: int = 60, slide_s: int = 5):
    return skip_empty(lambda batch, batch_id: state.write_batch(sliding_partials(batch, size_s, slide_s), out, batch_id))


def read_sliding(spark: SparkSession, out: str) -> DataFrame:
    return (
        state.read_batches(spark, out, SLIDING_SCHEMA)
        .groupBy("window_start", "state")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


# Redelivery ----------------------------------------------------------------

SEEN_SCHEMA = (
    "value string, first struct<record_time: timestamp, topic_partition: int, record_offset: bigint>, copies bigint"
)


def seen_partials(batch: DataFrame) -> DataFrame:
    """Per payload in one batch: its earliest record and number of copies."""
    return batch.groupBy("value").agg(
        F.min(F.struct("record_time", "topic_partition", "record_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )


def seen_handler(out: str):
    return skip_empty(lambda batch, batch_id: state.write_batch(seen_partials(batch), out, batch_id))


def read_first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct payload: its first delivery and its copies."""
    merged = (
        state.read_batches(spark, out, SEEN_SCHEMA)
        .groupBy("value")
        .agg(F.min("first").alias("first"), F.sum("copies").cast("bigint").alias("copies"))
    )
    return merged.select("value", "first.topic_partition", "first.record_offset", "copies")


# Heavy hitters -------------------------------------------------------------

HITTER_SCHEMA = "kind string, state string, county string, est bigint"


def merge_summary(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact batch counts into a Misra-Gries summary of ``capacity``
    counters: add, then subtract the (capacity+1)-th largest count from all
    and keep the positive ones. The error stays below total / (capacity+1)."""
    combined = (
        summary.filter(F.col("kind") == "counter")
        .select(*LOCATION, F.col("est").alias("c"))
        .unionByName(counts.select(*LOCATION, F.col("c")))
        .groupBy(*LOCATION)
        .agg(F.sum("c").alias("c"))
    )
    top = combined.orderBy(F.desc("c")).limit(capacity + 1).select("c").collect()
    cut = int(top[-1]["c"]) if len(top) > capacity else 0
    counters = combined.select(F.lit("counter").alias("kind"), *LOCATION, (F.col("c") - F.lit(cut)).alias("est"))
    return counters.filter(F.col("est") > 0)


def hitters_handler(root: str, capacity: int = 2000):
    store = state.VersionedState(root, HITTER_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = store.base(spark, batch_id)
        counts = valid_records(batch).groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("c")).persist()
        total = base.filter(F.col("kind") == "total").select(F.sum("est")).first()[0] or 0
        total += counts.select(F.sum("c")).first()[0] or 0
        total_row = spark.createDataFrame([("total", None, None, int(total))], HITTER_SCHEMA)
        merged = merge_summary(base, counts, capacity).unionByName(total_row)
        store.commit(merged.repartition(1), batch_id)  # at most ``capacity`` counters
        counts.unpersist()

    return skip_empty(handle)


def read_heavy_hitters(spark: SparkSession, root: str, share: float = 0.0095) -> DataFrame:
    """Counties whose estimated count reaches ``share`` of all messages."""
    summary = state.read_latest(spark, root, HITTER_SCHEMA)
    total = summary.filter(F.col("kind") == "total").select(F.sum("est")).first()[0] or 0
    return summary.filter((F.col("kind") == "counter") & (F.col("est") >= F.lit(share * total))).select(
        *LOCATION, "est"
    )
