"""Sender and user analytics.

Messages are first reduced to one row per (key, sender) with partial
aggregation, and only those reduced rows meet the users table. A sender who
writes a large share of all messages therefore costs one row per county,
not one per message, in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, epoch_seconds_ntz
from geopulse.session import checkpoint_root, new_work_dir

LOCATION = ("state", "county")


def distinct_senders_per_day(messages: DataFrame) -> DataFrame:
    """Exact distinct non-null senders and all messages per county and day."""
    per_sender = messages.groupBy(*LOCATION, day_key("ts").alias("date"), "sender_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_sender.groupBy(*LOCATION, "date").agg(
        F.count("sender_id").alias("senders"), F.sum("n").cast("bigint").alias("messages")
    )


def top_senders(messages: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most active non-null senders per county, ties to the smaller id."""
    per_sender = (
        messages.filter(F.col("sender_id").isNotNull())
        .groupBy(*LOCATION, "sender_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    w = Window.partitionBy(*LOCATION).orderBy(F.desc("messages"), "sender_id")
    return (
        per_sender.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select(*LOCATION, "rank", "sender_id", "messages")
    )


def sender_activity(messages: DataFrame, users: DataFrame) -> DataFrame:
    """First and last message, count and counties reached per sender, with name."""
    per_county = (
        messages.filter(F.col("sender_id").isNotNull())
        .groupBy("sender_id", *LOCATION)
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    )
    per_sender = per_county.groupBy("sender_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("counties"),
    )
    names = users.select(F.col("user_id").alias("sender_id"), "name")
    return per_sender.join(names, "sender_id", "left")


def away_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Per county: messages, messages by senders with a known home, and those
    whose home county is another one."""
    per_sender = messages.groupBy(*LOCATION, "sender_id").agg(F.count(F.lit(1)).alias("n"))
    homes = users.select(
        F.col("user_id").alias("sender_id"), F.col("state").alias("home_state"), F.col("county").alias("home_county")
    )
    joined = per_sender.join(homes, "sender_id", "left")
    known = F.col("home_state").isNotNull() & F.col("home_county").isNotNull()
    away = known & ~((F.col("home_state") == F.col("state")) & (F.col("home_county") == F.col("county")))
    out = joined.groupBy(*LOCATION).agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).cast("bigint").alias("known"),
        F.sum(F.when(away, F.col("n")).otherwise(0)).cast("bigint").alias("away"),
    )
    return out.withColumn(
        "away_share", F.when(F.col("known") > 0, F.col("away") / F.col("known"))
    )


def unknown_users(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Creator and sender ids that match no user, with their message counts."""
    roles = messages.select(
        F.inline(
            F.array(
                F.struct(F.lit("creator").alias("role"), F.col("creator_id").alias("id")),
                F.struct(F.lit("sender").alias("role"), F.col("sender_id").alias("id")),
            )
        )
    )
    counted = roles.filter(F.col("id").isNotNull()).groupBy("role", "id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counted.join(users.select(F.col("user_id").alias("id")), "id", "left_anti").select(
        "role", "id", "messages"
    )


def sender_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per sender, split by more than ``gap_minutes`` of quiet.

    Skew-safe and single-pass: messages are first reduced to one row per
    (sender, second) carrying the message count and the set of counties of
    that second, so one sender's ordered work per day is bounded by 86,400
    rows however many messages they send. Each day is ordered on its own; a
    small per-day summary carries the previous day's last time and open
    session across day boundaries.
    """
    gap = gap_minutes * 60
    m = messages.filter(F.col("sender_id").isNotNull()).withColumn("sec", epoch_seconds_ntz("ts"))
    secs = m.groupBy("sender_id", F.floor(F.col("sec") / 86400).alias("day"), "sec").agg(
        F.min("ts").alias("ts"),
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.struct(*LOCATION)).alias("places"),
    )
    in_day = Window.partitionBy("sender_id", "day").orderBy("sec")
    by_day = Window.partitionBy("sender_id").orderBy("day")
    # Materialise the reduced rows once in the checkpoint folder: the steps
    # below read them twice and must not decode the messages again.
    checkpoint_root(messages.sparkSession)
    secs = secs.withColumn("prev_sec", F.lag("sec").over(in_day)).checkpoint()
    inner_start = F.col("prev_sec").isNotNull() & (F.col("sec") - F.col("prev_sec") > gap)
    # Per sender and day: does the day's first second open a session, and
    # which session is still open when the day starts (carried over days)?
    days = secs.groupBy("sender_id", "day").agg(
        F.min("sec").alias("first_sec"),
        F.max("sec").alias("last_sec"),
        F.max(F.when(inner_start, F.col("sec"))).alias("inner_last_start"),
    )
    prev_last = F.lag("last_sec").over(by_day)
    days = days.withColumn("first_new", prev_last.isNull() | (F.col("first_sec") - prev_last > gap))
    days = days.withColumn(
        "last_start", F.coalesce("inner_last_start", F.when(F.col("first_new"), F.col("first_sec")))
    )
    days = days.withColumn("carry", F.max("last_start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    # Both sides grow with the history, which the planner cannot tell from the size
    # of compressed files: without the hints it would send one of them to the driver.
    tagged = secs.join(days.select("sender_id", "day", "first_new", "carry").hint("merge"), ["sender_id", "day"])
    starts = F.when(F.col("prev_sec").isNull(), F.col("first_new")).otherwise(inner_start)
    running = F.max(F.when(starts, F.col("sec"))).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    tagged = tagged.withColumn("session", F.coalesce(running, F.col("carry")))
    spans = tagged.groupBy("sender_id", "session").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n").cast("bigint").alias("messages")
    )
    places = (
        tagged.select("sender_id", "session", F.explode("places").alias("p"))
        .groupBy("sender_id", "session", "p")
        .agg(F.count(F.lit(1)).alias("_"))
        .groupBy("sender_id", "session")
        .agg(F.count(F.lit(1)).alias("counties"))
    )
    return spans.join(places.hint("merge"), ["sender_id", "session"]).select(
        "sender_id", "start_ts", "end_ts", "messages", "counties"
    )


def missed_messages(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: what was written in their home county since they last wrote anywhere.

    No user meets single messages. A county's messages are reduced to seconds, and its
    writers to the second of their last message: whoever wrote later than a user did has
    a last message after theirs. The sums after a second are those of later days plus
    those of the rest of its day, so no window holds more than a day of one county.

    The messages are needed several times, so what is used of them is stored first.
    """
    spark = messages.sparkSession
    sent, path = messages.select(*LOCATION, "sender_id", "ts"), new_work_dir(spark, "sent_messages")
    sent.write.parquet(path)
    messages = spark.read.schema(sent.schema).parquet(path)
    senders = messages.groupBy(*LOCATION, "sender_id").agg(F.max("ts").alias("last_ts")).checkpoint()
    known = senders.filter(F.col("sender_id").isNotNull())
    wrote = known.groupBy(F.col("sender_id").alias("user_id")).agg(F.max("last_ts").alias("last_ts"))
    homes = users.filter(F.col("state").isNotNull() & F.col("county").isNotNull()).select("user_id", *LOCATION)
    never = F.lit(-(2**40))
    homes = homes.join(wrote, "user_id", "left").withColumn("second", F.coalesce(epoch_seconds_ntz("last_ts"), never))

    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    second = epoch_seconds_ntz("ts").alias("second")
    moments = messages.select(*LOCATION, second, one.alias("missed"), none.alias("writers"))
    moments = moments.unionByName(known.select(*LOCATION, epoch_seconds_ntz("last_ts").alias("second"), none.alias("missed"), one.alias("writers")))
    moments = moments.unionByName(homes.select(*LOCATION, "second", none.alias("missed"), none.alias("writers")))
    sums = [F.sum(c).alias(c) for c in ("missed", "writers")]
    moments = moments.groupBy(*LOCATION, "second").agg(*sums).withColumn("day", F.floor(F.col("second") / 86400))
    days = moments.groupBy(*LOCATION, "day").agg(*sums)
    later = Window.partitionBy(*LOCATION).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*LOCATION, "day", *(F.coalesce(F.sum(c).over(later), none).alias(f"{c}_later") for c in ("missed", "writers")))
    rest = Window.partitionBy(*LOCATION, "day").orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, -1)
    after = moments.select(*LOCATION, "day", "second", *(F.coalesce(F.sum(c).over(rest), none).alias(c) for c in ("missed", "writers")))
    after = after.join(days.hint("merge"), [*LOCATION, "day"]).select(*LOCATION, "second", *((F.col(c) + F.col(f"{c}_later")).alias(c) for c in ("missed", "writers")))

    newest = senders.groupBy(*LOCATION).agg(F.max("last_ts").alias("newest_ts"))
    found = homes.join(after.filter("missed > 0"), [*LOCATION, "second"]).join(newest, list(LOCATION))
    return found.select("user_id", "last_ts", "missed", "writers", "newest_ts")
