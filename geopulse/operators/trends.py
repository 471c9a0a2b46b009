"""Words of messages per month, the days that they name, and how long senders stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.keys import day_key, month_key, previous_month_key

#: Letters, combining marks, decimal digits and apostrophes; a word holds a letter or digit.
WORD = r"[\p{L}\p{M}\p{Nd}']+"
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.filter(found, lambda w: w.rlike(LETTER_OR_DIGIT)))


def word_trends(messages: DataFrame) -> DataFrame:
    """Per month and word: the messages that hold it, their share of all with text, and the change.

    Words are counted in each task before they meet, so common ones cost little. The
    share of the month before is 0 if it has texts without the word, and null if it
    has no texts.
    """
    texts = messages.filter(F.col("message").isNotNull()).select(month_key("ts").alias("month"), "message")
    totals = texts.groupBy("month").agg(F.count(F.lit(1)).alias("texts"))
    before = totals.select(F.col("month").alias("last_month"), F.col("texts").alias("last_texts"))
    months = totals.join(before, previous_month_key("month") == F.col("last_month"), "left").drop("last_month")
    counted = texts.select("month", F.explode(words(F.col("message"))).alias("word")).groupBy("month", "word").agg(F.count(F.lit(1)).alias("messages"))
    by_month = Window.partitionBy("word").orderBy("month")
    last = F.when(F.lag("month").over(by_month) == previous_month_key("month"), F.lag("messages").over(by_month))
    shares = counted.withColumn("last", F.coalesce(last, F.lit(0))).join(months, "month")
    share, prev = F.col("messages") / F.col("texts"), F.col("last") / F.col("last_texts")
    return shares.select("month", "word", "messages", share.alias("share"), prev.alias("prev_share"), (share - prev).alias("change"))


def sender_retention(messages: DataFrame) -> DataFrame:
    """Per month of a sender's first message: how many still write in each later month.

    A sender is reduced to the set of months with a message before senders meet, so
    the cost does not depend on how much one writes.
    """
    number = F.year("ts") * 12 + F.month("ts") - 1
    senders = messages.filter(F.col("sender_id").isNotNull()).groupBy("sender_id").agg(F.collect_set(number).alias("months"))
    first = F.array_min("months").alias("first")
    active = senders.select(first, F.explode("months").alias("number")).groupBy("first", "number").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.filter("first = number").select("first", F.col("active").alias("size"))
    year, month = F.floor(F.col("first") / 12), F.col("first") % 12 + 1
    return active.join(sizes, "first").select(
        (year * 100 + month).cast("int").alias("cohort"),
        (F.col("number") - F.col("first")).alias("month_no"),
        "size",
        "active",
        (F.col("active") / F.col("size")).alias("share"),
    )


def named_days(text: Column, ts: Column) -> Column:
    """The different days that a text of time ``ts`` names: today, tomorrow, or the next such weekday.

    Only texts that hold such a name are split into words, and each only once: an
    expression named several times in a generator would be computed as often.
    """
    day = F.to_date(ts)
    ahead = {"today": F.lit(0), "tomorrow": F.lit(1)}
    ahead |= {name: F.pmod(F.lit(i) - F.weekday(day), F.lit(7)) for i, name in enumerate(WEEKDAYS)}

    def named(found: Column) -> Column:
        days = [F.when(F.array_contains(found, name), F.date_add(day, days)) for name, days in ahead.items()]
        return F.array_distinct(F.array_compact(F.array(*days)))

    found = F.when(F.lower(text).rlike("|".join(ahead)), words(text))
    return F.transform(F.array(found), named)[0]


def meetup_calendar(messages: DataFrame) -> DataFrame:
    """Per county and day: the messages that name the day, and their different senders."""
    named = messages.filter(F.col("message").isNotNull()).withColumn("day", F.explode(named_days(F.col("message"), F.col("ts"))))
    per_sender = named.groupBy("state", "county", day_key("day").alias("date"), "sender_id").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.groupBy("state", "county", "date").agg(F.sum("n").alias("messages"), F.count("sender_id").alias("senders"))
