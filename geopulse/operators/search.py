"""A stored word index over messages, and searches answered from it.

The index has one entry per message and word, dealt to ``BUCKETS`` folders by word and
sorted within them, so a search reads only the entries of its own words. Messages are
stored beside it by month, and only the months of the matches to show are read. New files
are added as one more version; a run that stops before its file list is written is
overwritten by the next one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.keys import month_key
from geopulse.operators.decode import classify, valid_messages
from geopulse.operators.trends import words
from geopulse.streaming import state

BUCKETS = 64
SHOWN = ("ts", "state", "county", "sender_id", "message")
MESSAGES_SCHEMA = "id bigint, ts timestamp_ntz, state string, county string, sender_id bigint, message string, version int, month int"
WORDS_SCHEMA = "word string, id bigint, ts timestamp_ntz, version int, bucket int"


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def extend_index(lines: DataFrame, index: str) -> int | None:
    """Index the messages of files that the index lacks; returns its newest version."""
    spark = lines.sparkSession
    done = state.committed_versions(spark, f"{index}/files")
    if done:
        known = spark.read.schema("file_path string").parquet(*(f"{index}/files/version={v}" for v in done))
        lines = lines.join(known, "file_path", "left_anti")
    files = lines.select("file_path").distinct()
    if files.isEmpty():
        return done[-1] if done else None
    version = done[-1] + 1 if done else 0
    texts = valid_messages(classify(lines)).filter(F.col("message").isNotNull())
    texts = texts.select(F.monotonically_increasing_id().alias("id"), *SHOWN, month_key("ts").alias("month"))
    texts.write.mode("overwrite").partitionBy("month").parquet(f"{index}/messages/version={version}")
    # Entries are made from the stored messages, whose ids no longer change.
    stored = _read(spark, f"{index}/messages", MESSAGES_SCHEMA, [version])
    entries = stored.select(F.explode(words(F.col("message"))).alias("word"), "id", "ts").withColumn("bucket", _bucket(F.col("word")))
    entries = entries.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
    entries.write.mode("overwrite").partitionBy("bucket").parquet(f"{index}/words/version={version}")
    state.write_version(files, f"{index}/files", version)
    return version


def _read(spark: SparkSession, root: str, schema: str, versions: list[int]) -> DataFrame:
    return spark.read.schema(schema).parquet(root).filter(F.col("version").isin(versions))


def search_messages(spark: SparkSession, index: str, searches: Iterable[str], n: int = 10) -> DataFrame:
    """The ``n`` newest messages that hold all words of each search, with ties, and the number of all matches.

    Case, order and punctuation between words do not matter. A search without words finds nothing.
    """
    versions = state.committed_versions(spark, f"{index}/files")
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").withColumn("words", words(F.col("search")))
    terms = asked.select("search", F.size("words").alias("needed"), F.explode("words").alias("word"))
    wanted = [r["word"] for r in terms.select("word").distinct().collect()]  # as many as the caller typed
    if not versions or not wanted:
        return spark.createDataFrame([], "search string, hits bigint, rank int, ts timestamp_ntz, state string, county string, sender_id bigint, message string")
    buckets = [r[0] for r in terms.select(_bucket(F.col("word"))).distinct().collect()]
    entries = _read(spark, f"{index}/words", WORDS_SCHEMA, versions).filter(F.col("bucket").isin(buckets) & F.col("word").isin(wanted))
    found = entries.join(F.broadcast(terms), "word").groupBy("search", "needed", "version", "id", "ts").agg(F.count(F.lit(1)).alias("held"))
    found = found.filter("held = needed")
    hits = found.groupBy("search").agg(F.count(F.lit(1)).alias("hits"))
    newest = found.withColumn("rank", F.rank().over(Window.partitionBy("search").orderBy(F.desc("ts")))).filter(F.col("rank") <= n)
    newest = newest.select("search", "rank", "version", "id", month_key("ts").alias("month"))
    messages = _read(spark, f"{index}/messages", MESSAGES_SCHEMA, versions)
    shown = messages.join(newest, ["version", "month", "id"]).join(hits, "search")
    return shown.select("search", "hits", F.col("rank").cast("int").alias("rank"), *SHOWN)
