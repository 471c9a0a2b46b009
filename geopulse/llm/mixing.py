"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words. Whole epochs of a source come first; the
rest of its target is a weighted sample: every document draws an exponential
key scaled by its quality weight, and documents are taken in key order until
the words are used up. The document on the edge gives only its first words.

Keys fall into fixed ranges whose words are summed first, so that only the one
range of each source in which the target ends is sorted, however large the
source is. Documents with null or empty texts have no words and take no part;
a null source is a source of its own and comes last. Repeated rows are
separate documents. The draw depends on ``doc_id`` and ``seed`` only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.llm.tables import WORD, read, stored

RANGES = 1024


def source_targets(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source from ``(source, source_size)``.

    Sources in code-point order take the weights of ``cycle`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source; what
    is cut off is shared again by weight. Sources are visited by how soon they
    reach that limit, which settles the level of all others in one pass.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(cycle)
    s = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (turn + 1).cast("int")).cast("double"))
    s = s.withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy(F.lit(0))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(order), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    s = s.withColumn("level", left / weights)
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    s = s.withColumn("level", F.max(free).over(everything))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return s.select("source", "source_size", target.alias("target"))


def typical_words(size: Column, text: Column) -> Column:
    """A plain quality weight: full for texts whose words have usual lengths, half for others."""
    return F.when(F.octet_length(text).between(4 * size, 12 * size), 1.0).otherwise(0.5)


def mix(docs: DataFrame, seed: int = 7, quality=typical_words, carry: list[str] | None = None, **targets) -> DataFrame:
    """One row per document: ``doc`` (its columns named in ``carry``), ``size``, ``source_size``, ``target``, ``taken``.

    ``quality(size, text)`` gives the weight of a document in the sample.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c] for c in carry or docs.columns]).alias("doc"),
        F.col("doc_id").alias("id"),
        "source",
        text.alias("text"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
    )
    chance = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = rows.withColumn("key", -F.log(chance) / quality(F.col("size"), F.col("text"))).drop("text")
    rows = rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int"))
    if carry:
        rows = stored(rows, "mix_rows")
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix_ranges")
    goals = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = goals.withColumn("epochs", epochs).withColumn("rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    filled = ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    goals = goals.withColumnRenamed("source", "of")
    filled = filled.join(goals, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    filled = filled.withColumnsRenamed({"source": "of", "range": "in"})
    rows = rows.join(filled, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))).drop("of", "in")
    edge = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
    ordered = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.filter(edge).withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(ordered), F.lit(0)))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    whole = rows.filter(~edge).withColumn("part", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    return inside.withColumn("part", part).unionByName(whole).select(
        "doc", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    A document of which at least half the words are taken in its last turn is
    repeated whole; otherwise that turn is left out.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mix(docs, **options).withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mix(read(spark, tables_dir, "documents"), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", F.col("target"), F.col("taken").cast("long").alias("taken"))
