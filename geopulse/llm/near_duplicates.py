"""Near-duplicate documents by HyperMinHash.

A document is the set of its ``WORDS``-word shingles, A-Z in lower case. Its sketch
has ``BUCKETS`` registers: a shingle's hash picks a bucket, and the smallest hash
of each bucket is kept as a count of leading zeros with ten mantissa bits. A bucket
that stays empty takes the smallest of all shingles by a hash of its own, so that
the registers of short documents differ independently too. Documents that agree in
the four registers of any of 32 bands are candidates. The share of equal registers,
corrected for chance collisions, rules out most candidates; the rest are confirmed
on full sets. A pair of similarity 0.8 is missed with a chance below two in a
million, whatever the length of the documents.

Documents with equal sets form one class and only its first document is compared.
In each band bucket all members are compared with the first one. Where more members
than a block holds are not linked to it, the first of those is compared with the rest,
and so on while that links a fair share of them. Members outside the largest group of
their bucket are then compared with all others in blocks, and one link between two
groups is enough: every link found by the bands counts, and pairs within the largest
group are never listed.

Texts of fewer words are one shingle; null and empty texts are linked with nothing.
``doc_id`` identifies documents; rows that repeat an id share a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.filters import broadcast_filter, in_several, passes
from geopulse.llm.tables import read, stored, utf8
from geopulse.llm.words import Piece, mixed, pieces, run_hashes
from geopulse.operators.graph import connected_components
from geopulse.session import checkpoint_root

BUCKETS = 128
BANDS = 32
MANTISSA = 10
#: Chance that the smallest hashes of two different buckets look the same.
COLLISION = 2.0**-MANTISSA / 3
#: Estimates have a standard error of 0.035 at similarity 0.8; this many of them are allowed for.
ERRORS = 5
#: Documents of a bucket that are compared together.
BLOCK_SETS = 512
#: Another first member is tried while it links one in this many of the members left over.
WORTHWHILE = 8
#: Parts that the members of one bucket are dealt to when they are looked up.
PARTS = 64
_SALT = np.uint64(0xA0761D6478BD642F)
#: Gives each bucket a hash of its own for sets that leave it empty.
_OWN = mixed(np.arange(1, BUCKETS + 1, dtype=np.uint64) * _SALT)[:, None]


def shingle_sets(piece: Piece, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each document."""
    words = piece.words(lower=True)
    runs, out = run_hashes(words.hashes, size), []
    for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        short = 0 < high - low < size
        out.append(run_hashes(words.hashes[low:high], high - low) if short else np.unique(runs[low : max(low, high - size + 1)]))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set of hashes."""
    if not len(shingles):
        return np.zeros(BUCKETS, np.uint16)
    shift = BUCKETS.bit_length() - 1
    bucket = (shingles >> np.uint64(64 - shift)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    rest = np.empty(BUCKETS, np.uint64)
    rest[bucket[first]] = shingles[first] << np.uint64(shift)
    empty = np.ones(BUCKETS, bool)
    empty[bucket[first]] = False
    rest[empty] = mixed(shingles ^ _OWN[empty]).min(axis=1)
    rest |= np.uint64(1)
    zeros = (64 - np.frexp(rest.astype(np.float64))[1]).clip(0).astype(np.uint64)
    mantissa = ((rest << zeros) << np.uint64(1)) >> np.uint64(64 - MANTISSA)
    return ((zeros << np.uint64(MANTISSA)) | mantissa).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sketches, row by row, without chance collisions."""
    return ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One hash for each document and band of registers."""
    parts = sketches.reshape(len(sketches), -1, BANDS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _SALT, (len(sketches), BANDS))
    for i in range(parts.shape[1]):
        key = mixed(key + parts[:, i] * _SALT)
    return key


def _matrix(column: pa.Array, kind=np.uint16) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, a, b, registers``; ``a`` and ``b`` together identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                sets = shingle_sets(piece, size)
                sums = [[int(mixed(s ^ salt).sum(dtype=np.uint64).view(np.int64)) for s in sets] for salt in (np.uint64(0), _SALT)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece.first : piece.last], pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), pa.array([registers(s).tobytes() for s in sets])],
                    names=["doc_id", "n_shingles", "a", "b", "registers"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_shingles long, a long, b long, registers binary")


def _band_rows(classes: DataFrame, shared=None) -> DataFrame:
    """``hash, doc_id, n_shingles`` for every band, or for those in a filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(_matrix(batch.column("registers"))).ravel()
                use = np.flatnonzero(passes(shared.value, keys)) if shared else np.arange(len(keys))
                row = use // BANDS
                columns = [pa.array(keys[use].view(np.int64))] + [pa.array(batch.column(c).to_numpy()[row]) for c in ("doc_id", "n_shingles")]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "doc_id", "n_shingles"])

    return classes.select("doc_id", "n_shingles", "registers").mapInArrow(run, "hash long, doc_id long, n_shingles long")


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` of the documents whose ids are given."""
    wanted = broadcast_filter(ids.select(F.xxhash64("doc_id").alias("hash")), "hash")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column("hash").to_numpy().view(np.uint64))))
            for piece in pieces(batch.column("text")):
                sets = [s.tobytes() for s in shingle_sets(piece, size)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[piece.first : piece.last], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text")).withColumn("hash", F.xxhash64("doc_id"))
    return texts.mapInArrow(run, "doc_id long, shingles binary")


def _both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs with a column of both documents, as ``left`` and ``right``."""
    left = table.select(F.col("doc_id").alias("one"), F.col(column).alias("left"))
    right = table.select(F.col("doc_id").alias("two"), F.col(column).alias("right"))
    return pairs.select("one", "two").join(left, "one").join(right, "two")


def _confirm(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs that reach the similarity: by estimate first, then on full sets."""
    least = percent / 100
    least -= ERRORS * (least * (1 - least) / BUCKETS) ** 0.5

    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = estimate(_matrix(batch.column("left")), _matrix(batch.column("right"))) >= least
                yield batch.select(["one", "two"]).filter(pa.array(near))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left"), batch.column("right"), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["one", "two"]).filter(pa.array(keep, pa.bool_()))

    likely = stored(_both(pairs, classes, "registers").select("one", "two", "left", "right").mapInArrow(plausible, "one long, two long"), "likely_pairs")
    return stored(_both(likely, sets, "shingles").select("one", "two", "left", "right").mapInArrow(exact, "one long, two long"), "confirmed_pairs", batch_rows=500)


def _links_between(labels: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """One link, if there is any, for each pair of labels: rows of two labels."""
    sizes = np.array([len(x) for x in sets])
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, wanted = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[wanted], (np.cumsum(times > 1) - 1)[column[wanted]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int((times > 1).sum()), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[part], column[part] - low] = 1
        common += holds @ holds.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes - common)
    one, two = np.nonzero(alike & (labels[:, None] < labels))
    return np.unique(np.column_stack([labels[one], labels[two]]), axis=0)


def _with_bucket(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join members (``one``, ``two``) with facts on some buckets (``one``); no bucket goes to one task."""
    members = members.withColumn("part", F.pmod(F.xxhash64("two"), F.lit(PARTS)).cast("int"))
    buckets = buckets.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return members.join(buckets, ["one", "part"]).drop("part")


def _more_hubs(around: DataFrame, links: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``links`` with those to further first members of large buckets.

    ``around`` has the first document of each bucket (``one``) with the members
    (``two``) and their set sizes. A first document that is unlike the rest would
    otherwise leave a whole bucket to be compared in blocks.
    """
    left = around.filter("one != two").join(links, ["one", "two"], "left_anti").select("one", "two", "n_shingles")
    while True:
        hubs = left.groupBy("one").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("two", "n_shingles")).alias("hub"))
        hubs = stored(hubs.filter(F.col("members") > BLOCK_SETS).select("one", "hub"), "further_hubs")
        if hubs.isEmpty():
            return links
        rows = _with_bucket(left, hubs).filter(F.col("two") != F.col("hub.two"))
        rows = stored(rows.select("one", "two", "n_shingles", F.col("hub.two").alias("hub"), F.col("hub.n_shingles").alias("n")), "left_over")
        fits = F.least("n", "n_shingles") * 100 >= F.greatest("n", "n_shingles") * percent
        found = _confirm(rows.filter(fits).select(F.col("hub").alias("one"), "two").distinct(), classes, sets, percent)
        links = links.unionByName(found)
        left = rows.join(found.withColumnRenamed("one", "hub"), ["hub", "two"], "left_anti").select("one", "two", "n_shingles")
        left = stored(left, "still_left")
        before = rows.count()
        if (before - left.count()) * WORTHWHILE < before:
            return links


def blocks_to_compare(around: DataFrame, groups: DataFrame) -> DataFrame:
    """``one, p, q, label, doc_id``: members of buckets with several groups, once for each block they meet.

    ``around`` has the first document of each bucket (``one``) with the members
    (``two``). The blocks of a bucket's largest group meet only those of the other
    members, so one odd member costs no more than one pass over its bucket.
    """
    labelled = around.join(groups, "two", "left").withColumn("label", F.coalesce("label", "two"))
    sizes = labelled.groupBy("one", "label").agg(F.count(F.lit(1)).alias("n"))
    several = sizes.groupBy("one").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n")).filter(F.col("most.n") < F.col("n"))
    main, small = F.ceil(F.col("most.n") / BLOCK_SETS), F.col("n") <= BLOCK_SETS
    rest = F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("most.n")) / BLOCK_SETS)).cast("int")
    several = several.select("one", F.when(~small, F.col("most.label")).alias("main"), rest.alias("rest"), F.when(small, 0).otherwise(main).cast("int").alias("mains"))
    rows, of_main = _with_bucket(labelled, several), F.col("label").eqNullSafe(F.col("main"))
    place = F.xxhash64("two")
    rows = rows.withColumn("block", F.when(of_main, F.col("rest") + F.pmod(place, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(place, "rest")).cast("int"))
    meets = F.when(of_main, F.col("rest")).otherwise(F.col("rest") + F.col("mains"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
    return rows.select("one", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "label", F.col("two").alias("doc_id"))


def _across(around: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a bucket, and so its first document, but no group yet."""
    rows = blocks_to_compare(around, groups).join(sets, "doc_id").repartition("one", "p", "q").sortWithinPartitions("one", "p", "q")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("one", "p", "q", "label", "shingles")
        every = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in names), strict=True))
        for _, group in groupby(every, key=lambda r: r[:3]):
            labels, sets = zip(*(r[3:] for r in group), strict=True)
            if len(set(labels)) > 1:
                found = _links_between(np.array(labels), [np.frombuffer(x, np.uint64) for x in sets], percent)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["one", "two"])

    return stored(rows.mapInArrow(run, "one long, two long"), "links_across", batch_rows=500)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each document.

    Documents are linked if their sets of ``size``-word shingles share ``percent``
    per cent or more of their union. ``component_id`` is the smallest id that links
    lead to; ``kept`` marks the one document of each group that stays.
    """
    checkpoint_root(docs.sparkSession)
    sketches = stored(sketch(docs, size), "sketches")
    same = ["n_shingles", "a", "b"]
    classes = sketches.filter(F.col("n_shingles") > 0).groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"))
    classes = stored(classes, "sketch_classes")
    shared = broadcast_filter(in_several(_band_rows(classes).select("hash", F.lit(False).alias("several"))), "hash")
    members = stored(_band_rows(classes, shared), "band_members")
    sets = stored(_sets_of(docs, members.select("doc_id").distinct(), size), "shingle_sets")

    hubs = members.groupBy("hash").agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"))
    around = members.join(hubs, "hash").select(F.col("hub.doc_id").alias("one"), F.col("doc_id").alias("two"), F.col("hub.n_shingles").alias("n"), "n_shingles")
    around = stored(around.distinct(), "hub_pairs")
    fits = F.least("n", "n_shingles") * 100 >= F.greatest("n", "n_shingles") * percent
    links = _confirm(around.filter((F.col("one") != F.col("two")) & fits), classes, sets, percent)
    links = _more_hubs(around, links, classes, sets, percent)
    groups = stored(connected_components(links.select(F.col("one").alias("src"), F.col("two").alias("dst"))), "first_groups")
    more = _across(around.select("one", "two"), groups.withColumnRenamed("id", "two"), sets, percent)

    links = links.unionByName(more).select(F.col("one").alias("src"), F.col("two").alias("dst"))
    groups = connected_components(links).withColumnRenamed("id", "first")
    classes = classes.select(*same, F.col("doc_id").alias("first")).join(groups, "first", "left").select(*same, F.coalesce("label", "first").alias("group"))
    found = sketches.join(classes, same, "left").withColumn("component_id", F.coalesce("group", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents that stay when one of each group of near duplicates does.

    All columns are kept, whatever their names; rows that repeat a ``doc_id`` stay or go together.
    """
    gone = near_duplicates(docs, **options).filter(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their two-word shingles."""
    return near_duplicates(read(spark, tables_dir, "documents"), size=2)
