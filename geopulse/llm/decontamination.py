"""Finding benchmark items inside documents.

Texts are compared as weighted sets of ``SHINGLE``-word shingles with A-Z in lower
case. Every item has a 64-bit SimHash. A document is read in windows as long as
an item, wherever its parts are; only windows that cannot be an item's best are passed
over. A window's SimHash comes from running sums of the shingles' bits and is looked up in eight tables, one for each
byte of the fingerprint, that hold the items within two bits of every value.
Fingerprints within ``RADIUS`` bits agree to two bits in at least one byte, so none
is missed. The items found are compared in full.

The benchmark is used in blocks of ``BLOCK_ITEMS`` items, so what a task receives is
bounded however large it is. Texts with fewer words than a shingle count as one
shingle; null and empty texts match nothing. Repeated rows are searched one by one, an
empty benchmark or table gives no match, and other columns may have any name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.llm.tables import read
from geopulse.llm.words import Piece, mixed, pieces, run_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Eight bytes that each differ in three bits or more are at least 24 bits apart.
RADIUS = 23
BLOCK_ITEMS = 4096
#: Shingles of a document whose bits are summed together.
SPAN = 65_536
_BITS = np.arange(64, dtype=np.uint64)


def fingerprint(shingles: np.ndarray) -> np.uint64:
    """SimHash: each bit is the majority of that bit over all shingles, repeats counted."""
    ones = ((shingles[:, None] >> _BITS) & np.uint64(1)).sum(axis=0)
    return ((2 * ones > len(shingles)).astype(np.uint64) << _BITS).sum()


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    return sum((a & b).values()) / max(1, sum((a | b).values()))


@dataclass
class BenchmarkIndex:
    ids: list
    lengths: np.ndarray
    shingles: list[Counter]
    prints: np.ndarray
    near: np.ndarray
    #: All shingles in order, with the item of each.
    known: np.ndarray
    item: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Shingles of each item."""
        return np.maximum(self.lengths - SHINGLE, 0) + 1

    @property
    def sizes(self) -> list[int]:
        """Words per shingle: the usual number, and those of shorter items."""
        return sorted({SHINGLE, *(int(n) for n in self.lengths if n < SHINGLE)})

    def candidates(self, mark: np.uint64) -> np.ndarray:
        parts = np.frombuffer(np.uint64(mark).tobytes(), np.uint8)
        found = np.flatnonzero(self.near[np.arange(8), parts].any(axis=0))
        return found[np.bitwise_count(self.prints[found] ^ mark) <= RADIUS]


def build_index(ids: list, texts: list[bytes]) -> BenchmarkIndex:
    words = [p.words(lower=True) for p in pieces(pa.array(texts, pa.binary()))]
    hashes = [w.hashes[w.bounds[i] : w.bounds[i + 1]] for w in words for i in range(len(w.bounds) - 1)]
    used = [(k, h) for k, h in zip(ids, hashes, strict=True) if len(h)]
    runs = [run_hashes(h, min(SHINGLE, len(h))) for _, h in used]
    prints = np.array([fingerprint(r) for r in runs], np.uint64)
    apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ prints.view(np.uint8).reshape(-1, 8).T[:, None, :])
    known = np.concatenate(runs) if runs else np.zeros(0, np.uint64)
    order = np.argsort(known, kind="stable")
    return BenchmarkIndex(
        [k for k, _ in used],
        np.array([len(h) for _, h in used], int),
        [Counter(r.tolist()) for r in runs],
        prints,
        apart <= 2,
        known[order],
        np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order],
    )


def _prints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each window from running sums of the shingles' bits."""
    ones = sums[ends] - sums[starts]
    return ((2 * ones > (ends - starts)[:, None]).astype(np.uint64) << _BITS).sum(axis=1)


def _windows(runs: np.ndarray, shared: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.uint64]]:
    """``(first shingle, shingles, fingerprint)`` of the windows of a document that can be an item's best.

    A window that does not end on a shared shingle is no better than the one before it, so
    the best window of each size ends on one or starts the document.
    """
    longest = int(sizes.max())
    for low in range(0, len(runs), SPAN):
        base = max(0, low - longest)
        bits = ((runs[base : low + SPAN, None] >> _BITS) & np.uint64(1)).astype(np.int32)
        sums = np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
        here = shared[(shared >= low) & (shared < low + SPAN)] + 1
        for size in sizes:
            ends = here[here >= size]
            starts = ends - size
            if low <= min(size, len(runs)) - 1 < low + SPAN:
                starts, ends = np.append(starts, 0), np.append(ends, min(size, len(runs)))
            yield from zip(starts.tolist(), (ends - starts).tolist(), _prints(sums, starts - base, ends - base), strict=True)


def _search(runs: np.ndarray, index: BenchmarkIndex) -> Iterator[tuple[int, int, int, float]]:
    """``(item, first shingle, shingles, similarity)`` of every window of a document that is like an item."""
    low, high = np.searchsorted(index.known, runs), np.searchsorted(index.known, runs, "right")
    shared = np.flatnonzero(high > low)
    once, first = np.unique(runs[shared], return_index=True)
    places = shared[first]
    of = np.concatenate([np.zeros(0, int), *(index.item[low[p] : high[p]] for p in places)]).astype(int)
    # An item can only be there if the document has enough of its shingles, wherever they are.
    near = np.flatnonzero(np.bincount(of, minlength=len(index.ids)) >= SIMILARITY * index.counts)
    near = near[index.lengths[near] >= SHINGLE]
    if not len(near):
        return
    totals = np.concatenate([[np.uint64(0)], np.cumsum(mixed(runs))])
    seen = set()
    for start, size, mark in _windows(runs, shared, np.unique(index.counts[near])):
        # Windows with the same shingles in another order are the same.
        key = size, (int(totals[start + size]) - int(totals[start])) % 2**64
        if key in seen:
            continue
        seen.add(key)
        counts = None
        for item in index.candidates(mark):
            counts = counts or Counter(runs[start : start + size].tolist())
            alike = similarity(counts, index.shingles[item])
            if alike >= SIMILARITY:
                yield int(item), start, size, alike


def find(piece: Piece, index: BenchmarkIndex) -> list[tuple[int, int, int, int, float]]:
    """``(row, item, first word, words, similarity)``: the best window of each item in each document."""
    words = piece.words(lower=True)
    document, best = words.documents(), {}
    for size in index.sizes:
        runs = run_hashes(words.hashes, size)
        low = np.searchsorted(index.known, runs)
        hits = np.flatnonzero(index.known[np.minimum(low, len(index.known) - 1)] == runs) if len(index.known) else np.zeros(0, int)
        hits = hits[document[hits] == document[hits + size - 1]]
        if size < SHINGLE:  # a short item is one shingle
            for at in hits:
                for k in range(low[at], np.searchsorted(index.known, runs[at], "right")):
                    if index.lengths[index.item[k]] == size:
                        best.setdefault((document[at], index.item[k]), (at - words.bounds[document[at]], size, 1.0))
            continue
        for row in np.unique(document[hits]):
            begin, end = words.bounds[row], words.bounds[row + 1]
            for item, first, count, alike in _search(runs[begin : end - size + 1], index):
                if alike > best.get((row, item), (0, 0, 0.0))[2]:
                    best[row, item] = (first, count + size - 1, alike)
    return [(int(row), int(item), int(first), int(n), alike) for (row, item), (first, n, alike) in best.items()]


def indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The benchmark's index, one bounded block of items at a time."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield build_index([r["item_id"] for r in rows], [bytes(r["text"]) for r in rows])


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity`` of every item found in a document."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([texts.schema["doc_id"], benchmark.schema["item_id"], *T._parse_datatype_string("first_word long, n_words long, similarity double").fields])

    def search(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch.column("text")):
                    found = find(piece, index)
                    rows, items, *rest = zip(*found, strict=True) if found else [()] * 5
                    ids = batch.column("doc_id").take(pa.array([piece.first + r for r in rows], pa.int64()))
                    kinds = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([index.ids[i] for i in items], kind), *map(pa.array, rest, kinds)], names=schema.names
                    )

        return run

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(schema["item_id"].dataType)
    return reduce(DataFrame.unionByName, (texts.mapInArrow(search(i), schema) for i in indexes(benchmark)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""

    def drop(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for piece in pieces(batch.column("text").cast(pa.binary()).fill_null(b"")):
                    keep[[piece.first + found[0] for found in find(piece, index)]] = False
                yield batch.filter(pa.array(keep))

        return run

    return reduce(lambda kept, index: kept.mapInArrow(drop(index), docs.schema), indexes(benchmark), docs)


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return matches(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
