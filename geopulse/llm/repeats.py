"""Removing word passages that an earlier document already has.

Every window of ``WINDOW`` consecutive words gets a Rabin-Karp hash. Spark finds
the first document of each window, and a document's windows that an earlier one
has merge into the longest runs of words to remove.

Most windows occur once, so the shuffle only carries windows that may repeat:
each window is marked by the smallest hash among its ``MARK``-word runs, equal
windows have equal marks, and marks found in one document only rule their
windows out. Documents are matched by ``doc_id``; null ids take no part and lose
nothing. Null, empty and short texts have no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.filters import broadcast_filter, in_several, join_some, once, passes
from geopulse.llm.tables import read, stored, utf8
from geopulse.llm.words import Words, lowest, pieces, run_hashes

WINDOW = 13
MARK = 5


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and mark of each window within a document, and the word where it starts."""
    document = words.documents()
    if len(document) < WINDOW:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)
    inside = np.flatnonzero(document[: len(document) - WINDOW + 1] == document[WINDOW - 1 :])
    marks = lowest(run_hashes(words.hashes, MARK), WINDOW - MARK + 1)
    return run_hashes(words.hashes, WINDOW)[inside], marks[inside], inside


def _distinct(hashes: np.ndarray, documents: np.ndarray, first_only: bool = False) -> pa.RecordBatch:
    """Each hash with every document that has it, or with the first one only."""
    order = np.lexsort((documents, hashes))
    hashes, documents = hashes[order], documents[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    if not first_only:
        new[1:] |= documents[1:] != documents[:-1]
    return pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), pa.array(documents[new])], names=["hash", "doc_id"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, hash``: windows of each document that a document with a smaller id also has."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = piece.words()
                _, mark, start = _windows(words)
                document = words.documents()[start]
                # Neighbouring windows mostly share their mark.
                new = np.ones(len(mark), bool)
                new[1:] = (mark[1:] != mark[:-1]) | (document[1:] != document[:-1])
                yield once(mark[new], document[new])

    shared = broadcast_filter(in_several(texts.mapInArrow(marks, "hash long, several boolean")), "hash")

    def windows(batches: Iterator[pa.RecordBatch], first_only: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for piece in pieces(batch.column("text")):
                words = piece.words()
                window, mark, start = _windows(words)
                may = passes(shared.value, mark)
                yield _distinct(window[may], ids[piece.first + words.documents()[start[may]]], first_only)

    first = texts.mapInArrow(lambda b: windows(b, True), "hash long, doc_id long").groupBy("hash").agg(F.min("doc_id").alias("first"))
    found = texts.mapInArrow(lambda b: windows(b, False), "hash long, doc_id long")
    return found.join(first, "hash").filter(F.col("doc_id") > F.col("first")).select("doc_id", "hash")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each document without repeated passages, its words joined by one space."""
    removed = repeated_windows(docs).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("hash").alias("repeated"))
    rows = join_some(docs.select("doc_id", utf8(F.col("text")).alias("text")), stored(removed, "repeated_windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeated = batch.column("repeated")
            for piece in pieces(batch.column("text")):
                words = piece.words()
                counts, gone, kept = words.counts, [], []
                for i, row in enumerate(range(piece.first, piece.last)):
                    low, high = words.bounds[i], words.bounds[i + 1]
                    text = piece.data[piece.offsets[i] : piece.offsets[i + 1]].tobytes().split()
                    drop = np.zeros(high - low + 1, np.int64)
                    if repeated[row].is_valid:
                        hashes = run_hashes(words.hashes[low:high], WINDOW).view(np.int64)
                        starts = np.flatnonzero(np.isin(hashes, repeated[row].values.to_numpy()))
                        drop[starts] += 1
                        drop[starts + WINDOW] -= 1
                        drop = np.cumsum(drop)
                        text = [text[k] for k in np.flatnonzero(drop[:-1] == 0)]
                    gone.append(int(counts[i]) - len(text))
                    kept.append(b" ".join(text))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece.first : piece.last], pa.array(counts), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = rows.select("doc_id", "text", "repeated")
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text binary")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    kept = remove_repeats(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
