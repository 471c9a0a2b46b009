"""Quality scores from compression with two zstandard dictionaries.

One dictionary is built from labelled good texts and one from bad texts. A text
that compresses better with the good dictionary resembles good text; the size
difference per byte, put through a logistic curve fitted on other labelled
texts, is the probability of a good label.

Whole texts are scored, in blocks that are compressed one by one so that the
dictionaries count as much at the end of a long text as at its start. Null and
empty texts get the score of a text that fits both dictionaries equally.
Without labels of both kinds every score is the share of good labels, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.llm.tables import read

BLOCK_BYTES = 4096
DICTIONARY_BYTES = 112_640
#: The fit uses at most this many labelled texts of each kind.
SAMPLE_ROWS = 2000
#: Of a longer text the fit sees this many blocks, spread evenly from its start to its end.
SAMPLE_BLOCKS = 16


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    level: float

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """Bytes saved by the good dictionary against the bad one, per byte of text."""
        good, bad = (_compressor(d) for d in (self.good, self.bad))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            saved = 0
            for at in range(0, len(text), BLOCK_BYTES):
                block = text[at : at + BLOCK_BYTES]
                saved += len(bad.compress(block)) - len(good.compress(block))
            out[i] = saved / (len(text) + 64)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        x = self.differences(texts) if self.slope else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.level, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    blocks = [t[i : i + BLOCK_BYTES] for t in texts for i in range(0, len(t), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(texts)[-DICTIONARY_BYTES:].rjust(8)


def fit(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Build dictionaries from every other text and the curve from the rest."""
    labels = np.asarray(labels, float)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    level = float(np.log(share / (1 - share)))
    kinds = [[t for t, y in zip(texts, labels, strict=True) if y == k] for k in (1, 0)]
    if min(map(len, kinds)) < 2:
        return QualityModel(b"", b"", 0.0, level)
    model = QualityModel(*(_dictionary(k[::2]) for k in kinds), 1.0, 0.0)
    x = np.concatenate([model.differences(k[1::2]) for k in kinds])
    y = np.concatenate([np.full(len(k[1::2]), v) for k, v in zip(kinds, (1.0, 0.0), strict=True)])
    scale = x.std() or 1.0
    z = np.column_stack([x / scale, np.ones(len(x))])
    # Both kinds are sampled alike; weights bring back their real shares.
    weight = np.where(y == 1, share / max(1, y.sum()), (1 - share) / max(1, (1 - y).sum())) * len(y)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (weight * (y - p)) - 0.1 * w * [1, 0]
        bend = (z * (weight * p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag([0.1, 1e-6])
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return QualityModel(model.good, model.bad, float(w[0] / scale), float(w[1]))


def spread_blocks(text):
    """A binary column's text, or evenly spread blocks of it if it is long."""
    last = F.length(text) - BLOCK_BYTES
    starts = [F.floor(last * (i / (SAMPLE_BLOCKS - 1))).cast("int") for i in range(SAMPLE_BLOCKS)]
    blocks = F.concat(*(F.substring(text, start + 1, F.lit(BLOCK_BYTES)) for start in starts))
    return F.when(F.length(text) > SAMPLE_BLOCKS * BLOCK_BYTES, blocks).otherwise(text)


def fit_from_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, fold: int = 5) -> QualityModel:
    """Fit on a bounded sample of labelled documents outside the held-out fold.

    Labels of documents that ``docs`` lacks are left out before the sample is drawn.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out(fold)).select("doc_id", "quality")
    usable = usable.join(docs.select("doc_id"), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    picked = [usable.filter(F.col("quality") == k).orderBy(order, "doc_id").limit(rows) for k in (0, 1)]
    totals = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    sample = docs.select("doc_id", spread_blocks(F.coalesce("text", F.lit("")).cast("binary")).alias("text"))
    sample = sample.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    found = sorted((r["doc_id"], r["quality"], bytes(r["text"])) for r in sample.collect())
    model = fit([t for _, _, t in found], np.array([q for _, q, _ in found]))
    if model.slope and sum(totals.values()):
        seen = np.mean([q for _, q, _ in found])
        real = totals.get(1, 0) / sum(totals.values())
        model.level += float(np.log(real / (1 - real)) - np.log(seen / (1 - seen)))
    return model


def held_out(fold: int = 5):
    """Whether a document's labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % fold == 0, F.lit(False))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc`` (all columns of ``docs``) and its ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer() if t.is_valid else b"" for t in batch.column("text").cast(pa.binary())]
            texts = [bytes(t) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(model.scores(texts))], names=["doc", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"], docs["text"]).alias("doc"))
    rows = rows.withColumn("text", F.col("doc.text"))
    schema = T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns.

    Rows are judged one by one, so equal texts stay or go together, and extra columns
    may have any name.
    """
    return score(docs, model).filter(F.col("score") >= least).select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def score_documents(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit_from_labels(docs, read(spark, tables_dir, "labels")))
    scored = scored.select(F.col("doc.doc_id").alias("doc_id"), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
