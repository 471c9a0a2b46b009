"""Log-probabilities of texts under a log-bilinear neural language model.

Words fall into ``CLASSES`` classes: the most frequent words and the end of a text
have one each, the others share classes by their last letters. The neural part
predicts a word's class from the classes of the two words before it: the sum of
two context vectors is multiplied with every class's vector. It is trained with
noise-contrastive estimation on counts of class triples over the whole training
text, which are bounded however long the text is. Batched matrix products then
give the normalised log-probability of each class after each context. Within its
class a word has its smoothed relative frequency.

Counts of frequent words go to every task; those of the rest are joined. Texts
are lower-cased (A-Z). Null and empty texts consist of their end alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import read, stored, utf8
from geopulse.llm.words import Piece, pieces

CLASSES = 128
#: Words with a class of their own; the first is the end of a text.
OWN = 64
#: Frequent words whose counts every task gets.
FREQUENT = 1 << 18
END = np.uint64(1)
#: Stands for the words before a text.
START = CLASSES
_SIDE = CLASSES + 1


def _tokens(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending class and document of every token, ends of texts included."""
    words = piece.words(lower=True)
    letter = words.data[words.ends - 1]
    stop = np.isin(letter, np.frombuffer(b".,;:!?", np.uint8)) & (words.ends - words.starts > 2)
    last = words.ends - 1 - stop
    before = np.where(last > words.starts, words.data[np.maximum(last - 1, 0)], 0).astype(np.int64)
    ending = OWN + (before * 31 + words.data[last].astype(np.int64) * 7) % (CLASSES - OWN)
    at = words.bounds[1:]
    document = np.repeat(np.arange(len(at)), words.counts)
    return np.insert(words.hashes, at, END), np.insert(ending, at, 0), np.insert(document, at, np.arange(len(at)))


@dataclass
class Frequent:
    """Sorted hashes of frequent words with their counts and classes (-1: by ending)."""

    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray

    def look_up(self, tokens: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0: not frequent) and classes of tokens."""
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        known = self.hashes[at] == tokens
        own = np.where(known, self.own[at], -1)
        return np.where(known, self.counts[at], 0), np.where(own >= 0, own, ending)


def _contexts(classes: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Number of the pair of classes before each token."""
    one, two = np.full((2, len(classes)), START)
    one[1:] = np.where(document[1:] == document[:-1], classes[:-1], START)
    two[2:] = np.where(document[2:] == document[:-2], classes[:-2], START)
    return one * _SIDE + two


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash, ending, count`` of every different token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts):
            tokens, ending = (np.concatenate(p) for p in zip(*parts, strict=True))
            different, first, counts = np.unique(tokens, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(ending[first]), pa.array(counts)], names=["hash", "ending", "count"])

        held: list = []
        for batch in batches:
            for piece in pieces(batch.column("text")):
                held.append(_tokens(piece)[:2])
                if sum(len(t) for t, _ in held) > 1_500_000:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)

    counted = texts.select("text").mapInArrow(run, "hash long, ending long, count long")
    return counted.groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def class_triples(texts: DataFrame, frequent: Frequent) -> np.ndarray:
    """How often each class follows each pair of classes, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIDE * _SIDE * CLASSES, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                tokens, ending, document = _tokens(piece)
                classes = frequent.look_up(tokens, ending)[1]
                cell, counts = np.unique(_contexts(classes, document) * CLASSES + classes, return_counts=True)
                total[cell] += counts
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "count"])

    sums = texts.select("text").mapInArrow(run, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(_SIDE * _SIDE * CLASSES)
    out[sums.column("cell").to_numpy()] = sums.column("count").to_numpy()
    return out.reshape(_SIDE * _SIDE, CLASSES)


def train(triples: np.ndarray, size: int = 24, steps: int = 2500, batch: int = 2048, noise: int = 64, seed: int = 1) -> np.ndarray:
    """Fit the neural part; returns log10 probabilities of each class after each context."""
    rng = np.random.default_rng(seed)
    share = triples.sum(axis=0) + 1.0
    share /= share.sum()
    cells = np.flatnonzero(triples)
    ladder = np.cumsum(triples.ravel()[cells])
    one, two, to = (rng.normal(0, 0.1, (n, size)).astype(np.float32) for n in (_SIDE, _SIDE, CLASSES))
    level = np.log(share).astype(np.float32)
    rows = np.eye(_SIDE, dtype=np.float32)
    params = [one, two, to, level]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    offset = np.log(noise * share).astype(np.float32)
    for step in range(1, steps + 1 if len(cells) else 1):
        cell = cells[np.searchsorted(ladder, rng.random(batch) * ladder[-1], "right")]
        context, word = np.divmod(cell, CLASSES)
        a, b = np.divmod(context, _SIDE)
        other = rng.choice(CLASSES, noise, p=share)
        h = one[a] + two[b]
        real = 1 / (1 + np.exp(-((h * to[word]).sum(axis=1) + level[word] - offset[word])))
        fake = 1 / (1 + np.exp(-(h @ to[other].T + level[other] - offset[other])))
        up = (1 - real)[:, None]
        pull = up * to[word] - fake @ to[other]
        targets = np.vstack([rows[word, :CLASSES], rows[other, :CLASSES]]).T
        grads = [
            rows[a].T @ pull,
            rows[b].T @ pull,
            targets @ np.vstack([up * h, -fake.T @ h]),
            targets @ np.concatenate([1 - real, -fake.sum(axis=0)]),
        ]
        rate = 0.02 * (1 - step / (steps + 1)) + 1e-4
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            g /= batch
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    contexts = (one[:, None, :] + two[None, :, :]).reshape(-1, size)
    logits = contexts @ to.T + level
    logits -= logits.max(axis=1, keepdims=True)
    return ((logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def held_out(fold: int = 7, rest: int = 2):
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % fold == rest, F.lit(False))


def most_frequent(counts: DataFrame, n: int) -> pa.Table:
    """The ``n`` most frequent words, ties to the smaller hash.

    How many words have about each count, and how many of the tied ones each range of
    hashes, shows where to cut. So no task sorts more than the words that are wanted.
    """
    level, place = F.floor(F.log("count") * 512), F.shiftright("hash", 48)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)), F.min("count"), F.max("count")).orderBy(F.desc("level"))
    above, wanted = 0, F.lit(True)
    for cut, words, low, high in levels.collect():  # 512 for each factor e of the highest count
        if above + words > n:
            tied = F.lit(True)
            if low == high:
                places = counts.filter(level == cut).groupBy(place.alias("place")).agg(F.count(F.lit(1))).orderBy("place").collect()
                last = np.searchsorted(np.cumsum([k for _, k in places]), n - above)
                tied = place <= places[last][0]
            wanted = (level > cut) | ((level == cut) & tied)
            break
        above += words
    top = counts.filter(wanted).toArrow()
    return top.take(np.lexsort((top.column("hash").to_numpy(), -top.column("count").to_numpy()))[:n])


def score(docs: DataFrame) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    ``base_score`` is the text's log10 probability by smoothed word counts alone.
    """
    texts = docs.select("doc_id", held_out().alias("held_out"), utf8(F.col("text")).alias("text"))
    training = texts.filter(~F.col("held_out"))
    counts = stored(word_counts(training), "word_counts")
    top = most_frequent(counts, FREQUENT)
    hashes, seen = top.column("hash").to_numpy().view(np.uint64), top.column("count").to_numpy()
    hashes, seen = (hashes, seen) if len(hashes) else (np.array([END]), np.array([0]))
    own = np.full(len(hashes), -1)
    words = np.flatnonzero(hashes != END)[: OWN - 1]
    own[words] = np.arange(1, len(words) + 1)
    own[hashes == END] = 0
    order = np.argsort(hashes)
    frequent = Frequent(hashes[order], seen[order], own[order])

    total, different = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, n, v in counts.groupBy("ending").agg(F.sum("count"), F.count(F.lit(1))).collect():
        total[ending], different[ending] = n, v
    n_train, vocabulary = int(total.sum()), int(different.sum())
    ending_of = top.column("ending").to_numpy()
    for i in words:
        total[ending_of[i]] -= seen[i]
        different[ending_of[i]] -= 1
        total[own[i]], different[own[i]] = seen[i], 1
    within = np.log10(total + different + 1)
    model = train(class_triples(training, frequent))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model = shared.value
        for batch in batches:
            for piece in pieces(batch.column("text")):
                tokens, ending, document = _tokens(piece)
                count, classes = frequent.look_up(tokens, ending)
                n = piece.last - piece.first
                known = count > 0
                sums = [
                    np.bincount(document, minlength=n),
                    np.bincount(document, known, n).astype(np.int64),
                    np.bincount(document, np.log10(count + 1.0), n),
                    np.bincount(document, model[_contexts(classes, document), classes] - within[classes], n),
                ]
                bounds = np.r_[0, np.cumsum(np.bincount(document[~known], minlength=n))].astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(bounds), pa.array(tokens[~known].view(np.int64)))
                own = [batch.column(c)[piece.first : piece.last] for c in ("row", "doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, sums), rare], names=["row", "doc_id", "held_out", "n_tokens", "n_known", "counts", "context", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "*")
    rows = rows.mapInArrow(run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, counts double, context double, rare array<long>")
    rows = stored(rows, "scored_texts")
    rare = rows.select("row", F.explode("rare").alias("hash")).groupBy("row", "hash").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(counts.select("hash", "count"), "hash").groupBy("row")
    rare = rare.agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1.0)).alias("add"))
    rows = rows.drop("rare").join(rare, "row", "left").fillna(0, ["more", "add"])
    tokens = F.col("counts") + F.col("add")
    return rows.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("more")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (tokens - F.col("n_tokens") * float(np.log10(n_train + vocabulary + 1))).alias("base_score"),
        (tokens + F.col("context")).alias("score"),
    )


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document."""
    return score(read(spark, tables_dir, "documents"))
