"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens with numpy, and the pre-tokens of a few megabytes
of documents are held together as one ragged array of symbols. In each round the
pair of lowest rank in every sequence is merged, in all sequences at once; a
sequence without a known pair leaves. What is left of it are its tokens. Short
pre-tokens that occur more than once in a piece are merged once.

Counts equal those of the ``tokenizers`` library without added begin or end
tokens: texts are never cut, and the string of a special token inside a text
counts as that one token. Null texts are empty and have no tokens; repeated
rows are counted one by one, and columns of the input other than ``doc_id`` and
``text`` are ignored. Invalid UTF-8 is read as the replacement character.

A round costs time in proportion to the text still being merged, so a single
pre-token of a million different letters without any space takes minutes.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.tables import read, utf8
from geopulse.llm.words import pieces

#: Documents with more tokens than this are marked.
TOKEN_LIMIT = 1024

SPACE, LETTER, NUMBER, OTHER = range(4)
_NEVER = np.int32(2**31 - 1)
_PACKED = 7


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary as arrays: what two symbols merge into, and how early."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    classes: np.ndarray
    special: str

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, or ``_NEVER``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NEVER)


def _character_classes() -> np.ndarray:
    """Whether each code point is white space, a letter, a number or something else.

    The ``regex`` and ``tokenizers`` libraries may follow different versions of
    Unicode. Letters and numbers that Python's own tables lack are therefore
    looked up in the splitter of ``tokenizers`` itself.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    found = np.full(0x110000, OTHER, np.uint8)
    characters = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            found[run.start() : run.end()] = kind
    for code in np.flatnonzero((found == LETTER) | (found == NUMBER)).tolist():
        if unicodedata.category(chr(code)) == "Cn":
            neighbour = "a" if found[code] == LETTER else "1"
            if len(split(neighbour + chr(code))) > 1:
                found[code] = OTHER
    return found


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of ``tokenizers``."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"]
    if model["type"] != "BPE" or model.get("ignore_merges") or content["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in content["added_tokens"]):
        raise ValueError(f"special tokens of {path} take in the text around them")
    ids = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, merged = (np.array([ids[t] for t in side], np.int64) for side in (*zip(*merges, strict=True), [a + b for a, b in merges]))
    born = np.full(max(ids.values()) + 1, -1)
    np.maximum.at(born, merged, np.arange(len(merges)))
    if (np.maximum(born[left], born[right]) >= np.arange(len(merges))).any():
        raise ValueError(f"{path} merges a symbol before it makes it")
    order = np.argsort(left << 32 | right)
    special = "|".join(regex.escape(t["content"]) for t in sorted(content["added_tokens"], key=lambda t: -len(t["content"])))
    return Vocabulary(
        byte_symbols=np.array([ids[c] for c in _byte_letters()], np.int32),
        pairs=(left << 32 | right)[order],
        ranks=order.astype(np.int32),
        merged=merged.astype(np.int32),
        classes=_character_classes(),
        special=special,
    )


def split_text(codes: np.ndarray, classes: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Where pre-tokens start, as a mask over characters; texts start at ``edge``.

    A pre-token is a run of letters, of numbers or of other signs, with a blank
    before it if there is one; an English ending such as ``'s``; or the white
    space that is left.
    """
    kind = classes[codes]
    start = edge.copy()
    start[1:] |= kind[1:] != kind[:-1]
    solid = np.flatnonzero(start[1:] & ~edge[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
    start[solid - 1] = True
    start[solid[codes[solid - 1] == 0x20]] = False

    def follows(places, letters):
        """Which places have these letters behind them, in the same text."""
        fits = places + len(letters) < len(codes)
        for k, letter in enumerate(letters, 1):
            at = np.where(fits, places + k, 0)
            fits &= (codes[at] == ord(letter)) & ~edge[at]
        return places[fits]

    quotes = np.flatnonzero(start & (codes == ord("'")))
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        at = follows(quotes, ending)
        start[at + 1] = False
        after = at + 1 + len(ending)
        start[after[after < len(start)]] = True
    return start


def merge_lengths(symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """How many symbols are left of each sequence once no pair can be merged.

    ``symbols`` holds the sequences one after another; none is empty.
    """
    left = lengths.copy()
    which = np.arange(len(lengths))
    rank = np.full(len(symbols), _NEVER)
    rank[:-1] = vocabulary.rank(symbols[:-1], symbols[1:])
    rank[np.cumsum(lengths) - 1] = _NEVER
    while len(which):
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(rank, starts)
        going = lowest != _NEVER
        if not going.all():
            left[which[~going]] = lengths[~going]
            kept = np.repeat(going, lengths)
            symbols, rank, which, lengths, lowest = symbols[kept], rank[kept], which[going], lengths[going], lowest[going]
            starts = np.cumsum(lengths) - lengths
            if not len(which):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, lengths))
        # Of overlapping pairs, as in a run of one letter, every other one is merged.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, at, 0))
        at = at[(at - run) % 2 == 0]
        symbols[at] = vocabulary.merged[rank[at]]
        ends_there = np.zeros(len(symbols), bool)
        ends_there[starts + lengths - 1] = True
        closes = ends_there[at + 1]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, rank = symbols[kept], rank[kept]
        lengths = lengths - np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(lengths))
        at = at - np.arange(len(at))
        first = np.zeros(len(symbols), bool)
        first[np.cumsum(lengths) - lengths] = True
        rank[at[closes]] = _NEVER
        inner = at[~closes]
        rank[inner] = vocabulary.rank(symbols[inner], symbols[inner + 1])
        behind = at[~first[at]]
        rank[behind - 1] = vocabulary.rank(symbols[behind - 1], symbols[behind])
    return left


def _count_pre_tokens(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each pre-token; short ones that are equal are merged once."""
    short = np.flatnonzero(lengths <= _PACKED)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    packed = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts[short]]
    size = lengths[short].astype(np.uint64)
    packed = packed & ((np.uint64(1) << (size * np.uint64(8))) - np.uint64(1)) | size << np.uint64(56)
    _, example, same = np.unique(packed, return_index=True, return_inverse=True)
    long = np.flatnonzero(lengths > _PACKED)
    chosen = np.concatenate([short[example], long])
    size = lengths[chosen]
    offsets = np.cumsum(size) - size
    symbols = vocabulary.byte_symbols[data[np.repeat(starts[chosen] - offsets, size) + np.arange(size.sum())]]
    left = merge_lengths(symbols, size, vocabulary)
    counts = np.empty(len(lengths), np.int64)
    counts[short] = left[: len(example)][same]
    counts[long] = left[len(example) :]
    return counts


def count_piece(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each document; ``offsets`` cut the valid UTF-8 in ``data`` into documents."""
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    content = data.tobytes()
    codes = np.frombuffer(content.decode().encode("utf-32-le"), np.uint32)
    at_byte = np.flatnonzero(data & 0xC0 != 0x80)
    edges = offsets[offsets < len(data)]
    special = []
    if vocabulary.special:
        for found in regex.finditer(vocabulary.special.encode(), content):
            if np.searchsorted(offsets, found.start(), "right") == np.searchsorted(offsets, found.end(), "left"):
                special.append(found.span())
    special = np.array(special, np.int64).reshape(-1, 2)
    edge = np.zeros(len(codes), bool)
    edge[np.searchsorted(at_byte, np.concatenate([edges, special[:, 0], special[special[:, 1] < len(data), 1]]))] = True
    start = split_text(codes, vocabulary.classes, edge)
    for first, end in np.searchsorted(at_byte, special):
        start[first + 1 : end] = False
    starts = at_byte[start]
    counts = _count_pre_tokens(data, starts, np.diff(starts, append=len(data)), vocabulary)
    counts[np.searchsorted(starts, special[:, 0])] = 1
    total = np.concatenate([[0], np.cumsum(counts)])
    return np.diff(total[np.searchsorted(starts, offsets)])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The vocabulary is read once, where the job starts, and sent to the tasks.
    """
    vocabulary = load_vocabulary(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_piece(p.data, p.offsets, vocabulary) for p in pieces(batch.column("valid"))]
            tokens = np.concatenate([np.zeros(0, np.int64), *counts])
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens), pa.array(tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select("doc_id", F.octet_length(utf8(F.col("text"))).cast("long").alias("n_bytes"), utf8(F.make_valid_utf8("text")).alias("valid"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, with the 50k byte-level vocabulary."""
    return count_tokens(read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
