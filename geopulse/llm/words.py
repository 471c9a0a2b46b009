"""Hashes of words and word runs for many documents at once, with numpy.

Documents arrive as Arrow binary columns. All work happens on the shared byte
buffer of a few megabytes of whole documents at a time, so a task's memory
depends on its longest document and not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of documents handled together.
PIECE_BYTES = 2_000_000
_SPAN = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUN_BASE = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = {"up": _powers(int(_BASE), 2), "down": _powers(pow(int(_BASE), -1, 1 << 64), 2)}


def _power(way: str, n: int) -> np.ndarray:
    if len(_POWER[way]) < n:
        base = int(_BASE) if way == "up" else pow(int(_BASE), -1, 1 << 64)
        _POWER[way] = _powers(base, max(n, _SPAN + 1))
    return _POWER[way]


@dataclass
class Piece:
    """Some whole documents: rows ``first`` to ``last`` of a batch."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, lower: bool = False) -> Words:
        data = _LOWER[self.data] if lower else self.data
        solid = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.offsets] = True
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        return Words(data, starts, ends, np.searchsorted(starts, self.offsets), span_hashes(data, starts, ends))


@dataclass
class Words:
    """Words of some documents; those of document i are ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit symbol for each byte, for ``run_hashes``."""
    return _CODE[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans whose starts and ends are in order."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        part = data[base : ends[j - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODE[part] * _power("up", len(part))[: len(part)], out=sums[1:])
        low = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[low]) * _power("down", len(part) + 1)[low]
        i = j
    return mixed(out + (ends - starts).astype(np.uint64))


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hashes of every run of ``length`` consecutive symbols.

    Runs are put together from runs of half the length, so the cost grows with
    the logarithm of ``length``.
    """
    n = max(0, len(symbols) - length + 1)
    out, size, part, width = None, 0, symbols, 1
    while True:
        if length & width:
            if out is None:
                out = part[:n]
            else:
                out = out[:n] * np.uint64(pow(int(_RUN_BASE), width, 1 << 64)) + part[size : size + n]
            size += width
        if size == length:
            return mixed(out)
        part = part[:-width] * np.uint64(pow(int(_RUN_BASE), width, 1 << 64)) + part[width:] if len(part) > width else part[:0]
        width *= 2


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n, have = max(0, len(values) - width + 1), 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:]) if len(values) > have else values[:0]
        have *= 2
    return np.minimum(values[:n], values[width - have : width - have + n])


def pieces(column: pa.Array) -> Iterator[Piece]:
    """Cut a binary column into pieces of whole documents."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + PIECE_BYTES, "right")) - 1)
        yield Piece(i, j, data[ends[i] : ends[j]], ends[i : j + 1] - ends[i])
        i = j
