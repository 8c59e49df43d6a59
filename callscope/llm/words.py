"""Vectorised word handling over Arrow string columns.

A word is a maximal run of bytes other than space and the controls 0x09-0x0D; it never
spans two texts.  One Arrow batch is hashed as a single byte buffer, so no Python code
runs per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once.  A longer single text is still taken whole, alone.
CHUNK_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_BARE = _FOLDED.copy()
_BARE[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0x20
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each range, equal for equal ranges anywhere."""
    up, down = _power_table(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch of texts; text t holds words first[t] up to first[t + 1]."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # text t is data[offsets[t]:offsets[t + 1]]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return _range_hashes(_BYTE_CODES[self.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, bare: bool = False) -> Words:
    """Words of every text; ``fold_case`` lower-cases A-Z, ``bare`` also drops ASCII punctuation."""
    data, offsets = buffer_of(texts)
    if fold_case or bare:
        data = (_BARE if bare else _FOLDED)[data]
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words within one text."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    open_ = np.ones(len(hashes), bool)
    ends = first[1:]
    for back in range(1, size):
        open_[np.maximum(ends - back, first[:-1])[ends > first[:-1]]] = False
    at = np.flatnonzero(open_)
    return _range_hashes(hashes, at, at + size), at


def line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every line (ended by a newline or the text's end) that has a word."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    ends = np.append(starts[1:], len(words.data))
    ends[np.isin(ends, breaks + 1)] -= 1
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    return _range_hashes(_BYTE_CODES[words.data], starts, ends), np.searchsorted(words.offsets, starts, "right") - 1


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` words; a shorter text is one shingle."""
    hashes, counts = words.hashes(), words.counts()
    found, at = window_hashes(hashes, words.first, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = _range_hashes(hashes, words.first[short], words.first[short + 1])
    return np.concatenate([found, whole]), np.concatenate([np.searchsorted(words.first, at, "right") - 1, short])


def text_slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop
