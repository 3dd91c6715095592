"""Array-at-a-time text handling for Arrow batches: words, hashes and grouping.

Texts of a batch are joined into one byte array, so words are found and hashed by numpy
over megabytes at once instead of by a Python loop over words. Text is handled as UTF-8,
where ASCII bytes never occur inside another character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes 0x20 and 0x09-0x0D separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Joined text handled at once; its work arrays take about 60 times as much memory.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(
    1, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(*columns: np.ndarray) -> np.ndarray:
    """One order-sensitive hash per row over columns of 64-bit hashes."""
    out = columns[0]
    for column in columns[1:]:
        out = mix(out * np.uint64(_BASE) + column)
    return out


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, CHUNK_BYTES * 2)
        steps = [np.full(size, b, dtype=np.uint64) for b in (_BASE, _INVERSE)]
        for step in steps:
            step[0] = 1
        _powers[:] = [np.cumprod(step, dtype=np.uint64) for step in steps]
    return _powers[0], _powers[1]


class RollingHash:
    """Hashes of any substrings of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _powers_to(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        body = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(body + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hash of each window of ``size`` bytes, by its first position."""
        n = max(0, len(self._sums) - size)
        body = (self._sums[size:size + n] - self._sums[:n]) * self._inverse[:n]
        return mix(body + np.uint64(size))


def chunked(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
            ) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a column as UTF-8 (null: empty), in runs of about ``limit`` bytes.

    Yields the row number of each run's first text. A longer text makes a run of its own.
    """
    part: list[bytes] = []
    first = held = row = 0
    for piece in (column.chunks if isinstance(column, pa.ChunkedArray) else [column]):
        for text in piece.cast(pa.large_binary()):
            value = text.as_py() or b""
            if part and held + len(value) > limit:
                yield first, part
                part, first, held = [], row, 0
            part.append(value)
            held += len(value)
            row += 1
    if part:
        yield first, part


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts joined by line breaks, and where each starts (one more entry: the end + 1)."""
    sizes = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
    offsets = np.concatenate(([0], np.cumsum(sizes + 1)))
    return np.frombuffer(b"\n".join(texts), dtype=np.uint8), offsets


def word_spans(data: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes that are not breaks."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~breaks[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


class Words:
    """Words of some texts: a hash each, and the first word number of each text."""

    def __init__(self, texts: list[bytes], lower: bool = True):
        data, offsets = joined([t.lower() for t in texts] if lower else texts)
        self.starts, self.ends = word_spans(data)
        self.hashes = RollingHash(data).spans(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.data, self.offsets = data, offsets

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (by sorting, which beats hashing on large arrays)."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def distinct_per_text(text_of: np.ndarray, values: np.ndarray, n_texts: int
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, sorted within it, and the bounds of each text's run."""
    order = np.lexsort((values, text_of))
    text_of, values = text_of[order], values[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (text_of[1:] != text_of[:-1])
    bounds = np.concatenate(([0], np.cumsum(np.bincount(text_of[keep], minlength=n_texts))))
    return values[keep], bounds


def record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that have rows. After the last, memory that the work has freed is given back."""
    yield from (b for b in batches if b.num_rows)
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on between tasks.

    The C library otherwise keeps freed arrays of up to 32 MB for itself.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
