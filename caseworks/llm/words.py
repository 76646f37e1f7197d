"""Words of Arrow text columns as numpy arrays, hashed without a Python loop.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. The functions work on the UTF-8 bytes of
an Arrow string column, so a batch of texts costs a few vector passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes, which bounds the
# working memory of a task (a longer single text is a slice of its own).
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_SEED = 20240517


def _mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all bits depend on all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data`` and the words of text i
    at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, lower: bool = False, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A-Z first."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        rng = np.random.default_rng(_SEED + seed)
        table = rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if lower:
            table[65:91] = table[97:123]
        powers = _powers(len(self.data) + 1, _BASE)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(table[self.data] * powers[:-1], out=total[1:])
        inverse = _powers(len(self.data) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        return _mix((total[self.ends] - total[self.starts]) * inverse[self.starts]
                    + (self.ends - self.starts).astype(np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(n: int, base: np.uint64) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; slices of usual size reuse one table."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 4 * SLICE_BYTES:
            _POWERS[int(base)] = have
    return have[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about SLICE_BYTES of text each."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array, letters_only: bool = False) -> Words:
    """The words of each text of an Arrow string array; a null text has none.

    With ``letters_only``, punctuation and symbols part words as blanks do.
    """
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.ones(256, bool)
    inside[[32, *range(9, 14)]] = False
    if letters_only:
        inside[:128] = [chr(c).isalnum() for c in range(128)]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of n hashes, at its first position (shorter by n - 1)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    rng = np.random.default_rng(_SEED + 1000 + 100 * seed + n)
    factors = rng.integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for j in range(n):
        total += hashes[j:len(hashes) - n + 1 + j] * factors[j]
    return _mix(total)


def windows_inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions at which n consecutive words lie in one text."""
    total = int(bounds[-1])
    if total < n:
        return np.zeros(0, np.int64)
    end = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(total) + n <= end)
