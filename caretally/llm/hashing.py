"""Vectorised word splitting and hashing of Arrow text batches.

A word is a maximal run of bytes other than space and the control characters
9 to 13.  Words are handled as 64-bit hashes, so a batch of texts becomes two
flat arrays: the hashes of all words, and where each text's words begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows of a slice can be numbered with 16 bits.
SLICE_ROWS = 1 << 16
# Texts are hashed in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 2_000_000

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2**64."""
    out = np.full(max(n, 1), _PRIME, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class Words:
    """The words of a slice of texts.

    ``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``;
    ``data`` holds the bytes of all words without the space between them, and
    ``starts`` where each word begins in it (one more entry than words).
    With ``plain``, ASCII punctuation counts as space.
    """

    def __init__(self, texts: pa.Array, lower: bool, plain: bool = False):
        bounds, raw = buffer_of(texts)
        if plain:
            raw = _PLAIN[raw]
        if lower:
            raw = _LOWER[raw]
        inside = ~_IS_SPACE[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = bounds[:-1][bounds[:-1] < len(raw)]
        first[begins] = inside[begins]
        self.offsets = np.searchsorted(np.flatnonzero(first), bounds)
        self.data = raw[inside]
        self.starts = np.append(np.flatnonzero(first[inside]), len(self.data))
        self.hashes = hash_runs(self.data, self.starts)

    def text(self, which: np.ndarray) -> pa.Array:
        """The chosen words as Arrow binary values."""
        lengths = np.diff(self.starts)[which]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(
            self.starts[:-1][which] - (ends - lengths), lengths)
        bounds = np.append(0, ends).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(self.data[take])])


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte bounds and bytes of a string or binary array; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return bounds - bounds[0], raw[bounds[0]:bounds[-1]]


def hash_runs(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty run ``data[starts[i]:starts[i + 1]]``."""
    if len(starts) < 2:
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts)
    place = np.arange(len(data)) - np.repeat(starts[:-1], lengths)
    codes = _BYTE_CODE[data] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, starts[:-1]) + lengths.astype(np.uint64))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges holding about ``limit`` bytes each (one row at least)."""
    bounds, _ = buffer_of(texts)
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        end = min(end, at + SLICE_ROWS)
        yield at, end
        at = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of each ``size`` consecutive words of one text.

    A text with fewer words has one shingle, the whole of it; without words
    it has none.
    """
    if not len(words):
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        total += words[k:k + n] * factor
    return np.unique(mix(total))


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by ``fields`` (``name type, ...``)."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
