"""Distinct words of Arrow text batches, numbered once and looked up by hash.

Encoders do their work once per distinct word.  :func:`slices` cuts a batch of
texts into byte ranges that fit a task's memory, long texts included, and
:class:`Numbers` tells which of a slice's words were met before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caretally.llm.hashing import buffer_of, hash_runs

# Texts are handled in slices of about this many bytes.
SLICE_BYTES = 2_000_000
# Words that a task remembers before it starts anew.
MOST_WORDS = 1 << 20


@dataclass
class Slice:
    """Texts ``first``, ``first + 1``, ... as bytes; ``bounds`` holds where each begins and ends.

    With ``more``, the last text goes on in the next slice, which begins with it.
    """

    first: int
    bounds: np.ndarray
    raw: np.ndarray
    more: bool = False


def slices(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray],
           limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Consecutive slices of about ``limit`` bytes.

    A longer text comes in parts, cut at places that ``cuts`` finds in its bytes
    (ascending, where a word may begin).  Only a longer word exceeds the limit.
    """
    bounds, raw = buffer_of(texts)
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        if bounds[end] - bounds[at] <= limit:
            yield Slice(at, bounds[at:end + 1] - bounds[at], raw[bounds[at]:bounds[end]])
            at = end
            continue
        begin, stop, reach = int(bounds[at]), int(bounds[end]), limit
        while stop - begin > limit:
            places = cuts(raw[begin:min(begin + reach, stop)])
            places = places[places > 0]
            if len(places) == 0 and begin + reach < stop:
                reach *= 2
                continue
            # A word beyond the limit ends where the next one begins.
            size = int(places[-1] if reach == limit else places[0]) if len(places) else stop - begin
            if begin + size == stop:
                break
            yield Slice(at, np.array([0, size]), raw[begin:begin + size], more=True)
            begin, reach = begin + size, limit
        yield Slice(at, np.array([0, stop - begin]), raw[begin:stop])
        at = end


def word_hashes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``raw[starts[i]:starts[i + 1]]``."""
    if len(starts) == 2 and len(raw) > SLICE_BYTES:
        return np.frombuffer(hashlib.blake2b(raw, digest_size=8).digest(), np.uint64)
    return hash_runs(raw, starts)


class Numbers:
    """Numbers distinct hashes in the order in which they are first met."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each hash, and the places where the new ones first stand, in order."""
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        numbers = np.empty(len(distinct), np.int64)
        numbers[known] = self.numbers[place[known]]
        new = np.flatnonzero(~known)
        numbers[new] = len(self) + np.arange(len(new))
        self.numbers = np.insert(self.numbers, place[new], numbers[new])
        self.hashes = np.insert(self.hashes, place[new], distinct[new])
        return numbers[back], first[new]


class Ragged:
    """Arrays of different lengths, one per number, kept in one flat array."""

    def __init__(self, kind: type) -> None:
        self.flat = np.zeros(0, kind)
        self.ends = np.zeros(1, np.int64)

    def extend(self, lengths: np.ndarray, values: np.ndarray) -> None:
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))
        self.flat = np.append(self.flat, values.astype(self.flat.dtype))

    def lengths(self, which: np.ndarray) -> np.ndarray:
        return self.ends[which + 1] - self.ends[which]

    def take(self, which: np.ndarray) -> np.ndarray:
        """The chosen arrays, one after another."""
        lengths = self.lengths(which)
        ends = np.cumsum(lengths)
        return self.flat[np.arange(ends[-1] if len(ends) else 0)
                         + np.repeat(self.ends[which] - (ends - lengths), lengths)]
