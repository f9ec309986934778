"""Letter n-grams of words: each byte of a word predicted from the bytes before it."""

from __future__ import annotations

import numpy as np

from caretally.llm.hashing import mix

START, END = 256, 257
_CODE = mix(np.arange(1000, 1258, dtype=np.uint64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def events(data: np.ndarray, starts: np.ndarray, longest: int
           ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """What each word's letters follow.

    Returns, for every letter of every word and for the end of every word: the
    word's index, the symbol (a byte or ``END``), and a list with the hash of
    the context of 0, 1, ... ``longest`` symbols before it.  Before its first
    letter a word has only ``START`` symbols.
    """
    n = len(starts) - 1
    lengths = np.diff(starts)
    width = lengths + longest + 1
    begin = np.cumsum(width) - width
    row = np.full(int(width.sum()), START, np.int64)
    row[np.arange(len(data)) + np.repeat(begin - starts[:-1] + longest, lengths)] = data
    row[begin + width - 1] = END
    code = _CODE[row]
    owner = np.repeat(np.arange(n), lengths + 1)
    at = np.arange(len(owner)) + np.repeat(
        begin + longest - (np.cumsum(lengths + 1) - (lengths + 1)), lengths + 1)
    contexts = [np.zeros(len(at), np.uint64)]
    total = np.zeros(len(at), np.uint64)
    for back in range(1, longest + 1):
        total = total * _STEP + code[at - back]
        contexts.append(mix(total + np.uint64(back)))
    return owner, row[at], contexts


def event_key(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """One hash for a symbol in its context."""
    return mix(context + _CODE[symbol])
