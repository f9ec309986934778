"""Search for license notices in documents.

Notices are found as quoted text, whatever surrounds them.  Each document is read
in overlapping windows of words.  A window's MinHash values retrieve the notices
that have one of them: with one value per band and ``BANDS`` bands, a notice that
fills a quarter of its window or more is retrieved with a probability above
0.9999.  A retrieved notice counts if the window holds enough of its shingles,
compared exactly.  A notice shorter than a shingle, such as a rights reservation, is
one shingle of its own length and is looked for at every word.

Letter case, punctuation and line breaks do not matter.  Null and empty texts have
no notices.  Repeated rows are scanned separately.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caretally.llm.hashing import Words, mix, powers, slices

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BANDS = 32

# Notices by which licenses are usually granted or named.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy"
        " of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the \"Software\"), to deal in the Software"
        " without restriction",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with"
        " or without fee is hereby granted",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
    ],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free"
        " Software Foundation; either version 2.1 of the License",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free"
        " Software Foundation, either version 3 of the License",
    ],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free"
        " Software Foundation, either version 3 of the License",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0",
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "All rights reserved": ["All rights reserved"],
}
# Licenses that source files name by an identifier of their own; versions of BSD have several.
for _name in NOTICES.keys() - {"All rights reserved", "BSD"}:
    NOTICES[_name].append(f"SPDX-License-Identifier: {_name}")
NOTICES["BSD"] += [f"SPDX-License-Identifier: BSD-{n}-Clause" for n in (2, 3)]


class Templates:
    """Hashed notices, by the size of the windows in which they are looked for."""

    def __init__(self, notices: dict[str, list[str]], words: int, min_containment: float):
        self.words, self.least = words, min_containment
        self.seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        self.by_window: dict[int, list[tuple[str, np.ndarray]]] = {}
        # Notices shorter than a shingle, by their number of words.
        self.short: dict[int, list[tuple[str, np.uint64]]] = {}
        for name, texts in notices.items():
            for size, found in _each(texts, words):
                if size < words:
                    self.short.setdefault(size, []).append((name, found[0]))
                    continue
                window = max(4, 2 ** int(np.ceil(np.log2(2 * len(found)))))
                self.by_window.setdefault(window, []).append((name, np.unique(found)))

    def scan(self, texts: pa.Array) -> list[tuple[int, str, float, int]]:
        """``(text, license, containment, first word)`` of the best match of each license."""
        found = Words(texts, lower=True, plain=True)
        grams = _grams(found.hashes, self.words)
        doc = np.repeat(np.arange(len(texts)), np.diff(found.offsets))[:len(grams)]
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for window, at, notice in self._candidates(grams):
            name, wanted = self.by_window[window][notice]
            start, end = at * window // 2, at * window // 2 + window
            for text in np.unique(doc[start:end]).tolist():
                low = max(start, int(found.offsets[text]))
                high = min(end, int(found.offsets[text + 1]) - self.words + 1)
                here = np.isin(grams[low:max(low, high)], wanted)
                share = len(np.unique(grams[low:max(low, high)][here])) / len(wanted)
                if share >= self.least:
                    match = share, -(low + int(np.argmax(here)) - int(found.offsets[text]))
                    best[text, name] = max(best.get((text, name), match), match)
        for text, name, first in self._short_matches(found):
            match = 1.0, -first
            best[text, name] = max(best.get((text, name), match), match)
        # Of notices that begin at the same word, such as two versions, the fuller match counts.
        fullest: dict[tuple[int, int], float] = {}
        for (text, _), (share, first) in best.items():
            fullest[text, first] = max(share, fullest.get((text, first), 0.0))
        return [(text, name, share, -first) for (text, name), (share, first) in
                sorted(best.items()) if share == fullest[text, first]]

    def _short_matches(self, found: Words) -> list[tuple[int, str, int]]:
        """``(text, license, first word)`` where a text first has a short notice."""
        out = []
        for size, notices in self.short.items():
            grams = _grams(found.hashes, size)
            for name, wanted in notices:
                at = np.flatnonzero(grams == wanted)
                text = np.searchsorted(found.offsets, at, "right") - 1
                whole = at + size <= found.offsets[text + 1]
                texts, first = np.unique(text[whole], return_index=True)
                starts = at[whole][first] - found.offsets[texts]
                out += [(t, name, w) for t, w in zip(texts.tolist(), starts.tolist(), strict=True)]
        return out

    def _candidates(self, grams: np.ndarray) -> set[tuple[int, int, int]]:
        """Window size, window and notice wherever the two agree in a band."""
        out: set[tuple[int, int, int]] = set()
        if not len(grams):
            return out
        for seed in self.seeds:
            step, least = 1, _ranked(grams, seed)
            for window, notices in sorted(self.by_window.items()):
                half = np.minimum.reduceat(least, np.arange(0, len(least), window // 2 // step))
                step, least = window // 2, half
                values = np.minimum(half, np.append(half[1:], half[-1:]))
                for notice, (_, wanted) in enumerate(notices):
                    same = np.flatnonzero(values == _ranked(wanted, seed).min())
                    out.update((window, at, notice) for at in same.tolist())
        return out


def _ranked(grams: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Another order of the shingles for each seed."""
    rank = (grams ^ seed) * np.uint64(0x9E3779B97F4A7C15)
    return (rank ^ (rank >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _grams(hashes: np.ndarray, words: int) -> np.ndarray:
    n = max(0, len(hashes) - words + 1)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(words + 1)[1:]):
        total += hashes[k:k + n] * factor
    return mix(total)


def _each(texts: list[str], words: int) -> list[tuple[int, np.ndarray]]:
    """Each notice's shingle size and shingles."""
    found = Words(pa.array(texts), lower=True, plain=True)
    out = []
    for start, end in zip(found.offsets[:-1], found.offsets[1:], strict=True):
        size = min(words, int(end - start))
        if not size:
            raise ValueError("a notice needs a word at least")
        out.append((size, _grams(found.hashes[start:end], size)))
    return out


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text",
         notices: dict[str, list[str]] | None = None, words: int = SHINGLE_WORDS,
         min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and license found in it.

    Columns: ``key``, ``license``, ``containment`` (share of the notice's shingles
    that the text holds), ``first_word`` (where the match begins, from 0).
    """
    notices = notices or NOTICES

    def run(batches):
        templates = Templates(notices, words, min_containment)
        for batch in batches:
            for start, end in slices(batch.column(1)):
                rows = templates.scan(batch.column(1)[start:end])
                text, name, share, first = zip(*rows, strict=True) if rows else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end].take(pa.array(text, pa.int64())),
                     pa.array(name, pa.string()), pa.array(share, pa.float64()),
                     pa.array(first, pa.int64())],
                    [key, "license", "containment", "first_word"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, license string, containment double, first_word long")
