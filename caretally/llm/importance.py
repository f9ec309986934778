"""Importance resampling of documents towards a target distribution.

Every document is a bag of features, runs of consecutive words.  Features are
hashed into buckets; a bucket's gain compares how often it occurs in the target
texts and in the corpus, and a document's weight is the sum of its features'
gains.  Gumbel noise that depends on the document's key alone turns the weights
into a sample without replacement: the documents with the highest scores.

The hash is CRC-32.  It is linear over the bits, so the checksum of a run of bytes
is a constant of its length, combined by exclusive or with one contribution per
byte that depends on the byte and its distance from the run's end.
:func:`span_crcs` looks all contributions up in one table and folds them for all
runs at once.  Runs longer than the table are cut into blocks, whose sums are
moved to their distance in the same way.

A null or empty text has no features, weight 0, and is never drawn when a least
number of words is asked for.  Repeated rows stay, and count as rows of their own;
rows with equal scores and keys are drawn in any order.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.distinct import slices
from caretally.llm.hashing import with_fields
from caretally.operators.running import running_total

BUCKETS = 10_000
# Bytes of a run that one table of contributions covers.
BLOCK = 64
# Bytes whose contributions are held at once.
FOLD_BYTES = 1 << 20

_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _contributions() -> np.ndarray:
    """``[distance, byte]``: what a byte adds to the checksum of a run it stands in."""
    table = np.empty((BLOCK, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(1, BLOCK):
        before = table[distance - 1]
        table[distance] = table[0][before & 255] ^ (before >> 8)
    return table


_TABLE = _contributions()


def _moves() -> np.ndarray:
    """``[k, place, byte]``: a checksum's bytes moved ``2**k`` bytes further from the end."""
    one = np.empty((4, 256), np.uint32)
    for place in range(4):
        value = np.arange(256, dtype=np.uint32) << np.uint32(8 * place)
        one[place] = _TABLE[0][value & 255] ^ (value >> np.uint32(8))
    tables = [one]
    for _ in range(39):
        tables.append(np.stack([_moved(tables[-1], tables[-1][place]) for place in range(4)]))
    return np.stack(tables)


def _moved(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = table[0][sums & np.uint32(255)]
    for place in range(1, 4):
        out = out ^ table[place][(sums >> np.uint32(8 * place)) & np.uint32(255)]
    return out


_MOVES = _moves()


def move(sums: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Checksum contributions moved ``distances`` bytes further from the end."""
    sums = sums.copy()
    for k in range(int(distances.max()).bit_length() if len(distances) else 0):
        far = (distances >> k) & 1 == 1
        sums[far] = _moved(_MOVES[k], sums[far])
    return sums


_LENGTHS = np.array([zlib.crc32(b"\0" * n) for n in range(BLOCK + 1)], np.uint32)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each non-empty run ``data[starts[i]:ends[i]]``; runs may overlap."""
    lengths = ends - starts
    out = np.empty(len(starts), np.uint32)
    short = lengths <= BLOCK
    edges = np.cumsum(lengths[short])
    which = np.flatnonzero(short)
    at = 0
    while at < len(which):
        done = edges[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(edges, done + FOLD_BYTES, "right")))
        spans = which[at:to]
        out[spans] = _folded(data, starts[spans], lengths[spans]) ^ _LENGTHS[lengths[spans]]
        at = to
    for i in np.flatnonzero(~short).tolist():
        out[i] = _long_crc(data[starts[i]:ends[i]])
    return out


def _folded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The contributions of each run's bytes, combined."""
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    distance = np.repeat(lengths, lengths) - 1 - place
    parts = _TABLE[distance, data[np.repeat(starts, lengths) + place]]
    return np.bitwise_xor.reduceat(parts, begins)


def _long_crc(data: np.ndarray) -> int:
    """CRC-32 of a long run: blocks from its end, each moved to its distance."""
    size = len(data)
    total = move(np.array([0xFFFFFFFF], np.uint32), np.array([size]))[0] ^ np.uint32(0xFFFFFFFF)
    for end in range(size, 0, -FOLD_BYTES):
        begin = max(end - FOLD_BYTES, 0)
        ends = np.arange(end, begin, -BLOCK)
        starts = np.maximum(ends - BLOCK, begin)
        sums = _folded(data, starts, ends - starts)
        total ^= np.bitwise_xor.reduce(move(sums, size - ends))
    return int(total)


def word_cuts(raw: np.ndarray) -> np.ndarray:
    """Where a word begins behind a byte of no word."""
    inside = _IN_WORD[_LOWER[raw]]
    inside[1:] &= ~inside[:-1]
    return np.flatnonzero(inside)


class _Features:
    """The features' buckets of texts that come slice by slice."""

    def __init__(self, most_words: int, buckets: int):
        self.most_words, self.buckets = most_words, buckets

    def of(self, texts: pa.Array):
        """``(text, words, buckets, more)`` for each text or part of a long one, in turn."""
        kept = np.zeros(0, np.uint8)
        for part in slices(texts, word_cuts):
            # The last words of a text's earlier part begin features that end in this one.
            raw = _LOWER[part.raw]
            inside = _IN_WORD[raw]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            begins = part.bounds[:-1][part.bounds[:-1] < len(raw)]
            first[begins] = inside[begins]
            at = np.flatnonzero(first)
            owner = np.searchsorted(part.bounds, at, "right") - 1
            # Words one after another, each with one space behind it.
            sizes = np.diff(np.append(np.cumsum(inside)[at] - 1, inside.sum()))
            ends = np.cumsum(sizes + 1) - 1
            data = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
            spaced = np.ones(len(data), bool)
            spaced[ends] = False
            data[spaced] = raw[inside]
            starts = ends - sizes
            old = 0
            if len(kept):
                gaps = np.flatnonzero(kept == 32)
                old = len(gaps)
                starts = np.concatenate([[0], gaps[:-1] + 1, starts + len(kept)])
                ends = np.concatenate([gaps, ends + len(kept)])
                data = np.concatenate([kept, data])
                owner = np.concatenate([np.zeros(old, np.int64), owner])
            found, owners = [], []
            for words in range(1, self.most_words + 1):
                last = np.arange(max(old, words - 1), len(starts))
                last = last[owner[last - words + 1] == owner[last]]
                found.append(span_crcs(data, starts[last - words + 1], ends[last]) % self.buckets)
                owners.append(owner[last])
            buckets = np.concatenate(found)
            if self.most_words > 1:
                order = np.argsort(np.concatenate(owners), kind="stable")
                buckets = buckets[order]
            rows = len(part.bounds) - 1
            edges = np.searchsorted(np.sort(np.concatenate(owners)), np.arange(rows + 1))
            words = np.bincount(owner[old:], minlength=rows)
            for i in range(rows):
                yield (part.first + i, int(words[i]), buckets[edges[i]:edges[i + 1]],
                       part.more and i == rows - 1)
            keep = min(self.most_words - 1, len(starts)) if part.more else 0
            kept = data[starts[-keep]:] if keep else np.zeros(0, np.uint8)


def bucket_counts(texts: DataFrame, text: str = "text", most_words: int = 1,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        features = _Features(most_words, buckets)
        for batch in batches:
            for _, _, found, _ in features.of(batch.column(0)):
                np.add.at(total, found, 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    # At most one row per bucket reaches the Spark driver.
    rows = (texts.select(text).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of smoothed frequencies, in whole thousandths."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text: str = "text",
          most_words: int = 1) -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``n_features`` and ``weight``."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    others = docs.drop(text, "n_words", "n_features", "weight")
    names = [*others.columns, text]

    def run(batches):
        features, gain = _Features(most_words, len(shared.value)), shared.value
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for row, words, found, _ in features.of(batch.column(len(names) - 1)):
                sums[:, row] += words, len(found), gain[found].sum()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, sums)],
                [*names[:-1], "n_words", "n_features", "weight"])

    return docs.select(*names).mapInArrow(
        run, with_fields(others, "n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             most_words: int = 1, buckets: int = BUCKETS, least_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """Every document's weight and score, and the rank of those drawn.

    Of the documents with ``least_words`` words, ``percent`` % (rounded down) are
    drawn: those with the highest scores, the smaller ``key`` first among equals.
    Returns ``key``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1;
    null for the others).
    """
    gain = gains(bucket_counts(docs, text, most_words, buckets),
                 bucket_counts(target, text, most_words, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8),
        16, 10).cast("double")
    scored = (weigh(docs.select(key, text), gain, text, most_words)
              .withColumn("score", F.col("weight") + F.floor(
                  -1000 * F.log(-F.log((noise + 0.5) / 4294967296.0))))
              .select(key, "n_features", "weight", "score",
                      (F.col("n_words") < least_words).alias("short"),
                      (-F.col("score")).alias("below"),
                      (F.col("n_words") >= least_words).cast("long").alias("one")))
    ranked = running_total(scored, [], ["short", "below", key], "one", "place")
    drawn = ranked.agg(F.coalesce(F.sum("one"), F.lit(0)).alias("n")).first()["n"] * percent // 100
    return ranked.select(key, "n_features", "weight", "score", F.when(
        ~F.col("short") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
