"""Byte-pair encoding of a corpus through a table of distinct words.

A text is cut into words before each white-space run, so a word carries the
space in front of it.  Byte-pair merges never cross such a cut, so a text's ids
are its words' ids in order.  :func:`word_table` counts the distinct words of
the whole corpus and encodes each frequent one once; :func:`encode` and
:func:`round_trip` join the ids back to the texts by position.  The table is
bounded, so every task can hold it; a word too rare for it is encoded by the
task that meets it.

Decoding joins ids to the vocabulary's pieces.

Nulls are encoded as empty texts, and empty texts have no ids.  Rows are
handled one by one: repeated ids, repeated texts and extra columns are kept.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.hashing import buffer_of, hash_runs, slices, with_fields

# The split pattern of the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
# White space outside ASCII, where the cut before a space would not be exact.
_WIDE_SPACE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Distinct words of the corpus table that every task holds.
TABLE_WORDS = 1 << 19
# Bytes of text whose words are counted at once; counting takes about 25 times as much.
COUNTED_BYTES = 4_000_000
# Distinct words that a task remembers besides.
TASK_WORDS = 1 << 20


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON: ``path``, or the byte-level one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 byte values."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Ids, pieces and merges of a byte-level tokenizer, read from its JSON text."""

    def __init__(self, text: str):
        import tiktoken
        import tokenizers

        self.whole = tokenizers.Tokenizer.from_str(text)
        self.whole.no_truncation()
        self.whole.no_padding()
        described = json.loads(text)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i
                 for piece, i in described["model"]["vocab"].items() if piece not in special}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens={})
        pieces = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        ordered = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_ends = np.cumsum([len(p) for p in ordered])
        self.piece_lengths = np.diff(self.piece_ends, prepend=0)
        self.piece_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.odd = "|".join([_WIDE_SPACE, *map(_quoted, special)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids' pieces, one after another."""
        return self.piece_bytes[runs(self.piece_ends[ids] - self.piece_lengths[ids],
                                     self.piece_lengths[ids])].tobytes()


def _quoted(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] ... starts[i] + lengths[i] - 1`` of all runs in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def cut(bounds: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Where words begin: at each text's start, and where white space follows a letter."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[bounds[:-1][bounds[:-1] < len(raw)]] = True
    return np.append(np.flatnonzero(first), len(raw))


class Encoder:
    """Encodes Arrow text arrays, remembering the ids of words it has met."""

    def __init__(self, vocabulary: Vocabulary, table: tuple[np.ndarray, ...] | None = None):
        self.vocabulary = vocabulary
        hashes, counts, ids = table or (np.zeros(0, np.uint64), np.zeros(0, np.int64),
                                        np.zeros(0, np.uint32))
        self.table = hashes, np.cumsum(counts) - counts, counts, ids
        self._forget()

    def _forget(self) -> None:
        hashes, self.starts, self.counts, self.ids = self.table
        self.known = dict(zip(hashes.tolist(), range(len(hashes)), strict=True))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, self.vocabulary.odd).to_numpy(zero_copy_only=False)
        for start, end in slices(texts):
            part = texts[start:end]
            if odd[start:end].any():
                plain = pc.if_else(pa.array(odd[start:end]), "", part)
                for i, ids in enumerate(self._slice(plain)):
                    yield (np.array(self.vocabulary.whole.encode(
                        part[i].as_py(), add_special_tokens=False).ids, np.uint32)
                        if odd[start + i] else ids)
            else:
                yield from self._slice(part)

    def _slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        bounds, raw = buffer_of(texts)
        starts = cut(bounds, raw)
        hashes, first, back = np.unique(hash_runs(raw, starts), return_index=True,
                                        return_inverse=True)
        if len(self.known) > len(self.table[0]) + TASK_WORDS:
            self._forget()
        at = np.fromiter((self.known.get(h, -1) for h in hashes.tolist()), np.int64, len(hashes))
        if len(new := np.flatnonzero(at < 0)):
            counts, ids = encode_words(self.vocabulary, raw, starts[first[new]],
                                       starts[first[new] + 1])
            at[new] = np.arange(len(new)) + len(self.starts)
            self.known.update(zip(hashes[new].tolist(), at[new].tolist(), strict=True))
            self.starts = np.append(self.starts, np.cumsum(counts) - counts + len(self.ids))
            self.counts = np.append(self.counts, counts)
            self.ids = np.append(self.ids, ids)
        at = at[back]
        ids = self.ids[runs(self.starts[at], self.counts[at])]
        ends = np.append(0, np.cumsum(self.counts[at]))
        edges = ends[np.searchsorted(starts[:-1], bounds)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            yield ids[low:high]


def encode_words(vocabulary: Vocabulary, raw: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each word ``raw[start:end]``, and all ids in order.

    Words that begin with white space and end without it are encoded as one
    text, since merges do not cross their borders; the ids' lengths tell
    which word each id belongs to.  The others are encoded one by one.
    """
    space = np.isin(raw, [9, 10, 11, 12, 13, 32])
    joined = space[starts] & ~space[ends - 1]
    lengths = ends - starts
    text = raw[runs(starts[joined], lengths[joined])].tobytes().decode("utf-8")
    ids = np.array(vocabulary.words.encode_ordinary(text), np.uint32)
    counts = np.zeros(len(starts), np.int64)
    reach = np.append(0, np.cumsum(vocabulary.piece_lengths[ids]))
    counts[joined] = np.diff(np.searchsorted(reach, np.append(0, np.cumsum(lengths[joined]))))
    alone = {i: np.array(vocabulary.words.encode_ordinary(
        raw[starts[i]:ends[i]].tobytes().decode("utf-8")), np.uint32)
        for i in np.flatnonzero(~joined).tolist()}
    if alone:
        for i, own in alone.items():
            counts[i] = len(own)
        begins = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.uint32)
        out[runs(begins[joined], counts[joined])] = ids
        for i, own in alone.items():
            out[begins[i]:begins[i] + len(own)] = own
        ids = out
    return counts, ids


def word_table(docs: DataFrame, text: str = "text", tokenizer: str | None = None,
               most: int = TABLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` most frequent distinct words of all texts, each encoded once.

    Returns their hashes, their numbers of ids, and the ids in order.
    """
    def count(batches):
        for batch in batches:
            texts = batch.column(0)
            for start, end in slices(texts, COUNTED_BYTES):
                bounds, raw = buffer_of(texts[start:end])
                starts = cut(bounds, raw)
                hashes, first, seen = np.unique(hash_runs(raw, starts), return_index=True,
                                                return_counts=True)
                lengths = np.diff(starts)[first]
                data = raw[runs(starts[:-1][first], lengths)]
                words = pa.Array.from_buffers(pa.binary(), len(first), [
                    None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                    pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([words, pa.array(seen)], ["word", "seen"])

    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        described = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches):
        vocabulary = Vocabulary(described.value)
        for batch in batches:
            bounds, raw = buffer_of(batch.column(0))
            if len(raw):
                counts, ids = encode_words(vocabulary, raw, bounds[:-1], bounds[1:])
                ends = np.append(0, np.cumsum(counts) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hash_runs(raw, bounds).view(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(counts), [
                        None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])],
                    ["hash", "ids"])

    frequent = (docs.select(text).mapInArrow(count, "word binary, seen long")
                .groupBy("word").agg(F.sum("seen").alias("seen"))
                .where("seen > 1 and length(word) between 1 and 64")
                .orderBy(F.desc("seen"), "word").limit(most))
    table = frequent.select("word").mapInArrow(encoded, "hash long, ids binary").toArrow()
    bounds, raw = buffer_of(table["ids"])
    return (table["hash"].to_numpy().view(np.uint64), np.diff(bounds) // 4,
            np.frombuffer(raw.tobytes(), "<u4"))


def encoder_source(spark: SparkSession, tokenizer: str | None = None,
                   table: tuple[np.ndarray, ...] | None = None) -> Callable[[], Encoder]:
    """A function that tasks call to get an :class:`Encoder`."""
    with open(tokenizer_file(tokenizer), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"described": file.read(), "table": table})

    def source() -> Encoder:
        # A worker process keeps its copy of the broadcast, and so its encoder, between tasks.
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = Encoder(Vocabulary(held["described"]), held["table"])
        return held["encoder"]

    return source


def encode(docs: DataFrame, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``docs`` with a column ``token_ids`` (array of int), replacing one of that name."""
    source = encoder_source(docs.sparkSession, tokenizer, word_table(docs, text, tokenizer))
    docs = docs.drop("token_ids")
    place = docs.columns.index(text)

    def run(batches):
        encoder = source()
        for batch in batches:
            ids = pa.array([x.astype(np.int32) for x in encoder.encode(batch.column(place))],
                           pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids],
                                             [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, with_fields(docs, "token_ids array<int>"))


def decode(encoded: DataFrame, ids: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of the ids (null ids: empty)."""
    source = encoder_source(encoded.sparkSession, tokenizer)
    encoded = encoded.drop("decoded")
    place = encoded.columns.index(ids)

    def run(batches):
        vocabulary = source().vocabulary
        for batch in batches:
            texts = [vocabulary.decode(np.asarray(x or [], np.int64)).decode("utf-8", "replace")
                     for x in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, with_fields(encoded, "decoded string"))


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text",
               tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text and return digests of both sides.

    One row per input row: ``key``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the decoded
    text in UTF-8).
    """
    source = encoder_source(docs.sparkSession, tokenizer, word_table(docs, text, tokenizer))

    def run(batches):
        encoder = source()
        for batch in batches:
            rows = [(len(ids), hashlib.sha256(ids.astype("<u4")).hexdigest(),
                     hashlib.sha256(_text_bytes(encoder.vocabulary.decode(ids))).hexdigest())
                    for ids in encoder.encode(batch.column(1))]
            counts, left, right = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(left, pa.string()),
                 pa.array(right, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _text_bytes(data: bytes) -> bytes:
    return data.decode("utf-8", "replace").encode("utf-8")


def crc32_of(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4"))
