"""SentencePiece byte-pair encoding through a table of each prefix's last piece.

Byte-pair merges have a useful law: a row of pieces is the encoding of its text
exactly when every two neighbours stay apart, that is, when no merge across
their border comes before the merges that built them.  So the encoding of a
word's prefix is the encoding of a shorter prefix and one last piece, and that
piece is unique.  :class:`PrefixTable` finds the pieces that end at each letter
with an automaton, stores the one that stays apart from the last piece before
it, and reads the ids from the end backwards.  Time and memory grow with the
word's length only.

Pieces never hold a space behind another letter, so texts are cut before each
run of spaces and each distinct word is encoded once per task.  Merges between
bare spaces all have one rank; the leftmost goes first (:meth:`PrefixTable.run`).

A null text counts as empty; an empty text has the begin and end ids alone.  Rows
are handled one by one: repeated ids, repeated texts and extra columns are kept.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from caretally.llm.distinct import MOST_WORDS, Numbers, Ragged, slices, word_hashes
from caretally.llm.hashing import with_fields

SPACE = "▁"
# Pairs of pieces whose border a task remembers before it starts anew.
MOST_PAIRS = 1 << 20


def model_file(path: str | None = None) -> str:
    """The SentencePiece model: ``path``, or the byte-pair one in ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_bytes(model) -> list[bytes]:
    """What each id of a SentencePiece model stands for in a text; nothing for control ids."""
    ids = range(model.get_piece_size())
    return [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]


class PrefixTable:
    """The pieces of a SentencePiece byte-pair model, and encoding of single words by them."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = whole.get_piece_size()
        self.begin, self.end = whole.bos_id(), whole.eos_id()
        decoded = piece_bytes(whole)
        self.bytes = {decoded[i][0]: i for i in range(size) if whole.is_byte(i)}
        texts = {decoded[i].decode(): i for i in range(size)
                 if decoded[i] and not whole.is_byte(i)}
        self.spaces = {len(t): i for t, i in texts.items() if not t.strip(" ")}
        if any(" " in t[1:] for t in texts if t.strip(" ")) or len(self.bytes) < 256:
            raise ValueError("the model has pieces with inner spaces, or lacks byte pieces")
        self.ends = np.cumsum([len(d) for d in decoded])
        self.widths = np.diff(self.ends, prepend=0)
        self.data = np.frombuffer(b"".join(decoded), np.uint8)
        self.letters = [0] * size
        # Merge ranks in the order of the scores; letters (rank -1) are there from the start.
        self.rank = [-1] * size
        self.halves: list[tuple[int, int]] = [(0, 0)] * size
        self.merged: dict[tuple[int, int], int] = {}
        self.size = size
        self._known: dict[int, bool] = {}
        found = ahocorasick.Automaton()
        ordered = sorted((t for t in texts if t.strip(" ") or len(t) == 1),
                         key=lambda t: (len(t) > 1, -whole.get_score(texts[t])))
        for rank, text in enumerate(ordered):
            i = texts[text]
            self.letters[i] = len(text)
            if len(text) > 1 and not self._split(text, i, rank, texts):
                continue
            found.add_word(text, i)
        found.make_automaton()
        self.ending = found.iter

    def _split(self, text: str, piece: int, rank: int, texts: dict[str, int]) -> bool:
        """Find the two pieces whose merge gives ``text``; False if merges never lead to it."""
        for k in range(1, len(text)):
            left, right = texts.get(text[:k]), texts.get(text[k:])
            if (left is not None and right is not None and self._made(left) and self._made(right)
                    and self._apart(left, right)):
                self.rank[piece], self.halves[piece] = rank, (left, right)
                self.merged[left, right] = rank
                return True
        return False

    def _made(self, piece: int) -> bool:
        return self.letters[piece] == 1 or self.rank[piece] >= 0

    def apart(self, left: int, right: int) -> bool:
        """Whether the border between two neighbouring pieces lasts."""
        pair = left * self.size + right
        if pair not in self._known:
            if len(self._known) >= MOST_PAIRS:
                self._known.clear()
            self._known[pair] = self._apart(left, right)
        return self._known[pair]

    def _apart(self, left: int, right: int) -> bool:
        # Undo the merges of both pieces, the latest first.  At every step, a merge across the
        # border would have come before the one just undone if it ranks before it; of equal
        # ranks, the one further left comes first.
        rank, before = self.rank, float("inf")
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < before:
                return False
            if rank[left] > rank[right]:
                before, left = rank[left], self.halves[left][1]
            elif rank[right] >= 0:
                before, right = rank[right] + 0.5, self.halves[right][0]
            else:
                return True

    def run(self, count: int) -> list[int]:
        """The ids of ``count`` bare spaces: the leftmost pair that can merge does so first."""
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.spaces:
                last = sizes.pop()
                sizes[-1] += last
        return [self.spaces[s] for s in sizes]

    def encode(self, word: str) -> list[int]:
        """The ids of a word: spaces, then other letters."""
        body = word.lstrip(" ")
        bare = len(word) - len(body)
        if not body:
            return self.run(bare)
        if bare:
            bare, body = bare - 1, " " + body
        # One entry more than letters: the last one stands for the border before the word.
        last = [-1] * (len(body) + 1)
        letters, size, known = self.letters, self.size, self._known
        for end, piece in self.ending(body):
            if last[end] < 0:
                before = last[end - letters[piece]]
                if before < 0:
                    last[end] = piece
                else:
                    pair = before * size + piece
                    if known[pair] if pair in known else self.apart(before, piece):
                        last[end] = piece
        ids = []
        at = len(body) - 1
        while at >= 0:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= letters[piece]
            else:
                ids.extend(self.bytes[b] for b in reversed(body[at].encode()))
                at -= 1
        if bare and letters[ids[-1]] == 1 and ids[-1] == self.spaces[1]:
            ids.pop()
            bare += 1
        return self.run(bare) + ids[::-1] if bare else ids[::-1]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids' pieces, one after another."""
        widths = self.widths[ids]
        ends = np.cumsum(widths)
        return self.data[np.arange(ends[-1] if len(ends) else 0)
                         + np.repeat(self.ends[ids] - ends, widths)].tobytes()


def space_cuts(raw: np.ndarray) -> np.ndarray:
    """Where a run of spaces begins."""
    space = raw == 32
    space[1:] &= raw[:-1] != 32
    return np.flatnonzero(space)


class Encoder:
    """Encodes Arrow text arrays, remembering the ids of words it has met."""

    def __init__(self, table: PrefixTable):
        self.table = table
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids = Numbers(), Ragged(np.int32)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, bool]]:
        """The ids of each text in turn, without begin and end: (text, ids, more).

        With ``more``, further ids of the same text follow.
        """
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        for part in slices(spaced, space_cuts):
            starts = np.union1d(part.bounds[:-1][part.bounds[:-1] < len(part.raw)],
                                space_cuts(part.raw))
            which = self._numbers(part.raw, np.append(starts, len(part.raw)))
            ids = self.ids.take(which)
            ends = np.append(0, np.cumsum(self.ids.lengths(which)))
            edges = ends[np.searchsorted(starts, part.bounds)]
            last = len(edges) - 2
            for i in range(last + 1):
                yield part.first + i, ids[edges[i]:edges[i + 1]], part.more and i == last

    def _numbers(self, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if len(self.numbers) > MOST_WORDS:
            self._forget()
        which, new = self.numbers.of(word_hashes(raw, starts))
        data, encode = raw.tobytes(), self.table.encode
        found = [encode(data[a:b].decode()) for a, b in zip(
            starts[new].tolist(), starts[new + 1].tolist(), strict=True)]
        self.ids.extend(np.array([len(f) for f in found], np.int64),
                        np.array([i for f in found for i in f], np.int32))
        return which


def encoder_source(spark: SparkSession, model: str | None = None) -> Callable[[], Encoder]:
    """A function that tasks call to get an :class:`Encoder`."""
    with open(model_file(model), "rb") as file:
        shared = spark.sparkContext.broadcast({"model": file.read()})

    def source() -> Encoder:
        # A worker process keeps its copy of the broadcast, and so its encoder, between tasks.
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = Encoder(PrefixTable(held["model"]))
        return held["encoder"]

    return source


def encode(docs: DataFrame, text: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with a column ``piece_ids`` (begin, text and end ids), replacing one of that name."""
    source = encoder_source(docs.sparkSession, model)
    docs = docs.drop("piece_ids")
    place = docs.columns.index(text)

    def run(batches):
        encoder = source()
        for batch in batches:
            rows: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
            for row, ids, _ in encoder.encode(batch.column(place)):
                rows[row].append(ids)
            begin, end = [np.array([i]) for i in (encoder.table.begin, encoder.table.end)]
            whole = pa.array([np.concatenate([begin, *ids, end]).astype(np.int32) for ids in rows],
                             pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, whole],
                                             [*batch.schema.names, "piece_ids"])

    return docs.mapInArrow(run, with_fields(docs, "piece_ids array<int>"))


def decode(encoded: DataFrame, ids: str = "piece_ids", model: str | None = None) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of encoded ids (null ids: empty)."""
    source = encoder_source(encoded.sparkSession, model)
    encoded = encoded.drop("decoded")
    place = encoded.columns.index(ids)

    def run(batches):
        table = source().table
        for batch in batches:
            texts = [table.decode(np.asarray(x or [], np.int64))[1:].decode("utf-8", "replace")
                     for x in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, with_fields(encoded, "decoded string"))


def round_trip(docs: DataFrame, key: str = "doc_id", text: str = "text",
               model: str | None = None) -> DataFrame:
    """Encode and decode every text and return digests of both sides.

    One row per input row: ``key``, ``n_tokens`` (begin and end included),
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` (of the decoded text in UTF-8).  Long texts are digested in
    parts, so no task holds more than a slice of their ids.
    """
    source = encoder_source(docs.sparkSession, model)

    def run(batches):
        encoder = source()
        table = encoder.table
        begin, end = [np.array([i], "<u4").tobytes() for i in (table.begin, table.end)]
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            left = None
            for _, ids, more in encoder.encode(batch.column(1)):
                decoded = table.decode(ids)
                if left is None:
                    count, left, right = 2, hashlib.sha256(begin), hashlib.sha256()
                    # The space that encoding puts in front of every text.
                    decoded = decoded[1:]
                count += len(ids)
                left.update(ids.astype("<u4").tobytes())
                right.update(decoded)
                if not more:
                    left.update(end)
                    counts.append(count)
                    ids_digests.append(left.hexdigest())
                    text_digests.append(right.hexdigest())
                    left = None
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
