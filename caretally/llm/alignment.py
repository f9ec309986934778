"""Alignment of two tokenizers over a corpus: which of their tokens end together, how often.

Both tokenizers cut the same bytes.  Byte offsets where both end a token cut a text
into groups; the last tokens of both sides in a group are linked.  How often two ids
are linked in the whole corpus tells how well they match.

Counting takes a record per document and linked pair, more than the texts themselves,
so the records are never held or shuffled one by one:

1. A task aligns its documents and, for each chunk of them, deals the records by the
   second side's id into radix partitions.  Each partition is sorted by pair, second
   side first, and compressed into a run (Zstandard).  The runs are rows of a table in
   the shared checkpoint folder.
2. Runs are merged through a heap, which gives every pair's count among them; their
   sums are the corpus counts.  Of two linked tokens one ends the other, so the
   vocabularies bound the number of pairs, however large the corpus.
3. In the pairs' order, each second-side id has one stretch, whose maximum is its
   highest count.
4. Each chunk's runs are read once more and give its documents the counts of their
   links.  Nothing is shuffled.

A text that is null or empty, or that a tokenizer does not give back byte by byte,
has no tokens and zeros.  Repeated rows and ids are kept, row by row.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.byte_pairs import Vocabulary, tokenizer_file
from caretally.llm.distinct import MOST_WORDS, Numbers, Ragged, slices, word_hashes
from caretally.llm.sentence_pieces import SPACE, model_file, piece_bytes
from caretally.sources.store import checkpoint_root

PARTITIONS = 8
# Links and documents that a task gathers before it writes their runs.
CHUNK_LINKS = 2_000_000
CHUNK_DOCUMENTS = 1 << 16
# Runs merged through one heap.
MERGED_RUNS = 64
# Ids of either side lie below this.
IDS = 1 << 20

# White space outside ASCII, in UTF-8.
_WIDE_SPACES = [chr(c).encode() for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def space_cuts(raw: np.ndarray) -> np.ndarray:
    """Where a space follows a letter that is no white space; no token crosses such a place."""
    places = np.flatnonzero(raw[1:] == 32) + 1
    places = places[raw[places - 1] > 32]
    wide = np.zeros(len(places), bool)
    for space in _WIDE_SPACES:
        same = places >= len(space)
        for k, byte in enumerate(reversed(space)):
            same &= raw[np.maximum(places - 1 - k, 0)] == byte
        wide |= same
    return places[~wide]


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers that order linked pairs by partition, second id and first id."""
    return ((second % PARTITIONS * IDS + second // PARTITIONS) * IDS + first).astype(np.int64)


class Aligner:
    """Aligns texts word by word, remembering the words it has met."""

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        first = Vocabulary(vocabulary)
        self.first, self.first_widths = first.words.encode_ordinary, first.piece_lengths
        second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.second, self.space = second.encode, second.piece_to_id(SPACE)
        self.second_widths = np.array([len(p) for p in piece_bytes(second)])
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.links = Numbers(), Ragged(np.int64)
        self.tokens = np.zeros((2, 0), np.int64)
        self.groups: list[bytes] = []

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, int, np.ndarray, bytes, bool]]:
        """Per text: its number, its tokens on both sides, its links and its groups' ids.

        A long text comes in parts; the last value tells whether another part follows.
        """
        texts = texts.fill_null("")
        # The second side reads its space mark as a space, so it does not give such a text back.
        lost = pc.or_(pc.equal(texts, ""), pc.match_substring(texts, SPACE))
        spaced = pc.if_else(lost, "", pc.binary_join_element_wise(" ", texts, ""))
        for part in slices(spaced, space_cuts):
            if len(self.numbers) > MOST_WORDS:
                self._forget()
            starts = np.union1d(part.bounds[:-1][part.bounds[:-1] < len(part.raw)],
                                space_cuts(part.raw)).astype(np.int64)
            ends = np.append(starts[1:], len(part.raw))
            which, new = self.numbers.of(word_hashes(part.raw, np.append(starts, len(part.raw))))
            self._learn(part.raw.tobytes(), starts[new], ends[new])
            links = self.links.take(which)
            reach = np.append(0, np.cumsum(self.links.lengths(which)))
            edges = np.searchsorted(starts, part.bounds).tolist()
            last = len(edges) - 2
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                first, second = self.tokens[:, which[a:b]].sum(axis=1).tolist()
                yield (part.first + i, first, second, links[reach[a]:reach[b]],
                       b";".join([self.groups[w] for w in which[a:b].tolist()]),
                       part.more and i == last)

    def _learn(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Align new words, in one text where they end in no white space."""
        words = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        joined = [i for i, w in enumerate(words) if not w.decode()[-1].isspace()]
        found: list = [None] * len(words)
        for places in [joined, *([i] for i in sorted(set(range(len(words))) - set(joined)))]:
            for i, entry in zip(places, self._aligned([words[i] for i in places]), strict=True):
                found[i] = entry
        self.tokens = np.concatenate(
            [self.tokens, np.array([f[:2] for f in found], np.int64).reshape(-1, 2).T], axis=1)
        self.links.extend(np.array([len(f[2]) for f in found], np.int64),
                          np.concatenate([np.zeros(0, np.int64), *[f[2] for f in found]]))
        self.groups += [f[3] for f in found]

    def _aligned(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
        """Tokens of both sides, links and groups of each word of a text."""
        if not words:
            return
        text = b"".join(words).decode()
        first = np.array(self.first(text), np.int64)
        # The second side adds the space in front itself, but not to an empty text.
        second = np.array(self.second(text[1:]) or [self.space], np.int64)
        first_ends = np.cumsum(self.first_widths[first])
        second_ends = np.cumsum(self.second_widths[second])
        both = np.intersect1d(first_ends, second_ends, assume_unique=True)
        a = np.append(0, np.searchsorted(first_ends, both) + 1)
        b = np.append(0, np.searchsorted(second_ends, both) + 1)
        keys = pair_keys(first[a[1:] - 1], second[b[1:] - 1])
        edges = np.append(0, np.searchsorted(both, np.cumsum([len(w) for w in words]), "right"))
        left, right = list(map(str, first.tolist())), list(map(str, second.tolist()))
        begins, others = a.tolist(), b.tolist()
        groups = [",".join(left[i:j]) + "|" + ",".join(right[k:m]) for i, j, k, m in zip(
            begins[:-1], begins[1:], others[:-1], others[1:], strict=True)]
        for i, j in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            yield (begins[j] - begins[i], others[j] - others[i], keys[i:j],
                   ";".join(groups[i:j]).encode())


class _Chunk:
    """Documents and their records, gathered until there are enough for a run per partition."""

    def __init__(self) -> None:
        self.keys: list[pa.Array] = []
        self.rows: list[tuple] = []
        self.pending: list[np.ndarray] = []
        self.waiting = 0
        self.records, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pairs: np.ndarray) -> None:
        """Add links of the document in hand, whose row follows."""
        self.pending.append(pairs * CHUNK_DOCUMENTS + len(self.rows))
        self.waiting += len(pairs)
        if self.waiting >= CHUNK_LINKS:
            self.combine()

    def combine(self) -> None:
        records, links = np.unique(np.concatenate([np.zeros(0, np.int64), *self.pending]),
                                   return_counts=True)
        merged, back = np.unique(np.concatenate([self.records, records]), return_inverse=True)
        total = np.zeros(len(merged), np.int64)
        np.add.at(total, back, np.concatenate([self.links, links]))
        self.records, self.links, self.pending, self.waiting = merged, total, [], 0

    def full(self) -> bool:
        return (len(self.rows) >= CHUNK_DOCUMENTS
                or len(self.records) + self.waiting >= CHUNK_LINKS)

    def table(self) -> pa.RecordBatch:
        """One row: the documents, and per partition its run."""
        self.combine()
        pack = zstandard.ZstdCompressor(level=1).compress
        pairs, begins = np.unique(self.records // CHUNK_DOCUMENTS, return_index=True)
        sums = (np.add.reduceat(self.links, begins) if len(begins) else self.links)
        held = np.diff(np.append(begins, len(self.records)))
        cuts = np.searchsorted(pairs, np.arange(PARTITIONS + 1) * IDS * IDS)
        runs = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            low, high = np.append(begins, len(self.records))[[a, b]]
            runs.append({
                "pairs": pack(np.diff(pairs[a:b], prepend=0).tobytes()),
                "sums": pack(sums[a:b].tobytes()),
                "held": pack(held[a:b].astype(np.uint32).tobytes()),
                "documents": pack((self.records[low:high] % CHUNK_DOCUMENTS)
                                  .astype(np.uint16).tobytes()),
                "links": pack(self.links[low:high].astype(np.uint32).tobytes())})
        keys = pa.concat_arrays(self.keys)
        columns = list(zip(*self.rows, strict=True))
        documents = pa.StructArray.from_arrays(
            [keys, *[pa.array(c, pa.int64()) for c in columns[:3]],
             pa.array(columns[3], pa.string())],
            ["key", "n_a", "n_b", "n_groups", "groups_sha256"])
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
            *[pa.array([[r[name] for r in runs]], pa.list_(pa.binary())) for name in _RUN]],
            ["rows", *_RUN])


_RUN = ["pairs", "sums", "held", "documents", "links"]


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def record_runs(docs: DataFrame, key: str, text: str, vocabulary: str, model: bytes) -> DataFrame:
    """Chunks of documents with their records in runs, stored in the checkpoint folder."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"vocabulary": vocabulary, "model": model})

    def run(batches):
        # A worker process keeps its copy of the broadcast, and so its aligner, between tasks.
        held = shared.value
        if "aligner" not in held:
            held["aligner"] = Aligner(held["vocabulary"], held["model"])
        chunk = _Chunk()
        for batch in batches:
            digest = None
            for row, first, second, links, groups, more in held["aligner"].align(batch.column(1)):
                if digest is None:
                    counts, digest = np.zeros(3, np.int64), hashlib.sha256(groups)
                else:
                    digest.update(b";" + groups)
                counts += first, second, len(links)
                chunk.add(links)
                if not more:
                    chunk.keys.append(batch.column(0).slice(row, 1))
                    chunk.rows.append((*counts.tolist(), digest.hexdigest() if counts[0] else ""))
                    digest = None
                    if chunk.full():
                        yield chunk.table()
                        chunk = _Chunk()
        if chunk.rows:
            yield chunk.table()

    kind = docs.schema[key].dataType.simpleString()
    fields = ", ".join(f"{name} array<binary>" for name in _RUN)
    path = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    chunks = docs.select(key, text).mapInArrow(run, (
        f"rows array<struct<key: {kind}, n_a: long, n_b: long, n_groups: long, "
        f"groups_sha256: string>>, {fields}"))
    chunks.write.option("compression", "none").parquet(path)
    return spark.read.parquet(path)


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``pair`` and ``n``: how many links of the whole corpus hold each linked pair."""
    def merged(batches):
        waiting: list[tuple[bytes, bytes]] = []
        for batch in batches:
            waiting += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            while len(waiting) >= MERGED_RUNS:
                yield _merge(waiting[:MERGED_RUNS])
                waiting = waiting[MERGED_RUNS:]
        if waiting:
            yield _merge(waiting)

    runs = (chunks.select(F.posexplode(F.arrays_zip("pairs", "sums")).alias("part", "run"))
            .select("part", "run.pairs", "run.sums"))
    # Runs of one partition share many pairs; salted, so that no task gets a whole partition.
    return (runs.repartition("part", F.pmod(F.xxhash64("sums"), F.lit(16)))
            .select("pairs", "sums").mapInArrow(merged, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def _merge(runs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    """The sums of sorted runs, through a heap."""
    streams = [zip(np.cumsum(_unpack(pairs, np.int64)).tolist(), _unpack(sums, np.int64).tolist(),
                   strict=True) for pairs, sums in runs]
    found = [(pair, sum(n for _, n in same))
             for pair, same in groupby(heapq.merge(*streams), itemgetter(0))]
    pairs, counts = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())],
                                      ["pair", "n"])


def align(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
          model: str | None = None) -> DataFrame:
    """How each document's tokens align, and how common its links are in the corpus.

    ``vocabulary`` is the first side's byte-level tokenizer (JSON), ``model`` the second
    side's SentencePiece model.  Returns ``key``; ``n_a`` and ``n_b`` (tokens of each
    side); ``n_groups`` and ``n_links``, one link for each group; ``n_best`` (links whose
    count is the highest of their second id); ``count_sum`` (of the links' counts);
    ``groups_sha256`` (of the groups' ids, as ``a1,a2|b1;a3|b2``).
    """
    spark = docs.sparkSession
    with open(tokenizer_file(vocabulary), encoding="utf-8") as one, open(
            model_file(model), "rb") as other:
        chunks = record_runs(docs, key, text, one.read(), other.read())
    # The vocabularies bound these rows: one for each token and ending that is a token too.
    counted = pair_counts(chunks).toArrow().sort_by("pair")
    pairs, counts = counted["pair"].to_numpy(), counted["n"].to_numpy()
    stretches, begins = np.unique(pairs // IDS, return_index=True)
    highest = np.maximum.reduceat(counts, begins) if len(begins) else counts
    best = counts == np.repeat(highest, np.diff(np.append(begins, len(pairs))))
    shared = spark.sparkContext.broadcast((pairs, counts, best))

    def back(batches):
        pairs, counts, best = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column(0)[i].values
                total = np.zeros((2, len(rows)), np.int64)
                for run in zip(*[column[i].as_py() for column in batch.columns[1:]], strict=True):
                    at = np.searchsorted(pairs, np.cumsum(_unpack(run[0], np.int64)))
                    at = np.repeat(at, _unpack(run[1], np.uint32))
                    owner, links = _unpack(run[2], np.uint16), _unpack(run[3], np.uint32)
                    np.add.at(total[0], owner, links * best[at])
                    np.add.at(total[1], owner, links * counts[at])
                own = rows.flatten()
                yield pa.RecordBatch.from_arrays(
                    [*own[:4], own[3], *map(pa.array, total), own[4]],
                    [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                     "groups_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return chunks.select("rows", "pairs", "held", "documents", "links").mapInArrow(back, (
        f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
        "count_sum long, groups_sha256 string"))
