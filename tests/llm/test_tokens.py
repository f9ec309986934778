"""Encoding, alignment and resampling against the tokenizers themselves and brute force.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from caretally.llm import alignment, distinct, importance, sentence_pieces

PARTS = [*"aaabcdeehello  wortings.", "  ", "    ", "\n", "\t", "\r", "é", "世", "界", "▁", "\x00",
         "\U0001f600", "\xa0", " ", "();", "//", "return", "'s", "<|endoftext|>", "<s>", "12",
         "ing", "的", "ﬁ", "\x1c"]


def odd_texts(count: int) -> list[str | None]:
    """Nulls, empty texts, runs of spaces, and rows of unlike parts."""
    draw = random.Random(5)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 50))) for _ in range(count)]
    return [None, "", " ", "▁", "\n", *[" " * n + "x" * (n % 3) for n in range(2, 70)], *made]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.model_file())


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "clash") for i, t in enumerate(odd_texts(300))]
    # A repeated row and a null id.
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", 1, "clash")],
                                 "doc_id long, text string, score int, decoded string")


def test_prefix_table_equals_the_library(pieces):
    texts = odd_texts(4000)
    encoder = sentence_pieces.Encoder(sentence_pieces.PrefixTable(
        open(sentence_pieces.model_file(), "rb").read()))
    found = [ids.tolist() for _, ids, _ in encoder.encode(pa.array(texts, pa.string()))]
    assert found == pieces.encode([t or "" for t in texts])


def test_sentence_pieces_round_trip(docs, pieces):
    rows = sentence_pieces.decode(sentence_pieces.encode(docs)).collect()
    assert len(rows) == docs.count() and rows[0]["score"] == 1
    for r in rows:
        assert r["piece_ids"] == pieces.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["decoded"] == pieces.decode(r["piece_ids"])
    digests = {r["doc_id"]: r for r in sentence_pieces.round_trip(docs).collect()}
    for r in rows:
        ids = np.array(r["piece_ids"], "<u4").tobytes()
        assert digests[r["doc_id"]]["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert digests[r["doc_id"]]["decoded_sha256"] == hashlib.sha256(
            r["decoded"].encode()).hexdigest()
        assert digests[r["doc_id"]]["n_tokens"] == len(r["piece_ids"])
    assert sentence_pieces.round_trip(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words():
    texts = pa.array(["ab cd " * 40, None, "x" * 90, "y z", " w" * 50 + "v" * 70 + " end"])
    parts = list(distinct.slices(texts, sentence_pieces.space_cuts, limit=32))
    joined = [b""] * len(texts)
    for part in parts:
        for i, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:], strict=True)):
            joined[part.first + i] += part.raw[a:b].tobytes()
    assert joined == [(t or "").encode() for t in texts.to_pylist()]
    assert max(len(p.raw) for p in parts) == 90
    assert all(p.raw[0] == 32 for q, p in zip(parts[:-1], parts[1:], strict=True) if q.more)


def test_a_very_long_text(spark, pieces):
    text = "some words of a long text " * 400_000
    df = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    row = sentence_pieces.round_trip(df).where("doc_id = 1").first()
    assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert row["n_tokens"] == len(pieces.encode(text)) + 2
    row = alignment.align(df).where("doc_id = 1").first()
    assert row["n_b"] == len(pieces.encode(text)) and row["n_links"] == row["n_groups"]


def _aligned(texts, pieces):
    """Alignment of whole texts, by the libraries' own ids and their offsets."""
    whole = tokenizers.Tokenizer.from_file(alignment.tokenizer_file())
    whole.encode_special_tokens = True
    whole.no_truncation()
    widths = alignment.Vocabulary(open(alignment.tokenizer_file(), encoding="utf-8").read()
                                  ).piece_lengths
    others = [len(p) for p in alignment.piece_bytes(pieces)]
    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append((0, 0, [], ""))
            continue
        a = whole.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        a_ends = dict(zip(np.cumsum(widths[a]).tolist(), range(len(a)), strict=True))
        b_ends = dict(zip(np.cumsum([others[i] for i in b]).tolist(), range(len(b)), strict=True))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        found.append((len(a), len(b), links,
                      hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


def test_alignment_equals_brute_force(spark, docs, pieces):
    rows = docs.select("doc_id", "text").collect()
    expected = _aligned([r["text"] for r in rows], pieces)
    count = Counter(link for _, _, links, _ in expected for link in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    wanted = sorted([(r["doc_id"], n_a, n_b, len(links), len(links),
                      sum(count[x] == highest[x[1]] for x in links),
                      sum(count[x] for x in links), sha)
                     for r, (n_a, n_b, links, sha) in zip(rows, expected, strict=True)], key=repr)
    assert sorted(map(tuple, alignment.align(docs).collect()), key=repr) == wanted
    assert alignment.align(docs.limit(0)).count() == 0


def test_chunks_combine_their_records(monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_LINKS", 3)
    chunk = alignment._Chunk()
    chunk.keys.append(pa.array([7]))
    chunk.add(np.array([5, 9, 5, 5]))
    chunk.add(np.array([9, 1]))
    assert chunk.full()
    chunk.rows.append((6, 6, 6, "sha"))
    table = chunk.table().to_pylist()[0]
    merged = alignment._merge([(table["pairs"][0], table["sums"][0])] * 3).to_pydict()
    assert merged == {"pair": [1, 5, 9], "n": [3, 9, 6]}


def test_checksums_of_overlapping_and_long_runs():
    draw = random.Random(3)
    data = np.frombuffer(draw.randbytes(2_500_000), np.uint8)
    starts = np.array([*range(0, 1200, 3), 0, 17])
    lengths = np.array([1 + i % 140 for i in range(400)] + [2_500_000, 1_048_577])
    found = importance.span_crcs(data, starts, starts + lengths).tolist()
    assert found == [zlib.crc32(data[a:a + n].tobytes())
                     for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]


def _features(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most", [1, 2])
def test_resampling_equals_brute_force(spark, docs, most):
    target = spark.createDataFrame([("HELLO wort, hello",), (None,), ("return 12 ing",)],
                                   "text string")
    rows = importance.resample(docs, target, most_words=most, least_words=5).collect()
    corpus = Counter(b for r in docs.collect() for b in _features(r["text"], most)[1])
    aim = Counter(b for r in target.collect() for b in _features(r["text"], most)[1])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}

    def gain(b):
        return math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + 10_000)
                                          / ((corpus[b] + 1) * (aim.total() + 10_000))))
    long_enough = []
    for r in rows:
        words, found = _features(texts[r["doc_id"]], most)
        h = int(hashlib.sha256(f"2024:{'' if r['doc_id'] is None else r['doc_id']}".encode())
                .hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (r["n_features"], r["weight"]) == (len(found), sum(map(gain, found)))
        assert r["score"] == r["weight"] + noise
        if words >= 5:
            long_enough.append((-r["score"], -1 if r["doc_id"] is None else r["doc_id"]))
    drawn = sorted(long_enough)[:len(long_enough) // 10]
    ranked = sorted((r["rank"], -r["score"], -1 if r["doc_id"] is None else r["doc_id"])
                    for r in rows if r["rank"])
    assert [r[1:] for r in ranked] == drawn and len(rows) == docs.count()
    assert [r[0] for r in ranked] == list(range(1, len(drawn) + 1))
    assert importance.resample(docs.limit(0), target).count() == 0
