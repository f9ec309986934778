"""The corpus operators against brute force, round trips and laws, on small made-up rows."""

import hashlib
import os
import re
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers

from caretally.llm import (archives, byte_pairs, language_model, licenses, ngram_join, packing,
                           quality, sharding, toxicity, vectors)
from caretally.sources.store import checkpoint_root

PROSE = ("the cat sat on the mat and it was a day for all of us to be in the sun by the sea "
         "with as many birds as this town had seen from the hill at noon ").split()
# Made up for the tests: nulls, empty and odd texts, repeated rows.
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"),
    (6, "It's  odd  text's <|endoftext|> end  "), (7, "café 世界 \U0001f600!\r\n"),
    (8, " ".join(PROSE * 2)), (9, " ".join(PROSE * 2)), (9, " ".join(PROSE * 2)),
    (10, " ".join([*PROSE * 2, "more"])), (11, " ".join(reversed(PROSE * 3))),
    (None, "no id"), (12, "word " * 3000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "kept") for i, t in TEXTS],
                                 "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(docs, empty):
    whole = tokenizers.Tokenizer.from_file(byte_pairs.tokenizer_file())
    rows = byte_pairs.decode(byte_pairs.encode(docs)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r["token_ids"] == whole.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
    digests = {r["doc_id"]: r["decoded_sha256"] for r in byte_pairs.round_trip(docs).collect()}
    assert digests[7] == hashlib.sha256(TEXTS[6][1].encode()).hexdigest()
    assert byte_pairs.round_trip(empty).count() == 0


def test_packing_places_every_piece_once_without_gaps(docs, empty):
    rows = packing.pack(packing.pieces(docs, sequence_tokens=64), 64).collect()
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64 and set(ends) == set(range(len(ends)))
    assert sum(r["length"] for r in rows if r["doc_id"] == 12) == next(
        r["doc_tokens"] for r in rows if r["doc_id"] == 12)
    assert packing.pack(packing.pieces(empty)).count() == 0


def test_patterns_use_up_the_histogram():
    histogram = {7: 3, 5: 4, 3: 10, 1: 2}
    used = Counter()
    for packs, inside in packing.patterns(histogram, 10):
        assert sum(inside) <= 10
        for length in inside:
            used[length] += packs
    assert used == histogram


def test_quality_counts_and_verdicts(docs, empty):
    rows = {r["doc_id"]: r for r in quality.assess(docs, ["doc_id"]).collect()}
    assert rows[8]["n_words"] == 2 * len(PROSE) and rows[1]["n_words"] == 0
    assert rows[8]["n_repeat_words"] == 2 * len(PROSE) and rows[8]["base_failed"]
    assert rows[12]["n_repeat_words"] == 3000 and not rows[12]["kept"]
    assert quality.assess(empty, ["doc_id"]).count() == 0


def test_toxic_word_stems_are_learned(spark, empty):
    # Made-up insults: words that begin with "grobl".
    rows = [(i, " ".join(PROSE[i % 9:i % 9 + 15]) + (f" grobl{PROSE[i % 20]}" if i % 4 == 0
                                                   else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score(docs, model).collect()}
    assert all(found[i] == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.score(empty, model).count() == 0


def test_archive_round_trip_with_shared_payloads(spark):
    pages = [(3, "http://a/x y", "same"), (1, None, "same"), (2, "http://b", None), (4, "u", ""),
             (5, "u", "café\r\n\r\n" * 1000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{checkpoint_root(spark)}/archive-of-a-test"
    rows = {r["record"]: r for r in archives.read(archives.write(df, folder), folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in rows.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), "2": ("response", None),
        "4": ("revisit", "2"), "5": ("response", None)}
    assert bytes(rows["5"]["payload"]).decode() == pages[4][2] and rows["3"]["payload_bytes"] == 4


def _components(texts, words, percent):
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if i is not None and found:
            sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))}
    label = {i: i for i, _ in texts if i is not None}
    for _ in label:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    return label


def test_similar_groups_equal_brute_force(spark, docs, empty, monkeypatch):
    base = " ".join(f"w{i}" for i in range(60)).split()
    chain = [(100 + i, " ".join([*base[i // 2:], *[f"x{j}" for j in range(i)]]))
             for i in range(12)]
    rows = [*TEXTS, *chain]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    want = _components(rows, 5, 80)
    for chunk in (2000, 3):
        monkeypatch.setattr(ngram_join, "CHUNK_DOCUMENTS", chunk)
        monkeypatch.setattr(ngram_join, "SHARED_DOCUMENTS", 1)
        got = ngram_join.groups(df).collect()
        assert len(got) == len(rows)
        assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"]} == want
    assert ngram_join.groups(empty).count() == 0


def test_language_model_counts_and_prefers_seen_text(spark, docs):
    from pyspark.sql import functions as F

    rows = {r["doc_id"]: r for r in language_model.score(
        docs, F.coalesce(F.col("doc_id"), F.lit(0)) != 11).collect()}
    assert rows[1]["n_tokens"] == 1 and rows[11]["n_tokens"] == 3 * len(PROSE) + 1
    assert rows[11]["n_known"] == rows[11]["n_tokens"]
    assert all(r["score"] < 0 for r in rows.values())
    # The same words in reverse order never followed each other in training.
    assert rows[8]["perplexity"] < rows[11]["perplexity"]


def test_language_model_beats_single_words_on_text_it_has_not_seen(spark):
    import random

    from pyspark.sql import functions as F

    # Made up for the test: each word has a few usual followers.
    choose = random.Random(3)
    follow = {w: choose.sample(range(300), 4) for w in range(300)}

    def sentence():
        words = [choose.randrange(300)]
        while len(words) < 60:
            words.append(choose.choice(follow[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    df = spark.createDataFrame([(i, sentence()) for i in range(400)], "doc_id long, text string")
    held_out = language_model.score(df, F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0")
    own, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert own > 0.5 * base


def test_language_model_learns_what_follows_a_rare_word(spark, monkeypatch):
    from pyspark.sql import functions as F

    # Made up for the test: 6,000 equally rare words, each always followed by the same one.
    df = spark.createDataFrame(
        [(i, " ".join(f"w{(i * 37 + k) % 6000}" for k in range(60))) for i in range(800)],
        "doc_id long, text string")
    sums = []
    for held in (language_model.HELD, 100):
        monkeypatch.setattr(language_model, "HELD", held)
        held_out = language_model.score(df, F.col("doc_id") % 4 != 0).where("doc_id % 4 = 0")
        sums.append(held_out.agg(F.sum("score"), F.sum("base_score"), F.sum("n_known")).first())
        assert sums[-1][0] > 0.3 * sums[-1][1]
    assert sums[0][1:] == pytest.approx(sums[1][1:]) and sums[0][0] == pytest.approx(
        sums[1][0], rel=0.01)


def test_language_model_contexts_are_distributions(spark, docs):
    words, pairs, fresh = language_model.fit(docs, "text")
    words = {r["hash"]: r for r in words.collect()}
    gains = {(r["before"], r["after"]): 10 ** r["gain"] for r in pairs.collect()}
    assert len(words) > 40 and fresh > 0
    for before, context in words.items():
        chances = [context["spare"] * w["parent"] * gains.get((before, after), 1)
                   for after, w in words.items()]
        assert min(chances) > 0
        assert sum(chances) + context["spare"] * fresh == pytest.approx(1)


def test_language_model_leaves_only_scores_on_disk(spark):
    import random
    from pathlib import Path

    from pyspark.sql import functions as F

    # Made up for the test: words in random order, so that nearly all pairs are different.
    choose = random.Random(5)
    df = spark.createDataFrame(
        [(i, " ".join(f"w{choose.randrange(5000)}" for _ in range(400))) for i in range(200)],
        "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*.parquet"))
    scores = language_model.score(df, F.col("doc_id") % 4 != 0)
    left = set(folder.rglob("*.parquet")) - before
    assert scores.count() == 200
    assert sum(f.stat().st_size for f in left if f.is_file()) < 50_000


def test_language_model_without_texts(spark, docs, empty):
    from pyspark.sql import functions as F

    assert language_model.score(empty, F.lit(True)).count() == 0
    untrained = language_model.score(docs, F.lit(False)).collect()
    assert len(untrained) == len(TEXTS)
    assert all(r["n_known"] == r["train_tokens"] == 0 for r in untrained)


def test_shards_are_balanced(spark, empty):
    df = spark.range(1003).withColumnRenamed("id", "doc_id")
    rows = sharding.shard(df.union(df.limit(10)), 7).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == 1013 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({r["slot"] for r in rows if r["shard"] == s} == set(range(n))
               for s, n in sizes.items())
    assert sharding.shard(empty).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    import numpy as np

    random = np.random.default_rng(5)
    centres = random.standard_normal((40, 16))
    x = np.repeat(centres, 5, axis=0) + 0.05 * random.standard_normal((200, 16))
    x[7] = x[3]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    for block in (1024, 4):
        monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
        got = {r["vec_id"]: r for r in vectors.near_duplicates(df).collect()}
        assert len(got) == len(rows)
        assert sum(got[i]["n_links"] for i in range(200)) >= 0.98 * want.sum()
        assert all(got[i]["n_links"] <= want[i] for i in range(200))
        assert all(got[200 + i]["n_links"] == 0 for i in range(len(odd)))


def test_license_notices_are_found_in_running_text():
    scan = licenses.Templates(licenses.NOTICES, 5, 0.8).scan
    filler = " ".join(f"f{i}" for i in range(500))
    found = scan(pa.array([None, "", f"{filler} Released under\nthe MIT license. {filler}",
                           "licensed under the GNU General Public License, version 3."]))
    assert [(text, name) for text, name, _, _ in found] == [(2, "MIT"), (3, "GPL-3.0")]
    assert found[0][3] == 500


def test_short_license_notices_are_found_within_one_text():
    # Made-up texts around the notices.
    scan = licenses.Templates(licenses.NOTICES, 5, 0.8).scan
    found = scan(pa.array([
        "", "Some town. All Rights\nReserved. All rights reserved.", "all rights", "reserved now",
        "All rights reserved", "under CC0 1.0 Universal terms",
        "It is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can use it under the terms of the GNU Affero General Public License as published by"
        " the Free Software Foundation, either version 3 of the License."]))
    assert [(text, name, first) for text, name, _, first in found] == [
        (1, "All rights reserved", 2), (4, "All rights reserved", 0), (5, "CC0-1.0", 1),
        (6, "LGPL-2.1", 2), (7, "AGPL-3.0", 4)]


def test_every_pipeline_stage_takes_an_empty_table(spark, empty, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
