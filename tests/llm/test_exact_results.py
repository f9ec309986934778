"""Results held against plain Python versions, and odd rows. All rows are made up."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from caretally.llm import (archives, byte_pairs, language_model, licenses, packing, quality,
                           sharding, toxicity, vectors)
from caretally.sources.store import checkpoint_root

PROSE = ("the cat sat on the mat and it was a day for all of us to be in the sun by the sea "
         "with as many birds as this town had seen from the hill at noon ")
TEXTS = [None, "", " \n\t ", "one", "a b a b a b", "# one\n# one\n\n\ntwo & <three>\n# one", PROSE * 3,
         "café 世界 \U0001f600 x\r\nCAFÉ Café", "x " * 400, PROSE, PROSE]


@pytest.fixture(scope="module")
def docs(spark):
    # Null and repeated ids, unlisted languages, and columns named like those of the results.
    rows = [(None if i == 3 else min(i, 9), t, ("en", None, "xx")[i % 3], "own", -1)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, score string, n_words int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_equal_plain_python(docs):
    def counts(text):
        words, text = words_of(text), text or ""
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)), len(repeated), failed)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality.assess(docs.select("doc_id", "text", "lang"), ["doc_id", "text"]).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert tuple(r[n] for n in names) == counts(r["text"])
        assert not (r["kept"] and r["base_failed"]) and r["kept"] is not None


def test_base_score_equals_its_formula(docs):
    train = F.coalesce(F.col("doc_id"), F.lit(0)) != 6

    def tokens(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)] + [None]

    seen = Counter(w for i, t in enumerate(TEXTS) if i != 6 for w in tokens(t))
    total, kinds = sum(seen.values()), len(seen)
    want = sorted((len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), sum(
        math.log10((seen[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens(t))) for t in TEXTS)
    rows = language_model.score(docs, train).collect()
    assert {r["train_tokens"] for r in rows} == {total}
    for r, w in zip(sorted((r["n_tokens"], r["n_known"], r["base_score"]) for r in rows), want,
                    strict=True):
        assert r == pytest.approx(w)


def test_pieces_equal_the_tokenizer(spark):
    whole = tokenizers.Tokenizer.from_file(byte_pairs.tokenizer_file())
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in packing.pack(packing.pieces(docs, sequence_tokens=16), 16).collect():
        ids = [*whole.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        part = ids[r["start"]:r["start"] + r["length"]]
        assert r["doc_tokens"] == len(ids) and r["length"] == len(part)
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())


def test_lengths_go_into_the_shortest_packs():
    # Packs of 6 and 5 are open: the 3 goes to the shorter one, though it would fill neither.
    assert sorted(packing.patterns({6: 1, 5: 1, 3: 1}, 10)) == [(1, (5, 3)), (1, (6,))]
    random = np.random.default_rng(4)
    lengths = dict(Counter(np.minimum(random.lognormal(5, 1, 20_000), 2048).astype(int).tolist()))
    lengths.pop(0, None)
    packs = sum(n for n, _ in packing.patterns(lengths, 2048))
    assert packs * 2048 < 1.01 * sum(a * b for a, b in lengths.items())


def test_toxicity_does_not_grow_with_length(spark, docs):
    # Made-up insults: words that begin with "grobl".
    words = PROSE.split()
    rows = [(i, " ".join(words[i % 9:i % 9 + 15]) + (f" grobl{words[i % 20]}" if i % 4 == 0
                                                   else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    once, often = (model.score(model.features(pa.array([" ".join([t] * n) for _, t in rows])))
                   for n in (1, 30))
    assert once == pytest.approx(often)
    clean = [t for i, t in rows if i % 4]
    joined = pa.array([" ".join(clean[i:i + 20]) for i in range(0, 300, 20)])
    assert (model.score(model.features(joined)) < toxicity.THRESHOLD).all()
    found = toxicity.score(docs, model).collect()
    assert len(found) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in found)


def test_license_scan_of_a_table(spark):
    texts = [None, "", "SPDX-License-Identifier: MIT", "// SPDX-License-Identifier: Apache-2.0\ncode",
             "under the Creative Commons Attribution 4.0 International License.",
             'Permission is hereby granted, free of charge, to any person obtaining a copy of this '
             'software and associated documentation files (the "Software"), to deal in the Software '
             'without restriction, including', PROSE * 20, "SPDX-License-Identifier: MIT"]
    ids = [0, 1, 2, 3, 4, 5, None, 2]
    table = spark.createDataFrame([(i, t, "own") for i, t in zip(ids, texts, strict=True)],
                                  "doc_id long, text string, license string")
    assert sorted((r["doc_id"], r["license"]) for r in licenses.scan(table).collect()) == [
        (2, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (4, "CC-BY-4.0"), (5, "MIT")]
    assert licenses.scan(table.limit(0)).count() == 0


def test_shards_take_rows_without_ids_and_clashing_columns(spark):
    rows = [(None, 5, 1)] * 40 + [(7, 6, 2)] * 40 + [(i, 7, 3) for i in range(40)]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, shard int, slot int"), 16).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(found) == 120 and set(sizes.values()) <= {7, 8}
    assert len({(r["shard"], r["slot"]) for r in found}) == 120


def test_archive_of_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"{checkpoint_root(spark)}/archive-of-no-pages"
    assert archives.read(archives.write(empty, folder), folder).count() == 0


def test_vectors_with_repeated_ids_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (3, [0.0, 1.0])],
                                  "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in vectors.near_duplicates(table).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    assert vectors.near_duplicates(table.limit(0)).count() == 0
