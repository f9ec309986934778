"""Rows that share ids, missing labels, and shards that are added. All rows are made up."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from caretally.llm import packing, sharding, toxicity

FIRST = "the cat sat on the mat and it was a day for all of us to be in the sun by the sea"
OTHER = "with as many birds as this town had seen from the hill at noon they went back home again"


def test_near_duplicates_go_row_by_row(spark, data_root):
    import corpus_pipeline

    rows = [(0, FIRST), (1, FIRST), (1, OTHER), (2, None), (2, None), (3, ""), (None, "short one"),
            (None, "something else"), (None, "something else")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows],
                                 "doc_id long, text string, lang string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, data_root)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    assert sorted(filter(None, texts)) == sorted([FIRST, OTHER, "short one", "something else"])
    assert texts.count(None) == 2 and texts.count("") == 1


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(99, 1)], [(None, 1), (1, None)]])
def test_nothing_is_toxic_without_toxic_examples(spark, labels):
    docs = spark.createDataFrame([(i, FIRST, 0.5) for i in range(8)] + [(8, None, 0.5), (9, "", 1.)],
                                 "doc_id long, text string, score double")
    model = toxicity.fit(docs.drop("score"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = toxicity.score(docs, model).collect()
    assert len(found) == 10 and all(r["predicted"] == 0 and r["score"] < 0.3 for r in found)


def test_a_further_shard_moves_few_documents(spark):
    per_arc = {r["arc"]: r["n"] for r in spark.range(200_000).groupBy(F.shiftrightunsigned(
        F.xxhash64("id"), 64 - sharding.ARC_BITS).alias("arc")).agg(F.count("*").alias("n"))
        .collect()}

    def owners(shards):
        return {(arc, i): shard for arc, low, high, shard, _ in sharding.walk(
            per_arc, sharding.ring(spark, shards), shards) for i in range(low, high)}
    before, after = owners(16), owners(17)
    moved = sum(before[k] != after[k] for k in before)
    assert 1 / 17 <= moved / len(before) < 0.1


def test_packing_needs_no_further_python_workers_for_its_plan(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("rows of Python objects are parsed by further Python workers")
    pieces = spark.range(9).select("id", (F.col("id") % 3 + 2).alias("length"))
    monkeypatch.setattr(SparkContext, "parallelize", refuse)
    rows = packing.pack(pieces, 8).collect()
    assert len(rows) == 9 and sum(r["length"] for r in rows) == 27
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 9
