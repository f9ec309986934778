"""The corpus jobs: each reads the tables of a data folder and runs one operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm import (alignment, archives, byte_pairs, importance, language_model, licenses,
                            ngram_join, packing, quality, sentence_pieces, sharding, toxicity,
                            vectors)
from caretally.sources.store import checkpoint_root
from caretally.sources.tables import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of 2048 tokens."""
    return packing.pack(packing.pieces(read_table(spark, data_dir, "documents")))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return byte_pairs.round_trip(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality.assess(read_table(spark, data_dir, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; row counts differ by one at most."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.shard(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """A model of the labelled documents outside the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").where(toxicity.part(F.col("doc_id"), 4) != 2)
    return toxicity.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (toxicity.part(F.col("doc_id"), 4) == 2).alias("held_out"), "text")
    return toxicity.score(docs, toxicity_model(spark, data_dir)).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_join.groups(read_table(spark, data_dir, "documents"), words=4, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings; the one with the smallest id of each group is kept."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder, and read the records back."""
    folder = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    index = archives.write(read_table(spark, data_dir, "pages"), folder)
    return archives.read(index, folder).select(
        F.col("record").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").try_cast("long").alias("refers_to"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = toxicity.part(F.col("doc_id"), 10) == 0
    scores = language_model.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment.align(read_table(spark, data_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return sentence_pieces.round_trip(read_table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, resampled towards the word use of the benchmark texts."""
    return importance.resample(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
