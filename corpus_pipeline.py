"""A training corpus from raw documents: filter, remove near duplicates, pack.

Each stage takes the session, the documents that the stage before it kept, and the
data folder.  All but the last return documents with their columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretally.llm import ngram_join, packing, quality, queries, toxicity
from caretally.sources.store import checkpoint_root
from caretally.sources.tables import read_table


def keep_good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # As one column, the documents' own columns clash with none of the new ones.
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    return quality.assess(rows, ["row"]).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not flag."""
    model = queries.toxicity_model(spark, data_dir)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return toxicity.score(rows, model).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by id and text together, so rows that share an id but no
    text don't fall with each other.  Of rows equal in both, one stays.  Documents
    without words have no duplicates.
    """
    checkpoint_root(spark)
    name = "_near_duplicate_key"
    key = F.xxhash64("doc_id", "text")
    found = ngram_join.groups(docs.select(key.alias("doc_id"), "text")).checkpoint()
    copies = found.where("component_id != doc_id")
    repeated = (found.where("component_id = doc_id and n_shingles > 0")
                .groupBy("doc_id").count().where("count > 1"))
    keyed = docs.withColumn(name, key)
    marked = copies.select(F.col("doc_id").alias(name)).unionByName(
        repeated.select(F.col("doc_id").alias(name))).distinct()
    single = keyed.join(marked, name, "left_anti")
    # The limit to one row is applied in each task before rows move.
    order = F.row_number().over(Window.partitionBy(name, "doc_id", "text").orderBy(name))
    first = (keyed.join(repeated.select(F.col("doc_id").alias(name)), name, "left_semi")
             .withColumn("_place", order).where("_place = 1"))
    return single.select(docs.columns).unionByName(first.select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces, packed into training sequences."""
    return packing.pack(packing.pieces(docs))


STAGES = [
    ("quality rules", keep_good_prose),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored as Parquet."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
