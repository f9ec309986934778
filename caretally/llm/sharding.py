"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is divided into equal arcs.  Each shard owns many virtual nodes, and a
document belongs to the first virtual node clockwise of its arc.  No shard takes
more than its share: documents that find their shard full continue clockwise to
the next shard with room.  The shares add up to the number of documents and
differ by one at most, so the shards' row counts do too, while a change in the
number of shards moves few documents beyond those that must move.

Only the number of documents per arc is gathered, so the walk round the ring
works on a table of fixed size.  Documents learn their shard by their rank in
the arc, counted per task, so a key that many rows share is never gathered.

Nulls: a null text has no bytes; a null key is hashed like any other.  Repeated
rows are separate documents.  Other columns are kept, except those named like
the new ones, which are replaced.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.sources.store import checkpoint_root

ARC_BITS = 12
VIRTUAL_NODES = 64


def ring(spark, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Virtual nodes as ``(arc, shard)``, clockwise.

    A further shard adds nodes of its own and leaves the others' where they are.
    """
    nodes = spark.range(shards * virtual_nodes).select(
        F.shiftrightunsigned(F.xxhash64(F.lit("node"), "id"), 64 - ARC_BITS).alias("arc"),
        F.xxhash64("id").alias("tie"), F.floor(F.col("id") / virtual_nodes).alias("shard"))
    return [(r["arc"], r["shard"]) for r in nodes.orderBy("arc", "tie").collect()]


def walk(per_arc: dict[int, int], nodes: list[tuple[int, int]], shards: int
         ) -> list[tuple[int, int, int, int, int]]:
    """Who takes each arc's documents: ``(arc, low, high, shard, first slot)``.

    Documents ``low`` to ``high - 1`` of an arc, by rank, go to ``shard``.
    """
    total = sum(per_arc.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    arcs = [arc for arc, _ in nodes]
    out = []
    for arc in sorted(per_arc):
        low, at = 0, bisect_left(arcs, arc)
        while low < per_arc[arc]:
            shard = nodes[at % len(nodes)][1]
            if take := min(per_arc[arc] - low, room[shard] - taken[shard]):
                out.append((arc, low, low + take, shard, taken[shard]))
                taken[shard] += take
                low += take
            at += 1
    return out


def shard(docs: DataFrame, shards: int = 16, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    kept = docs.drop("shard", "slot")
    place = F.xxhash64(F.lit("document"), F.col(key))
    held = kept.select(
        "*", F.shiftrightunsigned(place, 64 - ARC_BITS).alias("__arc"), place.alias("__place"),
        F.spark_partition_id().alias("__task")).checkpoint()
    counts = held.groupBy("__arc", "__task").agg(F.count("*").alias("n")).checkpoint()
    per_arc = {r["__arc"]: r["n"]
               for r in counts.groupBy("__arc").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        walk(per_arc, ring(spark, shards), shards),
        "__arc long, low long, high long, shard int, first_slot long")
    before = Window.partitionBy("__arc").orderBy("__task").rowsBetween(
        Window.unboundedPreceding, -1)
    shares = (counts.withColumn("begin", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(F.broadcast(plan), "__arc")
              .where("low < begin + n and high > begin")
              .groupBy("__arc", "__task", "begin")
              .agg(F.sort_array(F.collect_list(F.struct("low", "shard", "first_slot")))
                   .alias("parts")).checkpoint())
    rank = F.row_number().over(Window.partitionBy("__arc", "__task").orderBy("__place", key)) - 1
    part = F.element_at(F.filter("parts", lambda p: p["low"] <= F.col("__rank")), -1)
    return (held.withColumn("__in_task", rank).join(shares, ["__arc", "__task"])
            .withColumn("__rank", F.col("__in_task") + F.col("begin"))
            .withColumn("__part", part)
            .select(*kept.columns, F.col("__part.shard").alias("shard"),
                    (F.col("__part.first_slot") + F.col("__rank") - F.col("__part.low"))
                    .alias("slot")))
