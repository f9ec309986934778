"""Packing of documents into fixed-length training sequences.

Shortest-pack-first over the histogram of lengths: every document is cut into
pieces of at most the sequence length, and only the number of pieces of each
length is gathered.  Lengths are placed longest first; a batch of equal pieces
goes into the shortest packs, those with the most space left, or into new ones
where even these are too full.  Packs that share a filling are handled as one
pattern with a count.  The patterns are then joined back to the pieces by each
piece's rank among those of its length.

The histogram has at most one entry per length whatever the corpus holds, and
the ranks come from counts per task, so no key is ever gathered in one place.

Repeated rows are packed once each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretally.llm.byte_pairs import crc32_of, encoder_source
from caretally.sources.store import checkpoint_root

SEQUENCE_TOKENS = 2048
# Id that ends a document.
END_ID = 1


def pieces(docs: DataFrame, key: str = "doc_id", text: str = "text",
           sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           tokenizer: str | None = None) -> DataFrame:
    """Each document's ids, ended by ``end_id``, cut into runs of ``sequence_tokens``.

    Columns: ``key``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.  A null
    or empty text is one piece with the end id alone.
    """
    source = encoder_source(docs.sparkSession, tokenizer)

    def run(batches):
        encoder = source()
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                rows.extend((row, start, len(part := ids[start:start + sequence_tokens]),
                             crc32_of(part), len(ids))
                            for start in range(0, len(ids), sequence_tokens))
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), *map(pa.array, table.T[1:])],
                [key, "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as ``(how many packs, lengths in a pack)``.

    ``histogram`` maps a length to its number of pieces.  Longest lengths go
    first, each into the packs with the most space left.
    """
    by_space: dict[int, list[tuple[int, tuple[int, ...]]]] = {capacity: []}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            space = max((s for s, held in by_space.items() if held), default=0)
            if space < length:
                each = capacity // length
                for count, packs in ((each, left // each), (left % each, 1)):
                    if count and packs:
                        by_space.setdefault(capacity - count * length, []).append(
                            (packs, (length,) * count))
                left = 0
                continue
            packs, inside = by_space[space].pop()
            used = min(packs, left)
            if packs > used:
                by_space[space].append((packs - used, inside))
            by_space.setdefault(space - length, []).append((used, (*inside, length)))
            left -= used
    return [pattern for held in by_space.values() for pattern in held]


def pack(cut_pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length``.

    Sequence ids count from 0; the pieces of a sequence follow one another from
    offset 0 without a gap.  Pieces of equal length are interchangeable: those
    of one task are numbered in the order they are stored.
    """
    spark = cut_pieces.sparkSession
    checkpoint_root(spark)
    held = (cut_pieces.drop("sequence_id", "offset")
            .withColumn("__task", F.spark_partition_id())
            .withColumn("__row", F.monotonically_increasing_id()).checkpoint())
    counts = held.groupBy("length", "__task").agg(F.count("*").alias("n")).checkpoint()
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    slots, first_pack, seen = [], 0, dict.fromkeys(histogram, 0)
    for packs, inside in patterns(histogram, sequence_tokens):
        offset = 0
        places: dict[int, list[int]] = {}
        for length in inside:
            places.setdefault(length, []).append(offset)
            offset += length
        for length, offsets in places.items():
            slots.append((length, seen[length], seen[length] + packs * len(offsets), first_pack,
                          offsets))
            seen[length] += packs * len(offsets)
        first_pack += packs
    # From an Arrow table, no executor starts Python workers for these rows.
    plan = spark.createDataFrame(pa.table(
        [pa.array([slot[i] for slot in slots], kind) for i, kind in enumerate(
            [pa.int64()] * 4 + [pa.list_(pa.int64())])],
        ["length", "low", "high", "first_pack", "offsets"]))

    before = Window.partitionBy("length").orderBy("__task").rowsBetween(
        Window.unboundedPreceding, -1)
    # Each task's share of a length, cut where a pattern's share ends.
    shares = (counts.withColumn("begin", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(F.broadcast(plan), "length")
              .where("low < begin + n and high > begin")
              .groupBy("length", "__task", "begin")
              .agg(F.sort_array(F.collect_list(F.struct("low", "first_pack", "offsets")))
                   .alias("slots")).checkpoint())
    rank = F.row_number().over(Window.partitionBy("length", "__task").orderBy("__row")) - 1
    ranked = held.withColumn("__rank", rank).join(shares, ["length", "__task"])
    rank_in_all = F.col("__rank") + F.col("begin")
    slot = F.element_at(F.filter("slots", lambda s: s["low"] <= F.col("__at")), -1)
    within = F.col("__at") - F.col("__slot.low")
    width = F.size("__slot.offsets")
    return (ranked.withColumn("__at", rank_in_all).withColumn("__slot", slot)
            .withColumn("sequence_id",
                        F.col("__slot.first_pack") + F.floor(within / width))
            .withColumn("offset", F.get("__slot.offsets", (within % width).cast("int")))
            .select(*[c for c in held.columns if not c.startswith("__")],
                    "sequence_id", "offset"))
