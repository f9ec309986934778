"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two unit vectors with a high cosine lie close together in every projection onto a
line.  All vectors of a cell are sorted along many random lines; for each vector,
those within a window round it collide with it, and pairs that collide on enough
lines are verified by their exact cosine.  Window and count follow from the wanted
recall at the cosine threshold.

So that the number of compared pairs grows little faster than the number of
vectors, each round first splits the vectors into cells by the signs of a few
random projections.  A close pair may be split in one round; the number of rounds
keeps the chance that it is split in all of them below ``MISS``.  Large cells are
searched in blocks.  A pair counts in the first round that brings it together.

Equal vectors are represented by one of them, so they need no comparison.  Vectors
that are null or zero, or hold null or non-finite components, are linked with
nothing; vectors of different lengths are never linked.  Rows that share an id are
separate vectors in one group; a null id gets a null group.
"""

from __future__ import annotations

from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.byte_pairs import runs
from caretally.operators.graph import connected_components
from caretally.sources.store import checkpoint_root

MIN_COSINE = 0.9
LINES = 16
WINDOW = 0.8
MISS = 0.02
# Vectors that a cell should hold, and that one task compares with as many others.
CELL_VECTORS = 128
BLOCK_VECTORS = 1024


def needed_collisions(min_cosine: float, lines: int = LINES, window: float = WINDOW,
                      miss: float = 0.005) -> int:
    """The largest count that a pair at the threshold reaches with probability 1 - ``miss``."""
    close = erf(window / sqrt(2 - 2 * min_cosine) / sqrt(2)) if min_cosine < 1 else 1.0
    below = 0.0
    for count in range(lines + 1):
        below += comb(lines, count) * close ** count * (1 - close) ** (lines - count)
        if below > miss:
            return count
    return lines


def plan_rounds(vectors: int, min_cosine: float) -> tuple[int, int]:
    """Signs per cell, and rounds, for this many vectors."""
    signs = max(0, min(30, round(log2(max(vectors, 1) / CELL_VECTORS))))
    together = (1 - acos(min(min_cosine, 1.0)) / pi) ** signs
    return signs, 1 if together >= 1 else ceil(log(MISS) / log(1 - together))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``key``, ``n_links`` (other vectors with the cosine or more) and ``component_id``."""
    checkpoint_root(vectors.sparkSession)
    whole = F.col(vector).cast("array<double>")
    usable = (F.size(whole) > 0) & F.coalesce(
        F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(whole, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).cast("long").alias("vec"),
                          F.when(usable, F.array_join(F.col(vector), ",")).alias("__text"),
                          F.when(usable, whole).alias("vector"))
    rows = rows.withColumn("digest", F.sha1("__text")).drop("__text")
    same = (rows.where("vector is not null").groupBy("digest")
            .agg(F.min("vec").alias("first"), F.count("*").alias("copies"),
                 F.any_value("vector").alias("vector")).checkpoint())
    signs, rounds = plan_rounds(same.count(), min_cosine)
    found = _compare(same, signs, rounds, min_cosine).checkpoint()

    links = found.where("first != root").select(
        F.col("first").alias("src"), F.col("root").alias("dst"))
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    labels = connected_components(nodes, [links]).withColumnRenamed("node", "first")
    totals = (same.drop("vector")
              .join(found.groupBy("digest").agg(F.sum("links").alias("links")), "digest", "left")
              .join(labels, "first", "left")
              .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                      .alias("n_links"), F.coalesce("label", "first").alias("component_id"))
              .checkpoint())
    return (rows.select("vec", "digest").join(totals, "digest", "left")
            .select(F.col("vec").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("vec").isNotNull(), F.coalesce("component_id", "vec"))
                    .alias("component_id")))


def _compare(same: DataFrame, signs: int, rounds: int, min_cosine: float) -> DataFrame:
    """``digest, first, links, root`` for each block of a cell in which a vector has links."""
    needed = needed_collisions(min_cosine)

    def place(batches):
        """Each vector's cell in every round."""
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = []
            for unit in _units(batch.column(batch.schema.names.index("vector"))):
                if len(unit) not in lines:
                    lines[len(unit)] = np.random.default_rng(len(unit)).standard_normal(
                        (rounds * signs, len(unit)))
                above = (lines[len(unit)] @ unit > 0).reshape(rounds, signs)
                bits.append((above @ (1 << np.arange(signs))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bits, pa.list_(pa.int32()))],
                [*batch.schema.names, "cells"])

    placed = same.mapInArrow(place, "digest string, first long, copies long, "
                                    "vector array<double>, cells array<int>").checkpoint()
    spread = placed.select("*", F.posexplode("cells").alias("round", "cell"))
    blocks = spread.groupBy("round", "cell").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")).checkpoint()
    # Every pair of a cell's blocks meets in one task.
    own = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    paired = (spread.join(blocks, ["round", "cell"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other"))
              .withColumn("high", F.greatest("own", "other")))

    def run(table: pa.Table) -> pa.Table:
        return _links(table, needed, min_cosine)

    return (paired.select("round", "cell", "low", "high", "own", "digest", "first", "copies",
                          "vector", "cells")
            .groupBy("round", "cell", "low", "high")
            .applyInArrow(run, "digest string, first long, links long, root long"))


def _units(vectors: pa.Array) -> list[np.ndarray]:
    """Unit vectors in double precision."""
    out = []
    for v in vectors.to_numpy(zero_copy_only=False):
        v = v / np.abs(v).max()
        out.append(v / np.linalg.norm(v))
    return out


def _links(table: pa.Table, needed: int, min_cosine: float) -> pa.Table:
    """Verified links between two blocks of a cell, or within one."""
    first, copies, own = (table[c].to_numpy() for c in ("first", "copies", "own"))
    current, low, high = (table[c][0].as_py() for c in ("round", "low", "high"))
    cells = np.stack(table["cells"].combine_chunks().to_numpy(zero_copy_only=False))
    units = _units(table["vector"].combine_chunks())
    links = np.zeros(len(first), np.int64)
    root = np.arange(len(first))
    for size in {len(u) for u in units}:
        rows = np.array([i for i, u in enumerate(units) if len(u) == size])
        x = np.stack([units[i] for i in rows])
        for a, b in _close(x, needed):
            a, b = rows[a], rows[b]
            fresh = ~(cells[a, :current] == cells[b, :current]).any(axis=1)
            if low != high:
                fresh &= own[a] != own[b]
            a, b = a[fresh], b[fresh]
            exact = np.einsum("ij,ij->i", x[np.searchsorted(rows, a)],
                              x[np.searchsorted(rows, b)]) >= min_cosine
            a, b = a[exact], b[exact]
            np.add.at(links, a, copies[b])
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, root, np.where(table["first"].is_valid().to_numpy(), first, least))
    keep = np.flatnonzero(links)
    return pa.table([table["digest"].take(pa.array(keep)), table["first"].take(pa.array(keep)),
                     pa.array(links[keep]), pa.array(least[root[keep]])],
                    ["digest", "first", "links", "root"])


def _close(x: np.ndarray, needed: int):
    """Pairs of rows that collide on ``needed`` lines or more, both ways, some at a time."""
    lines = np.random.default_rng(x.shape[1] + 1).standard_normal((x.shape[1], LINES))
    along = x @ lines
    order = np.argsort(along, axis=0)
    step = max(1, 2_000_000 // len(x))
    for start in range(0, len(x), step):
        asked = np.arange(start, min(start + step, len(x)))
        met = np.zeros((len(asked), len(x)), np.uint8)
        for line in range(LINES):
            places = along[order[:, line], line]
            low = np.searchsorted(places, along[asked, line] - WINDOW)
            wide = np.searchsorted(places, along[asked, line] + WINDOW, "right") - low
            met[np.repeat(np.arange(len(asked)), wide), order[runs(low, wide), line]] += 1
        met[np.arange(len(asked)), asked] = 0
        a, b = np.nonzero(met >= needed)
        yield asked[a], b
