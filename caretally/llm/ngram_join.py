"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

The join solves a T-occurrence problem: a partner of a document with ``n``
shingles shares at least ``T = threshold * n`` of them, so it stands in at least
``T`` of the document's inverted lists.

1. Every shingle travels once, in arrays, to the task of its hash range, which
   finds those that more than one document holds.  A document with fewer than
   ``T`` such shingles has no partner and drops out; most do.  Documents with
   equal sets are represented by one of them.
2. The rarest of each remaining document's shared shingles, as many as a partner
   must meet one of, connect documents into families.  Partners are in one family.
3. In each family, short inverted lists are merged and long ones only probed for
   the documents that the merge found (DivideSkip).  A large family is searched in
   chunks that share its most typical documents; what is then still apart from the
   family's main group is compared with every chunk.
4. Connected components of the links found give each document's group.

A document without words is linked with nothing.  Rows that share an id count as
one document; a null id gets a null group.  Repeated rows stay in the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caretally.llm.byte_pairs import runs
from caretally.llm.hashing import Words, mix, shingles, slices
from caretally.operators.graph import connected_components
from caretally.sources.store import checkpoint_root

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Documents of a family that one task searches together.
CHUNK_DOCUMENTS = 2000
# Typical documents that every chunk of a large family holds.
SHARED_DOCUMENTS = 20


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
           words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each row.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their sets of ``words``-word shingles, in lower case (A to Z).  The component
    id is the smallest ``key`` that links lead to.
    """
    checkpoint_root(docs.sparkSession)
    sets = shared_shingles(docs.select(F.col(key).cast("long").alias("doc"), text), words,
                           percent).checkpoint()
    same = (sets.where("size > 0").groupBy("size", "digest")
            .agg(F.min("doc").alias("first")).checkpoint())
    candidates = (sets.where("shared is not null").join(same, ["size", "digest"])
                  .where("doc = first").dropDuplicates(["doc", "digest"])
                  .select("doc", "size", "shared").checkpoint())
    links = linked(candidates, percent)
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    labels = connected_components(nodes, [links]).withColumnRenamed("node", "first")
    named = same.join(labels, "first", "left").select(
        "size", "digest", F.coalesce("label", "first").alias("component_id")).checkpoint()
    return (sets.select("doc", "size", "digest").join(named, ["size", "digest"], "left")
            .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc"))
                    .alias("component_id")))


def shared_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc``, ``size`` and ``digest`` of each set, and the shingles shared with others.

    ``shared`` is null for sets that share too few shingles to have a partner.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scatter(batches):
        """One row for each hash range and block of documents, and one with their sizes."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in slices(batch.column(1), 16_000_000):
                ids, texts = batch.column(0)[start:end], batch.column(1)[start:end]
                sets = []
                for low, high in slices(texts):
                    found = Words(texts[low:high], lower=True)
                    sets.extend(shingles(found.hashes[a:b], words) for a, b in zip(
                        found.offsets[:-1], found.offsets[1:], strict=True))
                sizes = np.array([len(s) for s in sets])
                digests = np.array([_digest(s) for s in sets], np.uint64)
                tokens = np.concatenate(sets)
                # The block's hashes fill most of the task's memory: no more copies than needed.
                del sets, found
                part = tokens >> np.uint64(40)
                part *= np.uint64(parts)
                part >>= np.uint64(24)
                part = part.astype(np.uint32)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                del part
                tokens = tokens[order]
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order]
                del order
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                rows = [(-1 - block % parts - (block >> 32) % parts, block, np.concatenate([
                    ids.fill_null(0).to_numpy(), known, sizes, digests.view(np.int64)])
                    .astype(np.int64).tobytes(), b"")]
                rows += [(p, block, owner[a:b].tobytes(), _packed(tokens[a:b]))
                         for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))
                         if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
                        pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                    ["part", "block", "owners", "tokens"])
                block += 1

    def keep_shared(table: pa.Table) -> pa.Table:
        """Only the shingles of a hash range that two documents hold, or more."""
        part = table["part"][0].as_py()
        if part < 0:
            return table.drop_columns("part").append_column("times", table["tokens"])
        tokens = [_unpacked(t) for t in table["tokens"].to_pylist()]
        edges = np.cumsum([0, *map(len, tokens)])
        _, back, counts = np.unique(np.concatenate(tokens), return_inverse=True,
                                    return_counts=True)
        times = np.minimum(counts, 65535).astype(np.uint16)[back]
        rows = []
        for block, owners, held, a, b in zip(
                table["block"].to_pylist(), table["owners"].to_pylist(), tokens, edges[:-1],
                edges[1:], strict=True):
            keep = times[a:b] > 1
            rows.append((block, np.frombuffer(owners, np.uint16)[keep].tobytes(),
                         part.to_bytes(4, "little") + _packed(held[keep]),
                         times[a:b][keep].tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (
            pa.int64(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
            ["block", "owners", "tokens", "times"])

    def gather(table: pa.Table) -> pa.Table:
        """The documents of a block, each with its shared shingles, the rarest first."""
        rows = list(zip(*(table[c].to_pylist() for c in ("owners", "tokens", "times")),
                        strict=True))
        # One row describes the documents; it alone has no tokens.
        ids, known, sizes, digests = np.frombuffer(
            next(o for o, t, _ in rows if not t), np.int64).reshape(4, -1)
        rows = [r for r in rows if r[1]]
        owner = np.frombuffer(b"".join(o for o, _, _ in rows), np.uint16)
        times = np.frombuffer(b"".join(n for _, _, n in rows), np.uint16)
        tokens = np.concatenate([np.zeros(0, np.uint64), *(
            _unpacked(t[4:]) | np.uint64(int.from_bytes(t[:4], "little") << 48)
            for _, t, _ in rows)])
        counts = np.bincount(owner, minlength=len(ids))
        enough = (counts > 0) & (100 * counts >= percent * sizes)
        keep = enough[owner]
        owner, times, tokens = owner[keep], times[keep], tokens[keep]
        tokens = tokens[np.lexsort((tokens, times, owner))].view(np.int64)
        ends = np.cumsum(np.where(enough, counts, 0))
        shared = [tokens[e - c:e] if k else None
                  for e, c, k in zip(ends, counts, enough, strict=True)]
        return pa.table([pa.array(ids, mask=known == 0), pa.array(sizes), pa.array(digests),
                         pa.array(shared, pa.list_(pa.int64()))],
                        ["doc", "size", "digest", "shared"])

    return (docs.mapInArrow(scatter, "part int, block long, owners binary, tokens binary")
            .groupBy("part").applyInArrow(
                keep_shared, "block long, owners binary, tokens binary, times binary")
            .groupBy("block").applyInArrow(
                gather, "doc long, size long, digest long, shared array<long>"))


def _packed(tokens: np.ndarray) -> bytes:
    """The low 48 bits of each hash; its range tells the high ones."""
    return tokens.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _digest(tokens: np.ndarray) -> np.uint64:
    """A hash of a whole set; equal sets have equal digests."""
    return np.bitwise_xor.reduce(mix(tokens ^ np.uint64(0x5851F42D4C957F2D))) if len(
        tokens) else np.uint64(0)


def linked(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``src, dst`` that connect the documents of ``sets`` as all similar pairs would.

    ``sets`` has one row for each ``doc``, with the ``size`` of its set and its
    ``shared`` shingles, the rarest first.
    """
    # Similar documents meet in the (shared - need + 1) rarest shingles of both.
    need = F.ceil(F.col("size") * percent / 100)
    rarest = sets.select("doc", F.explode(F.slice(
        "shared", F.lit(1), (F.size("shared") - need + 1).cast("int"))).alias("token"))
    leaders = rarest.groupBy("token").agg(F.min("doc").alias("dst"), F.count("*").alias("n"))
    near = (rarest.withColumnRenamed("doc", "src")
            .join(leaders.where("n > 1").drop("n").checkpoint(), "token")
            .where("src != dst").select("src", "dst").distinct().checkpoint())
    nodes = near.select(F.col("src").alias("node")).union(near.select("dst"))
    families = connected_components(nodes, [near]).select(
        F.col("node").alias("doc"), F.col("label").alias("family"))

    sizes = families.groupBy("family").agg(
        F.ceil(F.count("*") / CHUNK_DOCUMENTS).alias("chunks")).checkpoint()
    members = families.join(sizes, "family").withColumn(
        "chunk", F.pmod(F.xxhash64("doc"), F.col("chunks"))).checkpoint()
    large = members.where("chunks > 1")
    if large.isEmpty():
        return _search(members, sets, percent).checkpoint()

    # Documents of which the most is shared are the likeliest partners of all others.
    best = Window.partitionBy("family").orderBy(F.desc("typical"), "doc")
    typical = (large.join(sets.select("doc", (F.size("shared") / F.col("size"))
                                      .alias("typical")), "doc")
               .withColumn("place", F.row_number().over(best))
               .where(F.col("place") <= SHARED_DOCUMENTS).select(members.columns))
    first = _search(members.unionByName(_in_every_chunk(typical)), sets, percent).checkpoint()

    # Documents outside the main group of a large family meet every chunk of it.
    parts = connected_components(large.select(F.col("doc").alias("node")), [
        first.join(large.select(F.col("doc").alias("src")), "src").select("src", "dst")])
    placed = large.join(parts.withColumnRenamed("node", "doc"), "doc")
    main = (placed.groupBy("family", "label").agg(F.count("*").alias("n"))
            .groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
            .checkpoint())
    apart = placed.join(main, "family").where("label != main")
    blocks = apart.groupBy("family").agg(
        F.ceil(F.count("*") / CHUNK_DOCUMENTS).alias("blocks")).checkpoint()
    asked = apart.join(blocks, "family").withColumn(
        "block", F.pmod(F.xxhash64(F.lit("apart"), "doc"), F.col("blocks")))
    everyone = large.join(blocks, "family").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    again = everyone.unionByName(_in_every_chunk(asked.select(everyone.columns)))
    return first.unionByName(_search(again, sets, percent)).checkpoint()


def _in_every_chunk(rows: DataFrame) -> DataFrame:
    return rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))


def _search(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found within each family, chunk and block."""
    def run(table: pa.Table) -> pa.Table:
        docs, first = np.unique(table["doc"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        found = search(docs, table["size"].to_numpy(),
                       [np.asarray(s) for s in table["shared"].to_numpy()], percent)
        return pa.table([pa.array([a for a, _ in found], pa.int64()),
                         pa.array([b for _, b in found], pa.int64())], ["src", "dst"])

    by = ["family", "chunk", *({"block"} & set(rows.columns))]
    return (rows.select(*by, "doc").distinct().join(sets, "doc").groupBy(*by)
            .applyInArrow(run, "src long, dst long").distinct())


def search(docs: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int
           ) -> list[tuple[int, int]]:
    """Links that connect similar documents, by a T-occurrence search for each in turn.

    A document that is already connected to the one that asks is not compared.
    """
    counts = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), counts)
    postings = owner[np.argsort(token, kind="stable")]
    lengths = np.bincount(token)
    begins = np.cumsum(lengths) - lengths
    ends = np.cumsum(counts)
    group = np.arange(len(sets))
    found = []
    for x in range(len(sets)):
        own = token[ends[x] - counts[x]:ends[x]]
        need = -(-percent * int(sizes[x]) // 100)
        if len(own) < need:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        # A partner may miss the short lists of all but (need - 1) long ones no more than once.
        short, long = own[:len(own) - need + 1], own[len(own) - need + 1:]
        met = np.bincount(postings[runs(begins[short], lengths[short])], minlength=len(sets))
        near = np.flatnonzero((met > 0) & (group != group[x])
                              & (100 * np.minimum(sizes, sizes[x])
                                 >= percent * np.maximum(sizes, sizes[x])))
        if not len(near):
            continue
        if len(near) > 8:
            met += np.bincount(postings[runs(begins[long], lengths[long])], minlength=len(sets))
            both = met[near]
        else:
            both = met[near] + np.array(
                [np.isin(token[ends[y] - counts[y]:ends[y]], long).sum() for y in near])
        for y in near[100 * both >= percent * (sizes[near] + sizes[x] - both)]:
            if group[x] != group[y]:
                found.append((int(docs[x]), int(docs[y])))
                group[group == group[y]] = group[x]
    return found
