"""Perplexity scores from a hierarchical Pitman-Yor language model of words.

Each word is a customer in the restaurant of the word before it.  A new table there
sends a customer to the parent that all contexts share, whose new tables are ordered
from the uniform distribution.  What followed a word often is likely after it; what
never did is as likely as the parent says.

Every word of the training texts has a context of its own.  The parent's uniform base
leaves a place for a word that training lacks, so that the probabilities of all words
and of one unknown word add up to one in every context.

Seats are sampled by Gibbs sweeps: all customers of a dish get up and sit down
again, one after another, given everyone else.  Scores use the mean number of tables
over the last sweeps.

All pairs of neighbours, and all words, are dealt by hash into buckets whose number grows
with the texts, each small enough for one task.  In a sweep, buckets of pairs tell buckets
of words how many tables were taken, and hear what their words are worth.  A pair that was
seen once always has one table, so sweeps seat only the others.  Buckets travel as packed
columns, and what a step leaves on disk goes once the next step is stored.

Null and empty texts consist of the end token alone.  Repeated rows count as often
as they occur and get equal scores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.hashing import Words, mix, powers, slices
from caretally.sources.store import checkpoint_root

# Most frequent words, and pairs of words, that every task holds; others are asked for.
HELD = 1 << 18
# Bytes of text for each bucket of pairs, and tokens that a task gathers before it deals.
BUCKET_BYTES = 6_000_000
GATHERED = 1 << 20
# Bytes of text that are hashed at once.
SLICE_BYTES = 1_000_000
STRENGTH = 1.0
SWEEPS, KEPT_SWEEPS = 12, 6
# The end of a text, which is also what its first word follows.
END = np.uint64(1)


def discount_of(once: float, twice: float) -> float:
    """The discount that suits counts of which so many are one and two."""
    return min(0.95, max(0.05, once / max(once + 2 * twice, 1)))


def seat(customers: np.ndarray, new: np.ndarray, discount: float,
         random: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish's customers when they sit down one after another.

    ``new`` is the weight of a new table for the dish.  Beyond the 32nd customer
    of a dish, new tables are rare and drawn together.
    """
    tables = np.minimum(customers, 1).astype(float)
    for seated in range(1, 32):
        who = np.flatnonzero(customers > seated)
        if not len(who):
            return tables
        chance = new[who] / (new[who] + seated - discount * tables[who])
        tables[who] += random.random(len(who)) < chance
    who = np.flatnonzero(customers > 32)
    more = new[who] * np.log((new[who] + customers[who]) / (new[who] + 32))
    tables[who] = np.minimum(tables[who] + random.poisson(more), customers[who])
    return tables


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and text ends, in order, and which text each belongs to."""
    found = Words(texts, lower=True)
    counts = np.diff(found.offsets) + 1
    hashes = np.full(counts.sum(), END)
    inside = np.ones(len(hashes), bool)
    inside[np.cumsum(counts) - 1] = False
    hashes[inside] = found.hashes
    return hashes, np.repeat(np.arange(len(counts)), counts)


def places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted hash stands in the sorted known ones; their number if it is none."""
    at = np.searchsorted(known, wanted)
    if len(known):
        at[known[np.minimum(at, len(known) - 1)] != wanted] = len(known)
    return at


def pair_hashes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One hash for each two neighbours."""
    return mix(before * powers(2)[1] + after)


def pack(**columns: np.ndarray) -> bytes:
    """Columns of equal length, compressed.  Hashes that come first ascend: their steps are kept."""
    first = next(iter(columns))
    if columns[first].dtype == np.uint64:
        columns[first] = np.diff(columns[first], prepend=np.uint64(0))
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(packed: Iterable[pa.Scalar], *names: str) -> list[np.ndarray]:
    """The named columns of all packed ones, one after another."""
    found = []
    for one in packed:
        table = pa.ipc.open_stream(one.as_buffer()).read_all()
        columns = {k: table[k].to_numpy() for k in names}
        first = table.column_names[0]
        if first in columns and columns[first].dtype == np.uint64:
            columns[first] = np.cumsum(columns[first], dtype=np.uint64)
        found.append(columns)
    return [np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.uint64)
            for k in names]


def deal(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each bucket that keys fall into, with its part of the columns."""
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    for which, rows in zip(found.tolist(), np.split(order, starts[1:])):
        yield which, pack(**{k: v[rows] for k, v in columns.items()})


def distinct_pairs(before: np.ndarray, after: np.ndarray, seen: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each two neighbours once, ordered by the first, and how often they were seen."""
    if not len(before):
        return before, after, seen
    pair = pair_hashes(before, after)
    order = np.argsort(pair)
    pair = pair[order]
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    seen, first = np.add.reduceat(seen[order], starts), order[starts]
    order = np.argsort(before[first], kind="stable")
    return before[first][order], after[first][order], seen[order]


def count_pairs(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """Per bucket, the neighbours ``repeated`` in the texts and those seen ``once``.

    Both hold places in the sorted ``repeated_words``, and in all ``words``.  ``ones`` is how
    many were seen once, ``twos`` how many twice.
    """
    def gathered(batches):
        some, size = [], 0
        for batch in batches:
            for start, end in slices(batch.column(0), SLICE_BYTES):
                some.append(tokens_of(batch.column(0)[start:end])[0])
                size += len(some[-1])
                if size >= GATHERED:
                    yield np.concatenate(some)
                    some, size = [], 0
        if some:
            yield np.concatenate(some)

    def read(batches):
        for after in gathered(batches):
            before, after, seen = distinct_pairs(np.roll(after, 1), after,
                                                 np.ones(len(after), np.int64))
            for bucket, packed in deal(pair_hashes(before, after), buckets,
                                       before=before, after=after, seen=seen):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()),
                                                  "packed": [packed]})

    def merge(group: pa.Table) -> pa.Table:
        before, after, seen = distinct_pairs(*unpack(group["packed"], "before", "after", "seen"))
        words, at = np.unique(np.append(before, after), return_inverse=True)
        first, second = np.split(at.astype(np.int32), 2)
        often = seen > 1
        some, at = np.unique(np.append(first[often], second[often]), return_inverse=True)
        some_first, some_second = np.split(at.astype(np.int32), 2)
        return pa.table({
            "bucket": group["bucket"][:1],
            "repeated": [pack(first=some_first, second=some_second, seen=seen[often])],
            "repeated_words": [pack(hash=words[some])],
            "once": [pack(first=first[~often], second=second[~often])],
            "words": [pack(hash=words)],
            "ones": [int((~often).sum())], "twos": [int((seen == 2).sum())]})

    return (docs.select(text).mapInArrow(read, "bucket int, packed binary").groupBy("bucket")
            .applyInArrow(merge, "bucket int, repeated binary, repeated_words binary, once binary, "
                                 "words binary, ones long, twos long"))


REPEATED = ["bucket", "repeated", "repeated_words"]
PAIRS = [*REPEATED, "once", "words"]


class Neighbours:
    """The pairs of one bucket, and the words in them, which are dealt to buckets of words."""

    def __init__(self, row: pa.Table, word_buckets: int):
        self.first, self.second, self.seen = unpack(row["repeated"], "first", "second", "seen")
        self.words, = unpack(row["repeated_words"], "hash")
        self.buckets = word_buckets
        if "once" in row.column_names:
            words, = unpack(row["words"], "hash")
            place = np.searchsorted(words, self.words)
            first, second = unpack(row["once"], "first", "second")
            self.first = np.append(place[self.first], first)
            self.second = np.append(place[self.second], second)
            self.seen = np.append(self.seen, np.ones(len(first), np.int64))
            self.words = words

    def told(self, tables: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """For buckets of words: how often each was ``seen``, the tables ``taken`` in its
        restaurant, and those that ``sent`` a customer to the parent, which serve it elsewhere."""
        n = len(self.words)
        return deal(self.words, self.buckets, hash=self.words,
                    seen=np.bincount(self.second, self.seen, n),
                    taken=np.bincount(self.first, tables, n),
                    sent=np.bincount(self.second, tables, n))

    def heard(self, answers: pa.Table, *names: str) -> list[np.ndarray]:
        """What buckets of words answered, for each of the words."""
        bucket = self.words % np.uint64(self.buckets)
        order = np.argsort(bucket, kind="stable")
        answers = answers.sort_by("source")
        out = []
        for values in unpack(answers["packed"], *names):
            out.append(np.empty(len(order)))
            out[-1][order] = values
        return out


MAIL = "bucket int, source int, packed binary"


def _mail(rows: Iterable[tuple[int, int | None, bytes]]) -> pa.Table:
    buckets, sources, packed = zip(*rows) if (rows := list(rows)) else ((), (), ())
    return pa.table({"bucket": pa.array(buckets, pa.int32()),
                     "source": pa.array(sources, pa.int32()),
                     "packed": pa.array(packed, pa.binary())})


@dataclass
class Parent:
    """What all contexts share: the chance of a word in it follows from the word's tables."""

    discount: float
    kinds: int
    tables: float
    sent: float

    @property
    def fresh(self) -> float:
        """The chance of a word that training lacks."""
        return (STRENGTH + self.discount * self.tables) / (self.kinds + 1) / (STRENGTH + self.sent)

    def chance(self, sent: np.ndarray, shared: np.ndarray) -> np.ndarray:
        return self.fresh + (sent - self.discount * shared) / (STRENGTH + self.sent)


def first_words(pairs: DataFrame, word_buckets: int) -> DataFrame:
    """Buckets of all words, with the tables of the pairs that were seen once."""
    def tell(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                mine = Neighbours(pa.Table.from_batches([batch.slice(row, 1)]), word_buckets)
                for bucket, packed in mine.told(mine.seen == 1):
                    yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()),
                                                      "packed": [packed]})

    def add(group: pa.Table) -> pa.Table:
        hashes, *told = unpack(group["packed"], "hash", "seen", "taken", "sent")
        words, back = np.unique(hashes, return_inverse=True)
        seen, taken, sent = (np.bincount(back, v, len(words)) for v in told)
        return pa.table({
            "bucket": group["bucket"][:1],
            "packed": [pack(hash=words, seen=seen, taken=taken, sent=sent, shared=0 * sent)],
            "kinds": [len(words)], "tokens": [int(seen.sum())],
            "ones": [int((sent == 1).sum())], "twos": [int((sent == 2).sum())]})

    return (pairs.select(PAIRS).mapInArrow(tell, "bucket int, packed binary")
            .groupBy("bucket").applyInArrow(
                add, "bucket int, packed binary, kinds long, tokens long, ones long, twos long"))


def seat_pairs(pairs: DataFrame, answers: DataFrame, parent: Parent | None, discount: float,
               seed: int, sweeps: int, word_buckets: int) -> DataFrame:
    """Seat the repeated pairs, given what their words are worth, and tell the words.

    Without a parent, nobody sits yet.  If ``pairs`` has those seen once, words hear of
    them too, and each bucket keeps the mean number of tables for itself.
    """
    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        own = group["bucket"][0].as_py()
        mine = Neighbours(group.select(REPEATED), word_buckets)
        tables = np.zeros(len(mine.seen))
        if parent and len(tables):
            taken, sent, shared = mine.heard(answers, "taken", "sent", "shared")
            new = ((STRENGTH + discount * taken)[mine.first]
                   * parent.chance(sent, shared)[mine.second])
            random = np.random.default_rng([seed, own])
            tables = sum(seat(mine.seen, new, discount, random) for _ in range(sweeps)) / sweeps
        kept = []
        if "once" in group.column_names:
            kept = [(own, None, pack(tables=tables))]
            mine = Neighbours(group, word_buckets)
            tables = np.append(tables, np.ones(len(mine.seen) - len(tables)))
        return _mail([*kept, *((to, own, packed) for to, packed in mine.told(tables))])

    return pairs.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(run, MAIL)


def seat_words(words: DataFrame, told: DataFrame, weight: float, discount: float, seed: int,
               last: bool = False) -> DataFrame:
    """Words with the tables that they were told of and ``shared`` in the parent, and answers.

    The ``last`` time, the parent stays as it is, and only tables in the words' own
    restaurants are counted anew.
    """
    def run(words: pa.Table, told: pa.Table) -> pa.Table:
        own = words["bucket"][0].as_py()
        hashes, seen, taken, sent, shared = unpack(words["packed"], "hash", "seen", "taken", "sent",
                                                   "shared")
        if last:
            taken = 0 * taken
        asked = []
        for source, packed in zip(told["source"].to_pylist(), told["packed"]):
            theirs, more_taken, more_sent = unpack([packed], "hash", "taken", "sent")
            at = np.searchsorted(hashes, theirs)
            taken[at] += more_taken
            if not last:
                sent[at] += more_sent
            asked.append((source, at))
        if not last:
            shared = seat(sent, np.full(len(sent), weight), discount,
                          np.random.default_rng([seed, own]))
        out = _mail([(own, None, pack(hash=hashes, seen=seen, taken=taken, sent=sent,
                                      shared=shared)),
                     *((source, own, pack(taken=taken[at], sent=sent[at], shared=shared[at]))
                       for source, at in asked)])
        for name, total in (("tables", shared.sum()), ("sent", sent.sum()),
                            ("ones", (sent == 1).sum()), ("twos", (sent == 2).sum())):
            out = out.append_column(name, pa.array([float(total)] + [0.0] * len(asked)))
        return out

    return words.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(
        run, f"{MAIL}, tables double, sent double, ones double, twos double")


class Steps:
    """Tables between steps, in a new folder below the shared checkpoint folder.

    A table stays until another is stored under its name, or it is dropped.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/words-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """The rows, written and read again.  Their shuffle files are not needed any more."""
        path, conf = f"{self.folder}/{name}-{uuid.uuid4().hex}", self.spark.conf
        cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        was = conf.get(cleanup)
        conf.set(cleanup, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(cleanup, was)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for path in [self.paths.pop(name) for name in names if name in self.paths]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@dataclass
class Model:
    """Packed ``words`` and ``pairs`` in buckets, and what the pairs' buckets were ``told``."""

    words: DataFrame
    pairs: DataFrame
    told: DataFrame
    parent: Parent
    discount: float
    tokens: int
    kinds: int
    buckets: int
    word_buckets: int

    def chances(self, put: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
        """What ``put`` makes of each bucket's words: hash, seen, parent and spare."""
        parent, discount = self.parent, self.discount

        def run(batches):
            for batch in batches:
                for bucket, packed in zip(batch["bucket"].to_pylist(), batch["packed"]):
                    hashes, seen, taken, sent, shared = unpack(
                        [packed], "hash", "seen", "taken", "sent", "shared")
                    yield put(bucket, hashes, seen.astype(np.int64), parent.chance(sent, shared),
                              (STRENGTH + discount * taken) / (STRENGTH + seen))

        return self.words.mapInArrow(run, schema)

    def gains(self, put: Callable[..., pa.Table], schema: str) -> DataFrame:
        """What ``put`` makes of each bucket's pairs: before, after, seen and gain."""
        parent, discount, word_buckets = self.parent, self.discount, self.word_buckets

        def run(group: pa.Table, told: pa.Table) -> pa.Table:
            mine = Neighbours(group, word_buckets)
            own = told["source"].is_null()
            tables, = unpack(told.filter(own)["packed"], "tables")
            tables = np.append(tables, np.ones(len(mine.seen) - len(tables)))
            taken, sent, shared = mine.heard(told.filter(pc.invert(own)), "taken", "sent",
                                             "shared")
            left = (STRENGTH + discount * taken)[mine.first]
            gain = np.log10(1 + (mine.seen - discount * tables) / (
                left * parent.chance(sent, shared)[mine.second]))
            return put(group["bucket"][:1], mine.words[mine.first], mine.words[mine.second],
                       mine.seen, gain)

        return self.pairs.groupBy("bucket").cogroup(self.told.groupBy("bucket")).applyInArrow(
            run, schema)


def learn(docs: DataFrame, text: str, steps: Steps) -> Model:
    """The model of the texts."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 8
    word_buckets = buckets // 8 + 8
    pairs = steps.store("pairs", count_pairs(docs, text, buckets))
    none = F.lit(0)
    discount = discount_of(*pairs.agg(F.coalesce(F.sum("ones"), none),
                                      F.coalesce(F.sum("twos"), none)).first())
    alone = steps.store("alone", first_words(pairs, word_buckets))
    kinds, tokens, once, twice = alone.agg(*[
        F.coalesce(F.sum(c), none) for c in ("kinds", "tokens", "ones", "twos")]).first()
    pairs, alone = pairs.select(PAIRS), alone.select("bucket", "packed")
    repeated = pairs.select(REPEATED)
    tables, parent, answers = float(kinds), None, docs.sparkSession.createDataFrame([], MAIL)
    for sweep in range(SWEEPS - KEPT_SWEEPS + 1):
        told = seat_pairs(repeated, answers, parent, discount, sweep, 1, word_buckets)
        shared_discount = discount_of(once, twice)
        words = steps.store("words", seat_words(
            alone, told, (STRENGTH + shared_discount * tables) / (kinds + 1), shared_discount,
            sweep))
        tables, sent, once, twice = words.agg(*[
            F.coalesce(F.sum(c), F.lit(0.0)) for c in ("tables", "sent", "ones", "twos")]).first()
        parent = Parent(shared_discount, kinds, tables, sent)
        words = words.select("bucket", "source", "packed")
        answers = words.where("source is not null")

    seated = steps.store("seated", seat_pairs(pairs, answers, parent, discount, SWEEPS, KEPT_SWEEPS,
                                              word_buckets))
    words = steps.store("words", seat_words(
        words.where("source is null"), seated.where("source is not null"), 0.0, 0.0, 0,
        last=True)).select("bucket", "source", "packed")
    tables = steps.store("tables", seated.where("source is null"))
    steps.drop("alone", "seated")
    return Model(words.where("source is null"), pairs,
                 tables.union(words.where("source is not null")), parent, discount, tokens, kinds,
                 buckets, word_buckets)


def fit(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame, float]:
    """The model of the texts: words, pairs of neighbours, and an unknown word's probability.

    Words have ``hash``, ``seen``, ``parent`` (their probability where they never were)
    and ``spare`` (the share of their context that is left to the parent).  For pairs,
    ``gain`` is the log10 of how much likelier ``after`` is than spare and parent say.
    """
    model = learn(docs, text, Steps(docs.sparkSession))

    def words(_, hashes, seen, parent, spare):
        return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "seen": seen,
                                           "parent": parent, "spare": spare})

    def pairs(_, before, after, seen, gain):
        return pa.table({"before": before.view(np.int64), "after": after.view(np.int64),
                         "seen": seen, "gain": gain})

    return (model.chances(words, "hash long, seen long, parent double, spare double"),
            model.gains(pairs, "before long, after long, seen long, gain double"),
            model.parent.fresh)


def most_seen(rows: DataFrame) -> pa.Table:
    """The most frequent rows, ``HELD`` at most."""
    sizes = rows.groupBy("seen").count().orderBy(F.desc("seen")).toArrow()
    fits = np.cumsum(sizes["count"].to_numpy()) <= HELD
    least = sizes["seen"].to_numpy()[fits].min(initial=np.iinfo(np.int64).max)
    return rows.where(F.col("seen") >= F.lit(int(least))).toArrow()


def held(gains: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, counts and gains of the most frequent of those seen more than once."""
    def run(batches):
        for batch in batches:
            for packed in batch["packed"]:
                hashes, seen, gain = unpack([packed], "hash", "seen", "gain")
                often = seen > 1
                yield pa.RecordBatch.from_pydict({
                    "hash": hashes[often].view(np.int64), "seen": seen[often],
                    "gain": gain[often].astype(float)})

    most = most_seen(gains.select("packed").mapInArrow(run, "hash long, seen long, gain double"))
    hashes = most["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], most["seen"].to_numpy()[order], most["gain"].to_numpy()[order]


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text"
          ) -> DataFrame:
    """Score all texts with a model of those for which ``training`` is true.

    Returns ``key``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (unigrams with 0.1 added to each
    count) and ``score``, both as log10 probabilities of the text, and the
    ``perplexity`` per token.
    """
    spark = docs.sparkSession
    steps = Steps(spark)
    model = learn(docs.where(training), text, steps)
    fresh, buckets, word_buckets = np.log10(model.parent.fresh), model.buckets, model.word_buckets
    total = model.tokens + 0.1 * (model.kinds + 1)

    def word_gains(bucket, hashes, seen, parent, spare):
        """Every token of a text is once the word after another and once the word before."""
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([~bucket], pa.int32()),
            "packed": [pack(hash=hashes, seen=seen, gain=np.log10(parent * spare) - fresh)]})

    def pair_gains(bucket, before, after, seen, gain):
        hashes = pair_hashes(before, after)
        order = np.argsort(hashes)
        return pa.table({"bucket": bucket, "packed": [pack(
            hash=hashes[order], seen=seen[order], gain=gain[order].astype(np.float32))]})

    # Buckets of words have numbers below zero.
    words = steps.store("word_gains", model.chances(word_gains, "bucket int, packed binary"))
    pairs = steps.store("pair_gains", model.gains(pair_gains, "bucket int, packed binary"))
    steps.drop("pairs", "words", "tables")
    hashes, seen, own = held(words)
    neighbours, _, gain = held(pairs)
    # Per held word or pair, and last for all others: its share of the score, and of the base.
    table = spark.sparkContext.broadcast((
        hashes, np.append(own, 0.0) + fresh, np.log10((np.append(seen, 0) + 0.1) / total),
        neighbours, np.append(gain, 0.0)))
    kind_of_key = docs.schema[key].dataType.simpleString()
    result = (f"row long, `{key}` {kind_of_key}, n_tokens long, n_known long, base_score double, "
              "score double")

    def read(batches):
        """Scores as if what is not held were unknown, and questions about those words and pairs."""
        asked, size = [], 0
        for batch in batches:
            for start, end in slices(batch.column(2), SLICE_BYTES):
                scored, *more = _read(batch.slice(start, end - start))
                yield scored
                asked.append(more)
                size += len(more[0]) + len(more[2])
                if size >= GATHERED:
                    yield from ask(asked, batch.column(1).type)
                    asked, size = [], 0
        if asked:
            yield from ask(asked, batch.column(1).type)

    def _read(batch):
        hashes, own, base, neighbours, gains = table.value
        found, doc = tokens_of(batch.column(2))
        pair = pair_hashes(np.roll(found, 1), found)
        at, pair_at = places(hashes, found), places(neighbours, pair)
        n, rows = batch.num_rows, batch.column(0).to_numpy()
        known, known_pair = at < len(hashes), pair_at < len(neighbours)
        counts, n_known, plain, scores = (np.bincount(doc, v, minlength=n) for v in (
            None, known, base[at], own[at] + gains[pair_at]))
        scored = pa.RecordBatch.from_arrays(
            [pa.array((rows % buckets).astype(np.int32)), pa.nulls(n, pa.binary()), batch.column(0),
             batch.column(1), pa.array(counts), pa.array(n_known.astype(np.int64)),
             pa.array(plain), pa.array(scores)],
            ["bucket", "packed", "row", key, "n_tokens", "n_known", "base_score", "score"])
        return (scored, found[~known], rows[doc[~known]], pair[~known_pair], rows[doc[~known_pair]])

    def ask(asked, kind):
        empty = [pa.nulls(1, t) for t in (pa.int64(), kind, pa.int64(), pa.int64(), pa.float64(),
                                          pa.float64())]
        for first, number in ((0, word_buckets), (2, buckets)):
            hashes, rows = (np.concatenate([x[k] for x in asked]) for k in (first, first + 1))
            order = np.argsort(hashes)
            hashes, rows = hashes[order], rows[order]
            for bucket, packed in deal(hashes, number, hash=hashes, row=rows):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket if first else ~bucket], pa.int32()),
                     pa.array([packed], pa.binary()), *empty],
                    ["bucket", "packed", "row", key, "n_tokens", "n_known", "base_score", "score"])

    def answer(asked: pa.Table, gains: pa.Table) -> pa.Table:
        """Scored texts as they are, and what rare words and pairs add to texts."""
        question = asked["packed"].is_valid()
        scored = asked.filter(pc.invert(question)).drop_columns(["bucket", "packed"])
        if not len(gains) or not pc.any(question).as_py():
            return scored
        hashes, seen, gain = unpack(gains["packed"], "hash", "seen", "gain")
        word = gains["bucket"][0].as_py() < 0
        wanted, rows = unpack(asked.filter(question)["packed"], "hash", "row")
        at = places(hashes, wanted)
        known = at < len(hashes)
        rows, back = np.unique(rows[known], return_inverse=True)
        at, n = at[known], len(rows)
        base = np.log10((seen + 0.1) / 0.1)[at] if word else np.zeros(len(at))
        more = [rows, pa.nulls(n, scored[key].type), np.zeros(n, np.int64),
                np.bincount(back, minlength=n) * int(word), np.bincount(back, base, n),
                np.bincount(back, gain[at], n)]
        return pa.concat_tables([scored, pa.table(
            [pa.array(c, t) if isinstance(c, np.ndarray) else c
             for c, t in zip(more, scored.schema.types)], schema=scored.schema)])

    asked = docs.select(F.monotonically_increasing_id().alias("row"), key, text).mapInArrow(
        read, f"bucket int, packed binary, {result}")
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    whole = steps.store("scores", (
        asked.groupBy("bucket").cogroup(words.union(pairs).groupBy("bucket"))
        .applyInArrow(answer, result).groupBy("row")
        .agg(F.first(key, ignorenulls=True).alias(key), *sums)))
    steps.drop("word_gains", "pair_gains")
    table.unpersist()
    return whole.select(
        key, "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
