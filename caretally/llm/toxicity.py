"""Toxicity scores from class-conditional Kneser-Ney letter models.

Two models, one of toxic and one of ordinary documents, predict each letter of a
word from the letters before it.  Both fall back on shared Kneser-Ney counts, so
a rare expression that neither class prefers says nothing, while the words and
word stems that toxic documents favour stand out, inflected or compounded forms
included.  A document is described by two differences between the models'
log-likelihoods, both averaged over its words: the mean of the differences, and the
logarithm of the mean likelihood ratio, in which a few toxic words weigh more.  A text
repeated any number of times keeps its score.  A logistic curve, fitted on documents the models
have not seen, turns them into a score from 0 to 1.

The models are learned from a bounded sample of labelled documents
(``MAX_PER_LABEL`` of each label, chosen by a hash of the id).  All documents are
scored, whole, by each task on its own rows.

Null and empty texts have no words; they get the score of a document whose words
say nothing.  Repeated rows get equal scores.  Labels other than 0 and 1 are
ignored; an id labelled both ways counts as toxic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.hashing import Words, buffer_of, slices, with_fields
from caretally.llm.letters import event_key, events

MAX_PER_LABEL = 20_000
# Letters before the predicted one.
CONTEXT = 4
DISCOUNT = 0.75
THRESHOLD = 0.3
# Log odds of a toxic document before any label is seen.
PRIOR = -3.0


@dataclass
class Model:
    """What a letter, or an unseen letter after a known context, adds to the difference."""

    letters: np.ndarray
    letter_gain: np.ndarray
    contexts: np.ndarray
    context_gain: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: 1, the log of the mean ratio, and the mean difference of its words."""
        out = np.zeros((len(texts), 3))
        out[:, 0] = 1
        for start, end in slices(texts):
            words = Words(texts[start:end], lower=True)
            _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            if not len(first):
                continue
            bounds, raw = buffer_of(words.text(first))
            gain = self.word_gain(raw, bounds)[back]
            counts = np.diff(words.offsets)
            full = np.flatnonzero(counts)
            begins = words.offsets[:-1][full]
            most = np.maximum.reduceat(gain, begins)
            ratio = np.exp(gain - np.repeat(most, counts[full]))
            out[start + full, 1] = most + np.log(np.add.reduceat(ratio, begins) / counts[full])
            out[start + full, 2] = np.add.reduceat(gain, begins) / counts[full]
        return out

    def word_gain(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        owner, symbol, contexts = events(raw, bounds, CONTEXT)
        seen, gain = _look_up(self.letters, self.letter_gain, event_key(contexts[-1], symbol))
        _, other = _look_up(self.contexts, self.context_gain, contexts[-1])
        return np.bincount(owner, np.where(seen, gain, other), minlength=len(bounds) - 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -50, 50)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic", max_per_label: int = MAX_PER_LABEL) -> Model:
    """Learn a model from ``docs`` whose ``key`` has a label (0 or 1) in ``labels``."""
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .groupBy(key).agg(F.max(label).alias("__toxic"))
             .withColumn("__draw", F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000))))
    sizes = {r["__toxic"]: r["n"]
             for r in known.groupBy("__toxic").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0)
    for value, size in sizes.items():
        share = F.when(F.col("__toxic") == value,
                       int(1_000_000 * min(1, max_per_label / size))).otherwise(share)
    # About two times max_per_label rows at most, whatever the labels table holds.
    sample = docs.select(key, text).join(
        F.broadcast(known.where(F.col("__draw") < share)), key)
    curve = F.pmod(F.xxhash64(F.lit("curve"), key), F.lit(5)) == 0
    model = _count(sample.where(~curve).select(text, "__toxic"))

    source = model_source(docs.sparkSession, model)

    def describe(batches):
        shared = source()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in shared.features(batch.column(0)).T]
                + [batch.column(1)], ["one", "ratio", "mean", "toxic"])

    rows = sample.where(curve).select(text, F.col("__toxic").cast("double")).mapInArrow(
        describe, "one double, ratio double, mean double, toxic double").toArrow()
    table = np.stack([c.to_numpy() for c in rows.columns], 1)
    model.weights = _logistic(table[:, :3], table[:, 3])
    return model


def _count(sample: DataFrame) -> Model:
    """Letter counts of both classes, turned into differences of log-probabilities."""
    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for start, end in slices(batch.column(0)):
                words = Words(batch.column(0)[start:end], lower=True)
                _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
                if not len(first):
                    continue
                of_toxic = np.repeat(toxic[start:end], np.diff(words.offsets))
                times = [np.bincount(back[of_toxic == c], minlength=len(first))
                         for c in (False, True)]
                bounds, raw = buffer_of(words.text(first))
                owner, symbol, contexts = events(raw, bounds, CONTEXT)
                _, at, same = np.unique(event_key(contexts[-1], symbol), return_index=True,
                                        return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(contexts[-1][at].view(np.int64)),
                     pa.array(contexts[-2][at].view(np.int64)), pa.array(symbol[at]),
                     *[pa.array(np.bincount(same, t[owner]).astype(np.int64)) for t in times]],
                    ["context", "shorter", "symbol", "ordinary", "toxic"])

    rows = (sample.mapInArrow(count, "context long, shorter long, symbol long, ordinary long,"
                                     " toxic long")
            .groupBy("context", "shorter", "symbol")
            .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow())
    context, shorter = (rows[c].to_numpy().view(np.uint64) for c in ("context", "shorter"))
    symbol = rows["symbol"].to_numpy()
    # Kneser-Ney: the shared distribution counts in how many longer contexts a letter is met.
    _, letter, met = np.unique(event_key(shorter, symbol), return_inverse=True,
                               return_counts=True)
    _, after, all_met = np.unique(shorter, return_inverse=True, return_counts=True)
    backoff = met[letter] / all_met[after]
    contexts, place = np.unique(context, return_inverse=True)
    letter_gain, context_gain = np.zeros(len(symbol)), np.zeros(len(contexts))
    for sign, column in ((-1, "ordinary"), (1, "toxic")):
        times = rows[column].to_numpy().astype(float)
        total = np.bincount(place, times, minlength=len(contexts))
        kinds = np.bincount(place, times > 0, minlength=len(contexts))
        spare = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(times - DISCOUNT, 0) / np.maximum(total, 1)[place]
        letter_gain += sign * np.log(own + spare[place] * backoff)
        context_gain += sign * np.log(spare)
    keys = event_key(context, symbol)
    order = np.argsort(keys)
    return Model(keys[order], letter_gain[order], contexts, context_gain, np.zeros(3))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a ridge logistic regression, by Newton's method.

    They are drawn to a rare toxic class, and stay there when nothing is labelled.
    """
    prior = np.zeros(x.shape[1])
    prior[0] = PRIOR
    weights = prior.copy()
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (p - y) + penalty @ (weights - prior)
        curve = (x.T * (p * (1 - p) + 1e-9)) @ x + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return weights


def model_source(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """A function that tasks call to get the model."""
    shared = spark.sparkContext.broadcast([getattr(model, f.name) for f in fields(model)])
    return lambda: Model(*shared.value)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (double) and ``predicted`` (int), replacing such columns."""
    source = model_source(docs.sparkSession, model)
    kept = docs.drop("score", "predicted")
    place = kept.columns.index(text)

    def run(batches):
        shared = source()
        for batch in batches:
            scores = shared.score(shared.features(batch.column(place)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores),
                 pa.array((scores >= THRESHOLD).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(run, with_fields(kept, "score double, predicted int"))


def part(key: Column, parts: int) -> Column:
    """A fixed split of documents: CRC-32 of the key as text, modulo ``parts``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % parts
