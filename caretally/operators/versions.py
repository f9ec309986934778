"""Latest-version selection and upserts keyed on (hospital, week).

A key's winning delivery is the one with the latest arrival time, ties broken
by the larger delivery id.  It is chosen with ``max_by`` over a struct of the
ordering columns: an ordinary aggregate that combines map-side, so a key
revised thousands of times is reduced before the shuffle instead of being
sorted in one task.  Replayed deliveries are exact copies, so they cannot
change the winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are marked in a bitmap of 2 ** KEY_MARKS bits at most, whatever their number.
KEY_MARKS = 26


def latest_per_key(deliveries: DataFrame, keys: list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the delivery that is largest on ``order`` (lexicographic)."""
    columns = columns or [c for c in deliveries.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    win = (deliveries.groupBy(*keys)
           .agg(F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("__w")))
    return win.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in columns])


def without_keys(base: DataFrame, keyed: DataFrame, keys: list[str],
                 null_safe: bool = False) -> DataFrame:
    """Rows of ``base`` whose key is not in ``keyed``; with ``null_safe``, NULL equals NULL.

    Every key of ``keyed`` marks a bit, and every task gets the bitmap.  A row without a
    mark stays where it is; only the others are compared with the keys themselves.
    """
    typed = [F.col(k).cast(base.schema[k].dataType) for k in keys]
    mark = F.shiftrightunsigned(F.xxhash64(*typed), 64 - KEY_MARKS)
    keyed = keyed.select(*keys)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("__mark") % 64).cast("int"))
    marks = F.broadcast(keyed.select(mark.alias("__mark"))
                        .groupBy(F.shiftright("__mark", 6).alias("__word"))
                        .agg(F.bit_or(bit).alias("__bits")))
    marked = base.withColumn("__mark", mark).withColumn("__word", F.shiftright("__mark", 6))
    met = F.getbit("__bits", (F.col("__mark") % 64).cast("int")) == 1
    alone = marked.join(marks, "__word", "left").where(~F.coalesce(met, F.lit(False)))
    near = marked.join(marks, "__word").withColumn("__met", met).where("__met")
    named = keyed.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) if null_safe else F.col(k) == F.col(f"__{k}")
            for k in keys]
    # Asking for the mark once more keeps the join with the keys behind the one with the marks.
    kept = near.join(named, [*same, F.col("__met")], "left_anti")
    return alone.select(*base.columns).unionByName(kept.select(*base.columns))


def upsert(base: DataFrame, winners: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``base`` whose key has no winner, plus every winner (``base``'s columns).

    Base rows keep their repeats; a resubmitted key keeps exactly one row.
    """
    kept = without_keys(base, winners, keys)
    return kept.unionByName(winners.select(*base.columns))
