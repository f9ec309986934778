"""Running totals that do not put a whole partition key in one task.

A window ``SUM(v) OVER (PARTITION BY year ORDER BY ...)`` runs each year in a
single task; with a handful of years that is a handful of tasks over the
whole table.  :func:`running_total` computes the same ROWS-frame running sum
as a two-level prefix sum:

1. range-partition the rows on (partition keys, order keys) into ``slices``
   contiguous, similarly sized slices of the global order and tag each row
   with its slice;
2. take the running sum inside each (partition key, slice) piece;
3. total each piece, and prefix-sum those totals per partition key to get each
   piece's offset;
4. add the offsets back where a key spans several slices.  A slice border cuts one
   key at most, so these are at most two rows per slice, and are broadcast.

The sliced rows are checkpointed once (to the cluster's checkpoint folder),
so steps 2-4 see one fixed slice assignment.

Every step is a built-in window or aggregate, and the largest task holds one
slice, whatever the number of years.  Rows tied on every order key are
interchangeable, so the output multiset is fixed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretally.sources.store import checkpoint_root


def _sort_keys(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def running_total(df: DataFrame, partition_by: list[str], order_by: list[str], value: str,
                  output: str, slices: int | None = None, total: str | None = None) -> DataFrame:
    """``df`` with ``output`` = sum of ``value`` over the rows up to this one.

    Order is ascending with NULLs first on ``order_by`` within each
    ``partition_by`` group (NULL keys form a group).  ``total`` names a further
    column with the group's whole sum.  ``slices`` defaults to the session's
    shuffle partition count.
    """
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = partition_by + order_by
    sliced = (df.repartitionByRange(slices, *_sort_keys(keys))
              .withColumn("__slice", F.spark_partition_id()))
    piece = Window.partitionBy(*partition_by, "__slice").orderBy(*_sort_keys(order_by))
    upto = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Slice ids come from one range partitioning; checkpointing the sliced rows
    # fixes them for both uses below (and for any recomputation after a lost
    # executor), instead of sampling the range boundaries twice.
    checkpoint_root(spark)
    local = sliced.withColumn("__local", F.sum(value).over(upto))
    if total:
        local = local.withColumn("__whole", F.sum(value).over(whole))
    local = local.checkpoint()
    group = Window.partitionBy(*partition_by)
    before = group.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    split = (local.groupBy(*partition_by, "__slice").agg(F.sum(value).alias("__piece"))
             .withColumns({"__offset": F.sum("__piece").over(before),
                           "__sum": F.sum("__piece").over(group),
                           "__pieces": F.count(F.lit(1)).over(group)})
             .where("__pieces > 1"))
    split = F.broadcast(split.select(
        *[F.col(c).alias(f"__o_{c}") for c in partition_by], F.col("__slice").alias("__o_slice"),
        "__offset", "__sum"))
    cond = reduce(lambda a, b: a & b,
                  [local[c].eqNullSafe(split[f"__o_{c}"]) for c in partition_by],
                  local["__slice"] == split["__o_slice"])
    joined = local.join(split, cond, "left")
    # Without an earlier piece, the local sum stands, NULL where no value came yet.
    columns = [F.when(F.col("__offset").isNull(), F.col("__local")).otherwise(
        F.col("__offset") + F.coalesce("__local", F.lit(0))).alias(output)]
    if total:
        columns.append(F.coalesce("__sum", "__whole").alias(total))
    return joined.select(*[local[c] for c in df.columns], *columns)


def running_total_window(df: DataFrame, partition_by: list[str], order_by: list[str],
                         value: str, output: str) -> DataFrame:
    """Plain single-window form of :func:`running_total`, for small inputs and checks."""
    w = (Window.partitionBy(*partition_by).orderBy(*_sort_keys(order_by))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(output, F.sum(value).over(w))
