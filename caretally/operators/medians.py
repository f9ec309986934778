"""Medians of columns and groups, approximate and exact.

The *lower median* of ``n`` values is the value of rank ``ceil(n / 2)`` in
ascending order: the smallest ``v`` with at least half the values ``<= v``.
It is always an existing value, never an interpolation.

* :func:`approx_median_exprs` are aggregates of Spark's ``percentile_approx`` sketch
  (rank error at most ``n / accuracy``), for one pass over all columns.

* :func:`grouped_lower_median` and :func:`lower_medians` are exact, and take the same
  steps whatever the number of values or their distribution.  Equal values are counted
  together, in each task first, so a frequent value is one row.  The counts are cut
  into slices of the values' order and summed up along it, so no task holds a whole
  group; the median is the first value whose sum reaches half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.operators.running import running_total

# Sketch accuracy of the project's approximate median: rank error <= n / 10,000.
APPROX_ACCURACY = 10_000


def approx_median_exprs(values: dict[str, Column], accuracy: int = APPROX_ACCURACY) -> list[Column]:
    """Aggregate expressions ``median__<name>``, the approximate lower medians."""
    return [F.percentile_approx(v, 0.5, accuracy).alias(f"median__{n}")
            for n, v in values.items()]


def grouped_lower_median(df: DataFrame, keys: list[str], value: Column | str,
                         output: str = "median") -> DataFrame:
    """Exact lower median of ``value`` per group of ``keys`` (NULL values skipped)."""
    v = F.col(value) if isinstance(value, str) else value
    counted = (df.select(*keys, v.alias("_value")).where(F.col("_value").isNotNull())
               .groupBy(*keys, "_value").agg(F.count(F.lit(1)).alias("_count")))
    ranked = running_total(counted, keys, ["_value"], "_count", "_reached", total="_all")
    return (ranked.where(F.col("_reached") * 2 >= F.col("_all"))
            .groupBy(*keys).agg(F.min("_value").alias(output)))


def lower_medians(df: DataFrame, values: dict[str, Column]) -> dict[str, float | None]:
    """Exact lower median of each expression (NULLs skipped; None without values)."""
    if not values:
        return {}
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), v.cast("double").alias("value"))
                                for n, v in values.items()]))
    rows = grouped_lower_median(df.select(cells.alias("cell")).select("cell.*"), ["name"], "value")
    found = dict(rows.collect())
    return {n: found.get(n) for n in values}
