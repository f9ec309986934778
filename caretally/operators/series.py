"""Per-series operators over weekly aggregates: shifts, runs and smoothing.

Inputs here are already aggregated to one row per (series, week), so a
series holds at most one row per week of history and its windows are small
whatever the size of the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_days_before(df: DataFrame, keys: list[str], date: str, value: str, days: int,
                      output: str) -> DataFrame:
    """``df`` with ``output`` = the series' ``value`` at exactly ``days`` days earlier."""
    prev = df.select(*[F.col(k).alias(f"__p_{k}") for k in keys],
                     F.date_add(F.col(date), days).alias("__p_date"),
                     F.col(value).alias(output))
    cond = [df[k].eqNullSafe(prev[f"__p_{k}"]) for k in keys] + [df[date] == prev["__p_date"]]
    joined = df.join(prev, cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.col(output))


def run_id(keys: list[str], date: str, step_days: int = 7) -> Column:
    """An id constant within each run of dates ``step_days`` apart (gaps-and-islands).

    Over distinct dates on one grid of steps, ``date - step * row_number`` stays
    the same exactly while consecutive dates are one step apart.  Dates between
    the steps form grids, and runs, of their own.
    """
    grid = F.pmod(F.unix_date(F.col(date)), F.lit(step_days))
    w = Window.partitionBy(*keys, grid).orderBy(date)
    return F.date_sub(F.col(date), (F.row_number().over(w) * step_days).cast("int"))


def exponential_smoothing(df: DataFrame, keys: list[str], order: str, value: str, alpha: float,
                          output: str) -> DataFrame:
    """Simple exponential smoothing per series: s1 = v1, st = a*vt + (1-a)*s(t-1).

    Each series is one sorted array (it holds a row per step of history, not the
    reports behind it), along which the recursion runs.  Missing weeks are skipped:
    each row is the next step.
    """
    names = [c for c in df.columns if c not in (*keys, order)]
    series = df.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct(order, *names))).alias("_steps"))
    values = F.transform("_steps", lambda step: step[value].cast("double"))

    def step(done: Column, v: Column) -> Column:
        last = F.element_at(done, -1)
        return F.concat(done, F.array(alpha * v + (1 - alpha) * last))

    smoothed = F.aggregate(F.slice(values, 2, F.size(values)), F.slice(values, 1, 1), step)
    rows = (series.withColumn("_smoothed", smoothed)
            .select(*keys, F.posexplode("_steps").alias("_at", "_step"), "_smoothed"))
    return rows.select(*[F.col(c) if c in keys else F.col(f"_step.{c}") for c in df.columns],
                       F.get("_smoothed", F.col("_at")).alias(output))
