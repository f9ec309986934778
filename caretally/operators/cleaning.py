"""Cleaning of the raw report table: typing, sparse-column drop, sentinel imputation.

The cleaned table has the same rows as the raw one, in the same column order:

1. **Typing** (:func:`type_reports`): the week becomes a date, the metro flag a
   boolean, the hospital id, ZIP and county code 32-bit ints, and every metric
   a 32-bit float (widened to double).  Invalid values become NULL.
2. **Sparse columns** (:func:`drop_sparse_columns`): any column, descriptors
   included, whose NULL fraction after typing is strictly above the threshold
   is dropped.  An empty table keeps every column.
3. **Imputation** (:func:`impute_sentinel`): in every kept metric, exactly the
   values ``-999999`` become the column's median over its non-NULL values.  By
   default the sentinels themselves take part in the median; NULLs and other
   negative values are left alone.

Metric roles are fixed from the column order before anything is dropped.

All statistics for a table (NULL counts of every column and the median
sketches of every metric) come from a single aggregation pass; the exact
median adds one pass that counts the values of every metric.  Only one row of
statistics per metric reaches the Spark driver, and the cleaned table is a single
projection of literals over the typed scan, so Catalyst still prunes columns
and pushes filters of a downstream summary into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.functions import casts
from caretally.operators import medians as M

APPROX = "approx"
EXACT = "exact"
DEFAULT_THRESHOLD = 0.5


class MissingColumnError(ValueError):
    """A job needs a column that cleaning drops as too sparse."""


def type_reports(raw: DataFrame) -> DataFrame:
    """Apply the typing rules; column names and order are unchanged."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    metrics = set(S.metric_columns(raw))
    exprs = []
    for c in raw.columns:
        t = types[c]
        if c in metrics:
            e = casts.metric_float(F.col(c), t)
        elif c == S.COLLECTION_WEEK:
            e = casts.week_date(F.col(c), t)
        elif c == S.IS_METRO_MICRO:
            e = casts.metro_flag(F.col(c), t)
        elif c in (S.HOSPITAL_PK, S.ZIP, S.FIPS_CODE):
            e = casts.integer_identifier(F.col(c), t)
        else:
            e = F.col(c)
        exprs.append(e.alias(c))
    return raw.select(*exprs)


@dataclass
class CleaningStats:
    """Whole-table statistics that decide the cleaned table."""

    row_count: int
    non_null: dict[str, int]
    metrics: list[str]
    dropped: list[str] = field(default_factory=list)
    medians: dict[str, float | None] = field(default_factory=dict)

    def null_fraction(self, column: str) -> float | None:
        if self.row_count == 0:
            return None
        return (self.row_count - self.non_null[column]) / self.row_count


def _median_inputs(typed: DataFrame, metrics: list[str], exclude_sentinel: bool) -> dict[str, Column]:
    if exclude_sentinel:
        return {m: F.when(F.col(m) != F.lit(S.SENTINEL), F.col(m)) for m in metrics}
    return {m: F.col(m) for m in metrics}


def cleaning_statistics(typed: DataFrame, metrics: list[str], columns: list[str] | None = None,
                        median: str = APPROX, exclude_sentinel: bool = False,
                        threshold: float = DEFAULT_THRESHOLD,
                        keep: tuple[str, ...] = ()) -> CleaningStats:
    """NULL counts of ``columns`` and medians of their metrics.

    ``metrics`` are the metric-role columns of the typed table; ``columns``
    limits the work to the columns a job needs (all by default).
    """
    columns = list(columns or typed.columns)
    wanted_metrics = [m for m in metrics if m in columns]
    values = _median_inputs(typed, wanted_metrics, exclude_sentinel)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(c)).alias(f"nn__{c}") for c in columns]
    if median == APPROX:
        aggs += M.approx_median_exprs(values)
    row = typed.agg(*aggs).first()
    stats = CleaningStats(int(row["__rows"]), {c: int(row[f"nn__{c}"]) for c in columns},
                          wanted_metrics)
    stats.dropped = [c for c in columns if c not in keep
                     and stats.null_fraction(c) is not None
                     and stats.null_fraction(c) > threshold]
    kept_metrics = [m for m in wanted_metrics if m not in stats.dropped]
    if median == APPROX:
        stats.medians = {m: row[f"median__{m}"] for m in kept_metrics}
    else:
        stats.medians = M.lower_medians(typed, {m: values[m] for m in kept_metrics})
    return stats


def drop_sparse_columns(df: DataFrame, stats: CleaningStats) -> DataFrame:
    """``df`` without the columns the statistics mark as too sparse."""
    return df.drop(*[c for c in stats.dropped if c in df.columns])


def impute_sentinel(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace exactly ``-999999`` in each listed metric with its median.

    A metric without a median, or whose median is the sentinel itself, is
    left unchanged.  One projection for all columns.
    """
    exprs = []
    for c in df.columns:
        m = medians.get(c)
        if m is None or c not in medians or m == S.SENTINEL:
            exprs.append(F.col(c))
        else:
            exprs.append(F.when(F.col(c) == F.lit(S.SENTINEL), F.lit(float(m)))
                         .otherwise(F.col(c)).alias(c))
    return df.select(*exprs)


def clean_reports(raw: DataFrame, median: str = APPROX, exclude_sentinel: bool = False,
                  threshold: float = DEFAULT_THRESHOLD, keep: tuple[str, ...] = (),
                  columns: list[str] | None = None) -> tuple[DataFrame, CleaningStats]:
    """The cleaned report table and the statistics that shaped it.

    ``median`` is ``"approx"`` (the sketch; rank error at most n/10,000) or
    ``"exact"`` (the exact lower median).  ``exclude_sentinel`` takes medians
    over the values other than ``-999999``.  ``keep`` names columns never
    dropped.  ``columns`` restricts statistics and output to the columns a
    job needs; any of them that cleaning would drop raises
    :class:`MissingColumnError`, naming it.
    """
    metrics = S.metric_columns(raw)
    typed = type_reports(raw)
    if columns is not None:
        unknown = [c for c in columns if c not in typed.columns]
        if unknown:
            raise MissingColumnError(f"report table has no column {unknown}")
    stats = cleaning_statistics(typed, metrics, columns, median, exclude_sentinel,
                                threshold, keep)
    if columns is not None:
        lost = [c for c in columns if c in stats.dropped]
        if lost:
            raise MissingColumnError(
                f"cleaning drops {lost}: NULL fraction above {threshold}; pass keep= to retain")
        typed = typed.select(*columns)
    cleaned = impute_sentinel(drop_sparse_columns(typed, stats), stats.medians)
    return cleaned, stats


def null_profile(typed: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """NULL count and fraction of every column of a typed table, one row each.

    Computed as one wide aggregate, then unpivoted; ``dropped`` tells whether
    cleaning removes the column.
    """
    cols = typed.columns
    wide = typed.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                 F.col(f"nn_{i}").alias("non_null"))
                        for i, c in enumerate(cols)])
    long = wide.select(F.col("__rows").alias("row_count"), F.explode(entries).alias("e"))
    null_count = F.col("row_count") - F.col("e.non_null")
    fraction = F.when(F.col("row_count") > 0, null_count / F.col("row_count"))
    return long.select(
        F.col("e.column_name").alias("column_name"),
        F.col("e.position").cast("int").alias("position"),
        null_count.cast("long").alias("null_count"),
        F.col("row_count").cast("long").alias("row_count"),
        fraction.cast("double").alias("null_fraction"),
        F.coalesce(fraction > F.lit(threshold), F.lit(False)).alias("dropped"),
    )


def sentinel_profile(typed: DataFrame, metrics: list[str]) -> DataFrame:
    """Sentinel count and share per metric, and whether the sentinel is the median.

    The lower median over values including the sentinel is the sentinel
    exactly when at least half the non-NULL values are sentinels, so no
    median has to be computed.
    """
    aggs = []
    for i, m in enumerate(metrics):
        aggs.append(F.count(F.col(m)).alias(f"nn_{i}"))
        aggs.append(F.count_if(F.col(m) == F.lit(S.SENTINEL)).alias(f"s_{i}"))
    wide = typed.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(m).alias("column_name"), F.col(f"nn_{i}").alias("nn"),
                                 F.col(f"s_{i}").alias("s"))
                        for i, m in enumerate(metrics)])
    e = wide.select(F.explode(entries).alias("e")).select("e.*")
    return e.select(
        "column_name",
        F.col("nn").cast("long").alias("non_null_count"),
        F.col("s").cast("long").alias("sentinel_count"),
        F.when(F.col("nn") > 0, F.col("s") / F.col("nn")).cast("double").alias("sentinel_fraction"),
        ((F.col("nn") > 0) & (F.col("s") * 2 >= F.col("nn"))).alias("median_is_sentinel"),
    )
