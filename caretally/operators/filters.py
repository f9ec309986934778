"""Row filters on metric values.

Three notions of "reported" appear in the summaries: a value that is present
and not the suppression sentinel, a value that is present and not zero, and a
group whose sums are all present.  Filters are plain predicates, so Catalyst
pushes them into the Parquet scan when they apply to stored columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.schema import SENTINEL


def reported(c: Column | str) -> Column:
    """Value present and not the ``-999999`` sentinel."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(SENTINEL))


def nonzero(c: Column | str) -> Column:
    """Value present and not zero; negative values pass."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(0.0))


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def filter_reported(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is present and not the sentinel."""
    return df.where(_all([reported(c) for c in columns]))


def filter_nonzero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is present and not zero."""
    return df.where(_all([nonzero(c) for c in columns]))


def having_complete(grouped: DataFrame, columns: list[str]) -> DataFrame:
    """Aggregated rows whose listed sums are all non-NULL (SQL ``HAVING``)."""
    return grouped.where(_all([F.col(c).isNotNull() for c in columns]))


def reported_value(c: Column | str) -> Column:
    """The value when reported, else NULL (for sums that skip sentinels)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(reported(c), c)
