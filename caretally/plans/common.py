"""Shared steps of the named jobs: reading inputs, cleaning, storing results.

A *job* is a function ``(spark, data_dir) -> DataFrame``: it reads the input
tables of ``data_dir``, runs its transformation, stores the result in the
session's table store when the job produces a table, and returns the stored
rows.  The transformations themselves are plain ``DataFrame -> DataFrame``
functions in the plan modules, usable on any table of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally import schema as S
from caretally.operators import states
from caretally.operators.cleaning import EXACT, clean_reports
from caretally.sources import tables
from caretally.sources.store import TableStore


def raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hospital_reports(spark, data_dir)


def lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.state_lookup(spark, data_dir)


def cleaned_exact(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The cleaned reports with exact lower medians, limited to ``columns``.

    Statistics are computed only for the needed columns: a column's values
    after cleaning depend on its own statistics alone.
    """
    cleaned, _ = clean_reports(raw_reports(spark, data_dir), median=EXACT, columns=columns)
    return cleaned


def store_and_read(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: list[str] | None = None,
                   order_by: list | None = None,
                   store: TableStore | None = None) -> DataFrame:
    """Store ``df`` as the new version of table ``name`` and return the stored rows."""
    store = store or TableStore.default(spark)
    table = store.table(name)
    table.commit(df, partition_by=partition_by)
    out = table.read(schema=df.schema)
    if order_by:
        out = out.orderBy(*order_by)
    return out


def asc(*cols: str) -> list:
    return [F.col(c).asc_nulls_first() for c in cols]


def cleaned_dated(spark: SparkSession, data_dir: str, columns: list[str],
                  known_state: bool = False) -> DataFrame:
    """Cleaned reports (exact medians) with a parsed week, optionally known states only."""
    needed = list(dict.fromkeys([S.COLLECTION_WEEK] + ([S.STATE] if known_state else [])
                                + columns))
    df = cleaned_exact(spark, data_dir, needed).where(F.col(S.COLLECTION_WEEK).isNotNull())
    if known_state:
        df = states.known_states(df, lookup(spark, data_dir))
    return df
