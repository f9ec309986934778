"""The 50-state lookup: inner join for named summaries, left lookup for counts.

Codes are compared exactly, so lower-case, space-padded, NULL and unknown
codes never match.  The lookup is broadcast only after its row count is
checked (it holds 50 rows, but it is read from storage like any table).
Summaries aggregate first and join the few aggregated rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.operators.sizing import broadcast_if_bounded

CODE = "state_abbreviation"
NAME = "full_name"


def state_dimension(lookup: DataFrame) -> DataFrame:
    """The lookup as ``full_name, state_abbreviation`` with a size-checked broadcast hint."""
    return broadcast_if_bounded(lookup.select(NAME, CODE))


def state_join(df: DataFrame, lookup: DataFrame, state_col: str = "state") -> DataFrame:
    """Inner equi-join on the exact code; appends ``full_name, state_abbreviation``."""
    dim = state_dimension(lookup)
    return df.join(dim, df[state_col] == dim[CODE], "inner")


def known_states(df: DataFrame, lookup: DataFrame, state_col: str = "state") -> DataFrame:
    """Rows of ``df`` whose state code is in the lookup (semi join)."""
    dim = state_dimension(lookup)
    return df.join(dim, df[state_col] == dim[CODE], "left_semi")


def unknown_states(df: DataFrame, lookup: DataFrame, state_col: str = "state") -> DataFrame:
    """Rows of ``df`` whose state code is not in the lookup, NULL codes included."""
    dim = state_dimension(lookup)
    return df.join(dim, df[state_col] == dim[CODE], "left_anti")


def state_name(df: DataFrame, lookup: DataFrame, state_col: str = "state") -> DataFrame:
    """Replace the code in ``state_col`` by the state's full name, NULL when unknown.

    A left lookup: every row stays, in place, with the column order kept.
    """
    dim = state_dimension(lookup).withColumnRenamed(NAME, "__state_name")
    joined = df.join(dim, df[state_col] == dim[CODE], "left")
    return joined.select(*[F.col("__state_name").alias(c) if c == state_col else df[c]
                           for c in df.columns])
