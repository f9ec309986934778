"""Size checks before a side of a join is broadcast.

A broadcast copies one side of a join to every executor, so it is safe only
for a side whose size is known to stay small.  :func:`broadcast_if_bounded`
counts at most ``max_rows + 1`` rows of the candidate side (a cheap, early
stopping job) and only then marks it for broadcast; a larger side is left to
Spark's shuffle join, which adaptive execution may still turn into a
broadcast once real sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup may hold and still be copied to every executor.
MAX_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
