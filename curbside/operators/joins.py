"""Joins against small side tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 100_000


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.  Reads at most ``max_rows + 1``
    rows, so the check stays cheap even when the answer is no."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to a side table that is normally small.  The side table is broadcast
    when it has at most ``max_rows`` rows; otherwise the join is left to the planner
    (a shuffled join, which adaptive execution may still turn into a broadcast)."""
    side = F.broadcast(right) if is_bounded(right, max_rows) else right
    return left.join(side, on, how)
