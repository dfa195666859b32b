"""Counting, ranking and share operators.

Every operator aggregates first and ranks afterwards, so the map side combines partial
counts (a hot key costs one row per map task) and only aggregated rows are shuffled.
Ties in a ranking are broken by the key columns ascending with NULLs last, which makes
every ranking repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(keys: Sequence[str], count_col: str) -> list[Column]:
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def group_count(
    df: DataFrame, keys: Sequence[str], count_col: str = "n", counted: str | None = None
) -> DataFrame:
    """Rows per group (``counted=None``) or non-NULL values of ``counted`` per group.
    NULL keys form groups of their own."""
    measure = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    return df.groupBy(*keys).agg(measure.alias(count_col))


def rank_top(
    counts: DataFrame,
    keys: Sequence[str],
    k: int,
    by: Sequence[str] = (),
    count_col: str = "n",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the ``k`` largest groups of an aggregated table, per ``by`` group when given,
    numbered 1..k by descending count.

    Without ``by`` the plan is a single TakeOrderedAndProject (each task keeps its own
    top k, one task merges at most ``k`` rows per task), and the rank is numbered over
    those ``k`` rows only.  With ``by`` the window is partitioned by ``by``, and Spark
    inserts a partial per-partition group limit before the shuffle.
    """
    order = _order(keys, count_col)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    by: Sequence[str] = (),
    count_col: str = "n",
    rank_col: str = "rank",
    counted: str | None = None,
) -> DataFrame:
    """The ``k`` most frequent ``keys`` groups, overall or per ``by`` group."""
    counts = group_count(df, [*by, *keys], count_col, counted)
    return rank_top(counts, keys, k, by, count_col, rank_col)


def share_of_top_k(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    by: Sequence[str] = (),
    count_col: str = "n",
    share_col: str = "pct_of_top",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` leading groups and each one's percentage of those ``k`` together
    (not of all rows).  The window sum runs over at most ``k`` rows per ``by`` group."""
    top = top_k(df, keys, k, by, count_col, rank_col)
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return top.withColumn(
        share_col, F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(w)
    )


def percent_where(
    df: DataFrame,
    condition: Column,
    by: Sequence[str] = (),
    total_col: str = "total",
    match_col: str = "expired",
    pct_col: str = "pct_expired",
) -> DataFrame:
    """100 x rows where ``condition`` is true / all rows, per group, in one pass.
    Rows where the condition is NULL count as not matching but stay in the total."""
    return (
        df.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias(total_col),
            F.count_if(F.coalesce(condition, F.lit(False))).alias(match_col),
        )
        .withColumn(pct_col, F.lit(100.0) * F.col(match_col) / F.col(total_col))
    )
