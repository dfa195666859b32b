"""Frequency-rank dictionaries built without a single-task window.

Values are counted (with map-side partial counts), then sorted by the group columns,
descending count and ascending value with a range-partitioned distributed sort.  Each
row gets ``monotonically_increasing_id`` -- partition number in the high bits, position
in the partition in the low bits -- and the sorted table is written once so those ids
stay fixed.  Per-partition row counts (one row per partition) give each partition's
offset, and per-group minimum positions give each group's start, so ``idx`` is dense,
starts at 0 for the commonest value of every group and never passes a whole group
through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.materialize import stage

_LOW_BITS = 33


def number_sorted(df: DataFrame, order, index_col: str = "_global") -> DataFrame:
    """Number the rows of ``df`` 0, 1, ... in the order of ``order`` (Column list) with a
    distributed sort and per-partition offsets; the sorted table is written once so
    the numbers are fixed.  No task ever holds more than its own sorted range."""
    ordered = stage(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()),
        "sorted_index",
    )
    ordered = ordered.withColumns(
        {
            "_part": F.shiftright(F.col("_id"), _LOW_BITS),
            "_pos": F.col("_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)),
        }
    )
    # One row per partition of the sorted table: bounded by the partition count.
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_start",
        F.coalesce(
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_start")
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, F.col("_start") + F.col("_pos"))
        .drop("_id", "_part", "_pos", "_start")
    )


def dense_frequency_index(
    counts: DataFrame,
    value_col: str,
    count_col: str = "n",
    group_cols: Sequence[str] = (),
    index_col: str = "idx",
) -> DataFrame:
    """Number the rows of an aggregated table 0.. per group by descending ``count_col``,
    ties by ascending ``value_col`` (byte order of UTF-8, which is code-point order).
    ``group_cols`` must take few distinct values (such as column names): one row per
    group is broadcast."""
    group_cols = list(group_cols)
    numbered = number_sorted(
        counts,
        [
            *[F.col(g).asc_nulls_last() for g in group_cols],
            F.col(count_col).desc(),
            F.col(value_col).asc_nulls_last(),
        ],
    )
    if group_cols:
        # One row per group; callers group by a handful of values such as column names.
        firsts = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_first"))
        numbered = numbered.join(F.broadcast(firsts), on=group_cols)
    else:
        numbered = numbered.withColumn("_first", F.lit(0))
    return numbered.withColumn(
        index_col, (F.col("_global") - F.col("_first")).cast("int")
    ).drop("_global", "_first")


def frequency_index(df: DataFrame, column: str, index_col: str = "idx") -> DataFrame:
    """Dictionary of the non-NULL values of one column: ``value, n, idx``."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return dense_frequency_index(counts, "value", index_col=index_col)


def multi_column_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dictionaries of several columns in one pass: ``column_name, value, n, idx``, with
    every value compared as text."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    )
    counts = (
        df.select(pairs.alias("kv"))
        .select("kv.column_name", "kv.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return dense_frequency_index(counts, "value", group_cols=["column_name"]).select(
        "column_name", "value", "n", "idx"
    )


def attach_index(
    rows: DataFrame,
    dictionary: DataFrame,
    key: str,
    index_col: str,
    size: int,
    broadcast_limit: int,
    hot: int = 1_000,
) -> DataFrame:
    """Inner-join ``rows`` to a frequency dictionary (``key``, ``index_col``) of ``size``
    entries, replacing nothing else.

    A dictionary of at most ``broadcast_limit`` entries is broadcast.  Of a larger one only
    the ``hot`` most frequent entries are, and rows of rarer values find theirs in a
    shuffled join.  The rows of frequent values pass through that join too, under keys of
    their own that match nothing, so the table is read once and a placeholder that carries
    a third of all rows is spread over all tasks."""
    pairs = dictionary.select(key, index_col)
    if size <= broadcast_limit:
        return rows.join(F.broadcast(pairs), on=key)
    frequent = pairs.filter(F.col(index_col) < hot).withColumnRenamed(index_col, "_hot")
    rare = pairs.filter(F.col(index_col) >= hot).select(
        F.concat(F.lit("c:"), F.col(key).cast("string")).alias("_key"), index_col
    )
    known = rows.join(F.broadcast(frequent), on=key, how="left")
    spread = F.concat(F.lit("h:"), F.xxhash64(*rows.columns).cast("string"))
    own = F.when(F.col("_hot").isNull(), F.concat(F.lit("c:"), F.col(key).cast("string")))
    return (
        known.withColumn("_key", F.coalesce(own, spread))
        .join(rare, "_key", "left")
        .withColumn(index_col, F.coalesce("_hot", index_col))
        .filter(F.col(index_col).isNotNull())
        .drop("_key", "_hot")
    )
