"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def class_counts(rows: DataFrame, label: str) -> dict:
    """Rows per non-NULL value of ``label``."""
    counted = rows.filter(F.col(label).isNotNull()).groupBy(label).count()
    return {row[0]: row[1] for row in counted.collect()}


def hash_fraction(key: Column, seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each key."""
    return F.pmod(F.xxhash64(key.cast("string"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_per_class(
    rows: DataFrame, key: str, label: str, counts: dict, per_class: int, seed: int
) -> DataFrame:
    """About ``per_class`` rows of every class (all, if it has fewer), picked by a hash of
    ``key``: one filter over the rows, without a sort or a shuffle."""
    draw = hash_fraction(F.col(key), seed)
    kept = [
        (F.col(label) == F.lit(value)) & (draw < F.lit(min(1.0, per_class / count)))
        for value, count in counts.items()
    ]
    return rows.filter(reduce(lambda a, b: a | b, kept, F.lit(False)))
