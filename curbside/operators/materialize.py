"""Write a DataFrame as a table and read it back.

A written table cuts the lineage: later stages, and retries after an executor is lost,
start from the files instead of recomputing the whole plan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Folders that a task writes side by side before it sorts what is left.
OPEN_FOLDERS = 32
#: Bytes of a table that a task reads where the memory of each task is to stay small.
PART_BYTES = 8 << 20


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, tasks that write few folders keep a file open in each instead of
    sorting all their rows by folder first."""
    return _settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FOLDERS})


def small_tasks(spark: SparkSession, parts: int) -> AbstractContextManager[None]:
    """Within this context, shuffles deal their rows to exactly ``parts`` tasks and a task reads at
    most ``PART_BYTES`` of a table.  With a number of parts that grows with the input, the memory
    of each task stays as it is."""
    return _settings(
        spark,
        {
            "spark.sql.shuffle.partitions": parts,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxPartitionBytes": PART_BYTES,
        },
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's checkpoint root and return it
    read back: the plan runs once, later passes read columnar files, and values such
    as ``monotonically_increasing_id`` are fixed by the write."""
    from curbside.workspace import new_run_dir

    return write_table(df, new_run_dir(df.sparkSession, name))
