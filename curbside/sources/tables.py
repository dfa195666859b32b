"""Load the ticket table and the two rule tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan of whatever a job selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def summonses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ticket records, one row per record as delivered (bag semantics)."""
    return read_table(spark, tables_dir, "summonses")


def holidays(spark: SparkSession, tables_dir: str, calendar: str = "corrected") -> DataFrame:
    """Distinct holiday dates of one calendar preset: ``holiday date``."""
    return (
        read_table(spark, tables_dir, "holidays")
        .filter(F.col("calendar") == calendar)
        .select("holiday")
        .distinct()
    )


def county_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered county clean-up rules of both presets."""
    return read_table(spark, tables_dir, "county_rules")


def holiday_calendar(spark: SparkSession, dates) -> DataFrame:
    """A calendar table (``holiday date``) from a list of ISO dates or ``date`` values,
    for callers whose holidays are not in a table."""
    import datetime as dt

    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in dates]
    return spark.createDataFrame([(d,) for d in sorted(set(values))], "holiday date")
