"""Fiscal-year ticket exports (headed CSV) into one typed ticket table.

Each export is read with every field as text, its headers are mapped onto column names
by ``schema.snake_case``, and each column is ``try_cast`` to the declared type, so a
value that does not fit becomes NULL and its row is kept.  Columns are matched by
header name, never by position, and missing columns become NULL.  Schema inference is
not used: it costs an extra pass over every file and can disagree between files.

The ticket table is partitioned by ``fiscal_year`` and written with dynamic partition
overwrite, so loading one export again replaces only that year's rows and a rerun
after a stop gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.schema import TICKET_COLUMNS, TICKET_FIELDS, snake_case


# What a quoted empty field is read as, to tell it from a missing one; two characters of
# Unicode's private use area, which no export text uses.
_EMPTY = "\ue000\ue001"


def read_export(
    spark: SparkSession, path: str, fiscal_year: int, multi_line: bool = True
) -> DataFrame:
    """One headed CSV export (a file or a folder of files) as typed ticket records.

    Quoted fields may hold quotes (doubled), line breaks or nothing; an unquoted empty
    field is NULL.  Each file is read by one task, so keep large exports as many files, or
    pass ``multi_line=False`` for exports known to hold no line breaks inside a field."""
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    by_name = {snake_case(h): h for h in raw.columns}
    columns = []
    for name, dtype in TICKET_FIELDS:
        if name == "fiscal_year":
            columns.append(F.lit(int(fiscal_year)).cast(dtype).alias(name))
        elif name in by_name:
            field = F.col(f"`{by_name[name]}`")
            field = F.when(field == _EMPTY, F.lit("")).otherwise(field)
            columns.append(field.try_cast(dtype).alias(name))
        else:
            columns.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*columns)


def read_exports(
    spark: SparkSession, exports: Mapping[int, str], multi_line: bool = True
) -> DataFrame:
    """Several exports, keyed by fiscal year, unioned by name with every record kept."""
    frames = [
        read_export(spark, path, year, multi_line) for year, path in sorted(exports.items())
    ]
    return reduce(DataFrame.unionByName, frames)


def write_ticket_table(records: DataFrame, table_path: str) -> DataFrame:
    """Write records partitioned by ``fiscal_year``, replacing only the years present,
    and return the whole table read back."""
    (
        records.select(*TICKET_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fiscal_year")
        .parquet(table_path)
    )
    return read_ticket_table(records.sparkSession, table_path)


def read_ticket_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*TICKET_COLUMNS)


def ingest_exports(
    spark: SparkSession, exports: Mapping[int, str], table_path: str, multi_line: bool = True
) -> DataFrame:
    """Load exports into the ticket table at ``table_path``; returns the whole table."""
    return write_ticket_table(read_exports(spark, exports, multi_line), table_path)
