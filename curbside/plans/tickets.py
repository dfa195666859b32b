"""The *tickets* frame: raw records with parsed dates, clock hour and expiry, limited to
the analysed calendar years.

Parsing is pure column expressions, so the whole step runs inside one whole-stage
code-generated scan; the year filter sits on a parsed value and cannot reach the
Parquet scan, but column pruning still does, so reports read only what they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import (
    clock_hour,
    parse_compact_date,
    parse_issue_date,
    weekday_name,
)
from curbside.operators.materialize import write_table

ANALYSED_YEARS = (2020, 2021, 2022)

DERIVED_COLUMNS = ["issued_on", "year", "month", "day", "day_of_week", "hour", "expires_on"]

PARSED_COLUMNS = ["summons_number", *DERIVED_COLUMNS]


def with_parsed_fields(summonses: DataFrame) -> DataFrame:
    """Add ``issued_on, year, month, day, day_of_week, hour, expires_on`` to raw records.
    The issue date is parsed once into its own column; the date parts read that column
    (an alias used several times is not inlined by the optimizer)."""
    parsed = summonses.withColumn("issued_on", parse_issue_date(F.col("issue_date")))
    issued = F.col("issued_on")
    return parsed.withColumns(
        {
            "year": F.year(issued),
            "month": F.month(issued),
            "day": F.dayofmonth(issued),
            "day_of_week": weekday_name(issued),
            "hour": clock_hour(F.col("violation_time")),
            "expires_on": parse_compact_date(F.col("vehicle_expiration_date")),
        }
    )


def parse_tickets(summonses: DataFrame, years: Sequence[int] = ANALYSED_YEARS) -> DataFrame:
    """Raw records whose parsed issue year is in ``years``; repeats stay, NULL dates drop."""
    return with_parsed_fields(summonses).filter(F.col("year").isin(list(years)))


def write_tickets(tickets: DataFrame, path: str) -> DataFrame:
    """Write the tickets table partitioned by year and return it read back."""
    return write_table(tickets, path, partition_by=["year"])


# DuckDB SQL for the same parse, over a view named ``summonses``; shared by the DuckDB
# statements of every ticket report.
PARSED_SUMMONSES_SQL = r"""
parsed AS (
  SELECT s.*,
    CASE WHEN regexp_matches(issue_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
      try_cast(
        regexp_extract(issue_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
        lpad(regexp_extract(issue_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1), 2, '0') || '-' ||
        lpad(regexp_extract(issue_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2), 2, '0')
        AS DATE)
    END AS issued_on,
    CASE WHEN length(violation_time) = 5
          AND regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AP]') THEN
      CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12
           + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER)
    END AS hour,
    CASE WHEN vehicle_expiration_date BETWEEN 10000000 AND 99999999 THEN
      try_cast(
        substr(CAST(vehicle_expiration_date AS VARCHAR), 1, 4) || '-' ||
        substr(CAST(vehicle_expiration_date AS VARCHAR), 5, 2) || '-' ||
        substr(CAST(vehicle_expiration_date AS VARCHAR), 7, 2) AS DATE)
    END AS expires_on
  FROM summonses s
),
dated AS (
  SELECT *,
    CAST(year(issued_on) AS INTEGER) AS year,
    CAST(month(issued_on) AS INTEGER) AS month,
    CAST(day(issued_on) AS INTEGER) AS day,
    strftime(issued_on, '%a') AS day_of_week
  FROM parsed
),
tickets AS (
  SELECT * FROM dated WHERE year IN (2020, 2021, 2022)
)
"""

PARSE_TICKETS_SQL = "WITH " + PARSED_SUMMONSES_SQL + """
SELECT summons_number, issued_on, year, month, day, day_of_week, hour, expires_on
FROM tickets
"""
