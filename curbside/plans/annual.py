"""The seventeen yearly ticket reports as one batch.

The raw records are parsed once and written as the tickets table partitioned by year;
every report then reads that table, so the parse runs once and a failed report restarts
from files, not from the raw records.  Reports are written as their own tables from a
small thread pool: each is a short job, and running several at once keeps the cluster
busy.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.plans import reports
from curbside.plans.tickets import parse_tickets, write_tickets


def report_builders(
    tickets: DataFrame, calendar: DataFrame, summonses: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "expired_share": lambda: reports.expired_share(tickets),
        "top_plate_types": lambda: reports.top_plate_types(tickets),
        "top_vehicle_makes": lambda: reports.top_vehicle_makes(tickets),
        "top_violation_codes": lambda: reports.top_violation_codes(tickets),
        "top_code_body_state": lambda: reports.top_code_body_state(tickets),
        "top_make_code": lambda: reports.top_make_code(tickets),
        "top_agencies": lambda: reports.top_agencies(tickets),
        "street_code_counts": lambda: reports.street_code_counts(tickets),
        "top_streets": lambda: reports.top_streets(tickets),
        "vehicle_age_counts": lambda: reports.vehicle_age_counts(tickets),
        "top_body_types": lambda: reports.top_body_types(tickets),
        "state_share": lambda: reports.state_share(tickets),
        "weekday_profile": lambda: reports.weekday_profile(tickets),
        "monthly_profile": lambda: reports.monthly_profile(tickets),
        "hourly_profile": lambda: reports.hourly_profile(tickets),
        "holiday_counts": lambda: reports.holiday_counts(tickets, calendar),
        "top_descriptions": lambda: reports.top_descriptions(summonses),
    }


def run_annual_reports(
    summonses: DataFrame, calendar: DataFrame, out_dir: str, parallelism: int = 4
) -> DataFrame:
    """Write the tickets table and every report under ``out_dir``; returns
    ``report, rows, path`` for each written report."""
    spark = summonses.sparkSession
    tickets = write_tickets(parse_tickets(summonses), os.path.join(out_dir, "tickets"))
    builders = report_builders(tickets, calendar, summonses)

    def write(name: str) -> str:
        path = os.path.join(out_dir, "reports", name)
        builders[name]().write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        paths = dict(zip(builders, pool.map(write, builders)))
    counts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path")
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)
