"""Run one query from the command line and write or show its result.

    spark-submit --py-files curbside.zip curbside/__main__.py top_streets /data/tickets --out /data/reports/top_streets
    python -m curbside expired_share /data/tickets --show
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from curbside import jobs


def available() -> dict:
    """Query name -> job, for every public ``(spark, tables_dir)`` function in ``jobs``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    queries = available()
    parser = argparse.ArgumentParser(prog="curbside", description="Run one ticket query.")
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables_dir", help="folder holding summonses, holidays and county_rules")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print the first rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"curbside-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
