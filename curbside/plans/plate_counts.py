"""Different plates ticketed in any period, from one stored summary per day.

A summary is a HyperLogLog sketch of the day's plates.  Summaries merge: those of 30 days give
the plates of the period, and those of newly arrived tickets are merged into the stored ones.
So tickets are read once, however many periods are asked for and however late some arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import parse_issue_date

#: Logarithm of a sketch's registers: a standard error of 0.8 % at 8 KB a day.
PRECISION = 14


def summarize_days(records: DataFrame) -> DataFrame:
    """``issued_on, plates``: the sketch of each issue day's plates.  Records without a valid
    date or a plate are left out."""
    return (
        records.select(parse_issue_date(F.col("issue_date")).alias("issued_on"), "plate_id")
        .filter("issued_on IS NOT NULL AND plate_id IS NOT NULL")
        .groupBy("issued_on")
        .agg(F.hll_sketch_agg("plate_id", PRECISION).alias("plates"))
    )


def merge_summaries(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """One summary per day from those ``stored`` and those of newly ``arrived`` records.  Write
    the result to a new table; the stored one stays valid until readers have moved on."""
    both = stored.unionByName(arrived)
    return both.groupBy("issued_on").agg(F.hll_union_agg("plates").alias("plates"))


def rolling_distinct_plates(summaries: DataFrame, first: str, last: str, days: int = 30) -> DataFrame:
    """``day, plates`` for every day from ``first`` to ``last``: the estimated number of
    different plates on that day and the ``days - 1`` before it, 0 where there are none.

    The window sees one row per calendar day of the period, not per ticket.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    calendar = summaries.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(start, days - 1), end)).alias("day")
    )
    stored = summaries.filter(F.col("issued_on").between(F.date_sub(start, days - 1), end))
    known = calendar.join(stored, F.col("day") == F.col("issued_on"), "left")
    period = Window.orderBy("day").rowsBetween(1 - days, 0)
    merged = known.select("day", F.hll_union_agg("plates").over(period).alias("merged"))
    return merged.filter(F.col("day") >= start).select(
        "day", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("double").alias("plates")
    )
