"""Forecast daily tickets per precinct from recent weeks, weekdays and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.joins import join_small

#: Weeks that tell a precinct's level, and those that tell how weekdays and holidays differ.
LEVEL_WEEKS, PATTERN_WEEKS = 8, 104


def forecast_precinct_tickets(
    tickets: DataFrame, holidays: DataFrame, first: str = "2022-12-04", days: int = 28
) -> DataFrame:
    """``violation_precinct, issued_on, forecast, actual`` for every precinct with a ticket
    before ``first`` and each of the ``days`` from then on.

    The forecast is the precinct's daily mean of the last ``LEVEL_WEEKS`` weeks times the
    factor of the weekday, or of holidays, over all precincts: single precincts have too few
    tickets a day to show those by themselves.  Only tickets before ``first`` are used.
    """
    start = F.lit(first).cast("date")
    daily = (
        tickets.filter("violation_precinct IS NOT NULL")
        .groupBy("violation_precinct", "issued_on")
        .agg(F.count("*").alias("n"))
    )
    before = daily.filter(F.col("issued_on") < start)
    recent = F.col("issued_on") >= F.date_sub(start, 7 * LEVEL_WEEKS)
    levels = before.groupBy("violation_precinct").agg(
        (F.sum(F.when(recent, F.col("n")).otherwise(0)) / (7 * LEVEL_WEEKS)).alias("level")
    )
    # from here on one row per calendar day
    holiday = holidays.select(F.col("holiday").alias("issued_on"), F.lit(0).alias("_holiday")).distinct()
    kind = F.coalesce("_holiday", F.dayofweek("issued_on")).alias("kind")
    city = before.filter(F.col("issued_on") >= F.date_sub(start, 7 * PATTERN_WEEKS)).groupBy("issued_on").agg(
        F.sum("n").alias("n")
    )
    mean = city.agg(F.avg("n").alias("mean"))
    factors = (
        join_small(city, holiday, "issued_on", "left")
        .groupBy(kind)
        .agg(F.avg("n").alias("n"))
        .select("kind", (F.col("n") / mean.scalar()).alias("factor"))
    )
    ahead = levels.withColumn("issued_on", F.explode(F.sequence(start, F.date_add(start, days - 1))))
    planned = join_small(join_small(ahead, holiday, "issued_on", "left").withColumn("kind", kind), factors, "kind", "left")
    later = daily.filter(F.col("issued_on").between(start, F.date_add(start, days - 1)))
    return planned.join(later, ["violation_precinct", "issued_on"], "left").select(
        "violation_precinct",
        "issued_on",
        (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
        F.coalesce("n", F.lit(0)).cast("long").alias("actual"),
    )
