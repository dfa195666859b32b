"""Approximate summaries with stated error bounds.

* distinct plates per year: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation of 1%, so the 5% bound holds at five standard deviations;
* leading streets: heavy hitters with at least a given share of all tickets; counts are
  exact, from map-side partial aggregation, so the estimate error is 0;
* vehicle-age quantiles: Greenwald-Khanna sketches (``percentile_approx``) with accuracy
  10,000, a rank error of at most 0.01% of each year's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import age_from_fixed_year


def approx_distinct_plates_by_year(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    return tickets.groupBy("year").agg(
        F.approx_count_distinct("plate_id", rsd).cast("double").alias("distinct_plates")
    )


def approx_top_streets(tickets: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Streets holding at least ``min_share`` of all tickets (NULL street left out)."""
    total = tickets.agg(F.count(F.lit(1))).scalar()
    counts = (
        tickets.filter(F.col("street_name").isNotNull())
        .groupBy("street_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.filter(F.col("n") >= F.lit(min_share) * total).select(
        "street_name", F.col("n").cast("double").alias("n_est")
    )


def approx_vehicle_age_quantiles(
    tickets: DataFrame, as_of: int = 2023, accuracy: int = 10_000
) -> DataFrame:
    age = age_from_fixed_year(F.col("vehicle_year"), as_of)
    q = F.percentile_approx(age, [0.5, 0.9], accuracy)
    return (
        tickets.withColumn("vehicle_age", age)
        .filter(F.col("vehicle_age").isNotNull())
        .groupBy("year")
        .agg(q.alias("q"))
        .select("year", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )
