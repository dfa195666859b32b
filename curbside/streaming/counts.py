"""Running ticket counts per issue hour and per issue day and precinct.

A record counts only when it arrives in time: at most 48 hours after the end of its
issue hour, or at most 7 days after the end of its issue day.  That test is made on
each record against its own ``received_at``, so the result does not depend on how
arrivals are cut into micro-batches.

The counts are a streaming aggregation in update mode (map-side partial counts, then
the state store).  Each micro-batch's updated counts are written to their own
``batch_id=<n>`` folder, replacing that folder if the batch is replayed after a
failure, so restarts never double count; the current count of a key is the largest it
has reached.  Each key also carries its latest arrival, so ``closed_counts`` can give
only the keys whose close time the arrivals have passed: their counts are final.
On a long-running stream the per-batch folders accumulate; readers that run often
should write ``current_counts`` to a table of their own now and then, or read only
the folders of recent batches together with such a snapshot.  The state holds one entry per hour (or per day and precinct), a key
space that grows with the calendar, not with the number of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import clock_hour, parse_issue_date
from curbside.streaming.source import arriving_records, run_available


def hourly_events(records: DataFrame, allowed_hours: int = 48) -> DataFrame:
    """Records with a parsed issue day and hour that arrived within ``allowed_hours``
    of the end of that hour."""
    issued = parse_issue_date(F.col("issue_date"))
    hour = clock_hour(F.col("violation_time"))
    hour_end = issued.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour + 1)
    deadline = hour_end + F.make_dt_interval(F.lit(0), F.lit(allowed_hours))
    return (
        records.select(
            issued.alias("issued_on"), hour.alias("hour"), F.col("received_at"), deadline.alias("_deadline")
        )
        .filter(F.col("issued_on").isNotNull() & F.col("hour").isNotNull())
        .filter(F.col("received_at") <= F.col("_deadline"))
        .drop("_deadline")
    )


def daily_precinct_events(records: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Records with a parsed issue day that arrived within ``allowed_days`` of the end
    of that day (the midnight after it)."""
    issued = parse_issue_date(F.col("issue_date"))
    deadline = F.date_add(issued, 1 + allowed_days).cast("timestamp_ntz")
    return (
        records.select(
            issued.alias("issued_on"), "violation_precinct", "received_at", deadline.alias("_deadline")
        )
        .filter(F.col("issued_on").isNotNull())
        .filter(F.col("received_at") <= F.col("_deadline"))
        .drop("_deadline")
    )


def _write_updates(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return write


def run_running_counts(
    events: DataFrame, keys: Sequence[str], out_path: str, checkpoint: str
) -> None:
    """Count ``events`` per ``keys`` and write every micro-batch's updated counts."""
    query = (
        events.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last_arrival"))
        .writeStream.outputMode("update")
        .foreachBatch(_write_updates(out_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def current_counts(spark: SparkSession, out_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest count of every key: counts only grow, so it is the largest written."""
    return spark.read.parquet(out_path).groupBy(*keys).agg(F.max("n").alias("n"))


def hour_close_time(allowed_hours: int = 48):
    """When an hour closes: its end plus the allowed lateness."""
    return F.col("issued_on").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.col("hour") + 1 + allowed_hours
    )


def day_close_time(allowed_days: int = 7):
    """When a day closes: the midnight after it plus the allowed lateness."""
    return F.date_add(F.col("issued_on"), 1 + allowed_days).cast("timestamp_ntz")


def closed_counts(spark: SparkSession, out_path: str, keys: Sequence[str], close_time) -> DataFrame:
    """Final counts only: keys whose close time is not after the latest arrival
    processed so far.  Arrivals come in ``received_at`` order and a record counts only
    before its key closes, so no later record can change these counts."""
    written = spark.read.parquet(out_path)
    clock = written.agg(F.max("last_arrival")).scalar()
    return (
        written.groupBy(*keys)
        .agg(F.max("n").alias("n"))
        .filter(close_time <= clock)
    )


def stream_hourly_counts(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    events = hourly_events(arriving_records(spark, source, max_files_per_trigger))
    run_running_counts(events, ["issued_on", "hour"], out_path, checkpoint)
    return current_counts(spark, out_path, ["issued_on", "hour"])


def stream_precinct_daily_counts(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    events = daily_precinct_events(arriving_records(spark, source, max_files_per_trigger))
    keys = ["issued_on", "violation_precinct"]
    run_running_counts(events, keys, out_path, checkpoint)
    return current_counts(spark, out_path, keys)


