"""Price ticket records as they arrive, at the fine in force on their issue date.

The schedule is read anew for every micro-batch, so amounts added while the stream runs hold
for the records that arrive after them.  Each micro-batch writes a folder of its own and
replaces it when it is repeated after a stop, so no record is lost or priced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import parse_issue_date
from curbside.plans.enforcement import with_fines
from curbside.streaming.source import arriving_records, run_available

PRICED_COLUMNS = ["summons_number", "received_at", "issued_on", "violation_code", "fine_amount"]


def stream_ticket_fines(
    spark: SparkSession,
    source: str,
    schedule_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Price every record that has arrived in ``source`` and return the table of all priced
    records; ``fine_amount`` is NULL where the schedule has none."""

    def price(batch: DataFrame, batch_id: int) -> None:
        schedule = batch.sparkSession.read.parquet(schedule_path)
        priced = with_fines(batch, schedule).select(*PRICED_COLUMNS)
        priced.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    arrived = arriving_records(spark, source, max_files_per_trigger).select(
        "summons_number", "received_at", parse_issue_date(F.col("issue_date")).alias("issued_on"), "violation_code"
    )
    query = (
        arrived.writeStream.foreachBatch(price)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(table_path).select(*PRICED_COLUMNS)
