"""Append arriving ticket records to the ticket table, exactly once.

The built-in file sink records every committed micro-batch in the table's
``_spark_metadata`` log, and the checkpoint records the source offsets; a restarted
query resumes after the last committed batch and readers of the table only see
committed files.  The table has few fiscal years, so records are written to their folders as they
come, without a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.materialize import unsorted_writes
from curbside.schema import TICKET_COLUMNS
from curbside.streaming.source import arriving_records, run_available


def stream_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every record that has arrived in ``source`` and return the ticket table."""
    with unsorted_writes(spark):
        query = (
            arriving_records(spark, source, max_files_per_trigger)
            .select(*TICKET_COLUMNS)
            .writeStream.format("parquet")
            .partitionBy("fiscal_year")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start(table_path)
        )
        run_available(query)
    return spark.read.parquet(table_path).select(*TICKET_COLUMNS)
