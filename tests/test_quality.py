"""Data-quality jobs against their DuckDB statements, and the incremental upsert."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import quality
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

CASES = {
    "validate_tickets": (jobs.validate_tickets, quality.VALIDATE_TICKETS_SQL),
    "duplicate_summonses": (jobs.duplicate_summonses, quality.DUPLICATE_SUMMONSES_SQL),
    "latest_ticket_versions": (jobs.latest_ticket_versions, quality.LATEST_TICKET_VERSIONS_SQL),
    "export_year_crosstab": (jobs.export_year_crosstab, quality.EXPORT_YEAR_CROSSTAB_SQL),
    "column_null_profile": (jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    "category_index_dictionary": (jobs.category_index_dictionary, quality.CATEGORY_INDEX_DICTIONARY_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
    "restatement_field_changes": (jobs.restatement_field_changes, quality.RESTATEMENT_FIELD_CHANGES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_quality_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_duckdb(sql, d))


def test_incremental_upsert_equals_full_run(spark):
    records = spark.read.parquet(f"{data_dir('odd')}/summonses.parquet")
    full = quality.latest_ticket_versions(records)
    table_dir = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    # arrivals in received_at order, in three uneven steps, one step applied twice
    steps = [
        records.filter(F.col("received_at") < "2020-01-01"),
        records.filter((F.col("received_at") >= "2020-01-01") & (F.col("received_at") < "2022-03-01")),
        records.filter(F.col("received_at") >= "2022-03-01"),
    ]
    current = None
    for i, step in enumerate(steps):
        current = quality.upsert_latest(step, table_dir, buckets=8)
        if i == 1:
            current = quality.upsert_latest(step, table_dir, buckets=8)
    cols = full.columns
    assert current.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(current.select(*cols)).count() == 0


def test_dictionary_indexes_are_dense(spark):
    d = jobs.category_index_dictionary(spark, data_dir("sf0.01"))
    gaps = d.groupBy("column_name").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.count("*").alias("k")
    ).filter("lo != 0 OR hi != k - 1")
    assert gaps.count() == 0


def test_validation_does_not_sort_records_into_folders(spark, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    def refuse(*_):
        raise AssertionError("a write that deals rows to folders sorts them first")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    # made-up records: one passes, one has neither a number nor a date
    columns = "summons_number long, issue_date string, violation_time string, vehicle_expiration_date int"
    records = spark.createDataFrame([(1, "07/04/2021", "0900A", 20220101), (None, "?", None, None)], columns)
    failed = quality.validate(records, str(tmp_path / "checked")).collect()
    assert sorted(r.rule for r in failed) == ["bad_issue_date", "missing_summons_number"]
    assert quality.passed_records(spark, str(tmp_path / "checked")).collect() == records.filter("summons_number = 1").collect()
