"""Values and interruptions that real deliveries bring.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.operators.indexing import attach_index, frequency_index
from curbside.plans import enforcement, quality
from curbside.plans.tickets import PARSED_COLUMNS, parse_tickets
from curbside.sources.exports import ingest_exports
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("text", ['MAIN "A" ST', 'x"', "back\\slash\\", "two\nlines", "two\r\nlines", "", None, " a,b "])
def test_exports_keep_every_text(spark, tmp_path, text):
    out = spark.createDataFrame([("7", text, "K")], "`Summons Number` string, `Street Name` string, `Violation County` string")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.options(**options).csv(str(tmp_path / "csv"))
    row = ingest_exports(spark, {2021: str(tmp_path / "csv")}, str(tmp_path / "table")).collect()
    assert [(r.summons_number, r.street_name, r.violation_county) for r in row] == [(7, text, "K")]


def test_a_wide_dictionary_is_joined_in_one_scan(spark, tmp_path):
    rows = [("COMMON", i) for i in range(4000)] + [(f"P{i}", i) for i in range(300)] + [(None, 0)] * 50
    spark.createDataFrame(rows, "plate string, n int").write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    dictionary = frequency_index(table, "plate").withColumnRenamed("value", "plate")
    joined = attach_index(table, dictionary, "plate", "idx", 301, broadcast_limit=10, hot=1)
    assert _plan(joined).count(str(tmp_path)) == 1
    assert joined.count() == 4300 and joined.filter("plate = 'COMMON' AND idx <> 0").isEmpty()
    parts = joined.filter("idx = 0").groupBy(F.xxhash64("plate", "n") % 8).count().count()
    assert parts > 4


def test_versions_are_shuffled_once(spark):
    records = spark.read.parquet(data_dir("sf0.001") + "/summonses.parquet")
    assert _plan(quality.duplicate_summonses(records)).count("Exchange hashpartitioning") == 1
    assert _plan(quality.latest_ticket_versions(records)).count("Exchange hashpartitioning") == 1
    assert _plan(quality.restatement_field_changes(records)).count("Exchange hashpartitioning") == 2


def test_parsed_tickets_are_written_by_year(spark):
    tables = data_dir("sf0.001")
    found = jobs.parse_tickets_job(spark, tables)
    assert found.columns == PARSED_COLUMNS
    assert any("year=2021" in name for name in found.inputFiles())
    assert found.count() == parse_tickets(spark.read.parquet(f"{tables}/summonses.parquet")).count()


ENFORCEMENT = {
    "plates_ticketed_every_year": enforcement.PLATES_TICKETED_EVERY_YEAR_SQL,
    "fines_by_precinct_and_code": enforcement.FINES_BY_PRECINCT_AND_CODE_SQL,
    "standardize_street_names": enforcement.STANDARDIZE_STREET_NAMES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ENFORCEMENT))
def test_enforcement_jobs_match_duckdb(spark, name, folder):
    tables = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), run_duckdb(ENFORCEMENT[name], tables))
