"""Physical plan checks: the shapes that keep the reports cheap on large tables."""

from __future__ import annotations

import pytest

from curbside import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "expired_share",
    "top_plate_types",
    "top_agencies",
    "state_share",
    "holiday_counts",
    "holiday_daily_average",
    "weekday_profile",
    "year_over_year_code_change",
    "top_descriptions",
    "clean_county_labels",
    "county_rule_comparison",
    "duplicate_summonses",
    "validate_tickets",
    "column_null_profile",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_and_no_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_holiday_calendar_is_broadcast(spark):
    plan = _plan(jobs.holiday_counts(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_per_year_top_k_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_plate_types(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_overall_top_k_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in _plan(jobs.top_agencies(spark, data_dir("sf0.001")))


def test_export_filter_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.top_descriptions(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(fiscal_year), EqualTo(fiscal_year,2023)" in scan
    assert "ReadSchema: struct<summons_number:bigint,violation_description:string,fiscal_year:int>" in scan
