"""Ticket reports against their DuckDB statements, on generated and on odd tables."""

from __future__ import annotations

import pytest

from curbside import jobs
from curbside.plans import reports, tickets
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

CASES = {
    "parse_tickets": (
        lambda s, d: tickets.parse_tickets(
            s.read.parquet(f"{d}/summonses.parquet")
        ).select(*tickets.PARSED_COLUMNS),
        tickets.PARSE_TICKETS_SQL,
    ),
    "expired_share": (jobs.expired_share, reports.EXPIRED_SHARE_SQL),
    "expired_share_as_written": (jobs.expired_share_as_written, reports.EXPIRED_SHARE_AS_WRITTEN_SQL),
    "expired_share_by_state": (jobs.expired_share_by_state, reports.EXPIRED_SHARE_BY_STATE_SQL),
    "top_plate_types": (jobs.top_plate_types, reports.TOP_PLATE_TYPES_SQL),
    "top_vehicle_makes": (jobs.top_vehicle_makes, reports.TOP_VEHICLE_MAKES_SQL),
    "top_violation_codes": (jobs.top_violation_codes, reports.TOP_VIOLATION_CODES_SQL),
    "top_body_types": (jobs.top_body_types, reports.TOP_BODY_TYPES_SQL),
    "top_streets_by_year": (jobs.top_streets_by_year, reports.TOP_STREETS_BY_YEAR_SQL),
    "top_issuers": (jobs.top_issuers, reports.TOP_ISSUERS_SQL),
    "top_plates": (jobs.top_plates, reports.TOP_PLATES_SQL),
    "top_code_body_state": (jobs.top_code_body_state, reports.TOP_CODE_BODY_STATE_SQL),
    "top_make_code": (jobs.top_make_code, reports.TOP_MAKE_CODE_SQL),
    "top_agencies": (jobs.top_agencies, reports.TOP_AGENCIES_SQL),
    "top_streets": (jobs.top_streets, reports.TOP_STREETS_SQL),
    "vehicle_age_counts": (jobs.vehicle_age_counts, reports.VEHICLE_AGE_COUNTS_SQL),
    "state_share": (jobs.state_share, reports.STATE_SHARE_SQL),
    "top_descriptions": (jobs.top_descriptions, reports.TOP_DESCRIPTIONS_SQL),
    "top_descriptions_sample": (jobs.top_descriptions_sample, reports.TOP_DESCRIPTIONS_SAMPLE_SQL),
    "street_code_counts": (jobs.street_code_counts, reports.STREET_CODE_COUNTS_SQL),
    "precinct_counts": (jobs.precinct_counts, reports.PRECINCT_COUNTS_SQL),
    "monthly_code_counts": (jobs.monthly_code_counts, reports.MONTHLY_CODE_COUNTS_SQL),
    "weekday_profile": (jobs.weekday_profile, reports.WEEKDAY_PROFILE_SQL),
    "weekday_hour_profile": (jobs.weekday_hour_profile, reports.WEEKDAY_HOUR_PROFILE_SQL),
    "monthly_profile": (jobs.monthly_profile, reports.MONTHLY_PROFILE_SQL),
    "hourly_profile": (jobs.hourly_profile, reports.HOURLY_PROFILE_SQL),
    "daily_counts": (jobs.daily_counts, reports.DAILY_COUNTS_SQL),
    "vehicle_age_at_issue": (jobs.vehicle_age_at_issue, reports.VEHICLE_AGE_AT_ISSUE_SQL),
    "tickets_per_plate_histogram": (jobs.tickets_per_plate_histogram, reports.TICKETS_PER_PLATE_HISTOGRAM_SQL),
    "year_over_year_code_change": (jobs.year_over_year_code_change, reports.YEAR_OVER_YEAR_CODE_CHANGE_SQL),
    "holiday_counts": (jobs.holiday_counts, reports.HOLIDAY_COUNTS_SQL),
    "holiday_counts_as_written": (jobs.holiday_counts_as_written, reports.HOLIDAY_COUNTS_AS_WRITTEN_SQL),
    "holiday_daily_average": (jobs.holiday_daily_average, reports.HOLIDAY_DAILY_AVERAGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_duckdb(sql, d))
