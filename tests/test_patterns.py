"""Rules, street corrections, sprees, fine totals, subtotals and export drift."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import enforcement, forecast, patterns, plate_counts, totals
from curbside.sources.tables import holiday_calendar
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

STATED = {
    jobs.plate_ticket_sprees: enforcement.PLATE_TICKET_SPREES_SQL,
    jobs.plates_over_fine_limit: enforcement.PLATES_OVER_FINE_LIMIT_SQL,
    jobs.suggest_street_corrections: patterns.SUGGEST_STREET_CORRECTIONS_SQL,
    jobs.ticket_attribute_rules: patterns.TICKET_ATTRIBUTE_RULES_SQL,
    jobs.ticket_totals_with_subtotals: totals.TICKET_TOTALS_WITH_SUBTOTALS_SQL,
    jobs.fiscal_year_export_drift: totals.FISCAL_YEAR_EXPORT_DRIFT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", STATED, ids=lambda job: job.__name__)
def test_job_equals_its_statement(spark, job, folder):
    tables = data_dir(folder)
    assert_same_rows(job(spark, tables), run_duckdb(STATED[job], tables))


def test_street_corrections_need_one_long_word_within_two_edits(spark):
    names = ["BROADWAY"] * 5 + ["BROADWY", "BRAODWAY", "BRODWY ", "MAIN ST", "MAIM ST", "W 125 ST", "W 126 ST"]
    long = "A" * 30 + "BCDEFGHIJKLMNOPQRST"
    names += [long] * 3 + [long[2:], long[:10] + "x" + long[10:]] + ["EAST BROADWAY"] * 2 + ["EAST BROADWAX", "WEST BROADWAX"]
    tickets = spark.createDataFrame([(name,) for name in names], "street_name string")
    found = {r.street: (r.correction, r.edits) for r in patterns.suggest_street_corrections(tickets).collect()}
    assert found == {
        "BROADWY": ("BROADWAY", 1),
        "BRAODWAY": ("BROADWAY", 2),
        "BRODWY": ("BROADWAY", 2),
        long[2:]: (long, 2),
        (long[:10] + "X" + long[10:]): (long, 1),
        "EAST BROADWAX": ("EAST BROADWAY", 1),
    }


def test_rolling_plates_stay_close_to_the_exact_number_when_summaries_are_merged(spark):
    day = F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 60).cast("int"))
    records = spark.range(200_000).select(
        F.date_format(day, "MM/dd/yyyy").alias("issue_date"),
        F.concat(F.lit("P"), F.pmod(F.hash("id"), F.lit(60_000))).alias("plate_id"),
        "id",
    )
    parts = [plate_counts.summarize_days(records.filter(F.col("id") % 3 == i)) for i in range(3)]
    stored = plate_counts.merge_summaries(plate_counts.merge_summaries(parts[0], parts[1]), parts[2])
    found = plate_counts.rolling_distinct_plates(stored, "2021-01-01", "2021-04-15")
    exact = records.join(
        found.select("day"), F.to_date("issue_date", "MM/dd/yyyy").between(F.date_sub("day", 29), F.col("day"))
    )
    exact = {r.day: r.n for r in exact.groupBy("day").agg(F.countDistinct("plate_id").alias("n")).collect()}
    rows = found.collect()
    assert len(rows) == 105 and min(r.plates for r in rows) == 0
    assert all(abs(r.plates - exact.get(r.day, 0)) <= 0.05 * exact.get(r.day, 0) for r in rows)


def test_forecast_beats_the_last_week_and_ignores_later_tickets(spark):
    tables = data_dir("sf0.01")
    tickets = jobs.parse_tickets(spark.read.parquet(f"{tables}/summonses.parquet"))
    calendar = holiday_calendar(spark, ["2022-12-26", dt.date(2021, 12, 25), "2022-12-26"])
    assert calendar.count() == 2
    rows = forecast.forecast_precinct_tickets(tickets, calendar).collect()
    week = tickets.filter("issued_on BETWEEN '2022-11-27' AND '2022-12-03'")
    last = {(r[0], r[1].weekday()): r[2] for r in week.groupBy("violation_precinct", "issued_on").count().collect()}
    naive = sum((last.get((r.violation_precinct, r.issued_on.weekday()), 0) - r.actual) ** 2 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) < naive
    earlier = forecast.forecast_precinct_tickets(tickets.filter("issued_on < '2022-12-04'"), calendar).collect()
    assert {r[:2]: round(r.forecast, 9) for r in rows} == {r[:2]: round(r.forecast, 9) for r in earlier}
