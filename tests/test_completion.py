"""Tickets completed with recorded or predicted counties."""

from __future__ import annotations

from curbside import jobs
from curbside.plans.completion import complete_counties, fit_county_model
from curbside.sources import tables
from tests.conftest import data_dir

TICKETS = (
    "summons_number long, violation_county string, day_of_week string, hour int, "
    "issuer_precinct int, issuing_agency string, violation_code int"
)


def test_every_ticket_gets_the_recorded_or_a_predicted_county(spark):
    d = data_dir("sf0.01")
    done = jobs.complete_ticket_counties(spark, d)
    assert done.columns == ["summons_number", "violation_county", "recorded_county", "source", "county"]
    assert done.count() == jobs.parse_tickets_job(spark, d).count()
    recorded = done.filter("source = 'recorded'")
    assert recorded.filter("NOT county <=> recorded_county").isEmpty()
    labels = jobs.clean_county_labels(spark, d)
    assert recorded.select("summons_number", "violation_county", "county").exceptAll(labels).isEmpty()
    assert recorded.count() == labels.count()
    counties = {r[0] for r in jobs.county_training_set(spark, d).select("county").distinct().collect()}
    predicted = {r[0] for r in done.filter("source = 'predicted'").select("county").distinct().collect()}
    assert predicted and predicted <= counties
    assert done.filter("source = 'unknown' AND county IS NOT NULL").isEmpty()


def test_one_county_empty_agency_and_no_training_rows(spark):
    rules = tables.county_rules(spark, data_dir("sf0.001"))
    tickets = spark.createDataFrame(
        [(1, "K", "Mon", 1, 70, "", 21), (2, None, "Mon", 1, 70, "", 21), (3, None, None, 1, 70, "", 21)], TICKETS
    )
    training = tickets.filter("violation_county = 'K'").selectExpr("*", "'K' AS county", "0 AS target")
    for rows, guess in ((training, "K"), (training.limit(0), None)):
        done = complete_counties(tickets, rules, fit_county_model(rows))
        got = {r.summons_number: (r.source, r.county) for r in done.collect()}
        assert got == {1: ("recorded", "K"), 2: ("predicted", guess), 3: ("unknown", None)}
