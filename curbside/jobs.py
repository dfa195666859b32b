"""One entry point per published query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding ``summonses.parquet``, ``holidays.parquet`` and
``county_rules.parquet``.  Jobs that write tables or keep streaming progress put them
in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.materialize import stage, write_table
from curbside.plans import (
    annual,
    approx,
    association,
    completion,
    correlation,
    county,
    enforcement,
    forecast,
    models,
    patterns,
    plate_counts,
    quality,
    reports,
    totals,
    tuning,
)
from curbside.plans.tickets import PARSED_COLUMNS, parse_tickets, write_tickets
from curbside.sources import tables
from curbside.workspace import new_run_dir


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_tickets(tables.summonses(spark, tables_dir))


# ---------------------------------------------------------------- parsing


def parse_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and filter the raw records, write the tickets table partitioned by year, and
    return the parsed columns read back from it."""
    written = write_tickets(_tickets(spark, tables_dir), new_run_dir(spark, "tickets"))
    return written.select(*PARSED_COLUMNS)


# ---------------------------------------------------------------- reports


def expired_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expired_share(_tickets(spark, tables_dir))


def expired_share_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expired_share_as_written(_tickets(spark, tables_dir))


def expired_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expired_share_by_state(_tickets(spark, tables_dir))


def top_plate_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_plate_types(_tickets(spark, tables_dir))


def top_vehicle_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_vehicle_makes(_tickets(spark, tables_dir))


def top_violation_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_violation_codes(_tickets(spark, tables_dir))


def top_body_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_body_types(_tickets(spark, tables_dir))


def top_streets_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_streets_by_year(_tickets(spark, tables_dir))


def top_issuers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_issuers(_tickets(spark, tables_dir))


def top_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_plates(_tickets(spark, tables_dir))


def top_code_body_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_code_body_state(_tickets(spark, tables_dir))


def top_make_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_make_code(_tickets(spark, tables_dir))


def top_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_agencies(_tickets(spark, tables_dir))


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_streets(_tickets(spark, tables_dir))


def vehicle_age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_age_counts(_tickets(spark, tables_dir))


def state_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.state_share(_tickets(spark, tables_dir))


def top_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_descriptions(tables.summonses(spark, tables_dir))


def top_descriptions_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_descriptions(tables.summonses(spark, tables_dir), sample=100_000)


def street_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.street_code_counts(_tickets(spark, tables_dir))


def precinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.precinct_counts(_tickets(spark, tables_dir))


def monthly_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_code_counts(_tickets(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_profile(_tickets(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_tickets(spark, tables_dir))


def monthly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_profile(_tickets(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_profile(_tickets(spark, tables_dir))


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_counts(_tickets(spark, tables_dir))


def vehicle_age_at_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vehicle_age_at_issue(_tickets(spark, tables_dir))


def tickets_per_plate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tickets_per_plate_histogram(_tickets(spark, tables_dir))


def year_over_year_code_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_over_year_code_change(_tickets(spark, tables_dir))


def holiday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_counts(
        _tickets(spark, tables_dir), tables.holidays(spark, tables_dir, "corrected")
    )


def holiday_counts_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_counts(
        _tickets(spark, tables_dir), tables.holidays(spark, tables_dir, "as_written")
    )


def holiday_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.holiday_daily_average(
        _tickets(spark, tables_dir), tables.holidays(spark, tables_dir, "corrected")
    )


# ---------------------------------------------------------------- county


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county.county_training_set(
        _tickets(spark, tables_dir), tables.county_rules(spark, tables_dir)
    )


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded county rows, written under the run folder and read back."""
    encoded = models.encode_features(models.with_split(_training(spark, tables_dir)))
    return models.materialize_features(encoded, new_run_dir(spark, "county_features"))


def county_model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each encoded feature in the tree models that predict the county."""
    rows = models.with_split(_training(spark, tables_dir))
    encoding = models.fit_encoding(rows)
    features = models.materialize_features(
        models.encode_features(rows, encoding), new_run_dir(spark, "county_features")
    )
    return models.feature_importance(features, models.feature_names(encoding))


def county_model_temporal_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four county models fitted on 2020-2021 tickets and scored on 2022 tickets,
    with the majority-class baseline, to see whether they carry across years."""
    training = county.county_training_set(
        _tickets(spark, tables_dir), tables.county_rules(spark, tables_dir), carry=("year",)
    )
    return models.temporal_holdout(training, test_years=(2022,))


def clean_county_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county.clean_county_labels(
        _tickets(spark, tables_dir), tables.county_rules(spark, tables_dir)
    )


def county_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county.county_rule_comparison(
        _tickets(spark, tables_dir), tables.county_rules(spark, tables_dir)
    )


def precinct_county_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county.precinct_county_mode(
        _tickets(spark, tables_dir), tables.county_rules(spark, tables_dir)
    )


def county_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _training(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.train_test_split(_training(spark, tables_dir))


def county_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def county_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = _training(spark, tables_dir)
    return models.class_balance(models.with_split(training), training)


def naive_bayes_county_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.naive_bayes_parameters(_features(spark, tables_dir))


def random_forest_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.single_model_predictions(_features(spark, tables_dir), "random_forest")


def decision_tree_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.single_model_predictions(_features(spark, tables_dir), "decision_tree")


def naive_bayes_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.single_model_predictions(_features(spark, tables_dir), "naive_bayes")


def gbt_one_vs_rest_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.single_model_predictions(_features(spark, tables_dir), "one_vs_rest_gbt")


def _prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions = models.predict(_features(spark, tables_dir), list(models.MODEL_COLUMNS))
    return write_table(predictions, new_run_dir(spark, "county_predictions"))


def county_prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prediction_table(spark, tables_dir)


def county_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.confusion_matrix(_prediction_table(spark, tables_dir))


def compare_county_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole county job: clean, label, split, encode, fit four models, write the
    side-by-side prediction table and report each model's test accuracy."""
    return models.accuracies(_prediction_table(spark, tables_dir))


def tune_county_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose the county forest's settings by cross-validation; the chosen forest is saved in
    the run's folder."""
    return tuning.tune_county_model(_features(spark, tables_dir), new_run_dir(spark, "tuned_county_model"))


def complete_ticket_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a county model, then write all tickets with a county: the recorded one
    where it is usable, else a predicted one."""
    run = new_run_dir(spark, "completed_counties")
    rules = tables.county_rules(spark, tables_dir)
    tickets = stage(_tickets(spark, tables_dir).select(*completion.TICKET_COLUMNS), "ticket_counties")
    model = completion.fit_county_model(county.county_training_set(tickets, rules))
    if model:
        model.save(os.path.join(run, "model"))
    return write_table(completion.complete_counties(tickets, rules, model), os.path.join(run, "tickets"))


# ---------------------------------------------------------------- data quality


def validate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine records failing a parse check (one row per failed check) and pass the
    others on unchanged; returns the quarantine table."""
    out = quality.validate(
        tables.summonses(spark, tables_dir), new_run_dir(spark, "validated_tickets")
    )
    return out.select("summons_number", "fiscal_year", "received_at", "rule")


def duplicate_summonses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_summonses(tables.summonses(spark, tables_dir))


def latest_ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all records into a new current-tickets table and return it.  Later
    arrivals are applied with ``quality.upsert_latest`` on the same folder and give
    the same table as a full run."""
    records = tables.summonses(spark, tables_dir)
    current = quality.upsert_latest(records, new_run_dir(spark, "current_tickets"))
    return current.select(*records.columns, "versions")


def export_year_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.export_year_crosstab(tables.summonses(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_null_profile(tables.summonses(spark, tables_dir))


def category_index_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_index_dictionary(tables.summonses(spark, tables_dir))


# ---------------------------------------------------------------- statistics


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(tables.summonses(spark, tables_dir))


def category_association_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return association.category_association_matrix(tables.summonses(spark, tables_dir))


def approx_distinct_plates_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_plates_by_year(_tickets(spark, tables_dir))


def approx_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_streets(_tickets(spark, tables_dir))


def approx_vehicle_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_vehicle_age_quantiles(_tickets(spark, tables_dir))


# ---------------------------------------------------------------- batch of reports


def annual_ticket_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seventeen yearly reports in one batch, each written as its own table."""
    return annual.run_annual_reports(
        tables.summonses(spark, tables_dir),
        tables.holidays(spark, tables_dir, "corrected"),
        new_run_dir(spark, "annual_reports"),
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_profile(tables.summonses(spark, tables_dir))


def restatement_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.restatement_field_changes(tables.summonses(spark, tables_dir))


# ---------------------------------------------------------------- enforcement


def plates_ticketed_every_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.plates_ticketed_every_year(_tickets(spark, tables_dir))


def fines_by_precinct_and_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    schedule = tables.read_table(spark, tables_dir, "fine_schedule")
    return enforcement.fines_by_precinct_and_code(tables.summonses(spark, tables_dir), schedule)


def standardize_street_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.standardize_street_names(_tickets(spark, tables_dir))


def plate_ticket_sprees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enforcement.plate_ticket_sprees(tables.summonses(spark, tables_dir))


def plates_over_fine_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    schedule = tables.read_table(spark, tables_dir, "fine_schedule")
    return enforcement.plates_over_fine_limit(tables.summonses(spark, tables_dir), schedule)


def suggest_street_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.suggest_street_corrections(_tickets(spark, tables_dir))


def forecast_precinct_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tickets of each precinct in the last four weeks of 2022, forecast from before."""
    return forecast.forecast_precinct_tickets(_tickets(spark, tables_dir), tables.holidays(spark, tables_dir))


# ---------------------------------------------------------------- totals and patterns


def ticket_totals_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.ticket_totals_with_subtotals(
        _tickets(spark, tables_dir), tables.county_rules(spark, tables_dir)
    )


def fiscal_year_export_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.fiscal_year_export_drift(tables.summonses(spark, tables_dir))


def ticket_attribute_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.ticket_attribute_rules(_tickets(spark, tables_dir))


def rolling_distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different plates in the 30 days up to each day of 2020-2022.  The daily summaries of the
    older exports are stored first, and those of the newest export merged into them."""
    records = tables.summonses(spark, tables_dir)
    newest = records.agg(F.max("fiscal_year")).first()[0]
    is_newest = F.col("fiscal_year") == F.lit(newest)
    stored = stage(plate_counts.summarize_days(records.filter(~is_newest)), "day_summaries")
    arrived = plate_counts.summarize_days(records.filter(is_newest))
    current = stage(plate_counts.merge_summaries(stored, arrived), "day_summaries")
    return plate_counts.rolling_distinct_plates(current, "2020-01-01", "2022-12-31")
