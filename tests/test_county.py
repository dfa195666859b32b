"""County cleaning, training rows, split, encoding and models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.functions.rules import Rule, apply_rules
from curbside.plans import county
from tests.conftest import data_dir


AS_WRITTEN = [
    Rule(1, "drop", "STX", None, True),
    Rule(2, "drop", "NULL", None, True),
    Rule(3, "replace", "King", "K", False),
    Rule(4, "replace", "Ks", "K", False),
    Rule(5, "replace", "QN", "Q", False),
    Rule(6, "replace", "QNS", "Q", False),
    Rule(7, "replace", "Rich", "R", False),
]
CORRECTED = [
    Rule(1, "drop", "STX", None, True),
    Rule(2, "drop", "NULL", None, True),
    Rule(3, "replace", "Kings", "K", True),
    Rule(4, "replace", "QN", "Q", True),
    Rule(5, "replace", "QNS", "Q", True),
    Rule(6, "replace", "Rich", "R", True),
]


def test_rules_in_step_order(spark):
    values = ["Kings", "QNS", "Richmond", "STX", "NULL", None, "ST", "QN", "Queens"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = df.select(
        "c",
        apply_rules(F.col("c"), AS_WRITTEN).alias("aw"),
        apply_rules(F.col("c"), CORRECTED).alias("co"),
    ).collect()
    out = {r.c: (r.aw, r.co) for r in got}
    # substring rules chain: Kings -> Ks -> K; QN runs before QNS, so QNS -> QS
    assert out["Kings"] == ("K", "K")
    assert out["QNS"] == ("QS", "Q")
    assert out["Richmond"] == ("Rmond", "Richmond")
    assert out["STX"] == (None, None)
    assert out["NULL"] == (None, None)
    assert out[None] == (None, None)
    assert out["ST"] == ("ST", "ST")
    assert out["Queens"] == ("Queens", "Queens")


def test_split_is_repeatable_and_near_80_percent(spark):
    d = data_dir("sf0.01")
    a = jobs.train_test_split(spark, d)
    b = jobs.train_test_split(spark, d).repartition(5)
    key = ["summons_number", "target", "split"]
    assert a.select(*key).exceptAll(b.select(*key)).count() == 0
    share = a.agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert 0.78 <= share <= 0.82
    # rows sharing a number share a part
    assert a.groupBy("summons_number").agg(F.countDistinct("split").alias("k")).filter("k > 1").count() == 0


@pytest.fixture(scope="module")
def prediction_table(spark):
    return jobs.county_prediction_table(spark, data_dir("sf0.01"))


def test_feature_importance_names_and_sums(spark):
    out = jobs.county_model_feature_importance(spark, data_dir("sf0.01"))
    rows = out.collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, []).append(r)
    assert set(by_model) == {"random_forest", "decision_tree", "one_vs_rest_gbt"}
    for model, rs in by_model.items():
        assert abs(sum(r.importance for r in rs) - 1.0) < 1e-9
        names = [r.name for r in sorted(rs, key=lambda r: r.feature)]
        assert names[-3:] == ["hour", "issuer_precinct", "violation_code"]
        assert names[0].startswith("day_of_week=")
    # the precinct carries the county, so it is the single most important feature
    tree = max(by_model["decision_tree"], key=lambda r: r.importance)
    assert tree.name == "issuer_precinct"


def test_repeated_rule_rows_run_once(spark):
    from curbside.functions.rules import load_rules

    # made-up rule table where a non-idempotent substring step is listed twice
    rows = [("p", 1, "replace", "QN", "Q", False), ("p", 1, "replace", "QN", "Q", False)]
    rules = spark.createDataFrame(
        rows, "preset string, step int, action string, pattern string, replacement string, whole_value boolean"
    )
    loaded = load_rules(rules, "p")
    assert len(loaded) == 1
    df = spark.createDataFrame([("QNN",)], "c string")
    assert df.select(apply_rules(F.col("c"), loaded)).first()[0] == "QN"


def test_temporal_holdout_scores_2022_with_models_fitted_on_earlier_years(spark):
    out = {r.model: r for r in jobs.county_model_temporal_holdout(spark, data_dir("sf0.01")).collect()}
    assert set(out) == {"RandomForestClassifier", "DecisionTreeClassifier", "NaiveBayes", "OneVsRest"}
    first = next(iter(out.values()))
    assert first.test_rows > 0 and 0 < first.majority_share <= 1
    assert all(0 <= r.accuracy <= 1 for r in out.values())
    assert out["DecisionTreeClassifier"].accuracy > first.majority_share


def test_county_jobs_return_one_prediction_per_test_row(spark):
    tables = data_dir("sf0.001")
    expected = jobs.train_test_split(spark, tables).filter("split = 'test'").count()
    for job in (jobs.random_forest_county, jobs.decision_tree_county, jobs.gbt_one_vs_rest_county):
        found = job(spark, tables)
        assert found.columns == ["summons_number", "target", "prediction"] and found.count() == expected
    sums = jobs.county_confusion_matrix(spark, tables).groupBy("model").agg(F.sum("n")).collect()
    assert len(sums) == 4 and all(total == expected for _, total in sums)
