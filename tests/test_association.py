"""Association of categorical columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import association
from curbside.plans.association import CATEGORY_ASSOCIATION_MATRIX_SQL, category_association_matrix
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, run_duckdb


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matrix_matches_duckdb(spark, folder):
    d = data_dir(folder)
    assert_same_rows(jobs.category_association_matrix(spark, d), run_duckdb(CATEGORY_ASSOCIATION_MATRIX_SQL, d))


def test_hand_worked_pairs_and_renaming(spark):
    rows = [("x", "1", "k", None), ("x", "1", "k", None), ("y", "2", "k", "a"), ("y", "2", "k", None)]
    df = spark.createDataFrame(rows, "a string, b string, constant string, rare string")
    columns = df.columns
    found = category_association_matrix(df, columns)
    got = {(r.col_a, r.col_b): (r.n, r.v) for r in found.collect()}
    # f = 1, less 1/3 for chance, over 1 - 1/3
    assert got["a", "b"] == (4, pytest.approx(1.0))
    assert got["a", "constant"] == (4, None)
    assert got["a", "rare"] == (1, None)
    renamed = df.withColumn("a", F.translate("a", "xy", "ba"))
    assert rows_of(category_association_matrix(renamed, columns).collect()) == rows_of(found.collect())
    empty = category_association_matrix(df.limit(0), columns).collect()
    assert len(empty) == 6 and all((r.n, r.v) == (0, None) for r in empty)


def test_value_pairs_are_counted_in_more_parts_for_more_records(spark, monkeypatch):
    monkeypatch.setattr(association, "PART_RECORDS", 10)
    parts, write = {}, association.stage

    def stage(df, name):
        parts[name] = spark.conf.get("spark.sql.shuffle.partitions")
        return write(df, name)

    monkeypatch.setattr(association, "stage", stage)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    df = spark.range(300).selectExpr("string(id) AS a", "string(id % 7) AS b")
    assert [r.n for r in category_association_matrix(df, ["a", "b"]).collect()] == [300]
    assert set(parts.values()) == {"30"} and spark.conf.get("spark.sql.shuffle.partitions") == before
