"""Correlation matrix and approximate summaries."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.functions import age_from_fixed_year
from curbside.plans import correlation
from curbside.plans.correlation import pearson_matrix
from curbside.plans.tickets import parse_tickets
from tests.conftest import data_dir, run_duckdb


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlation_matches_duckdb(spark, folder):
    d = data_dir(folder)
    got = {(r.col_a, r.col_b): r.r for r in jobs.correlation_matrix(spark, d).collect()}
    cols, rows = run_duckdb(correlation.CORRELATION_MATRIX_SQL, d)
    want = {(a, b): r for a, b, r in rows}
    assert len(got) == 576 and set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert g is None, key
        else:
            assert g is not None and abs(g - w) < 1e-9, (key, g, w)
    for a in correlation.FEATURES:
        for b in correlation.FEATURES:
            assert got[(a, b)] == got[(b, a)] or (got[(a, b)] is not None and abs(got[(a, b)] - got[(b, a)]) < 1e-12)


def test_pearson_of_an_empty_table_is_one_for_a_column_with_itself(spark):
    empty = spark.createDataFrame([], "x double, y double")
    assert {tuple(r) for r in pearson_matrix(empty, ["x", "y"]).collect()} == {
        ("x", "x", 1.0), ("x", "y", None), ("y", "x", None), ("y", "y", 1.0)
    }


def test_pearson_matches_numpy_and_constant_gives_null(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 3 * x + rng.normal(size=200)
    big = 8e9 + rng.integers(0, 1000, size=200)
    rows = [(float(a), float(b), float(c), 5.0) for a, b, c in zip(x, y, big)]
    df = spark.createDataFrame(rows, "x double, y double, big double, k double")
    out = {(r.col_a, r.col_b): r.r for r in pearson_matrix(df, ["x", "y", "big", "k"]).collect()}
    expect = np.corrcoef(np.vstack([x, y, big]))
    names = ["x", "y", "big"]
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            assert abs(out[(a, b)] - expect[i, j]) < 1e-9
    assert out[("k", "x")] is None and out[("x", "k")] is None and out[("k", "k")] == 1


@pytest.fixture(scope="module")
def tickets(spark):
    return parse_tickets(spark.read.parquet(f"{data_dir('sf0.01')}/summonses.parquet"))


def test_distinct_plates_within_five_percent(spark, tickets):
    exact = {r.year: r.n for r in tickets.groupBy("year").agg(F.countDistinct("plate_id").alias("n")).collect()}
    est = {r.year: r.distinct_plates for r in jobs.approx_distinct_plates_by_year(spark, data_dir("sf0.01")).collect()}
    assert set(est) == set(exact)
    for y, n in exact.items():
        assert abs(est[y] - n) <= 0.05 * n


def test_top_streets_bounds(spark, tickets):
    total = tickets.count()
    exact = {r.street_name: r.n for r in tickets.filter("street_name IS NOT NULL").groupBy("street_name").agg(F.count("*").alias("n")).collect()}
    got = {r.street_name: r.n_est for r in jobs.approx_top_streets(spark, data_dir("sf0.01")).collect()}
    for s, c in exact.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.005 * total:
            assert s not in got
    for s, e in got.items():
        assert abs(e - exact[s]) <= 0.05 * exact[s]


def test_age_quantiles_within_rank_bound(spark, tickets):
    got = {r.year: (r.p50, r.p90) for r in jobs.approx_vehicle_age_quantiles(spark, data_dir("sf0.01")).collect()}
    ages = tickets.select("year", age_from_fixed_year(F.col("vehicle_year")).alias("a")).filter("a IS NOT NULL")
    for y in got:
        values = sorted(r.a for r in ages.filter(F.col("year") == y).collect())
        m = len(values)
        for q, v in zip((0.5, 0.9), got[y]):
            lo = np.searchsorted(values, v, side="left")
            hi = np.searchsorted(values, v, side="right")
            # some position of v in the sorted ages lies within 0.01 m of q m
            assert lo <= q * m + 0.01 * m and hi >= q * m - 0.01 * m, (y, q, v)
