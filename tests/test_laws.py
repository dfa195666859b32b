"""Invariants every run must keep, checked on the odd tables (NULLs, repeats)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans.tickets import parse_tickets
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd")
    tickets = parse_tickets(spark.read.parquet(f"{d}/summonses.parquet"))
    per_year = {r.year: r["count"] for r in tickets.groupBy("year").count().collect()}
    return d, tickets, per_year


def test_group_counts_add_up_to_the_tickets(spark, odd):
    d, tickets, per_year = odd
    total = sum(per_year.values())
    assert jobs.street_code_counts(spark, d).agg(F.sum("n")).first()[0] == total
    weekday = {r.year: r.n for r in jobs.weekday_profile(spark, d).groupBy("year").agg(F.sum("n").alias("n")).collect()}
    assert weekday == per_year
    assert jobs.daily_counts(spark, d).agg(F.sum("n")).first()[0] == total


def test_plate_histogram_law(spark, odd):
    d, tickets, _ = odd
    with_plate = {r.year: r["count"] for r in tickets.filter("plate_id IS NOT NULL").groupBy("year").count().collect()}
    hist = jobs.tickets_per_plate_histogram(spark, d)
    got = {r.year: r.s for r in hist.groupBy("year").agg(F.sum(F.col("tickets") * F.col("plates")).alias("s")).collect()}
    assert got == with_plate


def test_shares_sum_to_one_hundred_and_one(spark, odd):
    d, _, _ = odd
    for r in jobs.state_share(spark, d).groupBy("year").agg(F.sum("pct_of_top").alias("s")).collect():
        assert abs(r.s - 100.0) < 1e-9
    for r in jobs.county_class_balance(spark, d).groupBy("split").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9


def test_kept_groups_never_below_left_out_ones(spark, odd):
    d, tickets, _ = odd
    top = jobs.top_streets_by_year(spark, d)
    all_counts = tickets.groupBy("year", "street_name").agg(F.count("*").alias("n"))
    for year in [r.year for r in top.select("year").distinct().collect()]:
        kept = top.filter(F.col("year") == year)
        lowest_kept = kept.agg(F.min("n")).first()[0]
        kept_names = {r.street_name for r in kept.collect()}
        left = [r.n for r in all_counts.filter(F.col("year") == year).collect()
                if r.street_name not in kept_names]
        assert all(n <= lowest_kept for n in left)
        assert sorted(r.rank for r in kept.collect()) == list(range(1, kept.count() + 1))
