"""Edge cases of the parsers and the small operators, on rows built by the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curbside.functions import (
    age_at_issue,
    age_from_fixed_year,
    clock_hour,
    day_index,
    expiry_as_written,
    parse_compact_date,
    parse_issue_date,
    replace_sentinel,
    weekday_name,
)
from curbside.operators.aggregate import group_count, percent_where, share_of_top_k, top_k
from curbside.operators.indexing import frequency_index


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_issue_date(spark):
    got = _one(
        spark,
        ["07/04/2021", "7/4/2021", "07/04/2021 12:00:00 AM", "02/30/2021", "2021-07-04", None, "7/04/20211", "123/04/2021"],
        "s string",
        parse_issue_date,
    )
    d = dt.date(2021, 7, 4)
    assert got == [d, d, d, None, None, None, d, None]


def test_compact_and_as_written_expiry(spark):
    values = [20210815, 20210231, 0, 88880088, 20211399, 2021081, None, 88888888]
    assert _one(spark, values, "v int", parse_compact_date) == [
        dt.date(2021, 8, 15), None, None, None, None, None, None, None
    ]
    assert _one(spark, values, "v int", expiry_as_written) == [
        dt.date(2021, 1, 15), dt.date(2021, 1, 31), None, None, None, None, None, None
    ]


def test_clock_hour(spark):
    good = ["1200A", "0143A", "1230P", "0143P", "1159P"]
    bad = ["0030A", "1330P", "0860A", "0843", "843A", "08.3A", "0143p", "0143P\n", None]
    assert _one(spark, good, "s string", clock_hour) == [0, 1, 12, 13, 23]
    assert _one(spark, bad, "s string", clock_hour) == [None] * len(bad)


def test_weekday(spark):
    days = [dt.date(2021, 7, 5) + dt.timedelta(days=i) for i in range(7)]
    assert _one(spark, days, "d date", weekday_name) == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    assert _one(spark, days, "d date", day_index) == [1, 2, 3, 4, 5, 6, 7]


def test_vehicle_ages(spark):
    df = spark.createDataFrame([(0,), (2015,), (2025,), (None,)], "y int")
    assert [r[0] for r in df.select(age_from_fixed_year(F.col("y"))).collect()] == [0, 8, -2, None]
    assert [r[0] for r in df.select(age_at_issue(F.lit(2021), F.col("y"))).collect()] == [None, 6, -4, None]


def test_counts_and_shares(spark):
    df = spark.createDataFrame([("g", 1), ("g", None), ("g", 3)], "k string, id int")
    assert group_count(df, ["k"]).first().n == 3
    assert group_count(df, ["k"], counted="id").first().n == 2
    # expiry before, on and after the issue date, and one NULL expiry: 25%
    rows = [(dt.date(2021, 1, 1), dt.date(2021, 2, 1)), (dt.date(2021, 2, 1), dt.date(2021, 2, 1)),
            (dt.date(2021, 3, 1), dt.date(2021, 2, 1)), (None, dt.date(2021, 2, 1))]
    e = spark.createDataFrame(rows, "expires_on date, issued_on date")
    assert percent_where(e, F.col("expires_on") < F.col("issued_on")).first().pct_expired == 25.0
    counts = [("a",)] * 6 + [("b",)] * 2 + [("c",), ("d",)]
    s = share_of_top_k(spark.createDataFrame(counts, "k string"), ["k"], 2).orderBy("rank").collect()
    assert [(r.k, r.pct_of_top) for r in s] == [("a", 75.0), ("b", 25.0)]


def test_top_k_ties_break_by_key_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "k string")
    assert [r.k for r in top_k(df, ["k"], 2).orderBy("rank").collect()] == ["a", "b"]


def test_frequency_index_ties_by_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {r.value: r.idx for r in frequency_index(df, "v").collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_frequency_index_spans_many_partitions(spark):
    rows = [(f"v{i:05d}",) for i in range(3000) for _ in range(1 + (i % 3))]
    df = spark.createDataFrame(rows, "v string").repartition(7)
    got = frequency_index(df, "v").collect()
    idx = sorted(r.idx for r in got)
    assert idx == list(range(3000))
    ordered = sorted(got, key=lambda r: r.idx)
    keys = [(-r.n, r.value) for r in ordered]
    assert keys == sorted(keys)


def test_sentinel_years_are_replaced(spark):
    assert _one(spark, [0, 2015, None], "y int", lambda y: replace_sentinel(y, 0, 2023)) == [2023, 2015, None]


def test_command_line_lists_every_job():
    from curbside.__main__ import available

    names = available()
    assert "parse_tickets" in names and "expired_share" in names and "compare_county_classifiers" in names
    assert all(not n.startswith("_") for n in names)
