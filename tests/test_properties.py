"""Property checks of the ranking and encoding operators against brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbside.operators.aggregate import share_of_top_k, top_k
from curbside.operators.indexing import frequency_index

keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "é", "B"])), min_size=1, max_size=40)


def _expected_top(values, k):
    counts = Counter(values)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return order[:k]


@settings(max_examples=12, deadline=None)
@given(values=keys, k=st.integers(min_value=1, max_value=5))
def test_top_k_matches_brute_force(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "key string")
    got = [(r.key, r.n) for r in top_k(df, ["key"], k).orderBy("rank").collect()]
    assert got == _expected_top(values, k)
    shares = share_of_top_k(df, ["key"], k).agg(F.sum("pct_of_top")).first()[0]
    assert abs(shares - 100.0) < 1e-9


@settings(max_examples=8, deadline=None)
@given(values=keys)
def test_frequency_index_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.value: r.idx for r in frequency_index(df, "v").collect()}
    expect = [v for v, _ in _expected_top([v for v in values if v is not None], 1000)]
    assert got == {v: i for i, v in enumerate(expect)}


def test_attach_index_splits_hot_values_without_losing_rows(spark):
    from curbside.operators.indexing import attach_index, frequency_index

    # made-up plates: one placeholder holds most rows, the rest are rare
    rows = [("NOPLATE",)] * 300 + [(f"P{i}",) for i in range(200)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "plate string")
    dictionary = frequency_index(df, "plate").withColumnRenamed("value", "plate")
    whole = attach_index(df, dictionary, "plate", "idx", size=201, broadcast_limit=1000)
    split = attach_index(df, dictionary, "plate", "idx", size=201, broadcast_limit=10, hot=3)
    assert split.count() == whole.count() == 500
    assert sorted(split.collect()) == sorted(whole.collect())
    assert split.filter("plate = 'NOPLATE'").select("idx").distinct().first().idx == 0


def _hour_rule(text):
    if text is None or len(text) != 5 or text[4] not in "AP" or not text[:4].isdigit():
        return None
    hh, mm = int(text[:2]), int(text[2:4])
    if not (1 <= hh <= 12 and 0 <= mm <= 59):
        return None
    return hh % 12 + (12 if text[4] == "P" else 0)


def _date_rule(text):
    import datetime as dt
    import re

    m = re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


clock_text = st.one_of(st.none(), st.text(alphabet="0123456789AP. ap", min_size=0, max_size=6))
date_text = st.one_of(
    st.none(),
    st.builds(
        lambda m, d, y, tail: f"{m}/{d}/{y}{tail}",
        st.integers(0, 13).map(str) | st.sampled_from(["07", "7", "00", "123"]),
        st.integers(0, 32).map(str) | st.sampled_from(["04", "4", "29", "31"]),
        st.integers(1999, 2024).map(str) | st.sampled_from(["20211", "21", "2092"]),
        st.sampled_from(["", " 12:00:00 AM", "x"]),
    ),
    st.text(alphabet="0123456789/- ", max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(values=st.lists(clock_text, min_size=1, max_size=60))
def test_clock_hour_matches_rule(spark, values):
    from curbside.functions import clock_hour

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(clock_hour(F.col("t"))).collect()]
    assert got == [_hour_rule(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(values=st.lists(date_text, min_size=1, max_size=60))
def test_issue_date_matches_rule(spark, values):
    from curbside.functions import parse_issue_date

    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_issue_date(F.col("t"))).collect()]
    assert got == [_date_rule(v) for v in values]


def test_number_sorted_is_a_dense_order(spark):
    from curbside.operators.indexing import number_sorted

    values = [(v,) for v in range(5000, 0, -3)]
    df = spark.createDataFrame(values, "v long").repartition(6)
    got = sorted((r._global, r.v) for r in number_sorted(df, [F.col("v")]).collect())
    assert [g for g, _ in got] == list(range(len(values)))
    assert [v for _, v in got] == sorted(v for (v,) in values)
