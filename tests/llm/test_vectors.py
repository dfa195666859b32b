"""Whitening and top-k search against NumPy on small tables with copies, odd values and ties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import jobs, top_k, whitening


def _result(rows, **options):
    found = {}
    for row in whitening.whiten(rows, **options).collect():
        found.setdefault(row["vec_id"], {})[row["component"]] = row
    return found


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitened_vectors_equal_those_of_numpy(spark, by_copies):
    draw = np.random.default_rng(3)
    distinct = draw.integers(-50, 50, (40, 5)) * [1, 2, 3, 4, 5] + 1_000_000
    vectors = np.concatenate([distinct, np.repeat(distinct[:1], 30, axis=0)])
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(99, None)]
    found = _result(spark.createDataFrame(data, "vec_id long, x array<long>"), components=3, by_copies=by_copies)
    fit = vectors if by_copies else distinct
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    expected = (vectors - fit.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert sorted(found) == list(range(len(vectors)))
    whitened = np.array([[found[i][c]["whitened"] for c in (1, 2, 3)] for i in range(len(vectors))])
    sign = np.sign(whitened[0] * expected[0])
    assert np.allclose(whitened * sign, expected, atol=1e-9)
    for i, row in found.items():
        deviation = sum((len(fit) * int(x) - int(s)) ** 2 for x, s in zip(vectors[i], fit.sum(axis=0)))
        assert row[1]["deviation"] == deviation and row[1]["n"] == len(fit)
    assert np.allclose([found[0][c]["explained"] for c in (1, 2, 3)], values[::-1][:3] / values.sum())
    assert found[0][1]["identity_error"] < 1e-9


def test_whitening_leaves_out_components_without_variance(spark):
    columns = "vec_id long, x array<long>"
    equal = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], columns)
    assert _result(equal) == {} == _result(spark.createDataFrame([], columns))
    flat = _result(spark.createDataFrame([(1, [0, 7]), (2, [2, 7]), (3, [4])], columns), fill=7)
    assert {key: list(row) for key, row in flat.items()} == {1: [1], 2: [1], 3: [1]}


def test_whitening_job_drops_unusable_vectors(spark, tmp_path):
    draw = np.random.default_rng(4)
    vectors = [[float(x) for x in row] for row in draw.normal(size=(50, 20))]
    odd = [None, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("-inf"), *vectors[0][1:]]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    rows.withColumn("x", F.lit("clash")).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = jobs.whitened_vectors(spark, str(tmp_path))
    assert found.count() == 50 * 16 and found.agg(F.max("vec_id"), F.max("component")).first() == (49, 16)
    assert found.agg(F.max("identity_error")).first()[0] < 1e-9


def test_sorted_lists_are_read_in_part_and_lose_no_candidate():
    draw = np.random.default_rng(5)
    normal = np.floor(draw.normal(size=(3000, 12)) * 256)
    sparse = draw.poisson(0.1, (3000, 12)).astype(float)
    few_values = draw.integers(-1, 2, (3000, 12)).astype(float)
    few_values[:, 3] = 7
    shares = []
    for rows in (normal, sparse, few_values):
        lists, read = top_k.SortedLists(rows), 0
        for query in rows[:40]:
            possible, entries = lists.possible_best(query, 5)
            scores = rows @ query
            assert np.isin(np.flatnonzero(scores >= np.sort(scores)[-5]), possible).all()
            read += entries
        shares.append(read / (40 * rows.size))
    assert shares[0] < 0.8 and shares[1] < 0.15 and shares[2] < 1


def test_sorted_lists_of_few_candidates_and_queries_of_zeros():
    rows = np.array([[1.0, -2.0], [3.0, 0.0]])
    lists = top_k.SortedLists(rows)
    assert lists.possible_best(np.array([1.0, 1.0]), 5)[0].tolist() == [0, 1]
    many = top_k.SortedLists(np.arange(200.0).reshape(100, 2))
    assert len(many.possible_best(np.zeros(2), 5)[0]) == 100


def test_nearest_vectors_job_equals_brute_force(spark, tmp_path):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(120, 8)).astype(np.float32).round(1)
    vectors[60:70] = vectors[0]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(150, None), (151, [float("nan")] * 8)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()}
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    expected = {}
    for query in (0, 50, 100):
        scores = whole @ whole[query]
        best = sorted((i for i in range(120) if i != query), key=lambda i: (-scores[i], i))[:5]
        expected |= {(query, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert found == expected
