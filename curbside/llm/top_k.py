"""Exact top-k search by inner product, with sorted lists read from the top.

Each component of the vectors is a list of all candidates, sorted by value.  A query reads it from
the end that the component's sign favours.  What an entry adds to the score is counted from the
worst entry of its list, so it is never negative: the sum of the entries read is a lower bound of
a candidate's score, and the upper bound adds what its unread entries can still bring.  Every list
is read down to the same gain, which falls step by step.  After each step the k candidates in the lead are scored in full, which sets
the bar for the others.  Reading stops when few others can still reach it; only their scores are
worked out in full too.

Queries and candidates meet block by block.  Every block pair returns its k best per query,
so a task holds two blocks at a time and the final ranking sees k rows per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS, CANDIDATE_ROWS = 2048, 8192
#: Parts of the largest gain down to which the lists are read, step by step; 0 reads them whole.
STEPS = (0.4, 0.1, 0.05, 0.025, 0.0)
#: Reading stops when at most one candidate in so many is still in question.
RESOLVED = 4
#: Added to every gain, so that one sum of whole gains holds their number in its fraction.
TICK = 2.0**-13


def quantized(vector: Column, levels: int = 256) -> Column:
    """floor(levels * x) of every component as array<double> of whole numbers; NULL where
    the vector is NULL or has a NULL, NaN or infinite component."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * levels).cast("double")))


class SortedLists:
    """Candidates (rows of whole numbers) as one sorted list per component."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.size = rows, len(rows)
        self.order = np.ascontiguousarray(np.argsort(rows, axis=0, kind="stable").T)
        self.values = np.take_along_axis(np.ascontiguousarray(rows.T), self.order, axis=1)

    def possible_best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """The candidates that can be among the ``k`` best, ties with the k-th included, and how
        many list entries were read to tell."""
        used = np.flatnonzero(query)
        weights, low, high = query[used], self.values[used, 0], self.values[used, -1]
        ranges = np.abs(weights) * (high - low)
        least_score = np.minimum(weights * low, weights * high).sum()
        total = np.zeros(self.size)
        lists = list(zip(used.tolist(), weights.tolist(), np.where(weights > 0, low, high).tolist()))
        depth = [0] * len(lists)
        possible = np.arange(self.size)
        for step in STEPS:
            if len(possible) <= max(k, self.size // RESOLVED):
                break
            least = step * ranges.max(initial=0)
            for i in np.flatnonzero(ranges > least).tolist():
                component, weight, worst = lists[i]
                values, done = self.values[component], depth[i]
                # entries that gain more than ``least``, less those read before
                if weight > 0:
                    until = int(values.searchsorted(worst + least / weight, "right"))
                    part, depth[i] = slice(until, self.size - done), self.size - until
                else:
                    depth[i] = int(values.searchsorted(worst + least / weight, "left"))
                    part = slice(done, depth[i])
                total[self.order[component, part]] += values[part] * weight + (TICK - worst * weight)
            gained = np.floor(total)
            count = (total - gained) / TICK
            begun = ranges > least
            upper = gained + ranges[~begun].sum() + (begun.sum() - count) * least
            leaders = np.argpartition(gained, max(0, self.size - k))[-k:]
            # scores are whole numbers, so half a point covers the rounding of the bounds
            possible = np.flatnonzero(upper >= (self.rows[leaders] @ query).min() - least_score - 0.5)
        return possible, sum(depth)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    filled = np.zeros((len(vectors), width))
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def _search_block(table: pa.Table, k: int) -> pa.Table:
    table = table.combine_chunks()
    is_query = table["is_query"].to_numpy()
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = _matrix(vectors, int(np.diff(vectors.offsets.to_numpy()).max(initial=0)))
    queries, candidates = rows[is_query], rows[~is_query]
    query_ids, candidate_ids = ids[is_query], ids[~is_query]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(queries) and len(candidates):
        lists = SortedLists(candidates)
        for query, query_id in zip(queries, query_ids):
            # one more than k, as a query may find itself
            possible, _ = lists.possible_best(query, k + 1)
            possible = possible[candidate_ids[possible] != query_id]
            score = candidates[possible] @ query
            best = np.lexsort((candidate_ids[possible], -score))[:k]
            found.append((np.full(len(best), query_id), candidate_ids[possible][best], score[best]))
    columns = [np.concatenate(column) for column in zip(*found)] or [np.empty(0)] * 3
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
    return pa.table({name: pa.array(c.astype(np.int64), t) for (name, t), c in zip(types.items(), columns)})


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects:
    ``query_id, rank, vec_id, score``, ties in order of ``vec_id``.

    A row is never its own answer, a query with fewer than ``k`` other rows gets them all, and
    rows with a NULL key or vector take no part.  Components must be whole numbers with sums
    below 2**38, at most 8,000 of them; a shorter vector counts as filled with zeros.
    """
    usable = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("is_query")
    ).filter("id IS NOT NULL AND vector IS NOT NULL")
    size = usable.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = size[0] // CANDIDATE_ROWS + 1, size[1] // QUERY_ROWS + 1

    def place(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = usable.filter("is_query").select(
        "id", "vector", F.lit(True).alias("is_query"), place(query_blocks, 1).alias("q"), every(blocks).alias("c")
    )
    candidates = usable.select(
        "id", "vector", F.lit(False).alias("is_query"), every(query_blocks).alias("q"), place(blocks, 2).alias("c")
    )

    def search(table: pa.Table) -> pa.Table:
        return _search_block(table, k)

    best = (
        queries.union(candidates.select(queries.columns))
        .groupBy("q", "c")
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
