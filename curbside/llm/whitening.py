"""Whiten vectors: centred, uncorrelated components of variance one.

Vectors are whole numbers, so identical ones can be told exactly.  Each distinct vector is
kept once with its number of copies; the fit gives it that number or one as weight, and it is
whitened once for all its copies.  Tasks send sums and products of their vectors, never the
vectors, so what is added up has the size of one covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.materialize import stage

#: Components are cut to so many steps from zero, so that sums of a batch fit in 64 bits.
MOST_STEPS = float(1 << 40)
#: Components whose variance is below this share of the total are rounding noise.
LEAST_SHARE = 1e-12


def steps(vector: Column, levels: int, offset: int = 0) -> Column:
    """``floor(levels * c) + offset`` of every component as array<long>; NULL where the vector
    is NULL or has a NULL, NaN or infinite component."""
    wide = vector.cast("array<double>")
    usable = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))

    def step(c: Column) -> Column:
        return F.floor(F.least(F.greatest(c * levels, F.lit(-MOST_STEPS)), F.lit(MOST_STEPS))) + offset

    return F.when(usable, F.transform(wide, step))


@dataclass(frozen=True)
class Whitener:
    """``n`` vectors (or their copies) with exact ``sums``; ``axes`` has a scaled unit
    eigenvector per column and ``explained`` its share of the variance."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]
    fill: int

    def centred(self, vectors: pa.Array) -> np.ndarray:
        # the whole part of the mean is taken off in whole numbers, only the rest is rounded
        whole = np.array([total // self.n for total in self.sums], dtype=np.int64)
        rest = np.array([(total % self.n) / self.n for total in self.sums])
        return (_matrix(vectors, len(self.sums), self.fill) - whole) - rest

    def deviations(self, vectors: pa.Array) -> list[int]:
        """Sum over the components of ``(n * x - sum) ** 2``, exact."""
        rows = _matrix(vectors, len(self.sums), self.fill).astype(object) * self.n
        return [int(total) for total in ((rows - np.array(self.sums, dtype=object)) ** 2).sum(axis=1)]


def _matrix(vectors: pa.Array, width: int, fill: int) -> np.ndarray:
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.full((len(vectors), width), fill, dtype=np.int64)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _added_up(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> list:
    """Sum of the arrays that ``cells`` gives for the batches of ``rows``: each task adds up
    its own, Spark adds up the tasks'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = cells(batch) if total is None else total + cells(batch)
        if total is not None:
            values = total.ravel().tolist()
            kinds = {"double": pa.float64(), "decimal(38,0)": pa.decimal128(38, 0)}
            yield pa.record_batch([pa.array(range(len(values))), pa.array(values, kinds[kind])], ["cell", "value"])

    parts = rows.mapInArrow(run, f"cell long, value {kind}")
    total = parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return [value for _, value in sorted(total)]


def _products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (rows * weights[:, None]).T @ rows


def _square(cells: list[float]) -> np.ndarray:
    width = round(len(cells) ** 0.5)
    return np.array(cells, dtype=np.float64).reshape(width, width)


def fit(distinct: DataFrame, components: int, fill: int = 0) -> Whitener | None:
    """Fit on rows of ``x`` and ``weight``; None if there are none."""
    n, width = distinct.agg(F.sum("weight"), F.max(F.size("x"))).first()
    if not n:
        return None

    def weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        rows = _matrix(batch["x"], width, fill)
        return np.array([int(v) for v in (rows.astype(object) * batch["weight"].to_numpy()[:, None]).sum(axis=0)], object)

    sums = tuple(int(value) for value in _added_up(distinct, weighted_sums, "decimal(38,0)"))
    centre = Whitener(int(n), sums, np.zeros((0, 0)), (), fill)
    cells = _added_up(distinct, lambda b: _products(centre.centred(b["x"]), b["weight"].to_numpy()), "double")
    values, vectors = np.linalg.eigh(_square(cells) / n)
    share = values[::-1] / max(values.sum(), np.finfo(float).tiny)
    kept = np.flatnonzero(share > LEAST_SHARE)[:components]
    axes = vectors[:, ::-1][:, kept] / np.sqrt(values[::-1][kept])
    return Whitener(int(n), sums, axes, tuple(share[kept].tolist()), fill)


def whiten(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "x",
    components: int = 16,
    by_copies: bool = False,
    fill: int = 0,
) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` for every row with
    a vector and each of the first ``components`` components, the one of most variance first.

    ``vector`` is array<long>.  The fit counts each distinct vector once, or ``by_copies`` as
    often as it occurs.  ``identity_error`` is the largest difference of the whitened fit
    vectors' covariance from the identity, measured on all of them.  Rows with a NULL vector
    take no part; a shorter vector is filled up with ``fill``.  Components without variance,
    such as all of a table of equal vectors, are left out.
    """
    rows = vectors.select(F.col(key), F.col(vector).alias("x")).filter("x IS NOT NULL")
    digest = F.sha2(F.col("x").cast("string"), 256)
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    distinct = stage(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    model = fit(distinct, components, fill)
    schema = "digest string, deviation decimal(38,0), whitened array<double>, weight long"
    if model is None:
        whitened, error = distinct.sparkSession.createDataFrame([], schema), 0.0
    else:

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = model.centred(batch["x"]) @ model.axes
                columns = [
                    batch["digest"],
                    pa.array(model.deviations(batch["x"]), pa.decimal128(38, 0)),
                    pa.array(list(found), pa.list_(pa.float64())),
                    batch["weight"],
                ]
                yield pa.record_batch(columns, ["digest", "deviation", "whitened", "weight"])

        whitened = stage(distinct.withColumn("digest", digest).mapInArrow(project, schema), "whitened-vectors")
        error = _identity_error(whitened, model)
    fitted = (model.n, model.explained) if model else (0, ())
    shares = F.array(*map(F.lit, fitted[1])).cast("array<double>")
    joined = rows.select(key, digest.alias("digest")).join(whitened, "digest")
    return joined.select(key, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        key,
        (F.col("place") + 1).alias("component"),
        F.lit(fitted[0]).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _identity_error(whitened: DataFrame, model: Whitener) -> float:
    width = len(model.explained)
    if not width:
        return 0.0

    def products(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch["whitened"].flatten().to_numpy().reshape(-1, width)
        return _products(rows, batch["weight"].to_numpy())

    covariance = _square(_added_up(whitened.select("whitened", "weight"), products, "double")) / model.n
    return float(np.abs(covariance - np.eye(width)).max())
