"""Mix sources to target weights by repeating or thinning their documents.

The sizes of all documents are summed by source, a target is set for each source, and
target / size is its repetition rate.  A document is taken floor(rate) times, and once more if
a hash of its key and a seed falls below the rate's fraction.  A few long documents can pull
such a draw off its target, so several seeds are tried in one pass over the sizes and each
source keeps the one that comes closest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.samples import hash_fraction
from curbside.operators.materialize import stage

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of characters between ASCII white space (long); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: list[str | None], weights: tuple[float, ...]) -> dict[str | None, float]:
    """Repeat ``weights`` over the sources in order of their code points, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: weights[i % len(weights)] for i, source in enumerate(ordered)}


def target_sizes(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float = 3.0
) -> dict[str | None, float]:
    """Share the total of ``sizes`` by weight.  No source gets more than ``most`` times its
    own size; what it leaves goes to the others by their weights."""
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit > most * sizes[s]}
        if not full:
            targets |= {s: weights[s] * unit for s in open_sources}
            break
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return targets


def _copies(rate: Column, key: Column, seed: Column | int) -> Column:
    extra = hash_fraction(key, seed) < rate - F.floor(rate)
    return F.floor(rate) + extra.cast("long")


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    most: float = 3.0,
) -> tuple[DataFrame, DataFrame]:
    """Document sizes (``key, source, size``, a written table) and the plan: one row per
    source with its ``source_size``, ``target``, ``rate`` and ``seed``.

    A source is a curated corpus, so one row of totals per source reaches the driver.
    """
    sizes = stage(
        docs.select(
            F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
        ),
        "mix-sizes",
    )
    totals = {row[0]: row[1] for row in sizes.groupBy("source").agg(F.sum("size")).collect()}
    targets = target_sizes(totals, cyclic_weights(list(totals), weights), most)
    rates = {s: targets[s] / totals[s] if totals[s] else 0.0 for s in totals}
    columns = "source string, source_size long, target double, rate double"
    spark = docs.sparkSession
    plan = spark.createDataFrame([(s, totals[s], targets[s], rates[s]) for s in totals], columns)
    tried = join_plan(sizes, plan).groupBy("source").agg(
        F.array(
            *(F.sum(_copies(F.col("rate"), F.col("key"), seed) * F.col("size")) for seed in range(SEEDS))
        ).alias("taken")
    )
    seeds = {
        row["source"]: min(range(SEEDS), key=lambda k: abs(row["taken"][k] - targets[row["source"]]))
        for row in tried.collect()
    }
    rows = [(s, totals[s], targets[s], rates[s], seeds[s]) for s in totals]
    return sizes, spark.createDataFrame(rows, columns + ", seed int")


def join_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach the plan to rows with a ``source`` column.  The plan came from the driver with
    one row per source, so it is small enough to send to every task, and a source that holds
    most of the rows needs no shuffle."""
    small = F.broadcast(plan.withColumnRenamed("source", "plan_source"))
    return rows.join(small, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def copies(key: Column) -> Column:
    """How often a row joined with its plan is taken (long)."""
    return _copies(F.col("rate"), key, F.col("seed"))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """``docs`` with every row repeated as often as its source's plan takes it.

    All columns are kept, whatever their names.  Rows of a source without any word are never
    taken.
    """
    _, plan = plan_mix(docs, key=key, source=source, **options)
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source).alias("source"))
    taken = F.array_repeat(F.lit(0), copies(F.col(f"doc.{key}")).cast("int"))
    return join_plan(packed, plan).select("doc", F.explode(taken)).select("doc.*")
