"""How strongly pairs of categorical ticket columns go together, by Cramér's V.

The measure looks at the categories themselves, so it does not change when a column's values
are renamed, unlike a correlation of their frequency ranks.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.materialize import small_tasks, stage

CATEGORIES = [
    "law_section",
    "plate_id",
    "violation_time",
    "sub_division",
    "plate_type",
    "registration_state",
    "vehicle_body_type",
    "vehicle_make",
    "issuing_agency",
    "violation_county",
    "street_name",
]
#: Values whose rows are more than this fraction of all counted ones are sent to every task.
FREQUENT = 50_000
#: Records whose value pairs one task counts: a record has a pair of values for every two columns.
PART_RECORDS = 100_000


def _with_totals(cells: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach ``n_b``, the rows of each cell's second value.

    Frequent values, at most ``FREQUENT`` of them by their definition, are broadcast, so a
    placeholder plate or a column of three values does not gather its cells in one task.
    """
    key = ["pair", "b"]
    counted = cells.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n_b") * FREQUENT > counted
    frequent = F.broadcast(totals.filter(is_frequent))
    rare = cells.join(frequent, key, "left_anti").join(totals.filter(~is_frequent), key)
    return cells.join(frequent, key).unionByName(rare)


def _measure_pairs(records: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``pair, n, r, f, c`` for each pair of columns with a record where both are present: their
    number, the distinct values of the first and the second column, and the measure of association
    ``f`` that Cramér's V corrects."""
    values = F.array(
        *(
            F.struct(
                F.lit(i).alias("pair"), F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b")
            )
            for i, (a, b) in enumerate(pairs)
        )
    )
    present = records.select(F.inline(values)).filter("a IS NOT NULL AND b IS NOT NULL")
    cells = stage(present.groupBy("pair", "a", "b").agg(F.count("*").alias("n")), "value_pairs")
    totals = stage(cells.groupBy("pair", "b").agg(F.sum("n").alias("n_b")), "value_totals")
    share = F.col("n").cast("double") * F.col("n") / F.col("n_b")
    return (
        _with_totals(cells, totals)
        .groupBy("pair", "a")
        .agg(F.sum("n").alias("n_a"), F.sum(share).alias("share"))
        .groupBy("pair")
        .agg(
            F.sum("n_a").alias("n"),
            F.count("*").cast("double").alias("r"),
            (F.sum(F.col("share") / F.col("n_a")) - 1).alias("f"),
        )
        .join(totals.groupBy("pair").agg(F.count("*").cast("double").alias("c")), "pair")
    )


def category_association_matrix(records: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """``col_a, col_b, n, v`` for every pair of ``columns``: the rows where both are present
    and their bias-corrected Cramér's V.  ``v`` is NULL with fewer than two such rows, and
    where a column is constant or never repeats a value."""
    spark = records.sparkSession
    pairs = list(combinations(columns, 2))
    count, *values = records.agg(F.count("*"), *(F.approx_count_distinct(c) for c in columns)).first()
    distinct = dict(zip(columns, values))
    # the measure is the same both ways; few values in second place have totals that fit a broadcast
    ordered = [(b, a) if distinct[a] < distinct[b] else (a, b) for a, b in pairs]
    parts = max(-(-count // PART_RECORDS), spark.sparkContext.defaultParallelism)
    with small_tasks(spark, parts):
        dealt = records.select(*columns).repartition(parts, *columns)
        per_pair = stage(_measure_pairs(dealt, ordered), "pair_measures")
    n, r, c = F.col("n"), F.col("r"), F.col("c")
    room = F.least((r - 1) * (n - r), (c - 1) * (n - c)) / (n - 1)
    excess = F.greatest(F.lit(0.0), F.col("f") - (r - 1) * (c - 1) / (n - 1))
    measured = per_pair.filter("n > 1").select("pair", F.when(room > 0, F.sqrt(excess / room)).alias("v"))
    names = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string"
    )
    return (
        names.join(per_pair.select("pair", "n"), "pair", "left")
        .join(measured, "pair", "left")
        .select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "v")
    )


# DuckDB statement of the same matrix, over a view named ``summonses``.
CATEGORY_ASSOCIATION_MATRIX_SQL = f"""
WITH names AS (
  SELECT unnest({CATEGORIES}) AS col, unnest(range({len(CATEGORIES)})) AS pos
),
texts AS (
  SELECT row_number() OVER () AS row_id, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORIES)}
  FROM summonses
),
long AS (
  SELECT row_id, col, val, pos
  FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE row_id) INTO NAME col VALUE val) JOIN names USING (col)
),
cells AS (
  SELECT a.pos AS pos_a, b.pos AS pos_b, a.val AS x, b.val AS y, count(*)::DOUBLE AS n_ij
  FROM long a JOIN long b ON a.row_id = b.row_id AND a.pos < b.pos
  GROUP BY ALL
),
sized AS (
  SELECT *, sum(n_ij) OVER (PARTITION BY pos_a, pos_b, x) AS n_i,
         sum(n_ij) OVER (PARTITION BY pos_a, pos_b, y) AS n_j
  FROM cells
),
pairs AS (
  SELECT pos_a, pos_b, sum(n_ij) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS c,
         sum(n_ij * n_ij / (n_i * n_j)) - 1 AS f
  FROM sized GROUP BY ALL
)
SELECT a.col AS col_a, b.col AS col_b, coalesce(n, 0)::BIGINT AS n,
       CASE WHEN n > 1 AND least((r - 1) * (n - r), (c - 1) * (n - c)) > 0
            THEN sqrt(greatest(0, f - (r - 1) * (c - 1) / (n - 1))
                      / (least((r - 1) * (n - r), (c - 1) * (n - c)) / (n - 1))) END AS v
FROM names a JOIN names b ON a.pos < b.pos
LEFT JOIN pairs ON pos_a = a.pos AND pos_b = b.pos
"""
