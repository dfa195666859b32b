"""Pearson correlation matrix of 24 ticket attributes.

Categorical attributes are replaced by their frequency rank among the kept rows (0 for
the commonest value).  The ranks come from the distributed dictionaries of
``operators.indexing`` and are attached with one join per column; a dictionary is
broadcast only when its size check passes, and the wide plate and street dictionaries
broadcast only their most frequent values, joining the rare ones with a shuffle, so a
placeholder plate never lands in one task.

The matrix is one pass over the ranked rows: per-partition Gramians of shifted values,
added up by Spark (see ``pearson_matrix``).  A constant column gives NULL instead of a
division by zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import parse_issue_date
from curbside.operators.indexing import attach_index, multi_column_index
from curbside.operators.joins import BROADCAST_ROW_LIMIT
from curbside.operators.materialize import stage

# The 24 features in matrix order, and which of them are replaced by frequency ranks.
FEATURES = [
    "summons_number",
    "plate_id",
    "registration_state",
    "plate_type",
    "violation_code",
    "vehicle_body_type",
    "vehicle_make",
    "issuing_agency",
    "street_code1",
    "street_code2",
    "street_code3",
    "vehicle_expiration_date",
    "violation_precinct",
    "issuer_precinct",
    "issuer_code",
    "violation_time",
    "violation_county",
    "street_name",
    "law_section",
    "sub_division",
    "vehicle_year",
    "feet_from_curb",
    "month",
    "year",
]
RANKED = {
    "plate_id",
    "registration_state",
    "plate_type",
    "vehicle_body_type",
    "vehicle_make",
    "issuing_agency",
    "violation_time",
    "violation_county",
    "street_name",
    "law_section",
    "sub_division",
}


def feature_rows(records: DataFrame) -> DataFrame:
    """Records with month and year of the parsed issue date, categorical values as text,
    and only the rows where all 24 features are present."""
    issued = parse_issue_date(F.col("issue_date"))
    rows = records.select(
        *[
            F.col(c).cast("string").alias(c) if c in RANKED else F.col(c)
            for c in FEATURES
            if c not in ("month", "year")
        ],
        F.month(issued).alias("month"),
        F.year(issued).alias("year"),
    )
    return rows.na.drop(subset=FEATURES)


def ranked_features(rows: DataFrame) -> DataFrame:
    """Every feature as a double, categorical ones as their frequency rank."""
    dictionary = multi_column_index(rows, sorted(RANKED))
    # One grouped count decides, per column, whether its dictionary is small enough
    # to broadcast; the wide ones broadcast their frequent values and shuffle the rest.
    sizes = {
        r.column_name: r.n
        for r in dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    out = rows
    for c in sorted(RANKED):
        ranks = dictionary.filter(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("idx").alias(f"_{c}_rank")
        )
        out = attach_index(
            out, ranks, c, f"_{c}_rank", sizes.get(c, 0), BROADCAST_ROW_LIMIT
        ).drop(c).withColumnRenamed(f"_{c}_rank", c)
    return out.select(*[F.col(c).cast("double").alias(c) for c in FEATURES])


def _partial_gram(columns: list[str]):
    """Per partition: row count, column sums and the Gramian of the given columns."""

    def gram(batches):
        k = len(columns)
        g = np.zeros((k, k))
        s = np.zeros(k)
        n = 0
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=np.float64)
            g += x.T @ x
            s += x.sum(axis=0)
            n += len(x)
        yield pd.DataFrame({"n": [n], "sums": [np.concatenate([s, g.ravel()]).tolist()]})

    return gram


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """``col_a, col_b, r`` for every ordered pair of ``columns``: 1 for a column with itself,
    NULL for two columns of which either is constant.

    One pass shifts every column by a value taken from its first row, so that a
    constant column has all-zero deviations and large values such as summons numbers
    do not cancel; each partition then forms the Gramian of its rows with NumPy over
    Arrow batches, and Spark adds the partial sums position by position.  Only the
    ``k + k*k`` totals reach the driver, whatever the number of rows.
    """
    spark = df.sparkSession
    k = len(columns)
    first = df.select(*columns).first()
    if first is None:
        empty = [(a, b, 1.0 if a == b else None) for a in columns for b in columns]
        return spark.createDataFrame(empty, "col_a string, col_b string, r double")
    shifted = df.select(
        *[(F.col(c) - F.lit(float(first[c]))).alias(f"x{i}") for i, c in enumerate(columns)]
    )
    names = [f"x{i}" for i in range(k)]
    partials = shifted.mapInPandas(_partial_gram(names), "n long, sums array<double>")
    totals = (
        partials.select("n", F.posexplode("sums").alias("pos", "v"))
        .groupBy("pos")
        .agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
        .collect()
    )
    n = totals[0]["n"]
    flat = np.zeros(k + k * k)
    for row in totals:
        flat[row["pos"]] = row["v"]
    mean = flat[:k] / n
    cov = flat[k:].reshape(k, k) / n - np.outer(mean, mean)
    constant = [flat[k + i * k + i] == 0.0 for i in range(k)]
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if i == j:
                r = 1.0
            elif constant[i] or constant[j]:
                r = None
            else:
                r = float(cov[i, j] / np.sqrt(cov[i, i] * cov[j, j]))
            cells.append((a, b, r))
    return spark.createDataFrame(cells, "col_a string, col_b string, r double")


def correlation_matrix(records: DataFrame) -> DataFrame:
    """The matrix over all records.  The kept rows and the ranked 24-column table are
    each written once, so neither the parse nor the joins are recomputed by later
    passes."""
    rows = stage(feature_rows(records), "correlation_rows")
    ranked = stage(ranked_features(rows), "correlation_ranked")
    return pearson_matrix(ranked, FEATURES)


def _duckdb_sql() -> str:
    keep = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
    ranked_joins = []
    selects = []
    for c in FEATURES:
        if c in RANKED:
            ranked_joins.append(
                f"""LEFT JOIN (SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS rk
      FROM (SELECT CAST({c} AS VARCHAR) AS value, count(*) AS n FROM kept GROUP BY 1)) d_{c}
    ON d_{c}.value = CAST(kept.{c} AS VARCHAR)"""
            )
            selects.append(f"d_{c}.rk AS {c}")
        else:
            selects.append(f"CAST(kept.{c} AS DOUBLE) AS {c}")
    cells = []
    for a in FEATURES:
        for b in FEATURES:
            if a == b:
                expr = "coalesce(max(1.0), 1.0)"
            else:
                expr = (
                    f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 "
                    f"THEN covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END"
                )
            cells.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {expr} AS r FROM features")
    return (
        "WITH dated AS (\n  SELECT *, "
        + "CASE WHEN regexp_matches(issue_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_cast("
        "regexp_extract(issue_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' || "
        "lpad(regexp_extract(issue_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1), 2, '0') || '-' || "
        "lpad(regexp_extract(issue_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2), 2, '0') AS DATE) END AS issued_on\n"
        "  FROM summonses),\n"
        "with_parts AS (SELECT *, CAST(month(issued_on) AS INTEGER) AS month, "
        "CAST(year(issued_on) AS INTEGER) AS year FROM dated),\n"
        f"kept AS (SELECT * FROM with_parts WHERE {keep}),\n"
        "features AS (\n  SELECT " + ", ".join(selects) + "\n  FROM kept\n  "
        + "\n  ".join(ranked_joins) + "\n)\n"
        + "\nUNION ALL\n".join(cells)
    )


# DuckDB statement of the same matrix, over a view named ``summonses``.
CORRELATION_MATRIX_SQL = _duckdb_sql()
