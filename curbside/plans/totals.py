"""Ticket totals with every subtotal, and how exports differ from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.rules import apply_rules, load_rules
from curbside.operators.joins import join_small
from curbside.plans.association import CATEGORIES
from curbside.plans.county import CLEANED_COUNTIES_SQL

GROUPED_BY = {"county": "by_county", "violation_precinct": "by_precinct", "violation_code": "by_code"}


def ticket_totals_with_subtotals(tickets: DataFrame, rules: DataFrame) -> DataFrame:
    """Tickets per year for each way to group by county, precinct and violation code.

    ``by_county``, ``by_precinct`` and ``by_code`` tell what a row is grouped by, so that a
    missing value, which is a group of its own, is not taken for a subtotal.  Tickets are
    counted once at the finest level; only those counts are added up eight times.
    """
    county = apply_rules(F.col("violation_county"), load_rules(rules, "corrected"))
    finest = (
        tickets.withColumn("county", county).groupBy("year", *GROUPED_BY).agg(F.count("*").alias("_tickets"))
    )
    columns = list(GROUPED_BY)
    ways = [["year", *(c for i, c in enumerate(columns) if way >> i & 1)] for way in range(1 << len(columns))]
    totals = finest.groupingSets([[F.col(c) for c in way] for way in ways], "year", *columns).agg(
        *((F.grouping(c) == 0).alias(flag) for c, flag in GROUPED_BY.items()), F.sum("_tickets").alias("n")
    )
    return totals.select("year", *GROUPED_BY.values(), *columns, "n")


def fiscal_year_export_drift(records: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """How far the values of each column have moved from the export of the year before:
    ``column_name, fiscal_year, drift, new_values, new_share``.

    ``drift`` is the part of the rows that would have to change their value to restore the
    earlier shares; NULL counts as a value.  A value's share in one export is compared with
    that in the next by adding it there with a minus sign, without a join.
    """
    named = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    counts = (
        records.select("fiscal_year", F.inline(named))
        .groupBy("column_name", "fiscal_year", "value")
        .agg(F.count("*").alias("n"))
    )
    # one row per export
    exports = records.groupBy("fiscal_year").agg(F.count("*").alias("rows"))
    shares = join_small(counts, exports, "fiscal_year").withColumn("share", F.col("n") / F.col("rows"))
    nothing = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("fiscal_year").alias("year"), F.col("share").alias("now"), nothing.alias("before")),
        F.struct((F.col("fiscal_year") + 1).alias("year"), nothing.alias("now"), F.col("share").alias("before")),
    )
    moved = (
        shares.select("column_name", "value", F.inline(sides))
        .groupBy("column_name", "year", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    is_new = (F.col("before") == 0) & F.col("value").isNotNull()
    drift = moved.groupBy("column_name", F.col("year").alias("fiscal_year")).agg(
        (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("drift"),
        F.count_if(is_new).alias("new_values"),
        F.sum(F.when(is_new, F.col("now")).otherwise(0.0)).alias("new_share"),
        F.max("now").alias("_now"),
        F.max("before").alias("_before"),
    )
    return drift.filter("_now > 0 AND _before > 0").drop("_now", "_before")


# ---------------------------------------------------------------- DuckDB statements

TICKET_TOTALS_WITH_SUBTOTALS_SQL = CLEANED_COUNTIES_SQL + """,
labelled AS (SELECT t.*, c.corrected AS county FROM tickets t LEFT JOIN cleaned c USING (violation_county))
SELECT year, grouping(county) = 0 AS by_county, grouping(violation_precinct) = 0 AS by_precinct,
       grouping(violation_code) = 0 AS by_code, county, violation_precinct, violation_code, count(*) AS n
FROM labelled
GROUP BY year, CUBE (county, violation_precinct, violation_code)
"""

_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, fiscal_year, CAST({c} AS VARCHAR) AS value FROM summonses" for c in CATEGORIES
)

FISCAL_YEAR_EXPORT_DRIFT_SQL = f"""
WITH shares AS (
  SELECT column_name, fiscal_year, value,
         count(*) / sum(count(*)) OVER (PARTITION BY column_name, fiscal_year) AS share
  FROM ({_VALUES}) GROUP BY column_name, fiscal_year, value
),
years AS (SELECT DISTINCT fiscal_year FROM summonses),
pairs AS (
  SELECT column_name, fiscal_year, value, sum(now) AS now, sum(before) AS before FROM (
    SELECT column_name, fiscal_year, value, share AS now, 0 AS before FROM shares
    UNION ALL SELECT column_name, fiscal_year + 1, value, 0, share FROM shares)
  GROUP BY column_name, fiscal_year, value
)
SELECT column_name, fiscal_year, sum(abs(now - before)) / 2 AS drift,
       count(*) FILTER (WHERE before = 0 AND value IS NOT NULL) AS new_values,
       coalesce(sum(now) FILTER (WHERE before = 0 AND value IS NOT NULL), 0) AS new_share
FROM pairs
WHERE fiscal_year IN (FROM years) AND fiscal_year - 1 IN (FROM years)
GROUP BY column_name, fiscal_year
"""
