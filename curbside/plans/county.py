"""County clean-up and the labelled county training rows.

``violation_county`` is typed by hand: many spellings of five counties, junk codes and
the text ``NULL``.  The ``county_rules`` table holds two presets of ordered rules:
``as_written`` (unanchored substring rewrites, as the original analysis applied them)
and ``corrected`` (whole-value rewrites, ``Kings`` added and ``BK`` sent to Kings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.rules import apply_rules, load_rules
from curbside.operators.indexing import attach_index, frequency_index
from curbside.operators.joins import BROADCAST_ROW_LIMIT
from curbside.operators.materialize import stage
from curbside.plans.tickets import PARSED_SUMMONSES_SQL

FEATURE_SOURCE_COLUMNS = [
    "day_of_week",
    "hour",
    "issuer_precinct",
    "issuing_agency",
    "violation_code",
]

TRAINING_COLUMNS = ["summons_number", *FEATURE_SOURCE_COLUMNS, "county", "target"]


def with_clean_county(tickets: DataFrame, rules: DataFrame, preset: str = "corrected") -> DataFrame:
    """Tickets that survive the county rules of ``preset``, with the cleaned ``county``.
    Rows whose county is dropped by a rule or is NULL are removed."""
    county = apply_rules(F.col("violation_county"), load_rules(rules, preset))
    return tickets.withColumn("county", county).filter(F.col("county").isNotNull())


def clean_county_labels(tickets: DataFrame, rules: DataFrame) -> DataFrame:
    return with_clean_county(tickets, rules).select("summons_number", "violation_county", "county")


def county_rule_comparison(tickets: DataFrame, rules: DataFrame) -> DataFrame:
    """Per raw county spelling (NULL included): its tickets and its value under each
    preset.  The rules run on the aggregated spellings, not on every ticket."""
    spellings = tickets.groupBy("violation_county").agg(F.count(F.lit(1)).alias("n"))
    c = F.col("violation_county")
    return spellings.select(
        "violation_county",
        "n",
        apply_rules(c, load_rules(rules, "as_written")).alias("as_written"),
        apply_rules(c, load_rules(rules, "corrected")).alias("corrected"),
    )


def county_training_set(
    tickets: DataFrame, rules: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cleaned tickets with every feature source present, labelled with ``target``: the
    frequency rank of the county among these rows (0 the commonest, ties by text).
    The cleaned seven-column rows are written once, so ranking the counties, labelling
    and any later encoding read that narrow table instead of the raw records.
    ``carry`` names extra ticket columns to keep, such as ``year``."""
    rows = stage(
        with_clean_county(tickets, rules)
        .select("summons_number", *FEATURE_SOURCE_COLUMNS, "county", *carry)
        .na.drop(subset=[*FEATURE_SOURCE_COLUMNS, "county"]),
        "county_rows",
    )
    labels = frequency_index(rows, "county", index_col="target").select(
        F.col("value").alias("county"), "target"
    )
    labelled = attach_index(rows, labels, "county", "target", labels.count(), BROADCAST_ROW_LIMIT)
    return labelled.select(*TRAINING_COLUMNS, *carry)


def precinct_county_mode(tickets: DataFrame, rules: DataFrame) -> DataFrame:
    """Per violation precinct: its tickets, its commonest cleaned county (ties to the
    smallest text) and that county's share of the precinct."""
    pairs = (
        with_clean_county(tickets, rules)
        .filter(F.col("violation_precinct").isNotNull())
        .groupBy("violation_precinct", "county")
        .agg(F.count(F.lit(1)).alias("county_n"))
    )
    w = Window.partitionBy("violation_precinct")
    ranked = pairs.withColumn("n", F.sum("county_n").over(w)).withColumn(
        "_r",
        F.row_number().over(w.orderBy(F.col("county_n").desc(), F.col("county").asc())),
    )
    return ranked.filter(F.col("_r") == 1).select(
        "violation_precinct",
        "n",
        "county",
        "county_n",
        (F.col("county_n") / F.col("n")).alias("share"),
    )


# ---------------------------------------------------------------- DuckDB statements

# Applies the rules of each preset step by step with a recursive query, exactly as the
# rule table states them; ``cleaned`` has one row per distinct county spelling.
_RULES_SQL = r"""
spellings AS (SELECT DISTINCT violation_county FROM tickets WHERE violation_county IS NOT NULL),
presets AS (SELECT DISTINCT preset FROM county_rules),
walk(preset, violation_county, step, value, dropped) AS (
  SELECT p.preset, s.violation_county, 0, s.violation_county, FALSE
  FROM spellings s CROSS JOIN presets p
  UNION ALL
  SELECT w.preset, w.violation_county, r.step,
    CASE
      WHEN w.dropped OR r.action = 'drop' THEN w.value
      WHEN r.whole_value THEN CASE WHEN w.value = r.pattern THEN r.replacement ELSE w.value END
      ELSE replace(w.value, r.pattern, r.replacement)
    END,
    w.dropped OR (r.action = 'drop' AND w.value = r.pattern)
  FROM walk w JOIN county_rules r ON r.preset = w.preset AND r.step = w.step + 1
),
final AS (
  SELECT preset, violation_county, CASE WHEN dropped THEN NULL ELSE value END AS county
  FROM walk
  QUALIFY row_number() OVER (PARTITION BY preset, violation_county ORDER BY step DESC) = 1
),
cleaned AS (
  SELECT violation_county,
         max(county) FILTER (WHERE preset = 'as_written') AS as_written,
         max(county) FILTER (WHERE preset = 'corrected') AS corrected
  FROM final GROUP BY violation_county
)
"""

CLEANED_COUNTIES_SQL = "WITH RECURSIVE " + PARSED_SUMMONSES_SQL + "," + _RULES_SQL

CLEAN_COUNTY_LABELS_SQL = CLEANED_COUNTIES_SQL + """
SELECT t.summons_number, t.violation_county, c.corrected AS county
FROM tickets t JOIN cleaned c USING (violation_county)
WHERE c.corrected IS NOT NULL
"""

COUNTY_RULE_COMPARISON_SQL = CLEANED_COUNTIES_SQL + """
SELECT t.violation_county, count(*) AS n, any_value(c.as_written) AS as_written,
       any_value(c.corrected) AS corrected
FROM tickets t LEFT JOIN cleaned c USING (violation_county)
GROUP BY t.violation_county
"""

TRAINING_ROWS_SQL = CLEANED_COUNTIES_SQL + """,
rows AS (
  SELECT t.summons_number, t.day_of_week, t.hour, t.issuer_precinct, t.issuing_agency,
         t.violation_code, c.corrected AS county
  FROM tickets t JOIN cleaned c USING (violation_county)
  WHERE c.corrected IS NOT NULL AND t.day_of_week IS NOT NULL AND t.hour IS NOT NULL
    AND t.issuer_precinct IS NOT NULL AND t.issuing_agency IS NOT NULL
    AND t.violation_code IS NOT NULL
),
labels AS (
  SELECT county, CAST(row_number() OVER (ORDER BY n DESC, county) - 1 AS INTEGER) AS target
  FROM (SELECT county, count(*) AS n FROM rows GROUP BY county)
),
training AS (SELECT rows.*, labels.target FROM rows JOIN labels USING (county))
"""

COUNTY_TRAINING_SET_SQL = TRAINING_ROWS_SQL + """
SELECT summons_number, day_of_week, hour, issuer_precinct, issuing_agency, violation_code,
       county, target FROM training
"""

PRECINCT_COUNTY_MODE_SQL = CLEANED_COUNTIES_SQL + """,
pairs AS (
  SELECT t.violation_precinct, c.corrected AS county, count(*) AS county_n
  FROM tickets t JOIN cleaned c USING (violation_county)
  WHERE c.corrected IS NOT NULL AND t.violation_precinct IS NOT NULL
  GROUP BY 1, 2
)
SELECT violation_precinct, n, county, county_n, county_n::DOUBLE / n AS share FROM (
  SELECT *, CAST(sum(county_n) OVER (PARTITION BY violation_precinct) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY violation_precinct ORDER BY county_n DESC, county) AS r
  FROM pairs
) WHERE r = 1
"""
