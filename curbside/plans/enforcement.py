"""Follow-up jobs for parking enforcement: repeat offenders, fines, street spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import parse_issue_date
from curbside.operators.joins import join_small
from curbside.plans.tickets import ANALYSED_YEARS, PARSED_SUMMONSES_SQL

NO_PLATE = "NOPLATE"


def plates_ticketed_every_year(tickets: DataFrame) -> DataFrame:
    """Plates with a ticket in every analysed year and their yearly counts, for repeat-offender
    follow-up.  NULL, blank and placeholder plates are left out."""
    plates = tickets.filter((F.trim("plate_id") != "") & (F.col("plate_id") != NO_PLATE))
    yearly = [F.count_if(F.col("year") == year).alias(f"n_{year}") for year in ANALYSED_YEARS]
    counted = plates.groupBy("plate_id").agg(*yearly, F.count("*").alias("n"))
    return counted.filter(" AND ".join(f"n_{year} > 0" for year in ANALYSED_YEARS))


def fines_by_precinct_and_code(records: DataFrame, schedule: DataFrame) -> DataFrame:
    """Fines per year, precinct and violation code.

    Each ticket counts once, as last restated, at the fine in force on its issue date;
    tickets that the schedule does not cover are counted as unpriced.
    """
    order = ["received_at", "fiscal_year", "issued_on", "violation_code", "violation_precinct"]
    latest = (
        records.filter("summons_number IS NOT NULL")
        .withColumn("issued_on", parse_issue_date(F.col("issue_date")))
        .groupBy("summons_number")
        .agg(F.max(F.struct(*order)).alias("latest"))
        .select("latest.*")
        .withColumn("year", F.year("issued_on"))
        .filter(F.col("year").isin(*ANALYSED_YEARS))
    )
    # fines are looked up for each code and day, of which there are few, not for each ticket
    daily = latest.groupBy("year", "issued_on", "violation_precinct", "violation_code").agg(
        F.count("*").alias("n")
    )
    return (
        with_fines(daily, schedule)
        .groupBy("year", "violation_precinct", "violation_code")
        .agg(
            F.sum("n").alias("tickets"),
            F.sum(F.when(F.col("fine_amount").isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
            F.coalesce(F.sum(F.col("n") * F.col("fine_amount")), F.lit(0)).cast("long").alias("fines"),
        )
    )


def with_fines(tickets: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``fine_amount``, the fine in force for ``violation_code`` on ``issued_on``; NULL
    where the schedule has none."""
    from_day = Window.partitionBy("_code").orderBy("_from")
    periods = (
        schedule.select(
            F.col("violation_code").alias("_code"), F.col("valid_from").alias("_from"), "fine_amount"
        )
        .dropDuplicates(["_code", "_from"])
        .withColumn("_until", F.lead("_from").over(from_day))
    )
    in_force = (
        (F.col("violation_code") == F.col("_code"))
        & (F.col("issued_on") >= F.col("_from"))
        & (F.col("_until").isNull() | (F.col("issued_on") < F.col("_until")))
    )
    return join_small(tickets, periods, in_force, "left").drop("_code", "_from", "_until")


def latest_plate_tickets(records: DataFrame) -> DataFrame:
    """``plate_id, issued_on, violation_code`` of every ticket of the analysed years, as last
    restated.  Tickets without a number and NULL, blank and placeholder plates are left out."""
    order = ["received_at", "fiscal_year", "issued_on", "violation_code", "plate_id"]
    return (
        records.filter("summons_number IS NOT NULL")
        .withColumn("issued_on", parse_issue_date(F.col("issue_date")))
        .groupBy("summons_number")
        .agg(F.max(F.struct(*order)).alias("latest"))
        .select("latest.plate_id", "latest.issued_on", "latest.violation_code")
        .filter(F.year("issued_on").isin(*ANALYSED_YEARS))
        .filter((F.trim("plate_id") != "") & (F.col("plate_id") != NO_PLATE))
    )


def plate_ticket_sprees(records: DataFrame, gap_days: int = 7) -> DataFrame:
    """Runs of at least two tickets of a plate, each at most ``gap_days`` after the one before:
    ``plate_id, started_on, ended_on, tickets``.

    Tickets are counted per plate and day first, so a window holds at most one row for each
    day of the analysed years, however many tickets a plate has.
    """
    days = latest_plate_tickets(records).groupBy("plate_id", "issued_on").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("plate_id").orderBy("issued_on")
    gap = F.datediff("issued_on", F.lag("issued_on").over(in_order))
    starts = days.withColumn("_starts", (F.coalesce(gap, F.lit(gap_days + 1)) > gap_days).cast("int"))
    return (
        starts.withColumn("_spree", F.sum("_starts").over(in_order))
        .groupBy("plate_id", "_spree")
        .agg(
            F.min("issued_on").alias("started_on"), F.max("issued_on").alias("ended_on"), F.sum("n").alias("tickets")
        )
        .filter("tickets > 1")
        .drop("_spree")
    )


def plates_over_fine_limit(
    records: DataFrame, schedule: DataFrame, limit: int = 500, days: int = 365
) -> DataFrame:
    """Plates fined more than ``limit`` within any ``days`` days: ``plate_id, peak_fines,
    peak_on, tickets``, where the peak is the greatest such total, on the first day that
    reaches it.  Tickets that the schedule does not cover add nothing to the fines."""
    priced = latest_plate_tickets(records).groupBy("plate_id", "issued_on", "violation_code").agg(
        F.count("*").alias("n")
    )
    daily = with_fines(priced, schedule).groupBy("plate_id", "issued_on").agg(
        F.sum(F.coalesce(F.col("n") * F.col("fine_amount"), F.lit(0))).alias("fines"), F.sum("n").alias("n")
    )
    period = Window.partitionBy("plate_id").orderBy(F.unix_date("issued_on")).rangeBetween(1 - days, 0)
    totals = daily.select(
        "plate_id",
        F.struct(
            F.sum("fines").over(period).alias("fines"),
            (-F.unix_date("issued_on")).alias("earlier"),
            F.sum("n").over(period).alias("tickets"),
        ).alias("total"),
    )
    peaks = totals.groupBy("plate_id").agg(F.max("total").alias("peak")).filter(F.col("peak.fines") > limit)
    return peaks.select(
        "plate_id",
        F.col("peak.fines").cast("long").alias("peak_fines"),
        F.date_from_unix_date(-F.col("peak.earlier")).alias("peak_on"),
        "peak.tickets",
    )


def standardize_street_names(tickets: DataFrame) -> DataFrame:
    """For every spelling of a street its rows, the commonest spelling of the same street and
    the rows of all its spellings.  Spellings of one street differ in case and spaces only."""
    spelled = tickets.filter("street_name IS NOT NULL").groupBy("street_name").agg(F.count("*").alias("n"))
    street = F.upper(F.trim(F.regexp_replace("street_name", " +", " ")))
    same = Window.partitionBy("_street")
    commonest = same.orderBy(F.desc("n"), "street_name")
    return spelled.withColumn("_street", street).select(
        "street_name",
        "n",
        F.first("street_name").over(commonest).alias("standard_name"),
        F.sum("n").over(same).alias("street_n"),
    )


# ---------------------------------------------------------------- DuckDB statements

_IN_YEARS = f"year(issued_on) IN {ANALYSED_YEARS}"

PLATES_TICKETED_EVERY_YEAR_SQL = "WITH " + PARSED_SUMMONSES_SQL + f"""
SELECT plate_id, {", ".join(f"count(*) FILTER (WHERE year(issued_on) = {y}) AS n_{y}" for y in ANALYSED_YEARS)},
       count(*) AS n
FROM parsed WHERE {_IN_YEARS} AND trim(plate_id) <> '' AND plate_id <> '{NO_PLATE}'
GROUP BY plate_id HAVING count(DISTINCT year(issued_on)) = {len(ANALYSED_YEARS)}
"""

FINES_BY_PRECINCT_AND_CODE_SQL = "WITH " + PARSED_SUMMONSES_SQL + f""",
latest AS (
  SELECT * FROM parsed WHERE summons_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY received_at DESC, fiscal_year DESC,
    issued_on DESC NULLS LAST, violation_code DESC NULLS LAST, violation_precinct DESC NULLS LAST) = 1
),
priced AS (
  SELECT CAST(year(issued_on) AS INTEGER) AS year, violation_precinct, violation_code,
    (SELECT max_by(fine_amount, valid_from) FROM fine_schedule f
     WHERE f.violation_code = latest.violation_code AND f.valid_from <= latest.issued_on) AS fine
  FROM latest WHERE {_IN_YEARS}
)
SELECT year, violation_precinct, violation_code, count(*) AS tickets,
       count(*) - count(fine) AS unpriced, CAST(coalesce(sum(fine), 0) AS BIGINT) AS fines
FROM priced GROUP BY ALL
"""

STANDARDIZE_STREET_NAMES_SQL = "WITH " + PARSED_SUMMONSES_SQL + f""",
spelled AS (
  SELECT street_name, count(*) AS n, upper(trim(regexp_replace(street_name, ' +', ' ', 'g'))) AS street
  FROM parsed WHERE {_IN_YEARS} AND street_name IS NOT NULL GROUP BY street_name
)
SELECT street_name, n,
       first_value(street_name) OVER (PARTITION BY street ORDER BY n DESC, street_name) AS standard_name,
       CAST(sum(n) OVER (PARTITION BY street) AS BIGINT) AS street_n
FROM spelled
"""

_LATEST_PLATE_TICKETS_SQL = "WITH " + PARSED_SUMMONSES_SQL + f""",
latest AS (
  SELECT plate_id, issued_on, violation_code FROM (
    SELECT * FROM parsed WHERE summons_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY received_at DESC, fiscal_year DESC,
      issued_on DESC NULLS LAST, violation_code DESC NULLS LAST, plate_id DESC NULLS LAST) = 1)
  WHERE {_IN_YEARS} AND trim(plate_id) <> '' AND plate_id <> '{NO_PLATE}'
)"""

PLATE_TICKET_SPREES_SQL = _LATEST_PLATE_TICKETS_SQL + """,
starts AS (
  SELECT *, coalesce(issued_on - lag(issued_on) OVER w > 7, true) AS is_start
  FROM latest WINDOW w AS (PARTITION BY plate_id ORDER BY issued_on)
),
numbered AS (
  SELECT *, sum(CAST(is_start AS INTEGER))
    OVER (PARTITION BY plate_id ORDER BY issued_on, is_start DESC ROWS UNBOUNDED PRECEDING) AS spree
  FROM starts
)
SELECT plate_id, min(issued_on) AS started_on, max(issued_on) AS ended_on, count(*) AS tickets
FROM numbered GROUP BY plate_id, spree HAVING count(*) > 1
"""

PLATES_OVER_FINE_LIMIT_SQL = _LATEST_PLATE_TICKETS_SQL + """,
priced AS (
  SELECT plate_id, issued_on, coalesce((SELECT max_by(fine_amount, valid_from) FROM fine_schedule f
    WHERE f.violation_code = latest.violation_code AND f.valid_from <= latest.issued_on), 0) AS fine
  FROM latest
),
totals AS (
  SELECT a.plate_id, a.issued_on, sum(b.fine) AS fines, count(*) AS tickets
  FROM (SELECT DISTINCT plate_id, issued_on FROM priced) a
  JOIN priced b ON a.plate_id = b.plate_id AND b.issued_on BETWEEN a.issued_on - 364 AND a.issued_on
  GROUP BY ALL
)
SELECT plate_id, CAST(fines AS BIGINT) AS peak_fines, issued_on AS peak_on, tickets FROM totals
WHERE fines > 500 QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY fines DESC, issued_on) = 1
"""
