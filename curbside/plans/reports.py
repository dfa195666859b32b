"""Yearly and three-year ticket reports over the *tickets* frame.

Each report is one grouped query with a ``year`` column where it is per year, instead
of one query per year: one scan, one shuffle of partial counts.  Where a report is a
ranking, groups are counted first and ranked afterwards (see ``operators.aggregate``).
The ``*_SQL`` constants state the same reports in DuckDB SQL over views named like the
source tables; tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import (
    age_at_issue,
    age_from_fixed_year,
    day_index,
    expiry_as_written,
)
from curbside.operators.aggregate import (
    group_count,
    percent_where,
    share_of_top_k,
    top_k,
)
from curbside.operators.indexing import number_sorted
from curbside.operators.joins import join_small
from curbside.plans.tickets import ANALYSED_YEARS, PARSED_SUMMONSES_SQL

# ---------------------------------------------------------------- expiry shares


def expired_share(tickets: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Per group, tickets whose registration expired before the issue date, and their
    percentage of all tickets.  A NULL expiry never counts as expired."""
    return percent_where(tickets, F.col("expires_on") < F.col("issued_on"), by=list(by))


def expired_share_as_written(tickets: DataFrame) -> DataFrame:
    """``expired_share`` with the expiry read as the original analysis read it: the month
    digits taken for minutes, so every expiry falls in January."""
    expiry = expiry_as_written(F.col("vehicle_expiration_date"))
    return percent_where(tickets, expiry < F.col("issued_on"), by=["year"])


def expired_share_by_state(tickets: DataFrame) -> DataFrame:
    """Expired-registration share per year and registration state (NULL state a group)."""
    return expired_share(tickets, by=("year", "registration_state"))


# ---------------------------------------------------------------- rankings


def top_plate_types(tickets: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` commonest plate types of each year, ranked 1..k."""
    return top_k(tickets, ["plate_type"], k, by=["year"]).select(
        "year", "plate_type", "n", "rank"
    )


def top_vehicle_makes(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest vehicle makes of each year, spellings kept apart."""
    return top_k(tickets, ["vehicle_make"], k, by=["year"]).select(
        "year", "vehicle_make", "n", "rank"
    )


def top_violation_codes(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest violation codes of each year."""
    return top_k(tickets, ["violation_code"], k, by=["year"]).select(
        "year", "violation_code", "n", "rank"
    )


def top_body_types(tickets: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` commonest vehicle body types of each year."""
    return top_k(tickets, ["vehicle_body_type"], k, by=["year"]).select(
        "year", "vehicle_body_type", "n", "rank"
    )


def top_streets_by_year(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most ticketed street names of each year, compared exactly as stored."""
    return top_k(tickets, ["street_name"], k, by=["year"]).select(
        "year", "street_name", "n", "rank"
    )


def top_issuers(tickets: DataFrame, k: int = 20) -> DataFrame:
    """Issuer codes with most tickets per year; tickets without an issuer code are left out."""
    rows = tickets.filter(F.col("issuer_code").isNotNull())
    return top_k(rows, ["issuer_code"], k, by=["year"]).select(
        "year", "issuer_code", "n", "rank"
    )


def top_plates(tickets: DataFrame, k: int = 20) -> DataFrame:
    """Plates with most tickets per year, placeholder plates included, NULL left out."""
    rows = tickets.filter(F.col("plate_id").isNotNull())
    return top_k(rows, ["plate_id"], k, by=["year"]).select("year", "plate_id", "n", "rank")


def top_code_body_state(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest (code, body type, state) combinations over all years."""
    keys = ["violation_code", "vehicle_body_type", "registration_state"]
    return top_k(tickets, keys, k).select(*keys, "n", "rank")


def top_make_code(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` commonest (make, code) pairs over all years."""
    keys = ["vehicle_make", "violation_code"]
    return top_k(tickets, keys, k).select(*keys, "n", "rank")


def top_agencies(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` issuing agencies with most tickets over all years."""
    return top_k(tickets, ["issuing_agency"], k).select("issuing_agency", "n", "rank")


def top_streets(tickets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most ticketed street names over all years."""
    return top_k(tickets, ["street_name"], k).select("street_name", "n", "rank")


def vehicle_age_counts(tickets: DataFrame, k: int = 20, as_of: int = 2023) -> DataFrame:
    """Commonest vehicle ages counted from a fixed year; model year 0 gives age 0."""
    aged = tickets.withColumn("vehicle_age", age_from_fixed_year(F.col("vehicle_year"), as_of))
    return top_k(aged, ["vehicle_age"], k).select("vehicle_age", "n", "rank")


def state_share(tickets: DataFrame, k: int = 10) -> DataFrame:
    """Each year's ``k`` leading registration states and their share of those ``k``."""
    return share_of_top_k(tickets, ["registration_state"], k, by=["year"]).select(
        "year", "registration_state", "n", "pct_of_top", "rank"
    )


def top_descriptions(
    summonses: DataFrame, fiscal_year: int = 2023, k: int = 10, sample: int | None = None
) -> DataFrame:
    """Leading violation descriptions of one fiscal-year export, unparsed, by the number of
    records carrying a summons number.  With ``sample=m``, only records whose summons
    number is among the ``m`` lowest distinct numbers of that export count."""
    export = summonses.filter(F.col("fiscal_year") == fiscal_year)
    if sample is not None:
        # The cutoff is the sample-th smallest distinct number, found by numbering the
        # distinct numbers with a distributed sort rather than merging every task's
        # lowest ``sample`` numbers in one task.
        numbers = (
            export.select("summons_number").filter(F.col("summons_number").isNotNull()).distinct()
        )
        numbered = number_sorted(numbers, [F.col("summons_number")], "position")
        cutoff = numbered.filter(F.col("position") < sample).agg(F.max("summons_number")).scalar()
        export = export.filter(F.col("summons_number") <= cutoff)
    rows = export.filter(F.col("violation_description").isNotNull())
    return top_k(rows, ["violation_description"], k, counted="summons_number").select(
        "violation_description", "n", "rank"
    )


# ---------------------------------------------------------------- full groupings


def street_code_counts(tickets: DataFrame) -> DataFrame:
    """Tickets for every (street name, violation code) pair, no limit."""
    return group_count(tickets, ["street_name", "violation_code"])


def precinct_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per violation precinct and year; 0 (unknown) is a precinct like any other."""
    return group_count(tickets, ["year", "violation_precinct"])


def monthly_code_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per violation code in every month."""
    return group_count(tickets, ["year", "month", "violation_code"])


def weekday_profile(tickets: DataFrame) -> DataFrame:
    """Tickets per weekday and year; ``day_index`` 1 is Monday."""
    return (
        group_count(tickets.withColumn("day_index", day_index(F.col("issued_on"))),
                    ["year", "day_of_week", "day_index"])
        .select("year", "day_of_week", "day_index", "n")
    )


def weekday_hour_profile(tickets: DataFrame) -> DataFrame:
    """Tickets by year, weekday and hour of day, for a weekly heat map; no-hour rows drop."""
    rows = tickets.filter(F.col("hour").isNotNull()).withColumn(
        "day_index", day_index(F.col("issued_on"))
    )
    return group_count(rows, ["year", "day_index", "day_of_week", "hour"])


def monthly_profile(tickets: DataFrame) -> DataFrame:
    """Per year and month, tickets that carry a summons number."""
    return group_count(tickets, ["year", "month"], counted="summons_number")


def hourly_profile(tickets: DataFrame) -> DataFrame:
    """Per year and hour of day, tickets that carry a summons number; no-hour rows drop."""
    rows = tickets.filter(F.col("hour").isNotNull())
    return group_count(rows, ["year", "hour"], counted="summons_number")


def daily_counts(tickets: DataFrame) -> DataFrame:
    """Tickets per issue day (days without tickets are absent), and those with a number."""
    return tickets.groupBy("issued_on").agg(
        F.count(F.lit(1)).alias("n"), F.count("summons_number").alias("n_with_number")
    )


def vehicle_age_at_issue(tickets: DataFrame) -> DataFrame:
    """Vehicle age in the ticket's own year by year; unknown model years form a NULL group."""
    aged = tickets.withColumn("age", age_at_issue(F.col("year"), F.col("vehicle_year")))
    return group_count(aged, ["year", "age"])


def tickets_per_plate_histogram(tickets: DataFrame) -> DataFrame:
    """Per year, how many plates got exactly ``tickets`` tickets."""
    per_plate = group_count(
        tickets.filter(F.col("plate_id").isNotNull()), ["year", "plate_id"], "tickets"
    )
    return group_count(per_plate, ["year", "tickets"], "plates")


def year_over_year_code_change(
    tickets: DataFrame, years: Sequence[int] = ANALYSED_YEARS
) -> DataFrame:
    """Per violation code, each year's count against the year before, from the second
    listed year on.  One aggregation counts every year side by side."""
    years = list(years)
    counts = (
        tickets.filter(F.col("violation_code").isNotNull())
        .groupBy("violation_code")
        .agg(*[F.count_if(F.col("year") == y).alias(f"n_{y}") for y in years])
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(y).alias("year"),
                F.col(f"n_{y}").alias("n"),
                F.col(f"n_{p}").alias("prev_n"),
            )
            for p, y in zip(years, years[1:])
        ]
    )
    return (
        counts.select("violation_code", F.inline(pairs))
        .filter((F.col("n") > 0) | (F.col("prev_n") > 0))
        .withColumn("change", F.col("n") - F.col("prev_n"))
        .withColumn(
            "pct_change",
            F.when(F.col("prev_n") != 0, F.lit(100.0) * F.col("change") / F.col("prev_n")),
        )
        .select("violation_code", "year", "n", "prev_n", "change", "pct_change")
    )


# ---------------------------------------------------------------- holidays


def holiday_counts(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tickets carrying a summons number on each holiday of ``calendar`` (one column,
    ``holiday``).  Holidays without tickets and other days are absent.  The calendar is
    broadcast after its size is checked, so the ticket side is never shuffled for it."""
    on_holiday = join_small(
        tickets.select("issued_on", "summons_number"),
        calendar.select(F.col("holiday").alias("issued_on")).distinct(),
        on="issued_on",
    )
    return (
        on_holiday.groupBy(F.col("issued_on").alias("holiday"))
        .agg(F.count("summons_number").alias("n"))
        .select(F.year("holiday").alias("year"), "holiday", "n")
    )


def holiday_daily_average(
    tickets: DataFrame, calendar: DataFrame, years: Sequence[int] = ANALYSED_YEARS
) -> DataFrame:
    """Average tickets per holiday against the average per ordinary day, per year.
    Days without tickets count as days."""
    spark = tickets.sparkSession
    dates = calendar.select("holiday").distinct()
    flagged = join_small(
        tickets.select("year", "issued_on"),
        dates.select(F.col("holiday").alias("issued_on"), F.lit(True).alias("is_holiday")),
        on="issued_on",
        how="left",
    )
    per_year = flagged.groupBy("year").agg(
        F.count_if(F.col("is_holiday").isNotNull()).alias("holiday_tickets"),
        F.count_if(F.col("is_holiday").isNull()).alias("ordinary_tickets"),
    )
    holiday_days = dates.groupBy(F.year("holiday").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("holiday_days")
    )
    spine = spark.createDataFrame([(int(y),) for y in years], "year int")
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    next_first = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    out = (
        spine.join(F.broadcast(holiday_days), "year", "left")
        .join(F.broadcast(per_year), "year", "left")
        .select(
            "year",
            F.coalesce("holiday_days", F.lit(0)).alias("holiday_days"),
            F.coalesce("holiday_tickets", F.lit(0)).cast("long").alias("holiday_tickets"),
            (F.datediff(next_first, first) - F.coalesce("holiday_days", F.lit(0)))
            .cast("int")
            .alias("ordinary_days"),
            F.coalesce("ordinary_tickets", F.lit(0)).cast("long").alias("ordinary_tickets"),
        )
    )
    holiday_avg = F.when(
        F.col("holiday_days") > 0, F.col("holiday_tickets") / F.col("holiday_days")
    )
    ordinary_avg = F.when(
        F.col("ordinary_days") > 0, F.col("ordinary_tickets") / F.col("ordinary_days")
    )
    return (
        out.withColumn("holiday_avg", holiday_avg.cast("double"))
        .withColumn("ordinary_avg", ordinary_avg.cast("double"))
        .withColumn(
            "ratio",
            F.when(F.col("ordinary_avg") != 0, F.col("holiday_avg") / F.col("ordinary_avg")),
        )
    )


# ---------------------------------------------------------------- DuckDB statements

_T = "WITH " + PARSED_SUMMONSES_SQL


def _per_year_top(key: str, k: int, where: str = "TRUE") -> str:
    return _T + f"""
SELECT year, {key}, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT year, {key}, n,
         row_number() OVER (PARTITION BY year ORDER BY n DESC, {key} ASC NULLS LAST) AS rank
  FROM (SELECT year, {key}, count(*) AS n FROM tickets WHERE {where} GROUP BY year, {key})
) WHERE rank <= {k}
"""


def _overall_top(keys: Sequence[str], k: int) -> str:
    cols = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in keys)
    return _T + f"""
SELECT {cols}, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT {cols}, n, row_number() OVER (ORDER BY n DESC, {order}) AS rank
  FROM (SELECT {cols}, count(*) AS n FROM tickets GROUP BY {cols})
) WHERE rank <= {k}
"""


_EXPIRED = """
SELECT {keys}, count(*) AS total,
       count(*) FILTER (WHERE {expiry} < issued_on) AS expired,
       100.0::DOUBLE * count(*) FILTER (WHERE {expiry} < issued_on) / count(*) AS pct_expired
FROM tickets GROUP BY {keys}
"""

EXPIRED_SHARE_SQL = _T + _EXPIRED.format(keys="year", expiry="expires_on")

EXPIRED_SHARE_AS_WRITTEN_SQL = _T + _EXPIRED.format(
    keys="year",
    expiry="""(CASE WHEN vehicle_expiration_date BETWEEN 10000000 AND 99999999
                  AND (vehicle_expiration_date // 100) % 100 < 60
                  AND vehicle_expiration_date % 100 BETWEEN 1 AND 31
             THEN make_date(CAST(vehicle_expiration_date // 10000 AS INTEGER), 1,
                            CAST(vehicle_expiration_date % 100 AS INTEGER)) END)""",
)

EXPIRED_SHARE_BY_STATE_SQL = _T + _EXPIRED.format(
    keys="year, registration_state", expiry="expires_on"
)

TOP_PLATE_TYPES_SQL = _per_year_top("plate_type", 7)
TOP_VEHICLE_MAKES_SQL = _per_year_top("vehicle_make", 20)
TOP_VIOLATION_CODES_SQL = _per_year_top("violation_code", 20)
TOP_BODY_TYPES_SQL = _per_year_top("vehicle_body_type", 30)
TOP_STREETS_BY_YEAR_SQL = _per_year_top("street_name", 20)
TOP_ISSUERS_SQL = _per_year_top("issuer_code", 20, "issuer_code IS NOT NULL")
TOP_PLATES_SQL = _per_year_top("plate_id", 20, "plate_id IS NOT NULL")
TOP_CODE_BODY_STATE_SQL = _overall_top(
    ["violation_code", "vehicle_body_type", "registration_state"], 20
)
TOP_MAKE_CODE_SQL = _overall_top(["vehicle_make", "violation_code"], 20)
TOP_AGENCIES_SQL = _overall_top(["issuing_agency"], 20)
TOP_STREETS_SQL = _overall_top(["street_name"], 20)

VEHICLE_AGE_COUNTS_SQL = _T + """
SELECT vehicle_age, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT vehicle_age, n,
         row_number() OVER (ORDER BY n DESC, vehicle_age ASC NULLS LAST) AS rank
  FROM (SELECT CAST(2023 - CASE WHEN vehicle_year = 0 THEN 2023 ELSE vehicle_year END
                    AS INTEGER) AS vehicle_age, count(*) AS n
        FROM tickets GROUP BY 1)
) WHERE rank <= 20
"""

STATE_SHARE_SQL = _T + """
SELECT year, registration_state, n,
       100.0::DOUBLE * n / sum(n) OVER (PARTITION BY year) AS pct_of_top,
       CAST(rank AS INTEGER) AS rank
FROM (
  SELECT year, registration_state, n,
         row_number() OVER (PARTITION BY year
                            ORDER BY n DESC, registration_state ASC NULLS LAST) AS rank
  FROM (SELECT year, registration_state, count(*) AS n FROM tickets GROUP BY 1, 2)
) WHERE rank <= 10
"""

_DESCRIPTIONS = """
SELECT violation_description, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT violation_description, n,
         row_number() OVER (ORDER BY n DESC, violation_description ASC NULLS LAST) AS rank
  FROM (SELECT violation_description, count(summons_number) AS n
        FROM export WHERE violation_description IS NOT NULL GROUP BY 1)
) WHERE rank <= 10
"""

TOP_DESCRIPTIONS_SQL = (
    "WITH export AS (SELECT * FROM summonses WHERE fiscal_year = 2023)" + _DESCRIPTIONS
)

TOP_DESCRIPTIONS_SAMPLE_SQL = """
WITH fy AS (SELECT * FROM summonses WHERE fiscal_year = 2023),
cutoff AS (
  SELECT max(summons_number) AS c FROM (
    SELECT DISTINCT summons_number FROM fy WHERE summons_number IS NOT NULL
    ORDER BY summons_number LIMIT 100000)
),
export AS (SELECT fy.* FROM fy, cutoff WHERE fy.summons_number <= cutoff.c)
""" + _DESCRIPTIONS

STREET_CODE_COUNTS_SQL = _T + """
SELECT street_name, violation_code, count(*) AS n FROM tickets GROUP BY 1, 2
"""

PRECINCT_COUNTS_SQL = _T + """
SELECT year, violation_precinct, count(*) AS n FROM tickets GROUP BY 1, 2
"""

MONTHLY_CODE_COUNTS_SQL = _T + """
SELECT year, month, violation_code, count(*) AS n FROM tickets GROUP BY 1, 2, 3
"""

WEEKDAY_PROFILE_SQL = _T + """
SELECT year, day_of_week, CAST(isodow(issued_on) AS INTEGER) AS day_index, count(*) AS n
FROM tickets GROUP BY 1, 2, 3
"""

WEEKDAY_HOUR_PROFILE_SQL = _T + """
SELECT year, CAST(isodow(issued_on) AS INTEGER) AS day_index, day_of_week, hour,
       count(*) AS n
FROM tickets WHERE hour IS NOT NULL GROUP BY 1, 2, 3, 4
"""

MONTHLY_PROFILE_SQL = _T + """
SELECT year, month, count(summons_number) AS n FROM tickets GROUP BY 1, 2
"""

HOURLY_PROFILE_SQL = _T + """
SELECT year, hour, count(summons_number) AS n FROM tickets WHERE hour IS NOT NULL
GROUP BY 1, 2
"""

DAILY_COUNTS_SQL = _T + """
SELECT issued_on, count(*) AS n, count(summons_number) AS n_with_number
FROM tickets GROUP BY 1
"""

VEHICLE_AGE_AT_ISSUE_SQL = _T + """
SELECT year, CAST(CASE WHEN vehicle_year <> 0 THEN year - vehicle_year END AS INTEGER) AS age,
       count(*) AS n
FROM tickets GROUP BY 1, 2
"""

TICKETS_PER_PLATE_HISTOGRAM_SQL = _T + """
SELECT year, tickets, count(*) AS plates FROM (
  SELECT year, plate_id, count(*) AS tickets FROM tickets
  WHERE plate_id IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2
"""

YEAR_OVER_YEAR_CODE_CHANGE_SQL = _T + """,
counts AS (
  SELECT violation_code,
         count(*) FILTER (WHERE year = 2020) AS n_2020,
         count(*) FILTER (WHERE year = 2021) AS n_2021,
         count(*) FILTER (WHERE year = 2022) AS n_2022
  FROM tickets WHERE violation_code IS NOT NULL GROUP BY 1
),
pairs AS (
  SELECT violation_code, 2021 AS year, n_2021 AS n, n_2020 AS prev_n FROM counts
  UNION ALL
  SELECT violation_code, 2022 AS year, n_2022 AS n, n_2021 AS prev_n FROM counts
)
SELECT violation_code, CAST(year AS INTEGER) AS year, n, prev_n, n - prev_n AS change,
       CASE WHEN prev_n <> 0 THEN 100.0::DOUBLE * (n - prev_n) / prev_n END AS pct_change
FROM pairs WHERE n > 0 OR prev_n > 0
"""


def _holiday_counts_sql(calendar: str) -> str:
    return _T + f""",
cal AS (SELECT DISTINCT holiday FROM holidays WHERE calendar = '{calendar}')
SELECT CAST(year(cal.holiday) AS INTEGER) AS year, cal.holiday, count(t.summons_number) AS n
FROM tickets t JOIN cal ON t.issued_on = cal.holiday
GROUP BY cal.holiday
"""


HOLIDAY_COUNTS_SQL = _holiday_counts_sql("corrected")
HOLIDAY_COUNTS_AS_WRITTEN_SQL = _holiday_counts_sql("as_written")

HOLIDAY_DAILY_AVERAGE_SQL = _T + """,
cal AS (SELECT DISTINCT holiday FROM holidays WHERE calendar = 'corrected'),
years AS (SELECT CAST(y AS INTEGER) AS year FROM (VALUES (2020), (2021), (2022)) v(y)),
hd AS (SELECT CAST(year(holiday) AS INTEGER) AS year, count(*) AS holiday_days
       FROM cal GROUP BY 1),
ht AS (SELECT t.year,
              count(*) FILTER (WHERE c.holiday IS NOT NULL) AS holiday_tickets,
              count(*) FILTER (WHERE c.holiday IS NULL) AS ordinary_tickets
       FROM tickets t LEFT JOIN cal c ON t.issued_on = c.holiday GROUP BY 1),
base AS (
  SELECT y.year,
         CAST(coalesce(hd.holiday_days, 0) AS INTEGER) AS holiday_days,
         CAST(coalesce(ht.holiday_tickets, 0) AS BIGINT) AS holiday_tickets,
         CAST(date_diff('day', make_date(y.year, 1, 1), make_date(y.year + 1, 1, 1))
              - coalesce(hd.holiday_days, 0) AS INTEGER) AS ordinary_days,
         CAST(coalesce(ht.ordinary_tickets, 0) AS BIGINT) AS ordinary_tickets
  FROM years y LEFT JOIN hd USING (year) LEFT JOIN ht USING (year)
)
SELECT *,
  CASE WHEN holiday_days > 0 THEN holiday_tickets::DOUBLE / holiday_days END AS holiday_avg,
  CASE WHEN ordinary_days > 0 THEN ordinary_tickets::DOUBLE / ordinary_days END AS ordinary_avg,
  CASE WHEN ordinary_days > 0 AND ordinary_tickets > 0 AND holiday_days > 0
       THEN (holiday_tickets::DOUBLE / holiday_days) / (ordinary_tickets::DOUBLE / ordinary_days)
  END AS ratio
FROM base
"""
