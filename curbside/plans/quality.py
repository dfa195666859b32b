"""Data-quality jobs over raw ticket records: rule checks with quarantine, duplicate and
restated summonses, the current version of each ticket, export-year crosstab, column
profile and category dictionaries."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import clock_hour, parse_compact_date, parse_issue_date
from curbside.operators.indexing import multi_column_index
from curbside.operators.materialize import unsorted_writes, write_table
from curbside.plans.tickets import PARSED_SUMMONSES_SQL
from curbside.schema import TICKET_COLUMNS
from curbside.workspace import new_run_dir

# ---------------------------------------------------------------- rule checks

def ticket_checks() -> list[tuple[str, Column]]:
    """Each check's name and the condition under which a record fails it."""
    vt, ved = F.col("violation_time"), F.col("vehicle_expiration_date")
    return [
        ("missing_summons_number", F.col("summons_number").isNull()),
        ("bad_issue_date", parse_issue_date(F.col("issue_date")).isNull()),
        ("bad_violation_time", vt.isNotNull() & clock_hour(vt).isNull()),
        ("bad_expiration_date", ved.isNotNull() & parse_compact_date(ved).isNull()),
    ]


def with_failed_rules(records: DataFrame, col_name: str = "failed_rules") -> DataFrame:
    """Add an array of the names of the checks each record fails (empty when none)."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in ticket_checks()]))
    return records.withColumn(col_name, failed)


def validate(records: DataFrame, path: str) -> DataFrame:
    """Check every record and write them all under ``path``, in one folder per ``outcome``
    (``passed`` or ``quarantined``), with the names of the failed checks; return the
    quarantine: one row per quarantined record and failed check.

    Each outcome is filtered and written by itself: a write that deals rows to folders would
    sort all records first.  The quarantine is read from its own folder only, and
    ``passed_records(path)`` reads the clean ones with their columns unchanged."""
    checked = with_failed_rules(records)
    has_passed = F.size("failed_rules") == 0
    write_table(checked.filter(has_passed), os.path.join(path, "outcome=passed"))
    write_table(checked.filter(~has_passed), os.path.join(path, "outcome=quarantined"))
    table = records.sparkSession.read.parquet(path)
    return table.filter(F.col("outcome") == "quarantined").select(
        *records.columns, F.explode("failed_rules").alias("rule")
    )


def passed_records(spark, path: str) -> DataFrame:
    """The records of a validated table that failed no check, as they came in."""
    table = spark.read.parquet(path)
    return table.filter(F.col("outcome") == "passed").drop("failed_rules", "outcome")


# ---------------------------------------------------------------- duplicates and versions


def distinct_versions(records: DataFrame, deal_by: str = "summons_number") -> DataFrame:
    """Distinct records with a summons number and how many copies of each arrived.

    The rows are dealt out by summons number first, or by a column that follows from it, which
    also serves every later step that groups by it: they are shuffled once."""
    return (
        records.filter(F.col("summons_number").isNotNull())
        .repartition(deal_by)
        .groupBy(*records.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def duplicate_summonses(records: DataFrame) -> DataFrame:
    """Summons numbers carried by more than one record, with copies, distinct versions,
    fiscal years and the first and last arrival."""
    return (
        distinct_versions(records)
        .groupBy("summons_number")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.size(F.collect_set("fiscal_year")).cast("long").alias("fiscal_years"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _latest_order(columns: list[str]) -> list[str]:
    """Latest arrival first, then the greatest fiscal year, then the remaining columns
    so that the choice among full ties is still repeatable."""
    rest = [c for c in columns if c not in ("summons_number", "received_at", "fiscal_year")]
    return ["received_at", "fiscal_year", *rest]


def mark_latest(records: DataFrame, deal_by: str = "summons_number") -> DataFrame:
    """Distinct records with ``versions``, the number of distinct records that carry the
    summons number, and ``is_current`` for the latest of them."""
    versions = distinct_versions(records, deal_by).drop("copies")
    number = Window.partitionBy(*dict.fromkeys([deal_by, "summons_number"]))
    latest_first = number.orderBy(*[F.col(c).desc_nulls_last() for c in _latest_order(records.columns)])
    return versions.withColumns(
        {
            "versions": F.count(F.lit(1)).over(number),
            "is_current": F.row_number().over(latest_first) == 1,
        }
    )


def latest_ticket_versions(records: DataFrame) -> DataFrame:
    """One row per summons number: its latest record and how many versions it has."""
    return mark_latest(records).filter("is_current").drop("is_current")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("summons_number"), F.lit(buckets)).cast("int")


def upsert_latest(records: DataFrame, table_dir: str, buckets: int | None = None) -> DataFrame:
    """Apply newly arrived records to the ticket table under ``table_dir`` and return its
    current rows.

    One table holds every distinct record seen, with its number of versions and whether it
    is current, partitioned by a hash bucket of the summons number.  Only the buckets that
    the arrivals touch are read, recomputed and replaced.  The new buckets are written in full
    to a folder of their own first, and a journal names it while they move in, so the next run
    completes what a stopped one has begun.  Applying arrivals in any number of steps gives the
    same table as one run over all records.  ``buckets`` defaults to the session's shuffle
    partition count when the table is first written.
    """
    spark = records.sparkSession
    path = os.path.join(table_dir, "versions")
    buckets = _bucket_count(spark, os.path.join(table_dir, "bucket_count"), buckets)
    journal = os.path.join(table_dir, "journal")
    begun = _journal_entry(spark, journal)
    if begun:
        _overwrite_buckets(spark.read.parquet(begun), path)
    arrivals = records.filter(F.col("summons_number").isNotNull())
    if _exists(spark, path):
        touched = [row[0] for row in arrivals.select(_bucket(buckets)).distinct().collect()]
        earlier = spark.read.parquet(path).filter(F.col("bucket").isin(touched))
        arrivals = arrivals.unionByName(earlier.select(*records.columns))
    merged = mark_latest(arrivals.withColumn("bucket", _bucket(buckets)), "bucket")
    staged = new_run_dir(spark, "upsert_versions")
    replacement = write_table(merged, staged)
    _write_journal(spark, journal, staged)
    _overwrite_buckets(replacement, path)
    _write_journal(spark, journal, None)
    return spark.read.parquet(path).filter("is_current").drop("is_current", "bucket")


def _bucket_count(spark, path: str, requested: int | None) -> int:
    """The table's bucket count: fixed when the table is first written, since every
    later run must hash summons numbers into the same buckets."""
    if _exists(spark, path):
        return int(spark.read.json(path).first()["buckets"])
    buckets = requested or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.json(path)
    return buckets


def _journal_entry(spark, journal: str) -> str | None:
    """The folder of replacement buckets that a stopped run had begun to move in."""
    entry = spark.read.schema("staged string").json(journal).first() if _exists(spark, journal) else None
    return entry["staged"] if entry else None


def _write_journal(spark, journal: str, staged: str | None) -> None:
    spark.createDataFrame([(staged,)], "staged string").coalesce(1).write.mode("overwrite").option(
        "ignoreNullFields", False
    ).json(journal)


def _overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets of ``df``, whose files hold whole buckets: they are copied as they
    are read, without another shuffle."""
    with unsorted_writes(df.sparkSession):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(path)
        )


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# ---------------------------------------------------------------- crosstab and profiles


def export_year_crosstab(records: DataFrame) -> DataFrame:
    """Records by export fiscal year and parsed issue year, with how many arrived after
    the end of the fiscal year that contains their issue date."""
    issued = parse_issue_date(F.col("issue_date"))
    fy_start = F.make_date(F.year(issued), F.lit(7), F.lit(1))
    next_fy_start = F.when(F.month(issued) >= 7, F.add_months(fy_start, 12)).otherwise(fy_start)
    late = F.col("received_at") >= next_fy_start.cast("timestamp_ntz")
    return (
        records.withColumns({"issue_year": F.year(issued), "_late": late})
        .groupBy("fiscal_year", "issue_year")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("_late", F.lit(False))).alias("n_late"))
    )


def column_null_profile(records: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and the exact number of distinct non-NULL values.

    Every column is turned into ``(column_name, value-as-text)`` pairs in one pass; the
    pairs are counted with map-side partial aggregation, so a column with few values
    costs few shuffled rows."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in records.columns
            ]
        )
    )
    per_value = (
        records.select(pairs.alias("kv"))
        .select("kv.column_name", "kv.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    counted = per_value.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    names = records.sparkSession.createDataFrame([(c,) for c in records.columns], "column_name string")
    return names.join(counted, "column_name", "left").fillna(0)


# The eleven categorical ticket columns, in the order the correlation features list them.
CATEGORY_COLUMNS = [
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


def category_index_dictionary(records: DataFrame) -> DataFrame:
    """Frequency-rank dictionaries of the categorical columns, all in one distributed
    pass, including the very wide plate and street columns."""
    return multi_column_index(records, CATEGORY_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements

_ALL = ", ".join(TICKET_COLUMNS)

VALIDATE_TICKETS_SQL = "WITH " + PARSED_SUMMONSES_SQL + """,
checks AS (
  SELECT summons_number, fiscal_year, received_at,
    [CASE WHEN summons_number IS NULL THEN 'missing_summons_number' END,
     CASE WHEN issued_on IS NULL THEN 'bad_issue_date' END,
     CASE WHEN violation_time IS NOT NULL AND hour IS NULL THEN 'bad_violation_time' END,
     CASE WHEN vehicle_expiration_date IS NOT NULL AND expires_on IS NULL
          THEN 'bad_expiration_date' END] AS rules
  FROM parsed
)
SELECT summons_number, fiscal_year, received_at, rule
FROM (SELECT summons_number, fiscal_year, received_at, unnest(rules) AS rule FROM checks)
WHERE rule IS NOT NULL
"""

DUPLICATE_SUMMONSES_SQL = f"""
WITH v AS (
  SELECT {_ALL}, count(*) AS copies FROM summonses WHERE summons_number IS NOT NULL
  GROUP BY ALL
)
SELECT summons_number, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       count(DISTINCT fiscal_year) AS fiscal_years,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM v GROUP BY summons_number HAVING sum(copies) > 1
"""

_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in _latest_order(TICKET_COLUMNS)
)

LATEST_TICKET_VERSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT {_ALL} FROM summonses WHERE summons_number IS NOT NULL)
SELECT {_ALL}, versions FROM (
  SELECT *, count(*) OVER (PARTITION BY summons_number) AS versions,
         row_number() OVER (PARTITION BY summons_number ORDER BY {_ORDER}) AS r
  FROM v
) WHERE r = 1
"""

EXPORT_YEAR_CROSSTAB_SQL = "WITH " + PARSED_SUMMONSES_SQL + """
SELECT fiscal_year, CAST(year(issued_on) AS INTEGER) AS issue_year, count(*) AS n,
       count(*) FILTER (WHERE received_at >=
         CAST(make_date(CAST(year(issued_on) AS INTEGER) + CASE WHEN month(issued_on) >= 7 THEN 1 ELSE 0 END, 7, 1)
              AS TIMESTAMP)) AS n_late
FROM parsed GROUP BY 1, 2
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM summonses"
    for c in TICKET_COLUMNS
)

CATEGORY_INDEX_DICTIONARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT column_name, value, n,
       CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS INTEGER) AS idx FROM (
  SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n
  FROM summonses WHERE {c} IS NOT NULL GROUP BY 2)"""
    for c in CATEGORY_COLUMNS
)


# ---------------------------------------------------------------- arrival delay and restatements

# Upper bounds, in days, of the arrival-delay buckets, with the label of each bucket.
DELAY_BUCKETS = [
    (0, "before issue"),
    (1, "within 1 day"),
    (7, "1-7 days"),
    (30, "7-30 days"),
    (365, "30-365 days"),
]
LAST_DELAY_BUCKET = "over 365 days"


def late_arrival_profile(records: DataFrame) -> DataFrame:
    """Per export fiscal year and delay bucket: records, and the share of the export.
    The delay is ``received_at`` minus the parsed issue date at midnight, in whole days and
    the same in every session time zone; records whose issue date does not parse form the
    bucket ``unknown``."""
    issued = parse_issue_date(F.col("issue_date"))
    days = F.datediff(F.col("received_at").cast("date"), issued)
    bucket = F.when(issued.isNull(), F.lit("unknown"))
    order = F.when(issued.isNull(), F.lit(len(DELAY_BUCKETS) + 1))
    for i, (limit, label) in enumerate(DELAY_BUCKETS):
        bucket = bucket.when(days < limit, F.lit(label))
        order = order.when(days < limit, F.lit(i))
    bucket = bucket.otherwise(F.lit(LAST_DELAY_BUCKET))
    order = order.otherwise(F.lit(len(DELAY_BUCKETS)))
    counts = records.groupBy(
        "fiscal_year", bucket.alias("delay"), order.cast("int").alias("delay_order")
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("fiscal_year")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w)).select(
        "fiscal_year", "delay_order", "delay", "n", "share"
    )


# Fields a restatement may change, compared across the versions of one summons number.
RESTATED_FIELDS = [
    "violation_county",
    "vehicle_expiration_date",
    "plate_id",
    "violation_code",
    "violation_description",
]


def restatement_field_changes(records: DataFrame) -> DataFrame:
    """Per field and fiscal year of a number's latest record: how many summons numbers
    with more than one distinct version changed that field.  Versions are compared as
    distinct records, so exact copies never count as changes; NULL is a value."""
    versions = distinct_versions(records).drop("copies")
    per_number = versions.groupBy("summons_number").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("received_at", "fiscal_year")).getField("fiscal_year").alias("fiscal_year"),
        *[
            (F.min(F.struct(c)) != F.max(F.struct(c))).alias(c)
            for c in RESTATED_FIELDS
        ],
    ).filter(F.col("versions") > 1)
    changed = F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("changed")) for c in RESTATED_FIELDS]
    )
    return (
        per_number.select("fiscal_year", F.inline(changed))
        .groupBy("field", "fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("restated_numbers"),
            F.count_if("changed").alias("changed_numbers"),
        )
    )


LATE_ARRIVAL_PROFILE_SQL = "WITH " + PARSED_SUMMONSES_SQL + """,
d AS (
  SELECT fiscal_year,
    CASE WHEN issued_on IS NULL THEN NULL
         ELSE (epoch_us(received_at) - epoch_us(CAST(issued_on AS TIMESTAMP))) / 3600000000.0 END AS h,
    issued_on
  FROM parsed
),
b AS (
  SELECT fiscal_year,
    CASE WHEN issued_on IS NULL THEN 6 WHEN h < 0 THEN 0 WHEN h < 24 THEN 1 WHEN h < 168 THEN 2
         WHEN h < 720 THEN 3 WHEN h < 8760 THEN 4 ELSE 5 END AS delay_order
  FROM d
),
c AS (SELECT fiscal_year, delay_order, count(*) AS n FROM b GROUP BY 1, 2)
SELECT fiscal_year, CAST(delay_order AS INTEGER) AS delay_order,
  ['before issue', 'within 1 day', '1-7 days', '7-30 days', '30-365 days', 'over 365 days', 'unknown'][delay_order + 1] AS delay,
  n, n::DOUBLE / sum(n) OVER (PARTITION BY fiscal_year) AS share
FROM c
"""

RESTATEMENT_FIELD_CHANGES_SQL = f"""
WITH v AS (SELECT DISTINCT {_ALL} FROM summonses WHERE summons_number IS NOT NULL),
n AS (
  SELECT summons_number, count(*) AS versions,
         arg_max(fiscal_year, (received_at, fiscal_year)) AS fiscal_year,
         {", ".join(f"count(DISTINCT coalesce(CAST({c} AS VARCHAR), chr(0))) AS {c}" for c in RESTATED_FIELDS)}
  FROM v GROUP BY summons_number HAVING count(*) > 1
),
f AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS field, fiscal_year, {c} > 1 AS changed FROM n" for c in RESTATED_FIELDS)}
)
SELECT field, fiscal_year, count(*) AS restated_numbers, count(*) FILTER (WHERE changed) AS changed_numbers
FROM f GROUP BY 1, 2
"""
