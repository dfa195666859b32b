"""Parsers for issue dates, clock times and compact expiry dates.

All of them are built from Spark's built-in expressions, so they stay inside
whole-stage code generation, and all of them turn text that does not parse into NULL
instead of raising, whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading month/day/four-digit-year part of an issue date; any text may follow it.
ISSUE_DATE_PREFIX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

# A clock time of four digits hhmm (hour 01-12, minute 00-59) then A or P.
CLOCK_TIME = r"^(0[1-9]|1[0-2])[0-5][0-9][AP]$"


def parse_issue_date(c: Column) -> Column:
    """``M/d/yyyy`` text, optionally followed by other text (``07/04/2021 12:00:00 AM``),
    as a date; a date that does not exist or any other form gives NULL.  One regular
    expression cuts the leading date; text without one gives an empty prefix and NULL."""
    prefix = F.regexp_extract(c, ISSUE_DATE_PREFIX, 0)
    return F.try_to_date(F.nullif(prefix, F.lit("")), "M/d/yyyy")


def clock_hour(c: Column) -> Column:
    """Hour 0-23 of a ``hhmmA``/``hhmmP`` clock time (``1200A`` is 0, ``1230P`` is 12);
    any other text, such as ``0843``, ``843A``, ``08.3A`` or ``1330P``, gives NULL."""
    hh = F.substring(c, 1, 2).cast("int")
    return F.when(
        (F.length(c) == 5) & c.rlike(CLOCK_TIME),
        F.pmod(hh, F.lit(12)) + F.when(F.substring(c, 5, 1) == "P", 12).otherwise(0),
    ).cast("int")


def parse_compact_date(c: Column) -> Column:
    """An eight-digit ``yyyyMMdd`` integer as a date; 0, ``88880088``, seven digits or a
    date that does not exist (``20210231``) give NULL.  Month and day ranges are checked
    arithmetically first, so the common placeholders never reach the date parser."""
    month = F.pmod(F.floor(c / 100), F.lit(100))
    day = F.pmod(c, F.lit(100))
    return F.when(
        c.between(10_000_000, 99_999_999) & month.between(1, 12) & day.between(1, 31),
        F.try_to_date(c.cast("string"), "yyyyMMdd"),
    )


def expiry_as_written(c: Column) -> Column:
    """An eight-digit ``yyyyXXdd`` integer read with the month taken for minutes:
    ``XX`` must be 00-59 and is ignored, ``dd`` must be 01-31, and the result is
    January ``dd`` of ``yyyy`` (``20210815`` gives 2021-01-15)."""
    minutes = F.pmod(F.floor(c / 100), F.lit(100))
    day = F.pmod(c, F.lit(100))
    year = F.floor(c / 10_000)
    return F.when(
        c.between(10_000_000, 99_999_999) & (minutes < 60) & day.between(1, 31),
        F.make_date(year.cast("int"), F.lit(1), day.cast("int")),
    )


def weekday_name(d: Column) -> Column:
    """English three-letter weekday name, ``Mon`` to ``Sun``."""
    return F.date_format(d, "E")


def day_index(d: Column) -> Column:
    """Weekday number, 1 for Monday to 7 for Sunday."""
    return (F.weekday(d) + 1).cast("int")
