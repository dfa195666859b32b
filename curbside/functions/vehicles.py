"""Vehicle age from the model year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_from_fixed_year(vehicle_year: Column, as_of: int = 2023) -> Column:
    """``as_of`` minus the model year, where the unknown model year 0 counts as ``as_of``
    (age 0); NULL stays NULL and later model years give negative ages."""
    return (F.lit(as_of) - replace_sentinel(vehicle_year, 0, as_of)).cast("int")


def age_at_issue(issue_year: Column, vehicle_year: Column) -> Column:
    """Age in the ticket's own year; an unknown (0) or NULL model year gives NULL."""
    return F.when(vehicle_year != 0, issue_year - vehicle_year).cast("int")


def replace_sentinel(c: Column, sentinel, value) -> Column:
    """``value`` where the column equals ``sentinel``; NULL stays NULL."""
    return F.when(c == sentinel, F.lit(value)).otherwise(c)
