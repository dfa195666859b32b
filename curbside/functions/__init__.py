"""Column -> Column parsers for the dirty text of ticket records."""

from curbside.functions.dates import (
    clock_hour,
    day_index,
    expiry_as_written,
    parse_compact_date,
    parse_issue_date,
    weekday_name,
)
from curbside.functions.vehicles import age_at_issue, age_from_fixed_year, replace_sentinel

__all__ = [
    "age_at_issue",
    "age_from_fixed_year",
    "clock_hour",
    "day_index",
    "expiry_as_written",
    "parse_compact_date",
    "parse_issue_date",
    "replace_sentinel",
    "weekday_name",
]
