"""Date and time expressions. Timestamps are UTC `timestamp_ntz` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    left,
    length,
    lit,
    make_date,
    month,
    substring,
    to_date,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"


def parse_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS[.ffffff][Z|±HH:MM]]` as a UTC timestamp; return null for any other input."""
    has_offset = (length(text) > 19) & substring(text, -6, 1).isin("+", "-")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    utc_time = left(text, length(text) - 6).try_cast("timestamp_ntz") - offset
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        when(has_offset, utc_time).otherwise(text.try_cast("timestamp_ntz")),
    )


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict `YYYY-MM-DD` format; return null for any other input."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def interval_since_year_zero(time: Column) -> Column:
    """Return the non-negative interval from the start of year 0 to a timestamp."""
    return time - expr("timestamp_ntz'0000-01-01 00:00:00'")


def year_month(time: Column | str) -> Column:
    """Format a timestamp or date as `YYYY-MM`."""
    return substring(to_date(time).cast("string"), 1, 7)


def to_month_index(time: Column | str) -> Column:
    """Convert a timestamp or date to a sequential month index (months since year 0)."""
    return year(time) * 12 + month(time) - 1


def format_month_index(month_index: Column) -> Column:
    """Format an index from `to_month_index` as `YYYY-MM`."""
    return year_month(
        make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))
    )
