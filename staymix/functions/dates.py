"""Date and timestamp helpers, including parsers for free-text booking fields."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of window bounds in the streaming feeds: ISO 8601 with milliseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZZ"

# Accepted input formats. Spark's casts alone would also accept years of any length or sign, named time zones, and
# time-only strings, which they resolve to the date the job runs.
_DATE_PATTERN_TEMPLATE = r"^\s*\d{4}(?:-\d\d?(?:-\d\d?(?:[ T]%s)?)?)?\s*\z"
_DATE_PATTERN = _DATE_PATTERN_TEMPLATE % "(?s:.*)"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN_TEMPLATE
    % r"\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)
_MINUTES_BEFORE_ZONE_PATTERN = r"[ T]\d\d?:\d\d?(?=[Z+-])"


def try_parse_date(column: str) -> Column:
    """Parse a year-month-day string as a date, or return null if invalid. Anything after the day is ignored."""
    return F.when(F.col(column).rlike(_DATE_PATTERN), F.col(column).try_cast("date"))


def try_parse_timestamp(column: str) -> Column:
    """Parse a date string with an optional time and `Z` or offset as a timestamp, or return null if invalid."""
    with_seconds = F.regexp_replace(column, _MINUTES_BEFORE_ZONE_PATTERN, "$0:00")
    timestamp = F.coalesce(
        F.col(column).try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(F.col(column).rlike(_TIMESTAMP_PATTERN), timestamp)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the start date of its "day", "week" or "month"."""
    return F.to_date(timestamp) if period == "day" else F.trunc(timestamp, period)


def format_month(timestamp: Column | str) -> Column:
    return F.date_format(timestamp, "yyyy-MM")


def format_timestamp(timestamp: Column | str) -> Column:
    return F.date_format(timestamp, TIMESTAMP_FORMAT)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_microseconds(duration)} microseconds"


def time_bucket_index(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_micros(timestamp_col) / to_microseconds(bucket_size))
