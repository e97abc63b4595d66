"""Event times, windows and calendar periods.

Timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    lit,
    make_dt_interval,
    nullif,
    regexp_extract,
    replace,
    trunc,
    unix_date,
    unix_micros,
    window,
)

WINDOW_LENGTH = "1 hour"
WINDOW_SLIDE = "30 minutes"

# Matches a timestamp with microseconds. Year 0000 matches the format but is invalid, so it is not captured.
_MONTH_TO_SECOND_PATTERN = r"-\d\d-\d\d \d\d:\d\d:\d\d"
_EVENT_TIME_PATTERN = (
    rf"(?:0000{_MONTH_TO_SECOND_PATTERN}|(\d{{4}}{_MONTH_TO_SECOND_PATTERN}))\.\d{{6}}"
)


def event_time(line: Column) -> Column:
    """Extract the first timestamp in a line, truncated to seconds; return null if missing or invalid."""
    return nullif(regexp_extract(line, _EVENT_TIME_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def time_literal(time: datetime) -> Column:
    """Convert a datetime to a literal column. Naive datetimes are treated as UTC, not local time."""
    utc_time = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    return lit(utc_time.isoformat()).cast("timestamp_ntz")


def sliding_window(
    time: Column | str, length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE
) -> Column:
    """Assign a timestamp to half-open windows, by default one hour long and sliding every 30 minutes."""
    return window(time, length, slide)


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end`` columns."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def iso_format(time: Column) -> Column:
    """Format a timestamp as an ISO-8601 string, such as ``2024-01-15T02:00:00``."""
    return replace(time.cast("string"), lit(" "), lit("T"))


def day_of(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(time) if isinstance(time, str) else time).cast("date")


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(day_of(time), "week")


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    since_midnight = time - day_of(time).cast("timestamp_ntz")
    seconds = since_midnight.cast("interval second").cast("bigint")
    return unix_date(day_of(time)).cast("bigint") * 86_400 + seconds


def time_slot(time: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return floor(epoch_seconds(time) / (bucket_minutes * 60))


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp_ltz`` type that watermarks require."""
    return concat(time.cast("string"), lit("Z")).cast("timestamp_ltz")


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    since_epoch = expr("interval 1 microsecond") * unix_micros(instant)
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch
