"""Time arithmetic on `timestamp_ntz` that ignores the session's time zone.

Block timestamps have no time zone. Spark's `date_trunc`, `date_format` and `timestampdiff`
interpret them in the session time zone and shift them at DST transitions; these functions do not.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from swaptally.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def parse_seconds(text: ColumnOrName) -> Column:
    """Parse the leading `yyyy-MM-dd HH:mm:ss` of a block timestamp, returning null if invalid."""
    prefix = F.substring(text, 1, 19)
    return F.when(prefix.rlike(_TIMESTAMP_PATTERN), prefix.try_cast("timestamp_ntz"))


def parse_nanos(text: ColumnOrName) -> Column:
    """Extract fractional seconds as nanoseconds, a precision Spark timestamps do not support."""
    digits = F.regexp_extract(F.substring(text, 20, 10), r"^\.(\d*)", 1)
    return F.coalesce(F.rpad(digits, 9, "0").cast("int"), F.lit(0))


def format_block_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in the source feed's format, `yyyy-MM-dd HH:mm:ss.SSSSSSSSS`."""
    text = as_column(timestamp).cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 9), 9, "0")
    )


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01, so the result is never negative."""
    return (as_column(timestamp) - timestamp_literal(datetime.min)).cast("bigint")


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert a `to_seconds` value back to a timestamp."""
    return timestamp_literal(datetime.min) + as_column(seconds).cast("interval second")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start`, with each truncated to whole seconds."""
    return to_seconds(end) - to_seconds(start)


def period_number(seconds: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the tumbling window that contains a `to_seconds` value."""
    return F.call_function("div", seconds, F.lit(period_seconds))


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the start of the tumbling window that contains `timestamp`."""
    return from_seconds(
        period_number(to_seconds(timestamp), period_seconds) * period_seconds
    )


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return F.trunc(date_of(timestamp), "week")
