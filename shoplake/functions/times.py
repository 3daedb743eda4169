"""UTC calendar arithmetic and ISO 8601 parsing.

All calculations use microseconds since the epoch, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    left,
    length,
    lit,
    pmod,
    substr,
    substring,
    substring_index,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from shoplake.functions.columns import ColumnOrName, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# YYYY-MM-DD, then optionally T or a space, HH:MM[:SS[.digits]] and Z or an offset.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_8601_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def epoch_micros(value: date | datetime) -> int:
    """Return microseconds since the epoch. Dates are treated as UTC midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return duration_micros(value.replace(tzinfo=value.tzinfo or UTC) - _EPOCH)


def timestamp_literal(value: date | datetime | int) -> Column:
    """Build a timestamp literal that supports predicate pushdown. An int is read as microseconds since the epoch."""
    return timestamp_micros(
        lit(value if isinstance(value, int) else epoch_micros(value))
    )


def period_index(
    timestamp: ColumnOrName, duration: timedelta, origin: datetime | None = None
) -> Column:
    """Return the index of the period of length ``duration`` that contains the timestamp.

    Period 0 starts at ``origin``, which defaults to the epoch.
    """
    micros = unix_micros(timestamp)
    return floor_div(
        micros - epoch_micros(origin) if origin else micros, duration_micros(duration)
    )


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the period of length ``duration`` that contains the timestamp."""
    return timestamp_micros(
        period_index(timestamp, duration) * duration_micros(duration)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at UTC midnight."""
    return timestamp_micros(unix_date(day) * duration_micros(DAY))


def shift_timestamp(timestamp: ColumnOrName, by: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + duration_micros(by))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), duration_micros(SECOND))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 string into a timestamp truncated to microseconds, or null if it is invalid.

    The offset defaults to UTC and the time to midnight. A plain cast is unsuitable: it accepts ``2026-1-9``
    and a bare year, and rejects ``12:00Z`` and offsets beyond 18 hours.
    """
    sign = substring(text, -6, 1)
    has_offset = sign.isin("+", "-") & (substring(text, -3, 1) == ":")
    offset_minutes = substring(text, -5, 2).cast("bigint") * 60 + substring(
        text, -2, 2
    ).cast("bigint")
    offset_micros = when(sign == "-", -offset_minutes).otherwise(
        offset_minutes
    ) * duration_micros(MINUTE)
    local_time = _parse_as_utc(left(text, length(text) - len("+00:00")))
    timestamp = when(
        has_offset, timestamp_micros(unix_micros(local_time) - offset_micros)
    ).otherwise(_parse_as_utc(substring_index(text, "Z", 1)))
    return when(text.rlike(_ISO_8601_PATTERN), timestamp)


def _parse_as_utc(naive_text: Column) -> Column:
    padding = substr(lit("0000-00-00T00:00:00"), length(naive_text) + 1)
    return concat(naive_text, padding, lit("Z")).try_cast("timestamp")
