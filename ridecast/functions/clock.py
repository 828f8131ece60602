"""Conversions between instants (``timestamp``) and wall-clock times (``timestamp_ntz``).

Spark casts between the two using the session time zone. These functions convert via epoch
microseconds instead, so their results do not depend on the session.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    from_utc_timestamp,
    hour,
    lit,
    month,
    replace,
    substring_index,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_micros,
    weekofyear,
    year,
)

from ridecast.functions.numbers import (
    ColumnOrName,
    as_column,
    floor_div,
    floor_to,
    truncating_div,
)

CITY_ZONE = "America/New_York"

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Local hours that count as rush hour from Monday to Friday.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# About 146,000 years either side of 1970. In this range, adding or subtracting two instants fits in 64 bits.
_MAX_EPOCH_SECONDS = 2**62 // SECOND


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def wall_clock_to_micros(wall_clock: ColumnOrName) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00, ignoring UTC offset changes."""
    return truncating_div(as_column(wall_clock) - expr(_NTZ_EPOCH), expr(_MICROSECOND))


def wall_clock_from_micros(micros: Column) -> Column:
    """Convert microseconds to a wall-clock time. Inverse of ``wall_clock_to_micros``."""
    return expr(_NTZ_EPOCH) + expr(_MICROSECOND) * micros


def to_instant(wall_clock: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    """Convert a wall-clock time in ``tz`` to an instant.

    A time in a DST gap shifts forward by the gap length. An ambiguous time resolves to the earlier instant.
    """
    return to_utc_timestamp(timestamp_micros(wall_clock_to_micros(wall_clock)), tz)


def start_of_day(day: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    """Return the instant at which a date starts in ``tz``."""
    return to_instant(as_column(day).cast("timestamp_ntz"), tz)


def local_micros(instant: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    """Return an instant's local time in ``tz`` as microseconds, as defined by ``wall_clock_to_micros``."""
    return unix_micros(from_utc_timestamp(instant, tz))


def to_wall_clock(instant: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    """Convert an instant to a wall-clock time in ``tz``."""
    return wall_clock_from_micros(local_micros(instant, tz))


def from_epoch_seconds(col_name: str) -> Column:
    """Convert a column of epoch seconds to timestamps. Out-of-range values become null."""
    in_range = f"`{col_name}` >= -{_MAX_EPOCH_SECONDS} AND `{col_name}` <= {_MAX_EPOCH_SECONDS}"
    return expr(f"CASE WHEN {in_range} THEN timestamp_seconds(`{col_name}`) END")


def local_date(instant: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    return date_from_unix_date(floor_div(local_micros(instant, tz), DAY).cast("int"))


def utc_hour_start(instant: ColumnOrName) -> Column:
    return timestamp_micros(floor_to(unix_micros(instant), HOUR))


def time_bucket(instant: ColumnOrName, bucket_micros: int) -> Column:
    """Return the index of an instant's fixed-width time bucket. Bucket 0 starts at the epoch."""
    return floor_div(unix_micros(instant), bucket_micros)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds between two instants, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds between two instants, truncated toward zero."""
    return truncating_div(micros_between(start, end), lit(SECOND))


def is_nonexistent_time(wall_clock: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    """Check whether a wall-clock time falls in a DST gap."""
    return local_micros(to_instant(wall_clock, tz), tz) != wall_clock_to_micros(
        wall_clock
    )


def is_ambiguous(wall_clock: ColumnOrName, tz: str = CITY_ZONE) -> Column:
    """Check whether a wall-clock time occurs again (DST overlap) under the UTC offset in effect a day later."""
    wall_micros = wall_clock_to_micros(wall_clock)
    first_micros = unix_micros(to_instant(wall_clock, tz))
    next_day_offset = local_micros(timestamp_micros(first_micros + DAY), tz) - (
        first_micros + DAY
    )
    repeat_micros = wall_micros - next_day_offset
    return (repeat_micros > first_micros) & (
        local_micros(timestamp_micros(repeat_micros), tz) == wall_micros
    )


def weekday(wall_clock: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(wall_clock) - 1


def is_workday(wall_clock: ColumnOrName) -> Column:
    """Check whether the day is Monday to Friday. Holidays are not excluded."""
    return weekday(wall_clock).between(1, 5)


def is_rush_hour(wall_clock: ColumnOrName) -> Column:
    return is_workday(wall_clock) & hour(wall_clock).isin(*RUSH_HOURS)


def calendar_fields(wall_clock: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension columns. ``week`` is the ISO week, while ``year`` is the calendar year."""
    return {
        "hour": hour(wall_clock),
        "day": dayofmonth(wall_clock),
        "week": weekofyear(wall_clock),
        "month": month(wall_clock),
        "year": year(wall_clock),
        "weekday": weekday(wall_clock),
    }


def is_in_dates(col_name: str, dates: Iterable[date | str]) -> Column:
    """Check whether a date column is in ``dates``. Unlike ``isin``, this needs one JVM call for any number of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"`{col_name}` IN ({date_literals})") if date_literals else lit(False)


def start_of_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def date_key(day: ColumnOrName) -> Column:
    """Format a date as ``YYYYMMDD``, the format the weather service expects."""
    return replace(as_column(day).cast("string"), lit("-"))
