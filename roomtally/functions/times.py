"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.functions.columns import ColumnOrName, as_column

FIXED_UNITS = {
    "microsecond": timedelta(microseconds=1),
    "millisecond": timedelta(milliseconds=1),
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_REFERENCE_SUNDAY = "TIMESTAMP_NTZ '1970-01-04'"

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def to_aware_datetime(value: date) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC and dates as midnight UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def validate_time_unit(unit: str) -> None:
    """Raise ``ValueError`` unless ``unit`` is a supported time unit (microsecond through year)."""
    if unit not in FIXED_UNITS and unit not in MONTHS_PER_UNIT:
        raise ValueError(
            f"unit must be one of {[*FIXED_UNITS, *MONTHS_PER_UNIT]}, not {unit!r}"
        )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def is_date_in(date_col: ColumnOrName, dates: Iterable[date | str]) -> Column:
    """Check whether a date is in ``dates``, sent to Spark as one expression regardless of size."""
    date_literals = ", ".join(f"'{day}'" for day in dates)
    return F.array_contains(
        F.expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)"), as_column(date_col)
    )


def is_timestamp_on_dates(timestamp: ColumnOrName, dates: Collection[str]) -> Column:
    """Check whether a timestamp falls on one of the UTC dates.

    Includes a min/max range predicate so that scans can skip files.
    """
    if not dates:
        return F.lit(False)
    min_date, max_date = (F.lit(day).cast("date") for day in (min(dates), max(dates)))
    ts_col = as_column(timestamp)
    in_range = (ts_col >= from_utc_timestamp_ntz(min_date)) & (
        ts_col < from_utc_timestamp_ntz(max_date + 1)
    )
    return in_range & is_date_in(to_utc_date(ts_col), dates)


def to_utc_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return F.timestamp_add("microsecond", F.unix_micros(timestamp), F.expr(_EPOCH))


def from_utc_timestamp_ntz(wall_time: ColumnOrName) -> Column:
    """Convert a UTC wall-clock time to a timestamp. Dates are treated as midnight."""
    timestamp_ntz = as_column(wall_time).cast("timestamp_ntz")
    return F.timestamp_micros(
        F.timestamp_diff("microsecond", F.expr(_EPOCH), timestamp_ntz)
    )


def add_interval(timestamp: ColumnOrName, count: Column | int, unit: str) -> Column:
    """Add ``count`` time units to a timestamp using the UTC calendar."""
    validate_time_unit(unit)
    if unit in FIXED_UNITS:
        unit_micros = F.lit(microseconds(FIXED_UNITS[unit])).cast("bigint")
        return F.timestamp_micros(F.unix_micros(timestamp) + unit_micros * count)
    return from_utc_timestamp_ntz(
        F.timestamp_add(unit, F.lit(count), to_utc_timestamp_ntz(timestamp))
    )


def count_unit_boundaries(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Count unit boundaries between two dates or wall-clock times; negative if ``end`` is earlier.

    31 December to 1 January counts as one day, one month and one year. Weeks start on Sunday.
    """
    validate_time_unit(unit)
    return _calendar_unit_index(end, unit) - _calendar_unit_index(start, unit)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z|±HH:mm]``, returning null for any other input.

    Timestamps without an offset are treated as UTC.
    """
    text = as_column(text)
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def _calendar_unit_index(timestamp: ColumnOrName, unit: str) -> Column:
    """Return the sequential index of the calendar period containing ``timestamp``."""
    timestamp = as_column(timestamp).cast("timestamp_ntz")
    if unit in MONTHS_PER_UNIT:
        return F.floor(
            (F.year(timestamp) * 12 + F.month(timestamp) - 1) / MONTHS_PER_UNIT[unit]
        )
    elapsed_micros = F.timestamp_diff(
        "microsecond", F.expr(_REFERENCE_SUNDAY), timestamp
    )
    unit_micros = F.lit(microseconds(FIXED_UNITS[unit]))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, unit_micros), unit_micros
    )
