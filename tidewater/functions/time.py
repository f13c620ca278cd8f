"""Time helpers: epoch milliseconds, calendar days, unpadded date keys and local clocks.

All functions return Columns, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000

# ISO-8601 instant with a Z or numeric offset: the only creation-date text treated as a time.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the fraction."""
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def to_epoch_ms(ts: Column | str) -> Column:
    """Timestamp (or timestamp_ntz, read as UTC) to floored epoch milliseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c.cast("timestamp"))


def date_of(ts: Column) -> Column:
    return F.to_date(ts)


def age_days(d: Column, as_of: Column) -> Column:
    """Whole days from ``d`` to ``as_of``; negative for later dates."""
    return F.datediff(as_of, d)


def format_date(d: Column, fmt: str = "dd-MM-yyyy") -> Column:
    return F.date_format(d, fmt)


def parse_utc(text: str) -> dt.datetime:
    """Parse an ISO instant given as a parameter into an aware UTC datetime."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_ms_of(text: str) -> int:
    """Epoch milliseconds of an ISO instant parameter."""
    value = parse_utc(text)
    return int(value.timestamp() * 1000)


def day_bounds_ms(as_of: str, days_back: int = 1) -> tuple[int, int]:
    """First and last millisecond of the UTC day ``days_back`` days before ``as_of``'s date."""
    day = parse_utc(as_of).date() - dt.timedelta(days=days_back)
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return start, start + DAY_MS - 1


def unpadded_day(day: dt.date) -> str:
    """A date as ``year-month-day`` without zero padding, such as 2026-3-9."""
    return f"{day.year}-{day.month}-{day.day}"


def previous_day(as_of: str, days_back: int = 1) -> dt.date:
    return parse_utc(as_of).date() - dt.timedelta(days=days_back)


def date_key(ts: Column, with_time: bool = False) -> Column:
    """Unpadded key of a timestamp: ``2024-1-5`` or ``2024-1-5-3-4-5``."""
    return F.date_format(ts, "y-M-d-H-m-s" if with_time else "y-M-d")


def day_key_of_ms(ms: Column) -> Column:
    """Unpadded UTC day key of an epoch-millisecond column."""
    return date_key(F.timestamp_millis(ms))


def local_clock(ts: Column, tz: str) -> tuple[Column, Column, Column]:
    """UTC timestamp to local ``HHmm``, lower-case day name and a Monday-to-Friday flag.

    ``convert_timezone`` follows the zone's daylight-saving rules.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts.cast("timestamp_ntz"))
    hhmm = F.date_format(local, "HHmm")
    day_name = F.lower(F.date_format(local, "EEEE"))
    weekday = F.weekday(local) < 5
    return hhmm, day_name, weekday


def parse_instant(c: Column) -> Column:
    """ISO-8601 text with ``Z`` or a numeric offset to a timestamp; other text gives NULL."""
    return F.when(c.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(c))
