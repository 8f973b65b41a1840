"""Strict parsers for manually entered dates and times, and date arithmetic helpers.

Timestamps are `timestamp_ntz` values in UTC, so nothing here depends on the session time zone.
Spark's casts accept many non-ISO strings ("2024", "2024-3-1", padded values), so each parser
validates the format first.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ZONE = rf"(?:Z|[+-]{_HOUR_MINUTE})"
_ISO_TIMESTAMP = (
    rf"\A{_DATE}(?:[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]+)?)?{_ZONE}?)?\z"
)
_COMPACT_DATE = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_TIME_OF_DAY = r"(?U)\A\s*([01]?[0-9]|2[0-3]):([0-5]?[0-9])(?::([0-5]?[0-9]))?\s*\z"


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO string as a UTC timestamp, returning null for other formats or invalid dates.

    Accepts `yyyyMMdd`, or `yyyy-MM-dd` with an optional time (`T` or a space, then
    `HH:mm[:ss[.fraction]]`) and offset (`Z`, `+HH:mm` or `-HH:mm`). The offset defaults to UTC.
    """
    local_ts = F.regexp_replace(text, rf"{_ZONE}\z", "").try_cast("timestamp_ntz")
    suffix = F.substring(text, -6, 6)
    offset = F.when(suffix.rlike(r"\A[+-]..:"), suffix.cast("interval hour to minute"))
    compact_ts = F.regexp_replace(text, _COMPACT_DATE, "$1-$2-$3").try_cast(
        "timestamp_ntz"
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP), local_ts - F.coalesce(offset, F.make_dt_interval())
    ).when(text.rlike(_COMPACT_DATE), compact_ts)


def utc_timestamp(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(date(1970, 1, 1))
    )


def epoch_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null outside the years 1 to 9999."""
    in_range = millis.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(in_range, utc_timestamp(F.timestamp_millis(millis)))


def clock_time(text: Column) -> Column:
    """Normalize `H:M` or `H:M:S` to `HH:mm:ss`, ignoring outer whitespace; null if invalid."""
    parts = [
        F.lpad(F.regexp_extract(text, _TIME_OF_DAY, group), 2, "0")
        for group in (1, 2, 3)
    ]
    return F.when(text.rlike(_TIME_OF_DAY), F.concat_ws(":", *parts))


def leading_date(text: Column) -> Column:
    """Parse a string's `yyyy-MM-dd` prefix as a date, without time zone conversion."""
    return F.when(text.rlike(rf"\A{_DATE}"), F.substring(text, 1, 10).try_cast("date"))


def timestamp_literal(value: date) -> Column:
    """Convert a Python date or naive datetime to a UTC timestamp literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from `start` to a later `end`."""
    return (end - start).cast("long")


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")
