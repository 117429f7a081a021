"""Parse the timestamp formats that receivers send."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    split_part,
    substring,
    timestamp_seconds,
    when,
)

from wakeline.functions.text import anchor_pattern, is_full_match

# Largest epoch second that fits in 64-bit nanoseconds. Millisecond epochs exceed it and are rejected.
MAX_EPOCH_SECONDS = 9_223_372_036
_END_OF_YEAR_9999 = 253_402_300_799

_YEAR = r"(?!0000)\d{4}"
_LENIENT_TIME_OF_DAY = r"\d\d?:\d\d:\d\d"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = rf"{_ISO_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
_YEAR_FIRST = rf"{_YEAR}/\d\d?/\d\d? {_LENIENT_TIME_OF_DAY}"
_YEAR_LAST = rf"(\d\d?)/(\d\d?)/({_YEAR}) ({_LENIENT_TIME_OF_DAY})"


@dataclass(frozen=True)
class TimeFormat:
    """A custom timestamp format.

    ``pattern`` is a regular expression that must match the whole string. ``rewrite`` is a replacement that
    turns its capture groups (``$1``, ``$2``, ...) into epoch seconds or ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """

    name: str
    pattern: str
    rewrite: str

    def parse(self, text: Column) -> Column:
        normalized = regexp_replace(text, anchor_pattern(self.pattern), self.rewrite)
        parsed = when(
            is_full_match(normalized, r"\d+"),
            _parse_epoch(normalized, _END_OF_YEAR_9999),
        ).otherwise(_to_timestamp(normalized))
        return when(is_full_match(text, self.pattern), parsed)


RECEIVER_FORMATS = (
    TimeFormat("epoch_millis", r"(\d{10})\d{3}", "$1"),
    TimeFormat("epoch_fraction", r"(\d{10})\.\d+", "$1"),
    TimeFormat("dotted", rf"(\d\d)\.(\d\d)\.({_YEAR}) (\d\d:\d\d:\d\d)", "$3-$2-$1 $4"),
    TimeFormat(
        "zone_suffix", rf"({_ISO_DATE} \d\d:\d\d:\d\d)(?:\.\d+)? \+0000 UTC", "$1"
    ),
)


def parse_time(
    text: Column, day_first: bool = False, extra_formats: Sequence[TimeFormat] = ()
) -> Column:
    """Parse ``text`` as a UTC timestamp with second precision, or return null if it is invalid.

    Supports ISO 8601 dates and times, epoch seconds, ``yyyy/M/d H:mm:ss`` and ``a/b/yyyy H:mm:ss``. In the
    last format ``a`` is the month, or the day if ``day_first``, and the two are swapped if the date is
    invalid. Values without an offset are treated as UTC, and fractional seconds are truncated.
    ``extra_formats`` are tried in order as fallbacks.
    """
    built_in = (
        when(is_full_match(text, _ISO_TIME), _parse_iso_time(text))
        .when(is_full_match(text, r"\d+"), _parse_epoch(text, MAX_EPOCH_SECONDS))
        .when(
            is_full_match(text, _YEAR_FIRST),
            _to_timestamp(replace(text, lit("/"), lit("-"))),
        )
        .when(is_year_last(text), _parse_year_last(text, day_first))
        .when(
            is_full_match(text, _ISO_DATE),
            _to_timestamp(concat(text, lit(" 00:00:00"))),
        )
    )
    return coalesce(built_in, *(fmt.parse(text) for fmt in extra_formats))


def is_year_last(text: Column) -> Column:
    """Check whether ``text`` matches ``a/b/yyyy H:mm:ss``, the only format affected by ``day_first``."""
    return is_full_match(text, _YEAR_LAST)


def parse_day_first(text: Column, month_first_timestamp: Column) -> Column:
    """Return ``parse_time(text, day_first=True)``, reusing the month-first result for unambiguous formats."""
    return when(is_year_last(text), _parse_year_last(text, day_first=True)).otherwise(
        month_first_timestamp
    )


def _to_timestamp(local_time: Column, zone: Column | str = "Z") -> Column:
    return concat(local_time, lit(zone)).try_cast("timestamp")


def _parse_epoch(digits: Column, max_seconds: int) -> Column:
    seconds = digits.try_cast("bigint")
    return when(seconds <= max_seconds, timestamp_seconds(seconds))


def _parse_iso_time(text: Column) -> Column:
    zone = when(
        substring(text, -6, 1).isin("+", "-"), substring(text, -6, 6)
    ).otherwise("Z")
    return _to_timestamp(substring(text, 1, 19), zone)


def _parse_year_last(text: Column, day_first: bool) -> Column:
    # Swapping day and month only helps when the month field exceeds 12, so one parse attempt is enough.
    month_day = "$3-$1-$2 $4"
    day_month = "$3-$2-$1 $4"
    preferred, swapped = (day_month, month_day) if day_first else (month_day, day_month)
    month = split_part(text, lit("/"), lit(2 if day_first else 1)).try_cast("int")
    replacement = when(month <= 12, preferred).otherwise(swapped)
    return _to_timestamp(regexp_replace(text, lit(_YEAR_LAST), replacement))
