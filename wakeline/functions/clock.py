"""UTC date and time arithmetic. Uses epoch seconds so results are independent of the session time zone."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    month,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    year,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_seconds(unix_seconds(timestamp) + seconds)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_seconds``."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def to_epoch_day(date: str) -> int:
    """Convert a Spark date string to days since the Unix epoch. Supports years beyond Python's limit of 9999."""
    return int(np.datetime64(date, "D").astype(int))


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return format_string("%04d-%02d", year(date), month(date))


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, the format used in all published records."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_chart_label(timestamp: Column | str) -> Column:
    """The traffic chart's label, whose minute is not padded: ``2025-03-04 09:0:00``."""
    return regexp_replace(format_utc(timestamp), r":0?(\d+):\d\d\z", ":$1:00")
