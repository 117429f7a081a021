"""Validation expressions for speed, course and heading, which are stored as raw values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from wakeline.functions.geo import distance_upper_bound_nm, distance_nm

# AIS sentinel values for "not available". Valid readings are in the range [0, UPPER_LIMIT).
NOT_AVAILABLE_CODES = {"sog": 102.3, "cog": 360, "heading": 511}
UPPER_LIMIT = {"sog": 102.3, "cog": 360, "heading": 360}

STATIONARY_KNOTS = 0.5

# Moving more than JUMP_NM at over JUMP_KNOTS is implausible. Shorter distances are treated as position noise.
JUMP_NM = 1.0
JUMP_KNOTS = 50.0


def is_valid_reading(col_name: str) -> Column:
    """Return whether the ``sog``, ``cog`` or ``heading`` column is within its valid range."""
    return (col(col_name) >= 0) & (col(col_name) < UPPER_LIMIT[col_name])


def known_speed() -> Column:
    """Return ``sog``, or null if it is at or above the not-available code."""
    return when(col("sog") < NOT_AVAILABLE_CODES["sog"], col("sog"))


def speed_knots(distance_nm: Column, seconds: Column) -> Column:
    return try_divide(distance_nm * 3600, seconds)


def is_jump(distance_nm: Column, seconds: Column) -> Column:
    """Return whether covering ``distance_nm`` in ``seconds`` is physically impossible for a vessel."""
    return distance_nm > greatest(lit(JUMP_NM), seconds * JUMP_KNOTS / 3600)


def is_jump_between(start_prefix: str, end_prefix: str, seconds: Column) -> Column:
    """Apply ``is_jump`` to two positions, prefixed as in ``distance_nm``. A cheap bound short-circuits most checks."""
    return is_jump(
        distance_upper_bound_nm(start_prefix, end_prefix), seconds
    ) & is_jump(distance_nm(start_prefix, end_prefix), seconds)
