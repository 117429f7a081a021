"""Strict string parsing. Spark's built-in casts also accept ``1d``, ``NaN`` and stray control characters."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, when

_INTEGER = r" *[+-]?\d+ *"
_DECIMAL = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"


def anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to both ends of the string. Avoids ``$``, which allows a trailing newline."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(anchor_pattern(pattern))


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer string, returning null if it is malformed or overflows ``data_type``."""
    return when(is_full_match(text, _INTEGER), text.try_cast(data_type))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def to_finite_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or not finite."""
    return when(is_full_match(text, _DECIMAL), finite_or_null(text.try_cast("double")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that Unicode look-alikes such as the Kelvin sign stay distinct."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with 0."""
    return translate(text, "123456789", "000000000")
