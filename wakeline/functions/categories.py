"""Map AIS ship type codes to vessel categories."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get_json_object, lit, trim, when

from wakeline.functions.text import ascii_lower, is_full_match, to_integer

# Inclusive range of AIS ship type codes for each named category.
CODE_RANGES = {"Fishing": (30, 30), "Cargo": (70, 79), "Tanker": (80, 89)}
OTHER = "Other"
NAMED_CATEGORIES = tuple(sorted(CODE_RANGES))
CATEGORIES = (*NAMED_CATEGORIES, OTHER)

_JSON_NUMBER = r"\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*"
_JSON_STRING = r'\s*"[^"]*"\s*'
_JSON_NULL = r"\s*null\s*"


def has_type(ship_type: Column) -> Column:
    """Return whether ``ship_type`` contains a non-null JSON value."""
    return ship_type.isNotNull() & ~is_full_match(ship_type, _JSON_NULL)


def parse_type_code(ship_type: Column) -> Column:
    """Parse a type code from a JSON number (truncated toward zero) or integer string. Otherwise return null."""
    return when(
        is_full_match(ship_type, _JSON_NUMBER),
        ship_type.try_cast("double").try_cast("int"),
    ).when(
        is_full_match(ship_type, _JSON_STRING),
        to_integer(get_json_object(ship_type, "$")),
    )


def category_from_code(code: Column) -> Column:
    """Map a type code to its category. Unknown and null codes map to Other."""
    cases = (
        when(code.between(min_code, max_code), name)
        for name, (min_code, max_code) in CODE_RANGES.items()
    )
    return coalesce(*cases, lit(OTHER))


def is_valid_category(name: Column) -> Column:
    """Return whether ``name`` exactly matches one of the four categories. The result is never null."""
    return name.isNotNull() & name.isin(*CATEGORIES)


def normalize_category(name: Column) -> Column:
    """Return the canonical category name, ignoring case and surrounding spaces. Defaults to Other."""
    normalized = ascii_lower(trim(name))
    return coalesce(
        *(
            when(normalized == category.lower(), category)
            for category in NAMED_CATEGORIES
        ),
        lit(OTHER)
    )
