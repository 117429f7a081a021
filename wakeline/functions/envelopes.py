"""Decode the feed's JSON envelopes.

Spark's JSON parser ignores content after the first value and returns partial results for malformed input.
A truncated payload must not load any rows, so a sentinel is appended before parsing. Decoding is otherwise
permissive: a type mismatch nulls only the affected field. The parser does not distinguish type mismatches
from syntax errors, so only records flagged as corrupt are parsed a second time to validate their syntax.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    ltrim,
    size,
    struct,
    to_json,
    transform,
    when,
)

from wakeline.functions.text import finite_or_null
from wakeline.schemas import ENVELOPE_TYPE

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "end of text 5c1f0e7a"
_SENTINEL_ENVELOPE = f'{{"MessageType":"{_SENTINEL}"}}'


def decode_object(text: Column) -> Column:
    """Parse an envelope. Return null unless ``text`` is exactly one well-formed JSON object."""
    return _decode_with_sentinel(
        text, ENVELOPE_TYPE, _SENTINEL_ENVELOPE, lit(_SENTINEL)
    )


def decode_array(text: Column) -> Column:
    """Parse an array of envelopes. Return null unless ``text`` is exactly one JSON array of objects and nulls."""
    return _decode_with_sentinel(
        text, f"ARRAY<{ENVELOPE_TYPE}>", f"[{_SENTINEL_ENVELOPE}]", lit([_SENTINEL])
    )


def message_columns(envelope: Column) -> list[Column]:
    """Extract the ``message_type``, ``meta_data`` and ``message`` columns from a decoded envelope."""
    meta = envelope["MetaData"]
    position = envelope["Message"]["PositionReport"]
    ship_type = to_json(envelope["Message"]["ShipStaticData"]["Type"])
    meta_data = struct(
        meta["MMSI"].alias("mmsi"),
        meta["ShipName"].alias("ship_name"),
        meta["time_utc"].alias("time_utc"),
        finite_or_null(meta["latitude"]).alias("latitude"),
        finite_or_null(meta["longitude"]).alias("longitude"),
    )
    position_report = struct(
        position["Mmsi"].alias("mmsi"),
        finite_or_null(position["Latitude"]).alias("latitude"),
        finite_or_null(position["Longitude"]).alias("longitude"),
        finite_or_null(position["Sog"]).alias("sog"),
        finite_or_null(position["Cog"]).alias("cog"),
        position["TrueHeading"].alias("true_heading"),
    )
    static_data = struct(ship_type.alias("ship_type"))
    return [
        envelope["MessageType"].alias("message_type"),
        meta_data.alias("meta_data"),
        struct(
            position_report.alias("position_report"),
            static_data.alias("ship_static_data"),
        ).alias("message"),
    ]


def _decode_with_sentinel(
    text: Column, schema: str, sentinel_json: str, sentinel_type: Column
) -> Column:
    """Parse ``text`` followed by ``sentinel_json``, which shares its ``schema`` and has message type ``sentinel_type``."""
    wrapped_json = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flawed"}
    parsed = from_json(
        wrapped_json, f"`{_SENTINEL}` ARRAY<{schema}>, flawed STRING", options
    )

    def extract_single_value(result: Column) -> Column:
        values = result[_SENTINEL]
        ends_with_sentinel = (size(values) == 2) & (
            get(values, 1)["MessageType"] == sentinel_type
        )
        return when(
            when(result["flawed"].isNull(), ends_with_sentinel).otherwise(
                _is_single_json_value(text)
            ),
            get(values, 0),
        )

    has_expected_prefix = ltrim(text, lit(" \t\r\n")).startswith(sentinel_json[0])
    # Bind the parsed result to a lambda argument so it is evaluated once, however often it is referenced.
    return when(
        has_expected_prefix & is_valid_utf8(text),
        transform(array(parsed), extract_single_value)[0],
    )


def _is_single_json_value(text: Column) -> Column:
    """Return whether ``text`` is one JSON value of any type, by checking that only the sentinel follows it."""
    values = from_json(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')),
        "ARRAY<STRING>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2) == array(lit(_SENTINEL))
