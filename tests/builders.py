"""Builders for small test records. All vessels and positions are synthetic."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import MESSAGE_SCHEMA, TRACK_SCHEMA
from wakeline.sources.inputs import create_small_df

BASE_TIME = datetime(2025, 3, 8, tzinfo=UTC)


def make_timestamp(seconds: int = 0, hours: float = 0, days: int = 0) -> datetime:
    return BASE_TIME + timedelta(days=days, hours=hours, seconds=seconds)


def make_track(
    mmsi,
    time,
    lat=20.0,
    lon=60.0,
    sog=10.0,
    category="Cargo",
    name="ALPHA",
    cog=90.0,
    heading=90,
) -> tuple:
    return mmsi, name, category, lat, lon, sog, cog, heading, time


def position(
    seq,
    mmsi,
    time,
    lat=20.0,
    lon=60.0,
    sog=10.0,
    batch=1,
    name="ALPHA",
    body=(None, None, None),
) -> tuple:
    """Build a position message. ``body`` holds the id, latitude and longitude in the report payload."""
    return (
        seq,
        batch,
        "PositionReport",
        (mmsi, name, time, lat, lon),
        ((*body, sog, 90.0, 511), None),
    )


def make_static_message(seq, mmsi, ship_type, batch=1) -> tuple:
    return (
        seq,
        batch,
        "ShipStaticData",
        (mmsi, None, None, None, None),
        (None, (ship_type,)),
    )


def make_envelope(mmsi, time, lat=20.0, lon=60.0, sog=10.0, name="ALPHA") -> dict:
    return {
        "MessageType": "PositionReport",
        "MetaData": {
            "MMSI": mmsi,
            "ShipName": name,
            "time_utc": time,
            "latitude": lat,
            "longitude": lon,
        },
        "Message": {"PositionReport": {"Sog": sog, "Cog": 90.0, "TrueHeading": 511}},
    }


def make_static_envelope(mmsi, ship_type) -> dict:
    return {
        "MessageType": "ShipStaticData",
        "MetaData": {"MMSI": mmsi},
        "Message": {"ShipStaticData": {"Type": ship_type}},
    }


def make_tracks_df(spark: SparkSession, rows) -> DataFrame:
    return create_small_df(spark, list(rows), TRACK_SCHEMA)


def make_messages_df(spark: SparkSession, rows) -> DataFrame:
    return create_small_df(spark, list(rows), MESSAGE_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in sorted_table.to_pylist()
    ]


def miles(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the haversine distance in nautical miles between two (latitude, longitude) points."""
    delta_lat = math.radians(b[0] - a[0])
    delta_lon = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return (
        2
        * 3440.065
        * math.asin(
            math.sqrt(
                math.sin(delta_lat / 2) ** 2
                + cos_lat_product * math.sin(delta_lon / 2) ** 2
            )
        )
    )
