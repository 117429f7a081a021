"""Bounding boxes, grid cells and distances on a spherical Earth."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    shiftright,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_NM = 3440.065
AXES = ("x", "y", "z")

_CELL_SPAN = 1 << 32


@dataclass(frozen=True)
class Box:
    """Inclusive latitude and longitude bounds in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
        in_lat_range = col(lat_col).between(self.lat_min, self.lat_max)
        return in_lat_range & col(lon_col).between(self.lon_min, self.lon_max)


# The default area of operations: the Strait of Hormuz and the Arabian Sea.
OPERATING_BOX = Box(lat_min=12.0, lat_max=28.0, lon_min=50.0, lon_max=65.0)


def distance_nm(start_prefix: str, end_prefix: str = "") -> Column:
    """Return the great-circle distance in nautical miles between two positions, identified by column prefix.

    ``distance_nm("prev_")`` measures from ``prev_latitude, prev_longitude`` to ``latitude, longitude``.
    """
    lat_a = col(f"{start_prefix}latitude")
    lon_a = col(f"{start_prefix}longitude")
    lat_b = col(f"{end_prefix}latitude")
    lon_b = col(f"{end_prefix}longitude")
    dlat = radians(lat_b - lat_a)
    dlon = radians(lon_b - lon_a)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = F.pow(sin(dlat / 2), 2) + cos_lat_product * F.pow(sin(dlon / 2), 2)
    central_angle = 2 * asin(sqrt(least(F.abs(haversine), lit(1.0))))
    return when((dlat + dlon).isNotNull(), EARTH_RADIUS_NM * central_angle)


def distance_upper_bound_nm(start_prefix: str, end_prefix: str = "") -> Column:
    """Return an upper bound on ``distance_nm`` without using trigonometric functions."""
    dlat, dlon = (
        F.abs(col(end_prefix + name) - col(start_prefix + name))
        for name in ("latitude", "longitude")
    )
    return (dlat + dlon) * math.ceil(math.radians(EARTH_RADIUS_NM))


def cell_index(coord_col: str, cell_size: float) -> Column:
    """Return a coordinate's index on a grid of ``cell_size`` degrees. A cell's lower bound is inclusive."""
    return floor(col(coord_col) / cell_size).try_cast("int")


def cell_corner(cell_size: int) -> list[Column]:
    """Return ``lat_min`` and ``lon_min`` of each row's grid cell. ``cell_size`` is in whole degrees."""
    return [
        (cell_index("latitude", cell_size) * cell_size).alias("lat_min"),
        (cell_index("longitude", cell_size) * cell_size).alias("lon_min"),
    ]


def cell_id(y: Column, x: Column) -> Column:
    """Encode cell indices as a single ID that preserves ``(y, x)`` sort order."""
    return y.cast("bigint") * _CELL_SPAN + (x.cast("bigint") + _CELL_SPAN // 2)


def position_cell_id(cell_size: float, prefix: str = "") -> Column:
    """Return the ``cell_id`` of the grid cell containing a position."""
    return cell_id(
        cell_index(f"{prefix}latitude", cell_size),
        cell_index(f"{prefix}longitude", cell_size),
    )


def decode_cell_id(cell: Column) -> tuple[Column, Column]:
    """Decode a ``cell_id`` into its ``(y, x)`` indices."""
    return shiftright(cell, 32).cast("int"), (
        pmod(cell, _CELL_SPAN) - _CELL_SPAN // 2
    ).cast("int")


def cell_centre(
    y: Column, x: Column, cell_size: float, prefix: str = ""
) -> dict[str, Column]:
    """Return the ``latitude`` and ``longitude`` columns for a cell's centre."""
    return {
        f"{prefix}latitude": (y + 0.5) * cell_size,
        f"{prefix}longitude": (x + 0.5) * cell_size,
    }


def to_cartesian() -> dict[str, Column]:
    """Convert each row's position to Earth-centred ``x, y, z`` coordinates in nautical miles.

    Spatial searches on a 3D grid need no special cases at the poles or the antimeridian, and Euclidean
    distances preserve the ordering of great-circle distances.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_NM * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_NM * sin(latitude),
    }


def chord_nm(arc_nm: float) -> float:
    """Convert a great-circle distance to its chord length, both in nautical miles."""
    return 2 * EARTH_RADIUS_NM * math.sin(min(arc_nm / EARTH_RADIUS_NM, math.pi) / 2)


def squared_chord(a: Column, b: Column) -> Column:
    """Return the squared Euclidean distance between two ``x, y, z`` structs."""
    dx, dy, dz = (a[axis] - b[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz
