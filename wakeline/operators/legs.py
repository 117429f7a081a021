"""Operators on track legs, the intervals between consecutive reports of a vessel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from wakeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    add_seconds,
    seconds_between,
)
from wakeline.functions.geo import cell_index, position_cell_id, distance_nm
from wakeline.functions.telemetry import is_jump_between, speed_knots
from wakeline.operators.distribution import get_max_row_per_key, skew_join
from wakeline.operators.ordering import sum_preceding, with_offsets
from wakeline.operators.sequences import NEXT, PREVIOUS, with_day, with_neighbours

LANE_CELL_DEGREES = 0.25
MAX_PLAUSIBLE_LEG_SECONDS = HOUR


@dataclass(frozen=True)
class Gate:
    """A meridian segment used to detect crossings. The latitude bounds are inclusive."""

    longitude: float
    lat_min: float
    lat_max: float


STRAIT_GATE = Gate(longitude=56.5, lat_min=26.0, lat_max=27.0)


def with_incoming_leg(tracks: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Add ``prev_*``, ``duration_seconds``, ``distance_nm`` and ``is_jump`` for the leg ending at each report.

    These columns are null for a vessel's first report and after a gap of more than ``max_gap`` seconds.
    """
    legs = with_neighbours(tracks, [PREVIOUS], max_gap).withColumns(
        {
            "duration_seconds": seconds_between("prev_time", "report_time"),
            "distance_nm": distance_nm("prev_"),
        }
    )
    return legs.withColumn(
        "is_jump", is_jump_between("prev_", "", col("duration_seconds"))
    )


def is_plausible_leg() -> Column:
    """Return whether a leg's duration and implied speed are low enough to treat it as the vessel's actual path."""
    return (col("duration_seconds") <= MAX_PLAUSIBLE_LEG_SECONDS) & ~col("is_jump")


def is_cell_transition(cell_degrees: float = LANE_CELL_DEGREES) -> Column:
    """Return whether a leg is plausible and starts and ends in different grid cells."""
    return (
        position_cell_id(cell_degrees, "prev_") != position_cell_id(cell_degrees)
    ) & is_plausible_leg()


def track_legs(tracks: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive reports, with its distance, duration and implied speed."""
    return (
        with_incoming_leg(tracks)
        .filter(isnotnull("prev_time"))
        .select(
            "mmsi",
            col("prev_time").alias("start_time"),
            col("report_time").alias("end_time"),
            "duration_seconds",
            "distance_nm",
            speed_knots(col("distance_nm"), col("duration_seconds")).alias(
                "implied_knots"
            ),
            "is_jump",
        )
    )


def find_position_spikes(tracks: DataFrame) -> DataFrame:
    """Find isolated position outliers: both adjacent legs are jumps, but the leg that skips the report is not."""
    is_incoming_jump = is_jump_between(
        "prev_", "", seconds_between("prev_time", "report_time")
    )
    is_outgoing_jump = is_jump_between(
        "", "next_", seconds_between("report_time", "next_time")
    )
    is_prev_to_next_jump = is_jump_between(
        "prev_", "next_", seconds_between("prev_time", "next_time")
    )
    return (
        with_neighbours(tracks, [PREVIOUS, NEXT])
        .filter(is_incoming_jump & is_outgoing_jump & ~is_prev_to_next_jump)
        .select(
            "mmsi",
            "report_time",
            "latitude",
            "longitude",
            distance_nm("prev_").alias("offset_nm"),
        )
    )


def find_shared_mmsi_suspects(
    tracks: DataFrame, min_jumps: int = 5, min_percent: float = 10
) -> DataFrame:
    """Find vessel-days whose jumps, by count and as a percentage of legs, suggest two transmitters share an MMSI."""
    daily_stats = (
        with_incoming_leg(tracks)
        .groupBy("mmsi", "day")
        .agg(
            count("prev_time").alias("leg_count"),
            count_if("is_jump").alias("jump_count"),
            F.max(when(col("is_jump"), col("distance_nm"))).alias("max_jump_nm"),
        )
    )
    jump_count = col("jump_count")
    return daily_stats.filter(
        (jump_count >= min_jumps) & (jump_count * 100 >= col("leg_count") * min_percent)
    ).select(
        "mmsi",
        date_from_unix_date(col("day").cast("int")).alias("report_date"),
        "leg_count",
        jump_count,
        "max_jump_nm",
    )


def filter_gap_legs(legs: DataFrame, gap_threshold: int) -> DataFrame:
    """Return legs longer than ``gap_threshold`` seconds, with ``gap_start``, ``gap_end`` and ``gap_seconds``."""
    column_mapping = {
        "prev_time": "gap_start",
        "report_time": "gap_end",
        "duration_seconds": "gap_seconds",
    }
    return legs.filter(col("duration_seconds") > gap_threshold).withColumnsRenamed(
        column_mapping
    )


def find_reporting_gaps(tracks: DataFrame, gap_threshold: int = HOUR) -> DataFrame:
    """Find each vessel's reporting gaps and count the reports received from all vessels during each gap.

    The count is the difference of two running totals, which avoids a range join on time.
    """
    gaps = filter_gap_legs(with_incoming_leg(tracks), gap_threshold).select(
        "mmsi",
        "gap_start",
        "gap_end",
        "gap_seconds",
        col("prev_latitude").alias("latitude"),
        col("prev_longitude").alias("longitude"),
        "distance_nm",
    )
    endpoints = gaps.withColumn("report_time", explode(array("gap_start", "gap_end")))
    is_end = col("report_time") == col("gap_end")
    signed_total = when(is_end, col("before")).otherwise(-col("before") - col("count"))
    return (
        skew_join(endpoints, _compute_cumulative_report_counts(tracks), ["report_time"])
        .groupBy(*gaps.columns)
        .agg(F.sum(signed_total).alias("reports_meanwhile"))
    )


def find_strait_crossings(tracks: DataFrame, gate: Gate = STRAIT_GATE) -> DataFrame:
    """Find the plausible legs that cross ``gate``. A position on the gate's meridian counts as east."""
    was_west = col("prev_longitude") < gate.longitude
    is_west = col("longitude") < gate.longitude
    fraction = try_divide(
        gate.longitude - col("prev_longitude"), col("longitude") - col("prev_longitude")
    )
    return (
        with_incoming_leg(tracks, MAX_PLAUSIBLE_LEG_SECONDS)
        .filter((was_west != is_west) & is_plausible_leg())
        .select(
            "mmsi",
            col("prev_time").alias("before_time"),
            col("report_time").alias("after_time"),
            when(was_west, "eastbound").otherwise("westbound").alias("direction"),
            _interpolate_coordinate("latitude", fraction).alias("gate_latitude"),
            "ship_category",
        )
        .filter(col("gate_latitude").between(gate.lat_min, gate.lat_max))
    )


def aggregate_cell_transitions(
    tracks: DataFrame, cell_degrees: float = LANE_CELL_DEGREES
) -> DataFrame:
    """Count transitions and distinct vessels for each directed edge between grid cells."""
    cell_columns = {
        "from_y": "prev_latitude",
        "from_x": "prev_longitude",
        "to_y": "latitude",
        "to_x": "longitude",
    }
    return (
        with_incoming_leg(tracks, MAX_PLAUSIBLE_LEG_SECONDS)
        .filter(is_cell_transition(cell_degrees))
        .groupBy(
            *(
                cell_index(source, cell_degrees).alias(name)
                for name, source in cell_columns.items()
            )
        )
        .agg(
            count("*").alias("move_count"), count_distinct("mmsi").alias("vessel_count")
        )
    )


def resample_tracks(
    tracks: DataFrame, interval: int = 10 * MINUTE, max_gap: int = HOUR
) -> DataFrame:
    """Resample positions at multiples of ``interval`` seconds, interpolating over legs of at most ``max_gap``."""
    # Each report generates the sample times in (prev_time, report_time].
    first_sample = (
        period_index(coalesce("prev_time", add_seconds("report_time", -1)), interval)
        + 1
    )
    last_sample = period_index("report_time", interval)
    fraction = try_divide(
        seconds_between("prev_time", "mark_time"),
        seconds_between("prev_time", "report_time"),
    )
    return (
        with_neighbours(tracks, [PREVIOUS], max_gap)
        .withColumn(
            "mark",
            explode(
                when(first_sample <= last_sample, sequence(first_sample, last_sample))
            ),
        )
        .withColumn("mark_time", timestamp_seconds(col("mark") * interval))
        .select(
            "mmsi",
            "mark_time",
            _interpolate_coordinate("latitude", fraction).alias("latitude"),
            _interpolate_coordinate("longitude", fraction).alias("longitude"),
            (col("mark_time") != col("report_time")).alias("is_interpolated"),
        )
    )


def build_fleet_playback(
    tracks: DataFrame, interval: int = 6 * HOUR, max_age: int = DAY
) -> DataFrame:
    """Snapshot the fleet at each multiple of ``interval`` seconds, using reports less than ``max_age`` old."""
    report_columns = [
        "mmsi",
        "report_time",
        "ship_category",
        "latitude",
        "longitude",
        "sog",
    ]
    first_frame = period_index(add_seconds("report_time", interval - 1), interval)
    last_frame = period_index(add_seconds("report_time", max_age - 1), interval)
    candidates = get_max_row_per_key(
        tracks.select(first_frame.alias("frame"), *report_columns),
        ["mmsi", "frame"],
        "report_time",
    )
    frames = when(first_frame <= last_frame, sequence(first_frame, last_frame))
    latest = get_max_row_per_key(
        candidates.withColumn("frame", explode(frames)),
        ["mmsi", "frame"],
        "report_time",
    )
    frame_time = timestamp_seconds(col("frame") * interval)
    return latest.select(
        frame_time.alias("frame_time"),
        *report_columns,
        seconds_between("report_time", frame_time).alias("age_seconds"),
    )


def _interpolate_coordinate(coordinate: str, fraction: Column) -> Column:
    """Linearly interpolate a coordinate at ``fraction`` of the incoming leg. Exact at the current report."""
    start = col(f"prev_{coordinate}")
    end = col(coordinate)
    return when(fraction < 1, start + (end - start) * fraction).otherwise(end)


def _compute_cumulative_report_counts(tracks: DataFrame) -> DataFrame:
    """Count the reports at (``count``) and earlier than (``before``) each distinct ``report_time``."""
    timestamp_counts = with_day(tracks.groupBy("report_time").count())
    day_offsets = with_offsets(with_day(tracks).groupBy("day").count(), ["day"]).drop(
        "count"
    )
    preceding_count = col("offset") + sum_preceding("count", ["day"], ["report_time"])
    return timestamp_counts.join(day_offsets, "day").select(
        "report_time", "count", preceding_count.alias("before")
    )
