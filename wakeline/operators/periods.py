"""Sessionization of tracks into segments, stops, contact sessions and identity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    ltrim,
    median,
    row_number,
    rtrim,
    sequence,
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
from wakeline.functions.telemetry import STATIONARY_KNOTS, known_speed
from wakeline.operators.legs import with_incoming_leg
from wakeline.operators.ordering import compute_exact_medians
from wakeline.operators.sequences import find_runs, with_day
from wakeline.scratch import materialize

# Spark's built-in median buffers a group's values in one task. Stops with more rows use a distributed sort.
IN_TASK_MEDIAN_ROWS = 100_000

_STOP_COLUMNS = ["mmsi", "start_time", "end_time", "report_count"]


def segment_tracks(tracks: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Split tracks into segments at gaps of more than ``max_gap`` seconds. Distances exclude jumps."""
    runs = find_runs(
        with_incoming_leg(tracks, max_gap),
        reach=add_seconds("report_time", max_gap),
        sums={
            "sailed_nm": when(~col("is_jump"), col("distance_nm")).otherwise(0.0),
            "speed_sum": known_speed(),
            "speeds": known_speed().isNotNull().cast("int"),
        },
        firsts={"start_latitude": col("latitude"), "start_longitude": col("longitude")},
        lasts={"end_latitude": col("latitude"), "end_longitude": col("longitude")},
    )
    # Segments are more than `max_gap` apart, so a vessel has only a few per day and the window stays small.
    vessel_window = Window.partitionBy("mmsi").orderBy("start_time")
    return runs.select(
        "mmsi",
        row_number().over(vessel_window).cast("bigint").alias("segment_no"),
        "start_time",
        "end_time",
        "start_latitude",
        "start_longitude",
        "end_latitude",
        "end_longitude",
        "report_count",
        col("sailed_nm").alias("distance_nm"),
        try_divide("speed_sum", "speeds").alias("avg_speed"),
    )


def find_contact_sessions(tracks: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Find sessions in which a vessel's consecutive reports are at most ``max_gap`` seconds apart."""
    runs = find_runs(tracks, reach=add_seconds("report_time", max_gap))
    return runs.select("mmsi", "start_time", "end_time", "report_count")


def vessel_identity_history(tracks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's name and category.

    AIS padding is stripped from names, and rows with a null or empty name are skipped.
    """
    trimmed_name = rtrim(ltrim("ship_name"), lit(" @"))
    named_reports = tracks.withColumn("ship_name", trimmed_name).filter(
        col("ship_name") != ""
    )
    return find_runs(named_reports, state=["ship_name", "ship_category"]).select(
        "mmsi",
        col("start_time").alias("valid_from"),
        col("following_time").alias("valid_to"),
        "ship_name",
        "ship_category",
        "report_count",
    )


def find_vessel_stops(
    tracks: DataFrame,
    min_duration: int = 30 * MINUTE,
    max_gap: int = HOUR,
    in_task_rows: int = IN_TASK_MEDIAN_ROWS,
) -> DataFrame:
    """Find stops where a vessel was stationary for at least ``min_duration`` seconds.

    Reports without a speed neither extend nor end a stop. A stop's position is the exact median of each
    coordinate, which makes it robust to position outliers.
    """
    with_speed = tracks.filter(known_speed().isNotNull()).withColumn(
        "is_still", col("sog") <= STATIONARY_KNOTS
    )
    runs = find_runs(
        with_speed, reach=add_seconds("report_time", max_gap), state=["is_still"]
    )
    is_stop = col("is_still") & (
        seconds_between("start_time", "end_time") >= min_duration
    )
    days = sequence(period_index("start_time", DAY), period_index("end_time", DAY))
    stop_days = materialize(
        runs.filter(is_stop).select(*_STOP_COLUMNS, explode(days).alias("day"))
    )

    stationary_reports = with_speed.filter("is_still")
    is_large = col("report_count") > in_task_rows
    small_stops = (
        _join_stop_reports(stop_days.filter(~is_large), stationary_reports)
        .groupBy(*_STOP_COLUMNS)
        .agg(
            median("latitude").alias("latitude"), median("longitude").alias("longitude")
        )
    )
    if stop_days.filter(is_large).isEmpty():
        return small_stops
    large_stop_reports = _join_stop_reports(
        stop_days.filter(is_large), stationary_reports
    )
    return small_stops.unionByName(
        compute_exact_medians(
            large_stop_reports,
            _STOP_COLUMNS,
            ["latitude", "longitude"],
            "report_count",
            "report_time",
        )
    )


def _join_stop_reports(stop_days: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each stop to its reports. The vessel-day join key bounds the rows per key on both sides."""
    return (
        with_day(reports)
        .join(stop_days, ["mmsi", "day"])
        .filter("report_time BETWEEN start_time AND end_time")
    )
