"""Queries that analyse each vessel's movement along its track."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import legs, periods, routes, simplify, transmitters
from wakeline.sources.inputs import read_table


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, duration and implied speed between consecutive reports."""
    return legs.track_legs(_tracks(spark, data_dir))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated position outliers."""
    return legs.find_position_spikes(_tracks(spark, data_dir))


def shared_mmsi_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an MMSI appears to be shared by multiple transmitters."""
    return legs.find_shared_mmsi_suspects(_tracks(spark, data_dir))


def split_shared_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report to a physically plausible track for its MMSI."""
    return transmitters.split_shared_mmsi(_tracks(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than one hour and count other vessels' reports during each gap."""
    return legs.find_reporting_gaps(_tracks(spark, data_dir))


def reconstruct_dark_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely waypoints for each reporting gap longer than two hours."""
    return routes.reconstruct_dark_routes(_tracks(spark, data_dir))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into continuous segments and return their endpoints, distance and speed."""
    return periods.segment_tracks(_tracks(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time range of each vessel stop."""
    return periods.find_vessel_stops(_tracks(spark, data_dir))


def vessel_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's name and category history with validity intervals (SCD Type 2)."""
    return periods.vessel_identity_history(_tracks(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks at 10-minute intervals."""
    return legs.resample_tracks(_tracks(spark, data_dir))


def fleet_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fleet snapshots at six-hour intervals."""
    return legs.build_fleet_playback(_tracks(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify daily tracks to the points needed for rendering."""
    return simplify.simplify_tracks(_tracks(spark, data_dir))


def strait_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all vessel transits through the strait."""
    return legs.find_strait_crossings(_tracks(spark, data_dir))


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vessel transitions between quarter-degree grid cells."""
    return legs.aggregate_cell_transitions(_tracks(spark, data_dir))


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")
