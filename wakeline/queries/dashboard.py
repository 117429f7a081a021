"""Queries for the dashboard map and charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from wakeline.functions.geo import Box
from wakeline.operators import fleet, statistics
from wakeline.plans import publish
from wakeline.scratch import create_scratch_folder
from wakeline.sources.inputs import read_table, table_path

STRAIT_VIEWPORT = Box(lat_min=22.0, lat_max=28.0, lon_min=53.0, lon_max=60.0)

# Sentinel MMSI that is never assigned to a vessel.
UNASSIGNED_MMSI = 999_999_999


def active_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each vessel's latest report as JSON and return the records, numbered in name order."""
    output_path = create_scratch_folder(spark)
    publish.publish_active_vessels(spark, table_path(data_dir, "tracks"), output_path)
    return publish.read_active_vessels(spark, output_path)


def active_by_category(
    spark: SparkSession, data_dir: str, category: str = "tAnKeR"
) -> DataFrame:
    """Return vessels whose latest report matches ``category`` (case-insensitive)."""
    return fleet.list_active_vessels(_tracks(spark, data_dir), category)


def search_vessels(
    spark: SparkSession, data_dir: str, texts: tuple[str, ...] = ("oR", "77", "é")
) -> DataFrame:
    """For each search term, return the vessels whose current name or MMSI contains it."""
    return fleet.search_vessels(fleet.get_snapshot(_tracks(spark, data_dir)), texts)


def map_view(
    spark: SparkSession,
    data_dir: str,
    viewport: Box = STRAIT_VIEWPORT,
    hidden: tuple[str, ...] = ("Fishing", "Other"),
) -> DataFrame:
    """Return vessels inside the viewport, excluding the ``hidden`` categories."""
    return fleet.get_map_view(_tracks(spark, data_dir), viewport, hidden)


def vessel_lookup(
    spark: SparkSession, data_dir: str, extra_ids: tuple[int, ...] = (UNASSIGNED_MMSI,)
) -> DataFrame:
    """Look up the MMSIs from the pending batches and ``extra_ids`` in the track table."""
    sender_ids_df = read_table(spark, data_dir, "ais_messages").select("meta_data.mmsi")
    extra_ids_df = spark.range(1).select(
        explode(lit(list(extra_ids)).cast("array<bigint>"))
    )
    return fleet.look_up_vessels(
        _tracks(spark, data_dir), sender_ids_df.union(extra_ids_df)
    )


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's first and last report times."""
    return fleet.get_last_seen(_tracks(spark, data_dir))


def vessel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full track of the vessel with the most reports as JSON and read it back."""
    tracks = _tracks(spark, data_dir)
    mmsi = fleet.find_busiest_vessel(tracks)
    if mmsi is None:
        return fleet.get_vessel_history(tracks, UNASSIGNED_MMSI)
    output_path = create_scratch_folder(spark)
    publish.publish_vessel_history(
        spark, table_path(data_dir, "tracks"), output_path, mmsi
    )
    return publish.read_vessel_history(spark, output_path)


def export_track_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tracks as JSON records and read them back."""
    records = publish.export_track_histories(
        spark, table_path(data_dir, "tracks"), create_scratch_folder(spark)
    )
    return records.withColumnRenamed("timestamp", "time_text")


def fleet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statistics document and flatten it to one row per metric."""
    document = publish.publish_fleet_stats(
        spark, table_path(data_dir, "tracks"), create_scratch_folder(spark)
    )
    return statistics.flatten_document(document)


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report count, vessel count and mean speed."""
    return statistics.fleet_summary(_tracks(spark, data_dir))


def vessels_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct vessels per category."""
    return statistics.count_vessels_by_category(_tracks(spark, data_dir))


def speed_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed per category."""
    return statistics.compute_speed_by_category(_tracks(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessels per 2-degree grid cell."""
    return statistics.density_grid(_tracks(spark, data_dir))


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per 10-minute bucket."""
    return statistics.traffic_trend(_tracks(spark, data_dir))


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")
