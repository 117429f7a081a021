"""Spatial and proximity queries: areas, ports, traffic corridors and vessel encounters."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import anchorages, areas, periods, proximity, routes, traffic
from wakeline.plans import publish, summaries
from wakeline.scratch import create_scratch_folder
from wakeline.sources.inputs import read_table, table_path


def area_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by watch area and category."""
    return areas.aggregate_area_traffic(
        _tracks(spark, data_dir), _areas(spark, data_dir)
    )


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits to watch areas with their dwell times."""
    return areas.find_area_visits(_tracks(spark, data_dir), _areas(spark, data_dir))


def port_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily occupancy of each port and anchorage."""
    ports_and_anchorages = areas.filter_by_kind(
        _areas(spark, data_dir), "port", "anchorage"
    )
    return areas.compute_daily_occupancy(
        areas.find_area_visits(_tracks(spark, data_dir), ports_and_anchorages)
    )


def port_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find port-to-port trips lasting up to 72 hours."""
    return areas.find_port_trips(_tracks(spark, data_dir), _areas(spark, data_dir))


def port_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count, vessel count and median transit time for each port pair."""
    return areas.aggregate_port_flows(port_trips(spark, data_dir))


def sailing_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute port-to-port distances along observed routes."""
    return routes.compute_sailing_distances(
        _tracks(spark, data_dir), _areas(spark, data_dir)
    )


def heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a density heatmap of the full track history at seven zoom levels."""
    return publish.publish_heatmap(
        spark, table_path(data_dir, "tracks"), create_scratch_folder(spark)
    )


def traffic_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of high-traffic grid cells."""
    return traffic.find_traffic_corridors(_tracks(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and surges by comparing each hour with the same hour in the preceding week."""
    return traffic.detect_traffic_anomalies(_tracks(spark, data_dir))


def approx_cell_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct vessel counts per cell from persisted daily sketches."""
    sketches = summaries.refresh_cell_sketches(
        spark, table_path(data_dir, "tracks"), create_scratch_folder(spark)
    )
    return traffic.estimate_cell_vessels(sketches, traffic.date_range_labels())


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per category and cell."""
    return traffic.compute_speed_quantiles(_tracks(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessel pairs within 0.25 nautical miles of each other in the same 10-minute window."""
    return proximity.find_close_encounters(_tracks(spark, data_dir))


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vessels linked by prolonged encounters."""
    return proximity.find_encounter_groups(close_encounters(spark, data_dir))


def nearest_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vessel's three nearest neighbours."""
    return proximity.find_nearest_vessels(_tracks(spark, data_dir))


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all vessel stops into ports and anchorages."""
    return anchorages.cluster_anchorages(
        periods.find_vessel_stops(_tracks(spark, data_dir))
    )


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_areas")
