"""Jobs that publish results for dashboards and other tools.

Each job atomically replaces the previous output at its path. ``versions.get_published_path`` returns
the directory containing the current files.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.errors import VesselNotFoundError
from wakeline.operators import fleet, traffic
from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules, position_reports
from wakeline.operators.statistics import DOCUMENT_SCHEMA, build_statistics_document
from wakeline.plans.ingest import LoadReport, ingest_messages
from wakeline.plans.verify import AuditResult, audit_rows
from wakeline.schemas import MESSAGE_SCHEMA
from wakeline.scratch import materialize
from wakeline.sources.csv_reports import read_reports_csv, write_reports_csv
from wakeline.sources.inputs import read_parquet
from wakeline.sources.json_records import (
    read_numbered_reports,
    read_records,
    write_records,
)
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.sources.versions import get_published_path, publishing

SNAPSHOT_RECORD = """
    mmsi BIGINT, ship_name STRING, ship_category STRING, latitude DOUBLE, longitude DOUBLE,
    sog DOUBLE, cog DOUBLE, heading INT, timestamp STRING
"""
HISTORY_RECORD = "latitude DOUBLE, longitude DOUBLE, timestamp STRING, sog DOUBLE, cog DOUBLE, heading INT"


def publish_active_vessels(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    category: str | None = None,
    mmsi: int | None = None,
) -> None:
    """Publish the fleet snapshot as JSON records sorted by ``fleet.LIST_ORDER``."""
    snapshot = fleet.get_snapshot(read_tracks(spark, store_path), category, mmsi)
    with publishing(spark, output_path) as version_dir:
        write_records(snapshot.orderBy(*fleet.LIST_ORDER), version_dir)


def read_active_vessels(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest output of ``publish_active_vessels``, with each record's ``list_position``."""
    return read_numbered_reports(
        spark, get_published_path(spark, output_path), SNAPSHOT_RECORD, "list_position"
    )


def publish_vessel_history(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    mmsi: int,
    first_date: str | None = None,
    last_date: str | None = None,
) -> None:
    """Publish one vessel's track as JSON records in time order.

    Raises ``VesselNotFoundError`` if the vessel has no rows and ``MissingTableError`` if the table does not exist.
    """
    reports = fleet.filter_by_vessel(
        read_tracks(spark, store_path, first_date, last_date), mmsi
    )
    track = materialize(reports.select("mmsi", *fleet.HISTORY_COLUMNS))
    if not fleet.vessel_exists(track, mmsi):
        raise VesselNotFoundError(f"No reports of vessel {mmsi} in {store_path}")
    with publishing(spark, output_path) as version_dir:
        write_records(track.drop("mmsi").orderBy("report_time"), version_dir)


def read_vessel_history(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest output of ``publish_vessel_history``, with each record's ``point_no``."""
    return read_numbered_reports(
        spark, get_published_path(spark, output_path), HISTORY_RECORD, "point_no"
    )


def publish_fleet_stats(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Publish statistics for a single store version as one JSON document, and read it back."""
    document = build_statistics_document(read_tracks(spark, store_path))
    with publishing(spark, output_path) as version_dir:
        write_records(document, version_dir)
    return read_records(spark, version_dir, DOCUMENT_SCHEMA)


def export_track_histories(
    spark: SparkSession,
    store_path: str,
    output_path: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Publish all tracks as JSON records, globally sorted by vessel and time, and read them back."""
    histories = fleet.track_histories(
        read_tracks(spark, store_path, first_date, last_date)
    )
    with publishing(spark, output_path) as version_dir:
        write_records(histories, version_dir)
    return read_records(
        spark, version_dir, f"mmsi BIGINT, point_no BIGINT, {HISTORY_RECORD}"
    )


def export_reports_csv(messages: DataFrame, output_path: str) -> DataFrame:
    """Publish the flattened raw reports as CSV, partitioned by batch, and read them back."""
    with publishing(messages.sparkSession, output_path) as version_dir:
        write_reports_csv(position_reports(messages), version_dir)
    return read_reports_csv(messages.sparkSession, version_dir)


def publish_heatmap(
    spark: SparkSession, store_path: str, output_path: str
) -> DataFrame:
    """Publish the heatmap as Parquet, partitioned by ``zoom``, and read it back."""
    cells = traffic.build_heatmap_cells(read_tracks(spark, store_path))
    with publishing(spark, output_path) as version_dir:
        cells.write.partitionBy("zoom").parquet(version_dir)
    return spark.read.schema(cells.schema).parquet(version_dir).select(*cells.columns)


def load_verify_publish(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    types_path: str | None = None,
) -> tuple[LoadReport, AuditResult]:
    """Run the full pipeline: load a Parquet table of messages, audit the store, then publish the dashboard.

    Check results are always written to ``<output>/audit``. The snapshot and statistics are published together
    to ``<output>/dashboard`` only if the audit passes; otherwise ``AuditFailedError`` is raised and the previous
    dashboard is left unchanged.
    """
    report = ingest_messages(
        read_parquet(spark, input_path, MESSAGE_SCHEMA), store_path, rules, types_path
    )

    store = TrackStore(spark, store_path)
    tracks = store.read()
    result = audit_rows(tracks, store.path, rules.box)
    with publishing(spark, f"{output_path}/audit") as version_dir:
        write_records(result.checks.coalesce(1), version_dir)
    result.require_pass()

    with publishing(spark, f"{output_path}/dashboard") as version_dir:
        write_records(
            fleet.get_snapshot(tracks).orderBy(*fleet.LIST_ORDER),
            f"{version_dir}/snapshot",
        )
        write_records(build_statistics_document(tracks), f"{version_dir}/statistics")
    return report, result


def read_dashboard(
    spark: SparkSession, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the latest snapshot records and statistics document published by ``load_verify_publish``."""
    version_dir = get_published_path(spark, f"{output_path}/dashboard")
    snapshot = read_records(spark, f"{version_dir}/snapshot", SNAPSHOT_RECORD)
    return snapshot, read_records(spark, f"{version_dir}/statistics", DOCUMENT_SCHEMA)
