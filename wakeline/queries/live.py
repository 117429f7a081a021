"""Queries that replay a table through a streaming job and return the job's output table.

The input is delivered in two parts. The job stops after the first and restarts from its checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from wakeline.plans.ingest import ingest_messages, read_load_reports, upsert_batches
from wakeline.queries.loads import copy_tracks_to_store
from wakeline.schemas import TRACK_KEY
from wakeline.scratch import create_scratch_folder
from wakeline.sources.inputs import read_table, table_path
from wakeline.sources.journal import Journal
from wakeline.sources.replay import deliver_in_halves, split_in_half
from wakeline.sources.table import Table
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.streaming import changes, fleet, health, ingest, sessions, traffic
from wakeline.streaming.feeds import Feed

# To simulate late data in the track replay, about one in N first-half reports is delayed until the second half.
_LATE_EVERY = 100


def stream_ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived JSON files from a watched folder and return the updated track table."""
    store_path = copy_tracks_to_store(spark, data_dir).path
    _ingest_replayed_files(spark, data_dir, store_path)
    return read_tracks(spark, store_path)


def report_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pending batches, then the JSON files, and return the store's load report for each."""
    store_path = copy_tracks_to_store(spark, data_dir).path
    ingest_messages(read_table(spark, data_dir, "ais_messages"), store_path)
    _ingest_replayed_files(spark, data_dir, store_path)
    return read_load_reports(spark, store_path)


def stream_track_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's change data feed: the initial snapshot, then the changes from each batch."""
    store = copy_tracks_to_store(spark, data_dir)
    output_path = create_scratch_folder(spark)
    feed = Feed(store.path, create_scratch_folder(spark))
    for batches in split_in_half(
        read_table(spark, data_dir, "ais_messages"), "batch_id"
    ):
        upsert_batches(batches, store)
        changes.record_changes(spark, feed, output_path).awaitTermination()
    return (
        Table(spark, output_path, changes.CHANGES_LAYOUT)
        .read()
        .drop("store_version", "file_name")
    )


def stream_active_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's latest position and type from the raw feed."""
    output_path = create_scratch_folder(spark)
    for feed in _replay_table(spark, data_dir, "ais_messages", "seq"):
        fleet.follow_active_vessels(spark, feed, output_path).awaitTermination()
    return Journal(spark, output_path, fleet.SNAPSHOT_LAYOUT).read()


def stream_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessel counts per grid cell and category after all reports are loaded into the store."""
    output_path = create_scratch_folder(spark)
    for feed in _replay_track_store(spark, data_dir):
        fleet.follow_density_grid(spark, feed, output_path).awaitTermination()
    return Table(spark, output_path, fleet.GRID_LAYOUT).read_if_present()


def stream_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reports and vessels in the raw feed per 10-minute window."""
    output_path = create_scratch_folder(spark)
    for feed in _replay_table(spark, data_dir, "ais_messages", "seq"):
        traffic.follow_traffic_trend(spark, feed, output_path).awaitTermination()
    return Journal(spark, output_path, traffic.TREND_LAYOUT).read()


def stream_area_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels with raw feed positions inside restricted areas, per area and day."""
    output_path = create_scratch_folder(spark)
    areas = read_table(spark, data_dir, "watch_areas")
    for feed in _replay_table(spark, data_dir, "ais_messages", "seq"):
        traffic.follow_area_alerts(spark, feed, areas, output_path).awaitTermination()
    return Table(spark, output_path, traffic.ALERTS_LAYOUT).read_if_present()


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's contact sessions, flagging those that are still open."""
    output_path = create_scratch_folder(spark)
    for feed in _replay_track_store(spark, data_dir):
        sessions.follow_contact_sessions(spark, feed, output_path).awaitTermination()
    return Table(spark, output_path, sessions.SESSIONS).read_if_present()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receiver log lines by outcome."""
    output_path = create_scratch_folder(spark)
    routed_feed = Feed(create_scratch_folder(spark), create_scratch_folder(spark))
    for feed in _replay_table(spark, data_dir, "json_lines", "line_no"):
        health.route_lines(spark, feed, routed_feed.folder).awaitTermination()
        health.count_outcomes(spark, routed_feed, output_path).awaitTermination()
    return Table(spark, output_path, health.OUTCOME_COUNTS_LAYOUT).read_if_present()


def _ingest_replayed_files(spark: SparkSession, data_dir: str, store_path: str) -> None:
    for feed in _replay_table(spark, data_dir, "json_files", "file_id"):
        ingest.ingest_folder(spark, feed, store_path).awaitTermination()


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, order: str
) -> Iterator[Feed]:
    """Write the table to a feed folder in two parts, yielding the same feed after each write."""
    feed = Feed(
        table_path(create_scratch_folder(spark), name), create_scratch_folder(spark)
    )
    for _ in deliver_in_halves(read_table(spark, data_dir, name), order, feed.folder):
        yield feed


def _replay_track_store(spark: SparkSession, data_dir: str) -> Iterator[Feed]:
    """Upsert the track table into a new store in two parts, yielding the store's feed after each upsert."""
    feed = Feed(create_scratch_folder(spark), create_scratch_folder(spark))
    first_half, second_half = split_in_half(
        read_table(spark, data_dir, "tracks"), "unix_seconds(report_time)"
    )
    is_late = xxhash64(*TRACK_KEY) % _LATE_EVERY == 0
    for batch in (
        first_half.filter(~is_late),
        second_half.union(first_half.filter(is_late)),
    ):
        TrackStore(spark, feed.folder).upsert(batch)
        yield feed
