"""Streaming contact sessions, where a late report can still bridge a gap between sessions.

Spark's session windows need a watermark to emit updates, which would drop late reports. Instead, each
micro-batch is sessionized independently and the result is merged with the stored sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import DAY, HOUR, to_epoch_day, seconds_between, utc_date
from wakeline.operators.changes import INITIAL, INSERT
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.ordering import preceding_rows_window
from wakeline.operators.periods import find_contact_sessions
from wakeline.schemas import TRACK_KEY
from wakeline.scratch import materialize
from wakeline.sources.table import TableLayout, Table
from wakeline.streaming.changes import TrackUpdate, follow_tracks
from wakeline.streaming.feeds import Feed, is_epoch_applied

SESSIONS = TableLayout(
    "mmsi BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, report_count BIGINT, is_open BOOLEAN",
    key=("mmsi", "end_time"),
    partition=lambda: utc_date("end_time"),
)

_BEFORE_ALL_TIME = -(2**62)


def follow_contact_sessions(
    spark: SparkSession, feed: Feed, table_path: str, max_gap: int = HOUR
) -> StreamingQuery:
    """Maintain a ``SESSIONS`` table by streaming from a track store or a directory of track rows.

    A session is open while it ends at most ``max_gap`` seconds before the latest report across all vessels.
    """

    def apply_update(update: TrackUpdate) -> None:
        table = Table(spark, table_path, SESSIONS)
        if update.removes_rows():
            _rebuild_sessions(table, update.store.read(), update.epoch, max_gap)
        else:
            # Corrections keep the same MMSI and report time, so they do not affect sessions.
            new_keys = update.changes.filter(
                col("change_type").isin(INITIAL, INSERT)
            ).select(*TRACK_KEY)
            merge_reports_into_sessions(table, new_keys, update.epoch, max_gap)

    return follow_tracks(spark, feed, apply_update)


def merge_reports_into_sessions(
    table: Table, reports: DataFrame, epoch: int, max_gap: int = HOUR
) -> None:
    """Merge a micro-batch with the stored sessions within ``max_gap`` of it, and close expired sessions.

    Only affected date partitions are rewritten. Counts are additive, so a replayed epoch is skipped.
    """
    earliest_second, latest_second = reports.agg(
        unix_seconds(F.min("report_time")), unix_seconds(F.max("report_time"))
    ).first()
    if is_epoch_applied(table, epoch) or earliest_second is None:
        return
    previous_latest_second = table.progress.get("newest_second", earliest_second)
    latest_second = max(latest_second, previous_latest_second)
    is_open = unix_seconds("end_time") >= latest_second - max_gap
    key_columns = list(SESSIONS.key)

    def read_partitions_since(epoch_second: int) -> DataFrame:
        return table.read_if_present(
            [
                date
                for date in table.partitions()
                if to_epoch_day(date) >= epoch_second // DAY
            ]
        )

    report_ranges = reports.groupBy("mmsi").agg(
        F.min("report_time").alias("first"), F.max("report_time").alias("last")
    )
    is_within_gap = (seconds_between("end_time", "first") <= max_gap) & (
        seconds_between("last", "start_time") <= max_gap
    )
    matched_sessions = (
        read_partitions_since(earliest_second - max_gap)
        .join(broadcast_if_small(report_ranges), "mmsi")
        .filter(is_within_gap)
    )
    matched_sessions = materialize(matched_sessions.drop("first", "last", "is_open"))
    merged_sessions = materialize(
        _merge(
            matched_sessions.unionByName(find_contact_sessions(reports, max_gap)),
            max_gap,
        )
    )

    expired_sessions = read_partitions_since(previous_latest_second - max_gap).filter(
        col("is_open") & ~is_open
    )
    affected_dates = table.partitions_of(
        matched_sessions.select(key_columns)
        .union(merged_sessions.select(key_columns))
        .union(expired_sessions.select(key_columns))
    )
    unmatched_sessions = table.read_if_present(affected_dates).join(
        broadcast_if_small(matched_sessions.select(key_columns)),
        key_columns,
        "left_anti",
    )
    sessions = (
        unmatched_sessions.drop("is_open")
        .unionByName(merged_sessions)
        .withColumn("is_open", is_open)
    )
    table.replace(
        sessions, affected_dates, {"epoch": epoch, "newest_second": latest_second}
    )


def _rebuild_sessions(
    table: Table, tracks: DataFrame, epoch: int, max_gap: int
) -> None:
    if not is_epoch_applied(table, epoch):
        latest_second = tracks.agg(
            coalesce(unix_seconds(F.max("report_time")), lit(_BEFORE_ALL_TIME))
        ).first()[0]
        is_open = unix_seconds("end_time") >= latest_second - max_gap
        sessions = find_contact_sessions(tracks, max_gap).withColumn("is_open", is_open)
        table.overwrite(sessions, {"epoch": epoch, "newest_second": latest_second})


def _merge(pieces: DataFrame, max_gap: int) -> DataFrame:
    """Merge stored and new sessions that overlap or are at most ``max_gap`` seconds apart.

    Within each source, sessions are more than ``max_gap`` apart, so the time span bounds each vessel's window size.
    """
    gap_seconds = seconds_between(
        F.max("end_time").over(preceding_rows_window(["mmsi"], ["start_time"])),
        "start_time",
    )
    return (
        pieces.withColumn("opens", when(gap_seconds <= max_gap, 0).otherwise(1))
        .withColumn(
            "session",
            F.sum("opens").over(Window.partitionBy("mmsi").orderBy("start_time")),
        )
        .groupBy("mmsi", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("report_count").alias("report_count"),
        )
        .drop("session")
    )
