"""Tests for streaming views over the track store and the cost of their incremental updates."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_timestamp,
    make_messages_df,
    position,
    collect_sorted_rows,
    make_track,
    make_tracks_df,
)
from tests.compare import assert_same_rows, run_sql
from tests.test_streaming import crash_after_epoch
from wakeline.plans.ingest import upsert_batches
from wakeline.queries import live_sql
from wakeline.sources.journal import Journal
from wakeline.sources.table import Table
from wakeline.sources.track_store import TrackStore
from wakeline.sources.versions import VersionedFolder
from wakeline.streaming import changes, fleet, sessions, traffic
from wakeline.streaming.feeds import Feed

FLEET = [
    (mmsi, make_timestamp(days=day, seconds=600 * mmsi))
    for mmsi in range(1, 101)
    for day in range(10)
]


def count_written_rows(folder: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("job", "layout", "statement"),
    [
        (fleet.follow_density_grid, fleet.GRID_LAYOUT, live_sql.STREAM_DENSITY_GRID),
        (
            sessions.follow_contact_sessions,
            sessions.SESSIONS,
            live_sql.STREAM_CONTACT_SESSIONS,
        ),
    ],
    ids=["grid", "sessions"],
)
def test_streaming_view_matches_batch_result_after_updates_and_deletes(
    spark, tmp_path, job, layout, statement
):
    rows = [
        make_track(1, make_timestamp(hours=-1)),
        make_track(1, make_timestamp(hours=1)),
        make_track(2, make_timestamp()),
        make_track(2, make_timestamp(days=1)),
        make_track(3, make_timestamp(days=1)),
    ]
    store = TrackStore.create(make_tracks_df(spark, rows), f"{tmp_path}/store")
    feed = Feed(store.path, f"{tmp_path}/progress")
    view_path = f"{tmp_path}/view"

    def refresh_and_assert_matches_batch() -> None:
        job(spark, feed, view_path).awaitTermination()
        store.read().write.parquet(f"{tmp_path}/{store.version}/tracks.parquet")
        assert_same_rows(
            Table(spark, view_path, layout).read(),
            run_sql(statement, f"{tmp_path}/{store.version}"),
        )

    refresh_and_assert_matches_batch()
    latest_time = make_timestamp(hours=1).isoformat()
    corrections = [
        position(2, 1, latest_time, 26.0),
        position(3, 1, latest_time, 14.0, batch=2),
    ]
    upsert_batches(
        make_messages_df(
            spark, [position(1, 1, make_timestamp().isoformat()), *corrections]
        ),
        store,
    )
    store.upsert(
        make_tracks_df(
            spark, [make_track(2, make_timestamp(days=1), lat=24.0, category="Tanker")]
        )
    )
    with crash_after_epoch(1), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        job(spark, feed, view_path).awaitTermination()
    refresh_and_assert_matches_batch()
    store.replace(make_tracks_df(spark, []), ["2025-03-09"])
    refresh_and_assert_matches_batch()


def test_change_feed_excludes_failed_loads_and_is_idempotent_on_replay(spark, tmp_path):
    store = TrackStore.create(
        make_tracks_df(
            spark,
            [make_track(1, make_timestamp(), sog=1.0), make_track(2, make_timestamp())],
        ),
        f"{tmp_path}/store",
    )
    feed = Feed(store.path, f"{tmp_path}/progress")
    changes_path = f"{tmp_path}/changes"
    with mock.patch.object(
        VersionedFolder, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        upsert_batches(
            make_messages_df(spark, [position(1, 9, make_timestamp().isoformat())]),
            store,
        )
    upsert_batches(
        make_messages_df(
            spark,
            [
                position(n, 1, make_timestamp().isoformat(), sog=5.0, batch=n)
                for n in (2, 3)
            ],
        ),
        store,
    )
    with crash_after_epoch(0), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        changes.record_changes(spark, feed, changes_path).awaitTermination()
    changes.record_changes(spark, feed, changes_path).awaitTermination()
    assert collect_sorted_rows(
        Table(spark, changes_path, changes.CHANGES_LAYOUT).read(),
        "batch_id",
        "change_type",
        "mmsi",
        "sog",
    ) == [
        (2, "after", 1, 5.0),
        (2, "before", 1, 1.0),
        (3, "after", 1, 5.0),
        (3, "before", 1, 5.0),
        (None, "initial", 1, 1.0),
        (None, "initial", 2, 10.0),
    ]


@pytest.mark.parametrize(
    ("job", "layout", "time", "rows"),
    [
        (
            fleet.follow_active_vessels,
            fleet.SNAPSHOT_LAYOUT,
            make_timestamp(days=11),
            1,
        ),
        (
            traffic.follow_traffic_trend,
            traffic.TREND_LAYOUT,
            make_timestamp(seconds=601),
            2,
        ),
    ],
    ids=["snapshot", "trend"],
)
def test_single_message_update_writes_only_affected_rows(
    spark, tmp_path, job, layout, time, rows
):
    feed = Feed(f"{tmp_path}/in", f"{tmp_path}/progress")
    view_path = tmp_path / "view"
    row_counts = []
    for reports in (FLEET, [(1, time)]):
        messages = [
            position(seq, mmsi, report_time.isoformat())
            for seq, (mmsi, report_time) in enumerate(reports)
        ]
        make_messages_df(spark, messages).write.mode("append").parquet(feed.folder)
        job(spark, feed, str(view_path)).awaitTermination()
        row_counts.append(count_written_rows(view_path))
    assert row_counts[1] - row_counts[0] == rows
    assert Journal(spark, str(view_path), layout).read().count() >= 100


def test_density_grid_update_writes_only_moved_vessel_and_affected_cells(
    spark, tmp_path
):
    store = TrackStore.create(
        make_tracks_df(spark, [make_track(*report) for report in FLEET]),
        f"{tmp_path}/store",
    )
    feed = Feed(store.path, f"{tmp_path}/progress")
    view_path = tmp_path / "view"
    fleet.follow_density_grid(spark, feed, str(view_path)).awaitTermination()
    initial_row_count = count_written_rows(view_path)
    store.upsert(
        make_tracks_df(
            spark,
            [
                make_track(1, make_timestamp(days=11), lat=24.0),
                make_track(2, make_timestamp(seconds=1), lat=26.0),
            ],
        )
    )
    fleet.follow_density_grid(spark, feed, str(view_path)).awaitTermination()
    assert count_written_rows(view_path) - initial_row_count == 3
    assert collect_sorted_rows(
        Table(spark, str(view_path), fleet.GRID_LAYOUT).read(),
        "lat_min",
        "vessel_count",
    ) == [(20, 99), (24, 1)]


def test_late_report_merges_only_affected_session_and_rewrites_one_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), sessions.SESSIONS)
    sessions.merge_reports_into_sessions(
        table, make_tracks_df(spark, [make_track(*report) for report in FLEET]), epoch=0
    )
    with mock.patch.object(
        sessions, "_merge", side_effect=sessions._merge
    ) as merge_spy:
        sessions.merge_reports_into_sessions(
            table,
            make_tracks_df(spark, [make_track(1, make_timestamp(seconds=700))]),
            epoch=1,
        )
    assert merge_spy.call_args.args[0].count() == 2
    assert table.partitions(changed_after=1) == ["2025-03-08"]
    assert table.row_count() == len(FLEET)
