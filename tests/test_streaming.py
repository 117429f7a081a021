"""Tests that streaming jobs produce the same tables with out-of-order input and after crash recovery."""

import json
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    make_timestamp,
    make_envelope,
    collect_sorted_rows,
    make_static_envelope,
    make_track,
    make_tracks_df,
)
from tests.compare import assert_same_rows, run_sql
from wakeline.errors import WriteConflictError
from wakeline.plans.ingest import read_quarantined_files, read_load_reports
from wakeline.queries import live_sql
from wakeline.schemas import LINE_SCHEMA
from wakeline.sources.inputs import create_small_df, read_table
from wakeline.sources.journal import Journal
from wakeline.sources.table import Table
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.streaming import fleet, health, ingest, sessions, traffic
from wakeline.streaming.feeds import Feed

TIME = make_timestamp().isoformat()


def crash_after_epoch(crash_epoch: int):
    """Patch ``foreachBatch`` to fail after the given micro-batch is written but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, process_batch):
        def process_then_crash(batch_df, epoch):
            process_batch(batch_df, epoch)
            if epoch == crash_epoch:
                raise OSError("power cut")

        return original_foreach_batch(writer, process_then_crash)

    return mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize(
    ("source", "job", "layout", "statement"),
    [
        (
            "ais_messages",
            fleet.follow_active_vessels,
            fleet.SNAPSHOT_LAYOUT,
            live_sql.STREAM_ACTIVE_VESSELS,
        ),
        (
            "tracks",
            fleet.follow_density_grid,
            fleet.GRID_LAYOUT,
            live_sql.STREAM_DENSITY_GRID,
        ),
        (
            "ais_messages",
            traffic.follow_traffic_trend,
            traffic.TREND_LAYOUT,
            live_sql.STREAM_TRAFFIC_TREND,
        ),
        (
            "ais_messages",
            traffic.follow_area_alerts,
            traffic.ALERTS_LAYOUT,
            live_sql.STREAM_AREA_ALERTS,
        ),
        (
            "tracks",
            sessions.follow_contact_sessions,
            sessions.SESSIONS,
            live_sql.STREAM_CONTACT_SESSIONS,
        ),
    ],
    ids=["snapshot", "grid", "trend", "alerts", "sessions"],
)
def test_stream_matches_sql_with_out_of_order_input_and_batch_replay(
    spark, awkward_data, tmp_path, source, job, layout, statement
):
    feed = Feed(f"{tmp_path}/in", f"{tmp_path}/progress", max_files=1)
    table_path = f"{tmp_path}/table"
    read_table(spark, awkward_data, source).repartition(3).write.parquet(feed.folder)
    extra_args = (
        [read_table(spark, awkward_data, "watch_areas")]
        if job is traffic.follow_area_alerts
        else []
    )

    with crash_after_epoch(1), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        job(spark, feed, *extra_args, table_path).awaitTermination()
    job(spark, feed, *extra_args, table_path).awaitTermination()
    table_cls = (
        Journal if layout in (fleet.SNAPSHOT_LAYOUT, traffic.TREND_LAYOUT) else Table
    )
    assert_same_rows(
        table_cls(spark, table_path, layout).read(), run_sql(statement, awkward_data)
    )


def test_late_report_merges_sessions_and_newer_report_closes_them(spark, tmp_path):
    table = Table(spark, str(tmp_path), sessions.SESSIONS)
    sessions.merge_reports_into_sessions(
        table,
        make_tracks_df(
            spark,
            [
                make_track(1, make_timestamp(hours=-1)),
                make_track(1, make_timestamp(hours=1)),
            ],
        ),
        epoch=0,
    )
    assert collect_sorted_rows(table.read(), "is_open") == [(False,), (True,)]
    sessions.merge_reports_into_sessions(
        table, make_tracks_df(spark, [make_track(1, make_timestamp())]), epoch=1
    )
    assert collect_sorted_rows(table.read()) == [
        (1, make_timestamp(hours=-1), make_timestamp(hours=1), 3, True)
    ]
    assert table.partitions() == ["2025-03-08"]
    sessions.merge_reports_into_sessions(
        table, make_tracks_df(spark, [make_track(2, make_timestamp(days=5))]), epoch=2
    )
    assert collect_sorted_rows(table.read(), "mmsi", "is_open") == [
        (1, False),
        (2, True),
    ]
    with pytest.raises(WriteConflictError, match="another progress folder"):
        sessions.merge_reports_into_sessions(
            table, make_tracks_df(spark, [make_track(3, make_timestamp())]), epoch=0
        )


def test_ingest_folder_loads_each_file_once_and_quarantines_invalid_files(
    spark, tmp_path
):
    landing_path = tmp_path / "in"
    store_path = f"{tmp_path}/store"
    landing_path.mkdir()
    feed = Feed(str(landing_path), f"{tmp_path}/progress")
    (landing_path / "a.json").write_text(
        json.dumps([make_static_envelope(2, 80), make_envelope(1, TIME, sog=1.0)])
    )
    (landing_path / "b.json").write_text(json.dumps([make_envelope(2, TIME, sog=2.0)]))
    (landing_path / "c.json").write_text("")
    ingest.ingest_folder(spark, feed, store_path).awaitTermination()

    # This correction would be overwritten if an already processed file were reloaded.
    TrackStore(spark, store_path).upsert(
        make_tracks_df(spark, [make_track(1, make_timestamp(), sog=9.0)])
    )
    (landing_path / "d.json").write_text("[{")
    (landing_path / "e.json").write_text(json.dumps([make_envelope(3, TIME, sog=3.0)]))
    with crash_after_epoch(1), pytest.raises(StreamingQueryException):
        ingest.ingest_folder(spark, feed, store_path).awaitTermination()
    ingest.ingest_folder(spark, feed, store_path).awaitTermination()

    stored_rows = collect_sorted_rows(
        read_tracks(spark, store_path), "mmsi", "ship_category", "sog"
    )
    assert stored_rows == [(1, "Cargo", 9.0), (2, "Other", 2.0), (3, "Other", 3.0)]
    assert collect_sorted_rows(read_quarantined_files(spark, store_path)) == [
        ("c.json", "empty"),
        ("d.json", "unreadable"),
    ]
    load_reports = collect_sorted_rows(
        read_load_reports(spark, store_path), "file_name", "stored_rows"
    )
    assert load_reports == [
        ("a.json", 1),
        ("b.json", 2),
        ("c.json", 2),
        ("d.json", 2),
        ("e.json", 3),
    ]


def test_routes_lines_exactly_once_across_restart(spark, tmp_path):
    # The truncated line is synthetic test data.
    raw_lines = [
        json.dumps(make_envelope(1, TIME)),
        '{"Mess',
        "",
        json.dumps(make_static_envelope(1, None)),
        json.dumps(make_envelope(1, "?")),
    ]
    numbered_lines = list(enumerate(raw_lines))
    output_path = f"{tmp_path}/routed"
    feed = Feed(f"{tmp_path}/in", f"{tmp_path}/progress", interval="1 second")
    for batch in (numbered_lines[:2], numbered_lines[2:]):
        create_small_df(spark, batch, LINE_SCHEMA).write.mode("append").parquet(
            feed.folder
        )
        query = health.route_lines(spark, feed, output_path)
        query.processAllAvailable()
        query.stop()

    accepted_df = health.read_route(spark, output_path, health.ACCEPTED)
    assert collect_sorted_rows(accepted_df, "line_no", "outcome") == [
        (0, "valid"),
        (3, "static"),
    ]
    dead_letters = collect_sorted_rows(
        health.read_route(spark, output_path, health.DEAD_LETTER),
        "line_no",
        "outcome",
        "line_text",
    )
    assert dead_letters == [
        (1, "corrupt", raw_lines[1]),
        (4, "bad_timestamp", raw_lines[4]),
    ]
