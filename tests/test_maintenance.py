"""Tests for auditing, repairing and maintaining stored tables."""

from datetime import date
from unittest import mock

import pytest

from tests.builders import (
    make_timestamp,
    make_messages_df,
    collect_sorted_rows,
    make_static_message,
    make_track,
    make_tracks_df,
)
from tests.compare import assert_same_rows
from wakeline.errors import ConstraintError
from wakeline.functions.geo import Box
from wakeline.operators import upkeep
from wakeline.operators.statistics import daily_stats
from wakeline.plans import maintenance, summaries
from wakeline.plans.verify import audit_table
from wakeline.schemas import UNCHECKED_TRACK_SCHEMA
from wakeline.sources.inputs import create_small_df
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.sources.versions import get_published_path

NOON = "2026-07-02 12:00:00"


def make_unchecked_df(spark, rows):
    return create_small_df(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        UNCHECKED_TRACK_SCHEMA,
    )


@pytest.mark.parametrize(
    ("rows", "failures"),
    [
        (
            [
                make_track(1, NOON, lat=None),
                make_track(1, "9999-99-99 99:99:99", lat=28.0),
            ],
            {},
        ),
        ([], {"non_empty": 1}),
        (
            [make_track(1, NOON, lat=28.0001), make_track(2, NOON, lat=None, lon=49.0)],
            {"bounds": 2},
        ),
        ([make_track(None, NOON)] * 3, {"unique_key": 1}),
        (
            [make_track(1, "2026/07/02 12:00:00"), make_track(1, None)],
            {"time_format": 2},
        ),
        (
            [
                make_track(1, NOON, category="tanker"),
                make_track(2, NOON, category="tanker"),
            ],
            {"categories": 1},
        ),
    ],
)
def test_each_violation_fails_the_matching_audit_check(spark, tmp_path, rows, failures):
    make_unchecked_df(spark, rows).withColumnRenamed(
        "time_text", "timestamp"
    ).write.parquet(f"{tmp_path}/table")
    result = audit_table(spark, f"{tmp_path}/table")
    actual_failures = {
        name: violations
        for name, violations, passed in collect_sorted_rows(result.checks)
        if not passed
    }
    assert actual_failures == (failures and failures | {"overall": 1})
    assert (result.passed, result.total_rows) == (not failures, len(rows))


def test_audit_accepts_track_store_and_custom_bounding_box(spark, tmp_path):
    TrackStore.create(
        make_tracks_df(spark, [make_track(1, make_timestamp())]), str(tmp_path)
    )
    assert audit_table(spark, str(tmp_path), Box(-10, 10, 50, 65)).failed_checks == {
        "bounds": 1
    }


def test_repair_stores_or_quarantines_every_row(spark, tmp_path):
    rows = [
        make_track(1, NOON),
        make_track(1, "1782993600", category=" tANKER "),
        make_track(2, "?"),
        make_track(None, NOON),
    ]
    repaired_df = maintenance.repair_tracks(
        make_unchecked_df(spark, rows), f"{tmp_path}/store", f"{tmp_path}/rejects"
    )
    assert collect_sorted_rows(repaired_df, "mmsi", "ship_category") == [(1, "Tanker")]
    quarantine_df = spark.read.parquet(get_published_path(spark, f"{tmp_path}/rejects"))
    assert collect_sorted_rows(quarantine_df, "row_id", "reason") == [
        (0, "superseded"),
        (2, "bad_timestamp"),
        (3, "missing_mmsi"),
    ]


def test_reconciliation_writes_both_versions_of_mismatched_rows(spark, tmp_path):
    left_df = make_tracks_df(
        spark,
        [
            make_track(1, make_timestamp(), sog=None),
            make_track(2, make_timestamp(), sog=None),
            make_track(3, make_timestamp()),
        ],
    )
    right_df = make_tracks_df(
        spark,
        [
            make_track(1, make_timestamp(), sog=None),
            make_track(2, make_timestamp(), sog=0.0),
            make_track(4, make_timestamp(-1)),
        ],
    )
    daily_counts_df = maintenance.reconcile_stores(left_df, right_df, str(tmp_path))
    assert collect_sorted_rows(daily_counts_df) == [
        (date(2025, 3, 7), 0, 1, 0, 0),
        (date(2025, 3, 8), 1, 0, 1, 1),
    ]
    differences = spark.read.parquet(get_published_path(spark, str(tmp_path))).collect()
    assert [(row.mmsi, row.ours.sog, row.theirs.sog) for row in differences] == [
        (2, None, 0.0)
    ]


def test_recategorization_is_idempotent_and_preserves_all_rows(spark, tmp_path):
    rows = [
        make_track(mmsi, make_timestamp(), category="Other") for mmsi in (1, 2, 3)
    ] + [make_track(1, make_timestamp(1)), make_track(2, make_timestamp(days=9))]
    path = TrackStore.create(make_tracks_df(spark, rows), str(tmp_path)).path
    feed_df = make_messages_df(
        spark,
        [
            make_static_message(1, 1, "80", batch=1),
            make_static_message(2, 1, "52", batch=2),
        ],
    )

    with mock.patch.object(
        upkeep, "with_known_categories", lambda tracks, _: tracks.limit(1)
    ):
        with pytest.raises(ConstraintError):
            maintenance.recategorize_store(feed_df, path)
    changes_df = maintenance.recategorize_store(feed_df, path)
    assert collect_sorted_rows(changes_df, "mmsi", "category_source") == [
        (1, "feed"),
        (2, "history"),
    ]
    stored_categories = [
        row[2]
        for row in collect_sorted_rows(
            read_tracks(spark, path), "mmsi", "report_time", "ship_category"
        )
    ]
    assert stored_categories == ["Tanker", "Cargo", "Cargo", "Cargo", "Other"]
    assert maintenance.recategorize_store(feed_df, path).isEmpty()
    assert TrackStore(spark, path).version == 2


def test_downsampling_processes_only_newly_eligible_or_late_data_partitions(
    spark, tmp_path
):
    rows = [
        make_track(1, make_timestamp(second, days=day))
        for day in (0, 1, 2, 32)
        for second in (0, 599, 600)
    ]
    path = TrackStore.create(make_tracks_df(spark, rows), str(tmp_path)).path
    assert maintenance.thin_old_tracks(spark, path) == ["2025-03-08", "2025-03-09"]
    assert maintenance.thin_old_tracks(spark, path) == []

    TrackStore(spark, path).upsert(
        make_tracks_df(
            spark,
            [make_track(1, make_timestamp(5)), make_track(1, make_timestamp(days=33))],
        )
    )
    assert maintenance.thin_old_tracks(spark, path) == ["2025-03-08", "2025-03-10"]
    expected_times = [
        make_timestamp(second, days=day)
        for day in (0, 1, 2, 32)
        for second in (599, 600)
    ] + [make_timestamp(days=32), make_timestamp(days=33)]
    assert collect_sorted_rows(read_tracks(spark, path), "report_time") == [
        (time,) for time in sorted(expected_times)
    ]


def test_downsampling_with_as_of_preserves_recent_history_despite_future_timestamps(
    spark, tmp_path
):
    TrackStore.create(
        make_tracks_df(
            spark, [make_track(1, make_timestamp(days=day)) for day in (-40, 0, 4_000)]
        ),
        str(tmp_path),
    )
    assert maintenance.thin_old_tracks(spark, str(tmp_path), as_of="2025-03-08") == [
        "2025-01-27"
    ]


def test_daily_summary_refresh_reads_only_changed_partitions(spark, tmp_path):
    rows = [make_track(1, make_timestamp(days=day)) for day in (0, 1, 40)]
    store = TrackStore.create(make_tracks_df(spark, rows), f"{tmp_path}/store")
    summary_path = f"{tmp_path}/summary"
    summaries.refresh_daily_stats(spark, store.path, summary_path)
    store.upsert(
        make_tracks_df(
            spark, [make_track(1, make_timestamp(), category="Other", sog=None)]
        )
    )
    store.upsert(make_tracks_df(spark, [make_track(2, make_timestamp(days=-100))]))

    with mock.patch.object(
        summaries, "daily_stats", wraps=daily_stats
    ) as mock_daily_stats:
        summary_df = summaries.refresh_daily_stats(spark, store.path, summary_path)
        summaries.refresh_daily_stats(spark, store.path, summary_path)
    mock_daily_stats.assert_called_once()
    assert collect_sorted_rows(mock_daily_stats.call_args.args[0], "report_time") == [
        (make_timestamp(days=-100),),
        (make_timestamp(),),
    ]
    assert_same_rows(summary_df, daily_stats(store.read()))
