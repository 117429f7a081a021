"""Tests that a ledger load recovers to the same final state wherever it is interrupted."""

from unittest import mock

import pytest

from tests.builders import (
    make_timestamp,
    make_messages_df,
    position,
    collect_sorted_rows,
    make_static_message,
    make_track,
    make_tracks_df,
)
from wakeline.plans.ingest import read_load_reports
from wakeline.plans.ledger import LedgeredLoad
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.sources.versions import VersionedFolder

TIME = make_timestamp().isoformat()
MESSAGES = [
    position(1, 1, TIME, sog=1.0, batch=1),
    position(2, 2, TIME, sog=1.0, batch=1),
    make_static_message(3, 2, "70", batch=2),
    position(4, 2, TIME, sog=3.0, batch=3),
    position(5, 3, TIME, sog=3.0, batch=3),
    position(6, 3, TIME, sog=4.0, batch=4),
    position(7, 3, TIME, sog=5.0, batch=5),
    position(8, 4, TIME, sog=5.0, batch=5),
]
EXPECTED_LEDGER = [
    (1, 2, 1, 1, 3),
    (2, 0, 0, 0, 3),
    (3, 2, 1, 1, 4),
    (4, 1, 0, 1, 4),
    (5, 2, 1, 1, 5),
]


@pytest.mark.parametrize("commits_before_stop", [1, 2, 3, 5])
def test_interrupted_load_resumes_from_persisted_state(
    spark, tmp_path, commits_before_stop
):
    store_path = TrackStore.create(
        make_tracks_df(
            spark,
            [make_track(1, make_timestamp()), make_track(9, make_timestamp(days=3))],
        ),
        f"{tmp_path}/store",
    ).path
    remaining_commits = iter(range(commits_before_stop))
    original_commit = VersionedFolder.commit

    def make_loader() -> LedgeredLoad:
        return LedgeredLoad(
            make_messages_df(spark, MESSAGES), store_path, f"{tmp_path}/ledger"
        )

    def commit_or_fail(*args):
        if next(remaining_commits, None) is None:
            raise OSError("power cut")
        original_commit(*args)

    with mock.patch.object(VersionedFolder, "commit", commit_or_fail), pytest.raises(
        OSError
    ):
        make_loader().run(batches_per_step=2)

    assert collect_sorted_rows(make_loader().run()) == EXPECTED_LEDGER
    assert collect_sorted_rows(read_tracks(spark, store_path), "mmsi", "sog") == [
        (1, 1.0),
        (2, 3.0),
        (3, 5.0),
        (4, 5.0),
        (9, 10.0),
    ]
    assert make_loader().begin(1) is None
    load_reports = collect_sorted_rows(
        read_load_reports(spark, store_path), "load_id", "kept_count", "stored_rows"
    )
    assert load_reports == [
        (batch_id, loaded_count, stored_count)
        for batch_id, loaded_count, _, _, stored_count in EXPECTED_LEDGER
    ]
