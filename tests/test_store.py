"""Tests for track store upserts and write atomicity."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, raise_error, when

from tests.builders import (
    make_timestamp,
    collect_sorted_rows,
    make_track,
    make_tracks_df,
)
from wakeline import scratch
from wakeline.errors import (
    ConstraintError,
    MissingTableError,
    WakelineError,
    WriteConflictError,
)
from wakeline.sources import table
from wakeline.sources.journal import Journal
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.sources.versions import VersionedFolder

ROWS = [
    make_track(1, make_timestamp()),
    make_track(1, make_timestamp(days=1)),
    make_track(2, make_timestamp(days=1)),
    make_track(2, make_timestamp(days=2)),
]


@pytest.fixture
def store(spark, tmp_path):
    return TrackStore.create(make_tracks_df(spark, ROWS), f"{tmp_path}/store")


@pytest.mark.parametrize("broadcast_rows", [table.BROADCAST_ROWS, 0])
def test_upsert_replaces_rows_and_rewrites_only_affected_partitions(
    spark, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(table, "BROADCAST_ROWS", broadcast_rows)
    before_df = store.read()
    batch = [
        make_track(1, make_timestamp(days=1), sog=None, category="Other"),
        make_track(3, make_timestamp(days=-400)),
    ]
    assert store.upsert(make_tracks_df(spark, batch)) == ["2024-02-02", "2025-03-09"]

    after_df = read_tracks(spark, store.path)
    assert set(collect_sorted_rows(after_df)) == {ROWS[0], *ROWS[2:], *batch}
    replaced_files = set(before_df.inputFiles()) - set(after_df.inputFiles())
    assert {Path(file).parent.name for file in replaced_files} == {"part=2025-03-09"}
    assert [Path(folder).name for folder in store.superseded()] == ["part=2025-03-09"]
    assert set(collect_sorted_rows(before_df)) == set(ROWS)


def test_row_count_is_maintained_without_scanning_unaffected_partitions(spark, store):
    batch_df = make_tracks_df(
        spark,
        [
            make_track(1, make_timestamp(days=1), sog=None),
            make_track(3, make_timestamp(days=1)),
            make_track(3, make_timestamp(days=9)),
        ],
    )
    duplicated_df = batch_df.select(
        "*", explode(lit([1, 2])).alias("load_id"), lit("a.json").alias("file_name")
    )
    with mock.patch.object(
        TrackStore, "_scan", autospec=True, side_effect=TrackStore._scan
    ) as scan_spy:
        for _ in range(2):
            store.finish_load(store.begin_load(duplicated_df))
            assert TrackStore(spark, store.path).row_count() == 6
    scanned_partitions = {
        Path(folder).name for call in scan_spy.call_args_list for folder in call.args[1]
    }
    assert scanned_partitions == {"part=2025-03-09", "part=2025-03-17"}

    store.replace(make_tracks_df(spark, []), ["2025-03-09"])
    assert store.row_count() == 3
    store.upsert(batch_df)
    assert store.row_count() == store.read().count() == 5
    assert TrackStore(spark, store.path, version=1).row_count() == len(ROWS)


@pytest.mark.parametrize(
    ("batch", "complaint"),
    [
        (
            [
                make_track(9, make_timestamp()),
                make_track(9, make_timestamp(), lat=21.0),
            ],
            "a repeated key at {9,",
        ),
        ([make_track(None, make_timestamp())], "without mmsi"),
        ([make_track(9, None)], "without report_time"),
        ([make_track(9, make_timestamp(), category=None)], "without ship_category"),
        ([make_track(9, make_timestamp(), lat=None)], "without latitude"),
        (
            [make_track(9, make_timestamp() + timedelta(milliseconds=1))],
            "fraction of a second",
        ),
    ],
)
def test_upsert_rejects_constraint_violations(spark, store, batch, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        store.upsert(make_tracks_df(spark, batch))
    assert TrackStore(spark, store.path).version == 1


def test_upsert_is_atomic_on_task_or_commit_failure(spark, store):
    batch_df = make_tracks_df(
        spark,
        [
            make_track(1, make_timestamp(), sog=1.0),
            make_track(2, make_timestamp(days=1), sog=1.0),
        ],
    )
    failing_df = batch_df.repartition(2).withColumn(
        "sog", when(col("mmsi") == 2, raise_error("disk lost")).otherwise(1.0)
    )
    with pytest.raises(Exception, match="disk lost"):
        store.upsert(failing_df)
    with mock.patch.object(
        VersionedFolder, "commit", side_effect=OSError
    ), pytest.raises(OSError):
        store.upsert(batch_df)
    assert set(collect_sorted_rows(read_tracks(spark, store.path))) == set(ROWS)

    TrackStore(spark, store.path).upsert(batch_df)
    assert collect_sorted_rows(read_tracks(spark, store.path), "sog") == [
        (1.0,),
        (1.0,),
        (10.0,),
        (10.0,),
    ]


def test_upsert_casts_numeric_columns_to_table_schema(spark, store):
    input_types = {"mmsi": "int", "sog": "decimal(5, 1)", "heading": "bigint"}
    batch_df = make_tracks_df(spark, [make_track(3, make_timestamp())])
    store.upsert(
        batch_df.withColumns(
            {name: col(name).cast(data_type) for name, data_type in input_types.items()}
        )
    )
    assert set(collect_sorted_rows(store.read())) == {
        *ROWS,
        make_track(3, make_timestamp()),
    }


def test_date_range_read_prunes_partitions(spark, store, tmp_path):
    one_day_df = read_tracks(spark, store.path, "2025-03-09", "2025-03-09")
    assert {Path(file).parent.name for file in one_day_df.inputFiles()} == {
        "part=2025-03-09"
    }
    store.read().write.parquet(f"{tmp_path}/plain")
    for path in (store.path, f"{tmp_path}/plain"):
        assert (
            collect_sorted_rows(read_tracks(spark, path, first_date="2025-03-09"))
            == ROWS[1:]
        )
        assert (
            collect_sorted_rows(read_tracks(spark, path, last_date="2025-03-09"))
            == ROWS[:3]
        )


def test_journal_keeps_latest_row_per_key_and_compacts_entries(spark, tmp_path):
    layout = table.TableLayout("id BIGINT, step INT", ("id",), lambda: col("id") % 2)
    journal = Journal(spark, str(tmp_path), layout, max_entries=2)
    for step, id_range in enumerate([(0, 4), (2, 3), (4, 5), (2, 3)]):
        journal.append(spark.range(*id_range).withColumn("step", lit(step)))
    assert collect_sorted_rows(journal.read()) == [
        (0, 0),
        (1, 0),
        (2, 3),
        (3, 0),
        (4, 2),
    ]
    assert collect_sorted_rows(journal.appended(["0"])) == [
        (0, 0),
        (2, 1),
        (2, 3),
        (4, 2),
    ]
    assert collect_sorted_rows(journal.look_up(spark.range(2, 4))) == [(2, 3), (3, 0)]


def test_stale_writer_raises_write_conflict(spark, store):
    stale_writer = TrackStore(spark, store.path)
    store.upsert(make_tracks_df(spark, [make_track(3, make_timestamp())]))
    with pytest.raises(WriteConflictError):
        stale_writer.upsert(make_tracks_df(spark, [make_track(4, make_timestamp())]))
    assert read_tracks(spark, store.path).agg(F.max("mmsi")).first()[0] == 3


def test_read_distinguishes_missing_store_from_empty_store(spark, tmp_path):
    with pytest.raises(ConstraintError):
        TrackStore.create(make_tracks_df(spark, ROWS * 2), f"{tmp_path}/never finished")
    for path in (f"{tmp_path}/nowhere", f"{tmp_path}/never finished"):
        with pytest.raises(MissingTableError):
            read_tracks(spark, path)
    TrackStore.create(make_tracks_df(spark, []), f"{tmp_path}/empty")
    assert read_tracks(spark, f"{tmp_path}/empty").isEmpty()


def test_create_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(WriteConflictError):
        TrackStore.create(make_tracks_df(spark, ROWS), str(tmp_path))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_materialize_writes_to_configured_shared_root(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert scratch.shared_root(spark).removeprefix("file:") in file


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def create_folder() -> Path:
        return Path(scratch.create_scratch_folder(spark).removeprefix("file:"))

    unscoped_folder = create_folder()
    with scratch.scratch_scope():
        outer_folder = create_folder()
        with scratch.scratch_scope():
            inner_folder = create_folder()
        assert outer_folder.exists() and not inner_folder.exists()
    assert unscoped_folder.exists() and not outer_folder.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(WakelineError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(cluster_session)
    cluster_session.conf[scratch.CHECKPOINT_SETTING] = "hdfs:///scratch"
    assert scratch.shared_root(cluster_session) == "hdfs:///scratch"
