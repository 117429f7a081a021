"""Tests that read published files as downstream consumers would."""

import csv
import json
from pathlib import Path

import pytest

from tests.builders import (
    make_timestamp,
    make_messages_df,
    position,
    make_track,
    make_tracks_df,
)
from wakeline.errors import AuditFailedError, MissingTableError, VesselNotFoundError
from wakeline.plans import publish
from wakeline.sources.inputs import table_path
from wakeline.sources.track_store import TrackStore
from wakeline.sources.versions import get_published_path, publishing


def get_published_dir(spark, path) -> Path:
    return Path(get_published_path(spark, str(path)).removeprefix("file:"))


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(directory.glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]


def test_snapshot_is_sorted_bytewise_and_preserves_null_fields(
    spark, awkward_data, tmp_path, many_tasks
):
    publish.publish_active_vessels(
        spark, table_path(awkward_data, "tracks"), str(tmp_path)
    )
    snapshot_df = publish.read_active_vessels(spark, str(tmp_path))
    records = read_json_records(get_published_dir(spark, tmp_path))
    sort_keys = [
        (
            record["ship_name"] is not None,
            (record["ship_name"] or "").encode(),
            record["mmsi"],
        )
        for record in records
    ]
    assert sort_keys == sorted(sort_keys)
    list_position_by_mmsi = {
        row.mmsi: row.list_position for row in snapshot_df.collect()
    }
    assert [list_position_by_mmsi[record["mmsi"]] for record in records] == list(
        range(1, 50)
    )
    fields = (
        "mmsi",
        "ship_name",
        "ship_category",
        "latitude",
        "longitude",
        "sog",
        "cog",
        "heading",
        "timestamp",
    )
    assert {tuple(record) for record in records} == {fields}


def test_history_is_sorted_by_time_and_distinguishes_unknown_vessel_from_missing_table(
    spark, tmp_path
):
    rows = [
        make_track(0, make_timestamp(days=1), sog=None),
        make_track(0, make_timestamp(5), heading=511),
        make_track(2, make_timestamp()),
    ]
    store_path = TrackStore.create(
        make_tracks_df(spark, rows), f"{tmp_path}/store"
    ).path
    output_path = f"{tmp_path}/out"
    publish.publish_vessel_history(spark, store_path, output_path, 0)
    with pytest.raises(VesselNotFoundError):
        publish.publish_vessel_history(spark, store_path, output_path, 999_999_999)
    with pytest.raises(MissingTableError):
        publish.publish_vessel_history(spark, f"{tmp_path}/nowhere", output_path, 0)

    coordinates = {"latitude": 20.0, "longitude": 60.0}
    assert read_json_records(get_published_dir(spark, output_path)) == [
        coordinates
        | {
            "timestamp": "2025-03-08 00:00:05",
            "sog": 10.0,
            "cog": 90.0,
            "heading": 511,
        },
        coordinates
        | {"timestamp": "2025-03-09 00:00:00", "sog": None, "cog": 90.0, "heading": 90},
    ]


def test_history_row_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, many_tasks, configure
):
    rows = [
        make_track(1, make_timestamp(second), heading=second)
        for second in range(300, 0, -1)
    ]
    store = TrackStore.create(make_tracks_df(spark, rows), f"{tmp_path}/store")
    output_path = f"{tmp_path}/out"
    publish.publish_vessel_history(spark, store.path, output_path, 1)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    history_df = publish.read_vessel_history(spark, output_path)
    expected_df = store.read().selectExpr("heading", *history_df.columns[1:])
    assert sorted(history_df.collect()) == sorted(expected_df.collect())


def test_exported_histories_are_sorted_across_files(
    spark, awkward_data, tmp_path, many_tasks
):
    publish.export_track_histories(
        spark, table_path(awkward_data, "tracks"), str(tmp_path)
    )
    published_dir = get_published_dir(spark, tmp_path)
    assert len(list(published_dir.glob("part-*"))) > 1
    for field in ("point_no", "timestamp"):
        keys = [
            (record["mmsi"], record[field])
            for record in read_json_records(published_dir)
        ]
        assert keys == sorted(set(keys))


def test_csv_export_preserves_arrival_order_and_special_characters(
    spark, tmp_path, many_tasks
):
    names = [
        " padded ",
        'a,"b"',
        "back\\slash\\",
        '"',
        "é🚢",
        "two\nlines",
        "lone\rreturn",
        "#1",
        "null",
        "",
        None,
    ] * 6
    rows = [
        position(-index, index, "t", batch=index % 2, name=name)
        for index, name in enumerate(names, start=1)
    ]
    exported_df = publish.export_reports_csv(
        make_messages_df(spark, rows), str(tmp_path)
    )

    records, files = [], sorted(
        (get_published_dir(spark, tmp_path) / "batch_id=1").glob("part-*")
    )
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert (
            ",".join(header)
            == "mmsi,ship_name,ship_type_code,latitude,longitude,sog,cog,heading,timestamp"
        )
        records += data_rows
    expected_names = names[::2][::-1]
    assert len(files) > 1
    assert [record[1] for record in records] == [name or "" for name in expected_names]
    sorted_rows = exported_df.filter("batch_id = 1").orderBy("record_no").collect()
    assert [(row.record_no, row.ship_name) for row in sorted_rows] == [
        (record_no, name or None) for record_no, name in enumerate(expected_names, 1)
    ]


def test_heatmap_zoom_partition_can_be_read_independently(
    spark, awkward_data, tmp_path
):
    cells_df = publish.publish_heatmap(
        spark, table_path(awkward_data, "tracks"), str(tmp_path)
    )
    assert (
        spark.read.parquet(f"{get_published_dir(spark, tmp_path)}/zoom=3").count()
        == cells_df.filter("zoom = 3").count()
    )


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    for row_count in (3, 2):
        with publishing(spark, str(tmp_path)) as staging_dir:
            spark.range(row_count).write.json(staging_dir)
    with pytest.raises(OSError), publishing(spark, str(tmp_path)) as staging_dir:
        spark.range(9).write.json(staging_dir)
        raise OSError("power cut")
    assert read_json_records(get_published_dir(spark, tmp_path)) == [
        {"id": 0},
        {"id": 1},
    ]


def test_failed_audit_is_recorded_and_preserves_previous_dashboard(spark, tmp_path):
    feed_path, store_path, output_path = (
        f"{tmp_path}/{name}" for name in ("feed", "store", "out")
    )
    make_messages_df(
        spark, [position(1, 1, make_timestamp().isoformat())]
    ).write.parquet(feed_path)
    report, audit = publish.load_verify_publish(
        spark, feed_path, store_path, output_path
    )
    assert audit.passed and report.rows_stored == audit.total_rows
    dashboard_dir = get_published_dir(spark, f"{output_path}/dashboard")
    (stats,) = read_json_records(dashboard_dir / "statistics")
    assert (
        stats["total_active_ships"]
        == len(read_json_records(dashboard_dir / "snapshot"))
        == 1
    )

    TrackStore(spark, store_path).upsert(
        make_tracks_df(spark, [make_track(2, make_timestamp(), lat=45.0)])
    )
    with pytest.raises(AuditFailedError, match="bounds"):
        publish.load_verify_publish(spark, feed_path, store_path, output_path)
    checks = read_json_records(get_published_dir(spark, f"{output_path}/audit"))
    assert {check["check_name"] for check in checks if not check["passed"]} == {
        "bounds",
        "overall",
    }
    assert get_published_dir(spark, f"{output_path}/dashboard") == dashboard_dir
