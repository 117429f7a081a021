"""Tests for file ingestion. The malformed files are synthetic test data."""

import json

import pytest

from tests.builders import make_envelope, collect_sorted_rows, make_static_envelope
from wakeline.errors import MissingInputError
from wakeline.plans import ingest, inspection
from wakeline.sources import json_feed
from wakeline.sources.inputs import create_small_df
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.sources.versions import get_published_path

NOON = "2026-07-02T12:00:00Z"


def test_json_ingest_follows_delivery_order_and_quarantines_malformed_files(
    spark, tmp_path
):
    landing_dir = tmp_path / "in box"
    store_path = f"{tmp_path}/store"
    landing_dir.mkdir()
    files = {
        "1.json": json.dumps(
            [
                make_static_envelope(1, 80),
                make_envelope(1, NOON),
                make_envelope(2, NOON),
                make_envelope(2, "junk"),
            ]
        ),
        "2 +é%.json": json.dumps([make_envelope(3, NOON)])[:-1],
        "3.json": "",
        "4.json": json.dumps(
            [make_envelope(1, NOON, sog=None, name="ÉLAN")],
            indent=2,
            ensure_ascii=False,
        ),
    }
    for name, body in files.items():
        (landing_dir / name).write_text(body, encoding="utf-8")
    (landing_dir / "5.json").write_text(files["4.json"], encoding="latin-1")

    for _ in range(2):
        report = ingest.ingest_json_files(spark, str(landing_dir), store_path)
        stored_rows = collect_sorted_rows(
            read_tracks(spark, store_path), "mmsi", "ship_name", "ship_category", "sog"
        )
        assert stored_rows == [(1, "ÉLAN", "Other", None), (2, "ALPHA", "Other", 10.0)]
    assert (report.messages_read, report.loaded_by_category, report.rows_stored) == (
        5,
        {"Other": 2},
        2,
    )
    assert {rule: count for rule, count in report.dropped.items() if count} == {
        "bad_timestamp": 1,
        "superseded": 1,
    }
    quarantined_rows = collect_sorted_rows(spark.read.parquet(report.quarantine_path))
    assert quarantined_rows == [
        ("2 +é%.json", "unreadable"),
        ("3.json", "empty"),
        ("5.json", "unreadable"),
    ]
    columns = "file_name is_readable message_count bad_timestamp tanker_count other_count stored_rows".split()
    expected_file_reports = [
        ("1.json", True, 4, 1, 1, 1, 2),
        ("2 +é%.json", False, 0, 0, 0, 0, 2),
        ("4.json", True, 1, 0, 0, 1, 2),
        ("5.json", False, 0, 0, 0, 0, 2),
    ]
    assert collect_sorted_rows(
        ingest.read_load_reports(spark, store_path), *columns
    ) == sorted(expected_file_reports * 2)


@pytest.mark.parametrize("job", [ingest.ingest_json_files, ingest.ingest_csv_files])
def test_missing_input_raises_without_creating_store(spark, tmp_path, job):
    with pytest.raises(MissingInputError):
        job(spark, f"{tmp_path}/nothing", f"{tmp_path}/store")
    assert not TrackStore(spark, f"{tmp_path}/store").exists()


def test_scan_rejects_nonstandard_json_and_nulls_only_invalid_values(spark, tmp_path):
    bodies = {
        "single quotes": "[{'MessageType': 'a'}]",
        "trailing comma": '[{"MessageType": "a",}]',
        "not a number": '[{"x": NaN}]',
        "raw tab": '[{"MessageType": "a\tb"}]',
        "object in a string": '["{}"]',
        "two arrays": "[{}],[{}]",
        "closed too often": "[{}]]}",
        "opened again": '[{}]],"x":[[]',
        "misfit and cut off": '[{"MetaData": {"MMSI": "a"}}, {',
        "repeated key": '[{"MessageType": "a", "MessageType": "b", "messagetype": "c"}]',
        "misfits": '\n[{"MetaData": {"MMSI": {"a": [1]}, "latitude": 1e999, "longitude": 5}, "MessageType": "d"}] ',
    }
    rows = [(index, *file) for index, file in enumerate(bodies.items())]
    files_df = create_small_df(
        spark, rows, "batch_id BIGINT, file_name STRING, body STRING"
    )
    messages_df = inspection.scan_files(files_df, str(tmp_path))
    fields = (
        "message_type",
        "meta_data.mmsi",
        "meta_data.latitude",
        "meta_data.longitude",
    )
    assert collect_sorted_rows(messages_df, *fields) == [
        ("b", None, None, None),
        ("d", None, None, 5.0),
    ]
    unreadable_df = spark.read.parquet(get_published_path(spark, str(tmp_path)))
    assert {row.file_name for row in unreadable_df.collect()} == set(list(bodies)[:9])


def test_log_line_numbers_are_consecutive_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 0}
    )
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 501)]
    (tmp_path / "a.log").write_text("\n".join(lines[:100]) + "\n")
    (tmp_path / "b.log").write_text("\r\n".join(lines[100:]))
    assert collect_sorted_rows(json_feed.read_log_lines(spark, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


def test_log_ingest_uses_single_batch_and_quarantines_corrupt_lines(spark, tmp_path):
    truncated_line = json.dumps(make_envelope(2, NOON))[:-1]
    lines = [
        json.dumps(make_envelope(1, NOON, sog=1.0)),
        " \t",
        truncated_line,
        json.dumps(make_envelope(1, NOON, sog=2.0)),
    ]
    (tmp_path / "feed.log").write_text(
        "\n".join([*lines, json.dumps(make_static_envelope(1, "30"))])
    )
    report = ingest.ingest_json_lines(
        json_feed.read_log_lines(spark, f"{tmp_path}/feed.log"), f"{tmp_path}/store"
    )
    assert collect_sorted_rows(
        read_tracks(spark, f"{tmp_path}/store"), "mmsi", "ship_category", "sog"
    ) == [(1, "Fishing", 1.0)]
    assert collect_sorted_rows(spark.read.parquet(report.quarantine_path)) == [
        (3, truncated_line)
    ]


def test_csv_ingest_requires_nine_fields_and_parses_dates_day_first(spark, tmp_path):
    (tmp_path / "day.csv").write_bytes(
        b"mmsi,ship_name,ship_type_code,latitude,longitude,sog,cog,heading,timestamp\r\n"
        b'1," A, ""B"" ",30.0,20,60,NaN,"",511,02/07/2026 12:00:00\r\n'
        b"2,SHORT,70,20,60\n"
        b"3,LONG,70,20,60,1,1,1,1782993600,\n"
        b"4,, 84 ,20,60,1,1,1,1782993600"
    )
    report = ingest.ingest_csv_files(spark, f"{tmp_path}/day.csv", f"{tmp_path}/store")
    stored_rows = collect_sorted_rows(
        read_tracks(spark, f"{tmp_path}/store"),
        "mmsi",
        "ship_name",
        "ship_category",
        "sog",
    )
    assert stored_rows == [(1, ' A, "B" ', "Other", None), (4, None, "Tanker", 1.0)]
    assert TrackStore(spark, f"{tmp_path}/store").partitions() == ["2026-07-02"]
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(report.quarantine_path), "file_name", "rejected_text"
    )
    assert [(name, text.split(",")[1]) for name, text in rejected_rows] == [
        ("day.csv", "SHORT"),
        ("day.csv", "LONG"),
    ]
