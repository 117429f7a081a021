"""End-to-end CLI tests, from input files to published results."""

import json

import pytest

from tests.builders import (
    make_timestamp,
    make_envelope,
    make_messages_df,
    position,
    collect_sorted_rows,
    make_static_message,
    make_track,
    make_tracks_df,
)
from wakeline import errors
from wakeline.cli import EXIT_CODES, main
from wakeline.sources.inputs import table_path
from wakeline.sources.table import Table
from wakeline.sources.track_store import TrackStore, read_tracks
from wakeline.streaming.changes import CHANGES_LAYOUT


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str) -> dict:
        assert main(args) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_load_audit_and_publish(spark, tmp_path, run):
    store_path = f"{tmp_path}/store"
    feed_path = tmp_path / "feed.json"
    feed_path.write_text(
        json.dumps(
            [
                make_envelope(1, "02/07/2026 12:00:00"),
                make_envelope(2, "1782993600000", lat=40.0),
            ]
        )
    )
    wide_box_args = ("--box", "0", "50", "0", "90")

    report = run(
        "ingest-json",
        str(feed_path),
        store_path,
        "--day-first",
        "--time-format",
        "epoch_millis",
        *wide_box_args,
    )
    assert report["rows_stored"] == 2
    audit_result = run("audit", store_path, *wide_box_args)
    assert [(row["mmsi"], row["time"]) for row in audit_result.pop("sample")] == [
        (n, "2026-07-02 12:00:00") for n in (1, 2)
    ]
    assert audit_result == {"passed": True, "total_rows": 2, "failed_checks": {}}
    snapshot_df = spark.read.json(
        run("snapshot", store_path, f"{tmp_path}/ships", "--category", "OTHER")[
            "published"
        ]
    )
    assert [row.timestamp for row in snapshot_df.collect()] == [
        "2026-07-02 12:00:00"
    ] * 2

    assert main(["audit", store_path]) == EXIT_CODES[errors.AuditFailedError]
    assert (
        main(["history", store_path, f"{tmp_path}/out", "--mmsi", "3"])
        == EXIT_CODES[errors.VesselNotFoundError]
    )
    assert (
        main(["stats", f"{tmp_path}/none", f"{tmp_path}/out"])
        == EXIT_CODES[errors.MissingTableError]
    )
    assert (
        main(["ingest-csv", f"{tmp_path}/none", store_path])
        == EXIT_CODES[errors.MissingInputError]
    )


def test_import_ingest_and_maintenance_commands(spark, tmp_path, run):
    legacy_path, feed_path, store_path = (
        f"{tmp_path}/{name}" for name in ("old", "feed", "store")
    )
    make_tracks_df(
        spark, [make_track(1, make_timestamp(days=-90), category="Other")]
    ).write.parquet(legacy_path)
    make_messages_df(
        spark,
        [make_static_message(1, 1, "80"), position(2, 1, make_timestamp().isoformat())],
    ).write.parquet(feed_path)

    assert run("import-tracks", legacy_path, store_path) == {"rows_stored": 1}
    assert run("ingest-batches", feed_path, store_path, f"{tmp_path}/ledger") == {
        "finished_batches": 1
    }
    assert run("recategorize", feed_path, store_path) == {"rows_changed": 1}
    assert run("thin", store_path, "--as-of", "2025-03-08") == {
        "dates_thinned": ["2024-12-08"]
    }
    assert run("refresh-stats", store_path, f"{tmp_path}/summary") == {
        "summary_rows": 2
    }
    assert len(run("superseded", store_path)["superseded"]) == 2
    assert (
        spark.read.json(
            run("history", store_path, f"{tmp_path}/tracks")["published"]
        ).count()
        == 2
    )


def test_repaired_table_passes_audit(small_data, tmp_path, run):
    repair_result = run(
        "repair",
        table_path(small_data, "unchecked_tracks"),
        f"{tmp_path}/store",
        f"{tmp_path}/rejects",
    )
    audit_result = run("audit", f"{tmp_path}/store")
    assert (audit_result["passed"], audit_result["total_rows"]) == (
        True,
        repair_result["rows_stored"],
    )


def test_failed_audit_reports_invalid_values_and_sample_rows(spark, tmp_path, capsys):
    tracks_df = make_tracks_df(
        spark,
        [
            make_track(1, make_timestamp(), category="tanker"),
            make_track(2, make_timestamp(), category="tanker"),
            make_track(3, None),
        ],
    )
    tracks_df.write.parquet(f"{tmp_path}/table")
    assert main(["audit", f"{tmp_path}/table"]) == EXIT_CODES[errors.AuditFailedError]
    audit_result = json.loads(capsys.readouterr().out)
    assert audit_result["failed_checks"] == {"time_format": 1, "categories": 1}
    assert audit_result["bad_category"] == [{"value": "tanker", "rows": 2}]
    assert audit_result["bad_time"] == [{"value": None, "rows": 1}]
    assert [row["mmsi"] for row in audit_result["sample"]] == [1, 2, 3]


def test_loads_persist_vessel_types_and_report_dropped_rows(spark, tmp_path, run):
    first_path, second_path, store_path, types_path = (
        f"{tmp_path}/{name}" for name in ("first", "second", "store", "types")
    )
    make_messages_df(
        spark, [make_static_message(1, 1, "80"), position(2, 1, "junk")]
    ).write.parquet(first_path)
    make_messages_df(
        spark,
        [position(seq, 1, make_timestamp().isoformat(), batch=2) for seq in (3, 4)],
    ).write.parquet(second_path)

    assert (
        run("ingest-messages", first_path, store_path, "--types", types_path)[
            "dropped"
        ]["bad_timestamp"]
        == 1
    )
    pipeline_result = run(
        "run", second_path, store_path, f"{tmp_path}/out", "--types", types_path
    )
    assert (
        pipeline_result["dropped"]["exact_duplicate"],
        pipeline_result["loaded_by_category"],
    ) == (1, {"Tanker": 1})
    reports_df = spark.read.json(
        run("reports", store_path, f"{tmp_path}/reports")["published"]
    )
    columns = (
        "load_id",
        "message_count",
        "bad_timestamp",
        "exact_duplicate",
        "tanker_count",
        "stored_rows",
    )
    assert collect_sorted_rows(reports_df, *columns) == [
        (1, 2, 1, 0, 0, 0),
        (2, 2, 0, 1, 1, 1),
    ]


def test_reprocess_corrects_misdated_rows_and_emits_changes(spark, tmp_path, run):
    feed_path = f"{tmp_path}/feed"
    store_path = f"{tmp_path}/store"
    TrackStore.create(
        make_tracks_df(spark, [make_track(1, make_timestamp(), sog=1.0)]), store_path
    )
    # Parsed month-first, both messages are dated 8 March, and the first overwrites the stored row.
    make_messages_df(
        spark, [position(n, n, "03/08/2025 00:00:00", sog=2.0) for n in (1, 2)]
    ).write.parquet(feed_path)
    run("ingest-messages", feed_path, store_path)

    reprocess_args = (
        "reprocess",
        feed_path,
        store_path,
        "--since-version",
        "1",
        "--day-first",
    )
    assert run(*reprocess_args) == {"changed": 1, "removed": 1, "added": 2}
    assert run(*reprocess_args) == {}
    corrected_time = make_timestamp(days=148)
    stored_rows = collect_sorted_rows(
        read_tracks(spark, store_path), "mmsi", "report_time", "sog"
    )
    assert stored_rows == [
        (1, make_timestamp(), 1),
        (1, corrected_time, 2),
        (2, corrected_time, 2),
    ]

    run("follow", store_path, f"{tmp_path}/changes", f"{tmp_path}/progress")
    change_rows = collect_sorted_rows(
        Table(spark, f"{tmp_path}/changes", CHANGES_LAYOUT).read(),
        "store_version",
        "change_type",
    )
    assert [change_type for version, change_type in change_rows if version == 3] == [
        "after",
        "before",
        "delete",
        "insert",
        "insert",
    ]
    history_result = run(
        "history", store_path, f"{tmp_path}/recent", "--first-date", "2025-08-03"
    )
    assert spark.read.json(history_result["published"]).count() == 2


def test_query_runs_by_name(spark, small_data, tmp_path):
    assert main(["query", "fleet_summary", small_data, f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
