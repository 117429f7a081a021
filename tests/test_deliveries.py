"""Tests that file naming and ingestion order are consistent across loaders and batch sizes."""

import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_timestamp,
    make_envelope,
    collect_sorted_rows,
    make_static_envelope,
)
from tests.compare import assert_same_rows, run_sql
from wakeline.functions.clock import DAY
from wakeline.plans import ingest
from wakeline.queries import loads_sql
from wakeline.sources.track_store import read_tracks
from wakeline.streaming.feeds import Feed
from wakeline.streaming.ingest import ingest_folder

TIME = make_timestamp().isoformat()


def write_input_file(path: Path, body: str | list, age_seconds: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes((body if isinstance(body, str) else json.dumps(body)).encode())
    os.utime(path, (time.time() - age_seconds,) * 2)


def extract_archived_files(data_dir: str, table: str, folder: Path) -> str:
    """Extract archived files under their original names, with modification times in file_id order."""
    archive = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(
        [("file_id", "descending")]
    )
    for age_minutes, record in enumerate(archive.to_pylist()):
        write_input_file(
            folder / record["file_name"], record["body"] or "", 60 * age_minutes
        )
    return str(folder)


def watch(spark, folder: str, store: str, max_files: int | None = None) -> None:
    ingest_folder(
        spark, Feed(folder, f"{store} progress", max_files=max_files), store
    ).awaitTermination()


@pytest.mark.parametrize(
    ("table", "load"),
    [
        ("json_files", ingest.ingest_json_files),
        ("csv_files", ingest.ingest_csv_files),
        ("json_files", watch),
        ("json_files", lambda *args: watch(*args, max_files=7)),
    ],
    ids=["json", "csv", "watch", "watch seven at a time"],
)
def test_file_ingestion_matches_reference_sql_on_archive(
    spark, awkward_data, tmp_path, table, load
):
    load(
        spark,
        extract_archived_files(awkward_data, table, tmp_path / "in"),
        f"{tmp_path}/store",
    )
    expected = run_sql(getattr(loads_sql, f"INGEST_{table.upper()}"), awkward_data)
    assert_same_rows(read_tracks(spark, f"{tmp_path}/store"), expected)


@pytest.mark.parametrize(
    "load",
    [ingest.ingest_json_files, watch, lambda *args: watch(*args, max_files=1)],
    ids=["folder", "watch", "watch one at a time"],
)
def test_ingestion_upserts_in_file_order_scopes_types_per_file_and_quarantines_skipped_files(
    spark, tmp_path, load
):
    landing_dir = tmp_path / "in 100%"
    store = f"{tmp_path}/store"
    long_name = f"june/{'long name é ' * 17}.json"
    write_input_file(
        landing_dir / "day=9/a.json",
        [make_static_envelope(2, 80), make_envelope(1, TIME, sog=1.0)],
        40,
    )
    write_input_file(
        landing_dir / "day=10/a.json",
        [make_envelope(1, TIME, sog=2.0), make_envelope(2, TIME)],
        30,
    )
    write_input_file(landing_dir / long_name, "", 20)
    write_input_file(landing_dir / "june/_c.json", [make_envelope(3, TIME)], 10)
    write_input_file(landing_dir / ".uploading.json", "[", 0)
    load(spark, str(landing_dir), store)
    assert collect_sorted_rows(
        read_tracks(spark, store), "mmsi", "ship_category", "sog"
    ) == [(1, "Other", 2.0), (2, "Other", 10.0)]
    assert collect_sorted_rows(ingest.read_quarantined_files(spark, store)) == [
        ("june/_c.json", "hidden"),
        (long_name, "empty"),
    ]


def test_month_old_file_is_ingested_after_restart(spark, tmp_path):
    for mmsi, age_seconds in ((1, 0), (2, 30 * DAY)):
        write_input_file(
            tmp_path / f"in/{mmsi}.json", [make_envelope(mmsi, TIME)], age_seconds
        )
        watch(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert collect_sorted_rows(read_tracks(spark, f"{tmp_path}/store"), "mmsi") == [
        (1,),
        (2,),
    ]
