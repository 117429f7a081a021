"""End-to-end tests on a hand-verified batch, from raw messages to dashboard outputs."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.builders import (
    make_messages_df,
    position,
    collect_sorted_rows,
    make_static_message,
)
from tests.compare import assert_same_rows
from wakeline.functions.geo import Box
from wakeline.functions.timestamps import RECEIVER_FORMATS
from wakeline.operators import cleaning, feed_quality, fleet, statistics
from wakeline.operators.audit import audit
from wakeline.operators.cleaning import CleaningRules
from wakeline.plans import inspection
from wakeline.plans.ingest import ingest_messages
from wakeline.schemas import MESSAGE_COLUMNS
from wakeline.sources.inputs import read_table
from wakeline.sources.track_store import read_tracks

BATCH = [
    make_static_message(0, 1, "70"),
    position(1, 1, "2026-07-02T12:00:00Z", 26.5, 56.25),
    position(2, 1, "2026-07-02T12:00:00Z", 26.5, 56.25),
    position(3, 1, "1782993600", 26.75, 56.25),
    position(4, 1, "2026-07-02T16:00:00.9+04:00", 26.5, 56.25),
    position(5, 1, "2026/07/02 12:10:00", 35.0, 56.25, 20.0),
    position(6, 1, "2026/07/02 12:10:00", 28.0, 65.0, 20.0),
    make_static_message(7, 1, "81"),
    make_static_message(8, 1, "null"),
    position(
        9, 0, "02/07/2026 12:05:00", 0.0, 0.0, None, name="BRAVO", body=(2, 12.0, 50.0)
    ),
    position(10, 2, "13/07/2026 12:05:00", 13.75, 51.5, 4.0, name="BRAVO"),
    make_static_message(11, 2, '"30"'),
    position(12, 3, "2026-07-02 12:09:59", 20.0, 60.0, 0.0, name=None),
    position(13, 3, "not-a-time", None, 60.0, 0.0, name=None),
    position(14, 3, "1782993600000", 20.0, 60.0, 0.0, name=None),
    position(15, 3, "2026-07-02T12:20:00Z", None, 60.0, 0.0, name=None),
    make_static_message(16, 4, "79.9"),
    position(17, 4, "2026-07-02T12:19:59Z", 21.5, 61.5, None, name="DELTA"),
    make_static_message(18, 5, "70"),
    (19, 1, "BaseStationReport", None, None),
    position(20, None, "2026-07-02T12:00:00Z"),
]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


@pytest.fixture(scope="module")
def messages(spark):
    return make_messages_df(spark, BATCH)


@pytest.fixture(scope="module")
def tracks(spark, messages):
    return spark.createDataFrame(cleaning.prepare_load_rows(messages).toArrow())


def test_clean_messages_returns_valid_deduplicated_rows(messages):
    assert collect_sorted_rows(
        cleaning.clean_messages(messages),
        "mmsi",
        "report_time",
        "ship_category",
        "latitude",
    ) == [
        (1, parse_utc("07-02 12:00:00"), "Tanker", 26.5),
        (1, parse_utc("07-02 12:10:00"), "Tanker", 28.0),
        (2, parse_utc("02-07 12:05:00"), "Fishing", 12.0),
        (2, parse_utc("07-13 12:05:00"), "Fishing", 13.75),
        (3, parse_utc("07-02 12:09:59"), "Other", 20.0),
        (4, parse_utc("07-02 12:19:59"), "Cargo", 21.5),
    ]


def test_rejects_are_quarantined_unchanged_with_first_failure_reason(
    messages, tmp_path
):
    quarantined_df = inspection.quarantine_rejects(messages, str(tmp_path))
    assert collect_sorted_rows(quarantined_df, "seq", "reason", "kept_seq") == [
        (2, "exact_duplicate", 1),
        (3, "key_collision", 1),
        (4, "exact_duplicate", 1),
        (5, "outside_box", None),
        (13, "bad_timestamp", None),
        (14, "bad_timestamp", None),
        (15, "missing_coordinate", None),
        (20, "missing_mmsi", None),
    ]
    assert quarantined_df.select(*MESSAGE_COLUMNS).exceptAll(messages).isEmpty()


def test_cleaning_report_counts(messages):
    assert collect_sorted_rows(feed_quality.build_cleaning_report(messages)) == [
        (1, 21, 14, 2, 1, 1, 1, 2, 1, 8, 6)
    ]


def test_cleaning_rules_configure_bounding_box_date_order_and_time_formats(messages):
    rules = CleaningRules(
        Box(10, 21, 50, 60), day_first=True, extra_formats=RECEIVER_FORMATS
    )
    assert collect_sorted_rows(
        cleaning.clean_messages(messages, rules), "mmsi", "report_time"
    ) == [
        (2, parse_utc("07-02 12:05:00")),
        (2, parse_utc("07-13 12:05:00")),
        (3, parse_utc("07-02 12:00:00")),
        (3, parse_utc("07-02 12:09:59")),
    ]


def test_cleaned_rows_pass_audit(tracks):
    assert {row.passed for row in audit(tracks).collect()} == {True}


def test_snapshot_ordering_and_filters(tracks):
    assert collect_sorted_rows(
        fleet.list_active_vessels(tracks), "list_position", "mmsi"
    ) == [(1, 3), (2, 1), (3, 2), (4, 4)]
    assert collect_sorted_rows(
        fleet.get_snapshot(tracks, category="tANKER"), "mmsi", "latitude"
    ) == [(1, 28.0)]
    assert collect_sorted_rows(fleet.get_snapshot(tracks, mmsi=2), "latitude") == [
        (13.75,)
    ]
    for filters in (
        {"mmsi": 0},
        {"category": "Tanker "},
        {"category": "Cargo", "mmsi": 1},
    ):
        assert fleet.get_snapshot(tracks, **filters).isEmpty()


def test_search_matches_literally_and_empty_exclusion_list_keeps_all_rows(tracks):
    snapshot_df = fleet.get_snapshot(tracks)
    matches_df = fleet.search_vessels(snapshot_df, ["lt", "3", "%", ".", "lt"])
    assert collect_sorted_rows(matches_df, "search_text", "mmsi") == [
        ("3", 3),
        ("lt", 4),
    ]
    assert fleet.search_vessels(snapshot_df, []).isEmpty()
    assert fleet.exclude_categories(snapshot_df, []).count() == 4


def test_statistics_document(tracks):
    assert statistics.build_statistics_document(tracks).first().asDict(
        recursive=True
    ) == {
        "total_active_ships": 4,
        "average_speed_overall": 8.5,
        "vessel_count_by_type": {"Cargo": 1, "Fishing": 1, "Other": 1, "Tanker": 1},
        "avg_speed_by_type": {"Fishing": 4.0, "Other": 0.0, "Tanker": 15.0},
        "density_grid": [
            {"lat_min": 12, "lat_max": 14, "lon_min": 50, "lon_max": 52, "count": 1},
            {"lat_min": 20, "lat_max": 22, "lon_min": 60, "lon_max": 62, "count": 2},
            {"lat_min": 28, "lat_max": 30, "lon_min": 64, "lon_max": 66, "count": 1},
        ],
        "traffic_trend": [
            {"time": "2026-02-07 12:0:00", "count": 1},
            {"time": "2026-07-02 12:0:00", "count": 2},
            {"time": "2026-07-02 12:10:00", "count": 2},
            {"time": "2026-07-13 12:0:00", "count": 1},
        ],
    }


def test_later_batch_upserts_full_rows_without_carrying_over_vessel_types(
    spark, messages, tmp_path
):
    later_batch = [
        position(0, 1, "2026-07-02 12:10:00", sog=5.0, batch=2),
        position(1, 1, "2026-07-01", batch=2),
    ]
    assert ingest_messages(messages, str(tmp_path)).rows_stored == 6
    assert [
        ingest_messages(make_messages_df(spark, later_batch), str(tmp_path)).rows_stored
        for _ in range(2)
    ] == [7, 7]

    stored_df = read_tracks(spark, str(tmp_path))
    assert collect_sorted_rows(
        fleet.get_snapshot(stored_df, mmsi=1), "ship_category", "sog"
    ) == [("Other", 5.0)]
    assert fleet.get_snapshot(stored_df, category="tanker").isEmpty()
    assert (
        statistics.count_vessels_by_category(stored_df)
        .agg(F.sum("vessel_count"))
        .first()[0]
        == 5
    )


def test_load_rows_are_independent_of_row_order_and_deduplication_strategy(
    spark, awkward_data, many_tasks
):
    messages_df = read_table(spark, awkward_data, "ais_messages")
    shuffled_df = messages_df.repartition(5).sortWithinPartitions(desc("seq"))
    assert_same_rows(
        cleaning.prepare_load_rows(shuffled_df),
        cleaning.deduplicate_across_batches(cleaning.clean_messages(messages_df)),
    )


def test_known_vessel_types_carry_over_to_next_load(spark, awkward_data, tmp_path):
    messages_df = read_table(spark, awkward_data, "ais_messages")
    first_load_df = inspection.clean_and_update_known_types(
        messages_df.filter("batch_id <= 5"), f"{tmp_path}/stepwise"
    )
    second_load_df = inspection.clean_and_update_known_types(
        messages_df.filter("batch_id > 5"), f"{tmp_path}/stepwise"
    )
    assert not second_load_df.filter("type_batch_id = 5").isEmpty()
    assert_same_rows(
        first_load_df.union(second_load_df),
        inspection.clean_and_update_known_types(messages_df, f"{tmp_path}/at_once"),
    )
