"""Boundary tests with hand-computed results on both sides of each threshold to catch incorrect comparisons."""

from datetime import UTC, date, datetime

from tests.awkward import write_tables
from tests.builders import make_timestamp, position, collect_sorted_rows, make_track
from wakeline.queries import feed, movement, places

HARBOUR = (1, "Harbour", "port", 20.0, 21.0, 60.0, 61.0)


def test_visit_includes_area_boundary_and_allows_gap_of_exactly_six_hours(
    spark, tmp_path
):
    tracks = [
        make_track(1, make_timestamp(hours=20), 20.0, 60.0),
        make_track(1, make_timestamp(hours=26), 21.0, 61.0),
        make_track(1, make_timestamp(1, hours=32), 20.5, 60.5),
        make_track(1, make_timestamp(1, hours=38), 21.000001, 60.5),
        make_track(1, make_timestamp(hours=39), 20.5, 60.5),
        make_track(1, make_timestamp(1, hours=45), 20.5, 59.999999),
    ]
    inverted_area = (2, None, "port", 21.0, 20.0, 60.0, 61.0)
    data_dir = write_tables(
        tmp_path, {"tracks": tracks, "watch_areas": [HARBOUR, inverted_area]}
    )
    assert collect_sorted_rows(places.area_visits(spark, data_dir)) == [
        (1, 1, make_timestamp(hours=20), make_timestamp(hours=26), 21_600, 2, None),
        (
            1,
            1,
            make_timestamp(1, hours=32),
            make_timestamp(1, hours=32),
            0,
            1,
            make_timestamp(1, hours=38),
        ),
        (1, 1, make_timestamp(hours=39), make_timestamp(hours=39), 0, 1, None),
    ]


def test_port_congestion_uses_closed_intervals_and_assigns_midnight_to_next_day(
    spark, tmp_path
):
    times_by_mmsi = {
        1: [make_timestamp(hours=20), make_timestamp(hours=24)],
        2: [make_timestamp(hours=18), make_timestamp(hours=20)],
        3: [make_timestamp(1, hours=20), make_timestamp(hours=8)],
    }
    tracks = [
        make_track(mmsi, time)
        for mmsi, report_times in times_by_mmsi.items()
        for time in report_times
    ]
    areas = [HARBOUR, (2, "Bank", "fishing", *HARBOUR[3:])]
    assert collect_sorted_rows(
        places.port_congestion(
            spark, write_tables(tmp_path, {"tracks": tracks, "watch_areas": areas})
        )
    ) == [
        (1, date(2025, 3, 8), 3, 4, 2, make_timestamp(hours=20), 6.0),
        (1, date(2025, 3, 9), 1, 0, 1, make_timestamp(days=1), 0.0),
    ]


def test_gap_must_exceed_one_hour_and_counts_other_vessels_with_exclusive_bounds(
    spark, tmp_path
):
    tracks = [
        make_track(1, make_timestamp(second)) for second in (-5_400, -1_800, 1_801)
    ]
    tracks += [
        make_track(10 + n, make_timestamp(second))
        for n, second in enumerate((-1_800, -1_799, 0, 1_800, 1_801))
    ]
    gaps_df = movement.reporting_gaps(spark, write_tables(tmp_path, {"tracks": tracks}))
    assert collect_sorted_rows(gaps_df) == [
        (1, make_timestamp(-1_800), make_timestamp(1_801), 3_601, 20.0, 60.0, 0.0, 3)
    ]


def test_crossing_line_includes_endpoints_and_points_on_it_count_as_east(
    spark, tmp_path
):
    legs = {
        1: (26.0, 56.25, 56.5, 3_600),
        2: (27.0, 56.5, 56.25, 3_600),
        3: (26.5, 56.25, 56.75, 3_601),
        4: (25.999999, 56.25, 56.75, 3_600),
        5: (27.000001, 56.25, 56.75, 3_600),
        6: (26.5, 56.5, 56.75, 3_600),
        7: (26.5, 56.25, 56.75, 600),
        8: (26.5, 56.495, 56.505, 1),
    }
    tracks = [
        make_track(mmsi, make_timestamp(), lat, start_lon)
        for mmsi, (lat, start_lon, _, _) in legs.items()
    ]
    tracks += [
        make_track(mmsi, make_timestamp(seconds), lat, end_lon, category="Tanker")
        for mmsi, (lat, _, end_lon, seconds) in legs.items()
    ]
    assert collect_sorted_rows(
        movement.strait_crossings(spark, write_tables(tmp_path, {"tracks": tracks}))
    ) == [
        (1, make_timestamp(), make_timestamp(3_600), "eastbound", 26.0, "Tanker"),
        (2, make_timestamp(), make_timestamp(3_600), "westbound", 27.0, "Tanker"),
        (8, make_timestamp(), make_timestamp(1), "eastbound", 26.5, "Tanker"),
    ]


def test_exactly_a_quarter_or_four_times_the_baseline_is_normal(spark, tmp_path):
    baseline_counts = [4, 4, 4, 4, 0, 5]
    eighth_day_counts = [1, 0, 16, 17, 9, 1]
    counts_by_day = [baseline_counts] * 6 + [[99] * 6, eighth_day_counts]
    hourly_counts = {
        make_timestamp(days=day, hours=hour): n
        for day, counts in enumerate(counts_by_day)
        for hour, n in enumerate(counts)
    }
    tracks = [
        make_track(mmsi, hour)
        for hour, count in hourly_counts.items()
        for mmsi in range(count)
    ]
    hourly_rows = collect_sorted_rows(
        places.traffic_anomalies(spark, write_tables(tmp_path, {"tracks": tracks}))
    )
    assert hourly_rows[-7] == (make_timestamp(days=6, hours=23), 0, None, "unknown")
    statuses = ["normal", "drop", "normal", "surge", "normal", "drop"]
    assert [row[1:] for row in hourly_rows[-6:]] == list(
        zip(eighth_day_counts, baseline_counts, statuses)
    )


def test_lateness_uses_exclusive_thresholds_and_is_measured_across_batches(
    spark, tmp_path
):
    delays = [0, 1, 3_600, 3_601, 86_400, 86_401]
    messages = [
        position(1, 1, make_timestamp().isoformat()),
        position(2, 1, "12/11/2030 00:00:00"),
        position(3, 2, "0"),
    ]
    messages += [
        position(10 + n, 1, make_timestamp(-delay).isoformat(), batch=2)
        for n, delay in enumerate(delays)
    ]
    lateness_df = feed.feed_lateness(
        spark, write_tables(tmp_path, {"ais_messages": messages})
    )
    assert collect_sorted_rows(lateness_df) == [
        (1, 2, 0, 0, 0, 0),
        (2, 6, 5, 3, 1, 86_401),
    ]


def test_resolves_ambiguous_dates_from_previous_report_with_month_first_tiebreak(
    spark, tmp_path
):
    ambiguous_time = "03/04/2025 00:00:00"
    march = datetime(2025, 3, 4, tzinfo=UTC)
    april = datetime(2025, 4, 3, tzinfo=UTC)
    midpoint_prefix = "2025-03-19T00:00:0"
    messages = [
        position(1, 1, ambiguous_time),
        position(2, 1, f"{midpoint_prefix}1Z"),
        position(9, 1, ambiguous_time, batch=2),
        position(10, 1, f"{midpoint_prefix}0Z", lat=90.0, batch=2),
        position(11, 1, ambiguous_time, sog=3.0, batch=2),
        position(12, 2, ambiguous_time, batch=2),
        position(13, None, ambiguous_time, batch=2),
        position(14, 1, "03.04.2025 00:00:00", sog=4.0, batch=2),
        position(15, 3, f"{int(april.timestamp())}999", batch=2),
        position(16, 4, f"{int(april.timestamp())}9999", batch=2),
    ]
    data_dir = write_tables(tmp_path, {"ais_messages": messages})
    assert collect_sorted_rows(feed.resolve_ambiguous_dates(spark, data_dir)) == [
        (1, 1, 2, april, True),
        (9, 1, 2, april, True),
        (11, 1, 10, march, False),
        (12, 2, None, march, False),
        (13, None, None, march, False),
    ]
    recovered_df = feed.clean_recovered_messages(spark, data_dir).filter("batch_id = 2")
    recovered_rows = collect_sorted_rows(recovered_df, "mmsi", "report_time", "sog")
    assert recovered_rows == [
        (1, march, 3.0),
        (1, april, 10.0),
        (2, march, 10.0),
        (3, april, 10.0),
    ]
