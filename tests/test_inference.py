"""Test heuristic operators on fleets with known ground truth."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_seconds, xxhash64

from tests.builders import (
    make_timestamp,
    miles,
    collect_sorted_rows,
    make_track,
    make_tracks_df,
)
from wakeline.functions.clock import HOUR, seconds_between
from wakeline.models.evaluation import is_held_out
from wakeline.models.unusual import score_unusual_movement
from wakeline.operators import transmitters
from wakeline.operators.legs import track_legs
from wakeline.operators.paths import find_shortest_paths
from wakeline.operators.routes import reconstruct_dark_routes
from wakeline.operators.transmitters import split_shared_mmsi
from wakeline.scratch import materialize
from wakeline.sources.inputs import create_small_df, read_table

STEPS = 120


def lane_position(step: float) -> tuple[float, float]:
    """Return the position on a lane running north, then east around a headland (10-minute steps at about 12 knots)."""
    return 20.1 + min(step, 60) / 30, 58.1 + max(step - 60, 0) / 30


def make_lane_track(mmsi: int, steps=range(STEPS + 1), **overrides) -> list[tuple]:
    return [
        make_track(
            mmsi,
            make_timestamp(step * 600),
            *lane_position(step),
            **{"sog": 12.0, "cog": 10.0 if step < 60 else 100.0} | overrides,
        )
        for step in steps
    ]


def test_split_shared_mmsi_separates_transmitters_and_outliers_across_days(
    spark, many_tasks
):
    rng, ground_truth = random.Random(2), {}
    for step in range(1_500):
        transmitter = (
            "spike" if step % 97 == 50 else rng.choice(["near", "near", "far"])
        )
        positions = {
            "near": (20.0 + step / 2_000, 60.0),
            "far": (26.0, 53.0 + step / 2_000),
        }
        ground_truth[
            make_track(
                7,
                make_timestamp(step * 300),
                *positions.get(transmitter, (rng.uniform(12, 15), rng.uniform(50, 65))),
            )
        ] = transmitter
    single_transmitter_rows = [
        make_track(8, make_timestamp(hours=hours), 20.0 + hours / 100)
        for hours in (0, 5, 30, 900)
    ]

    split_df = split_shared_mmsi(
        make_tracks_df(spark, [*ground_truth, *single_transmitter_rows])
    )
    labels = collect_sorted_rows(
        split_df, "mmsi", "report_time", "track_no", "is_stray"
    )
    assignments = {
        (transmitter, "stray" if is_stray else track_no)
        for transmitter, (_, _, track_no, is_stray) in zip(
            ground_truth.values(), labels
        )
    }
    assert assignments == {("near", 1), ("far", 2), ("spike", "stray")}
    assert {label[2:] for label in labels[len(ground_truth) :]} == {(1, False)}


def test_split_tracks_preserve_all_reports_and_contain_no_jumps(
    spark, awkward_data, many_tasks
):
    tracks_df = read_table(spark, awkward_data, "tracks")
    split_df = materialize(split_shared_mmsi(tracks_df))
    assert collect_sorted_rows(split_df, "mmsi", "report_time") == collect_sorted_rows(
        tracks_df, "mmsi", "report_time"
    )
    assert (
        track_legs(split_df.withColumn("mmsi", xxhash64("mmsi", "track_no")))
        .where("is_jump")
        .isEmpty()
    )
    mmsis_with_jumps_df = (
        track_legs(tracks_df).where("is_jump").select("mmsi").distinct()
    )
    assert collect_sorted_rows(
        split_df.where("track_no > 1").select("mmsi").distinct()
    ) == collect_sorted_rows(mmsis_with_jumps_df)


def test_skewed_mmsi_with_many_transmitters_is_distributed_across_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    num_transmitters = 2_000
    num_days = 60
    level_dfs = []
    monkeypatch.setattr(
        transmitters,
        "materialize",
        lambda df: level_dfs.append(materialize(df)) or level_dfs[-1],
    )
    # Each transmitter stays at its own grid point and reports twice a day, less than an hour apart.
    tracks_df = spark.range(num_transmitters * num_days * 2).selectExpr(
        "0L AS mmsi",
        f"timestamp_seconds(id DIV {2 * num_transmitters} * 86400 + id % {2 * num_transmitters}) AS report_time",
        "12D + id % 50 * 0.3 AS latitude",
        f"50D + id % {num_transmitters} DIV 50 * 0.3 AS longitude",
    )
    split_df = materialize(split_shared_mmsi(tracks_df))
    track_stats_df = split_df.groupBy("track_no").agg(
        count("*").alias("reports"), count_distinct("latitude", "longitude")
    )
    assert collect_sorted_rows(track_stats_df) == [
        (index + 1, 2 * num_days, 1) for index in range(num_transmitters)
    ]
    max_group_sizes = [
        level_df.groupBy("block").count().agg(F.max("count")).first()[0]
        for level_df in level_dfs
    ]
    assert max(max_group_sizes) <= 8 * num_transmitters
    assert all(len(level_df.inputFiles()) >= 6 for level_df in level_dfs[:2])


def test_broadcast_and_join_shortest_paths_break_ties_identically(spark):
    rng = random.Random(5)
    grid_edges = [
        (n, n + step, rng.choice([0.0, 0.1, 0.2, 0.3]))
        for n in range(9)
        for step in (1, 3)
    ]
    diamond_edges = [(21, 22, 2.0), (22, 24, 1.0), (21, 23, 1.0), (23, 24, 2.0)]
    edges_df = create_small_df(
        spark, grid_edges + diamond_edges, "a BIGINT, b BIGINT, cost DOUBLE"
    )
    searches = [(n, [n, 5], list(range(12))) for n in range(12)] + [(21, [21], [24])]
    searches = create_small_df(
        spark, searches, "search BIGINT, sources ARRAY<BIGINT>, targets ARRAY<BIGINT>"
    )
    broadcast_paths, join_paths = (
        sorted(map(tuple, find_shortest_paths(edges_df, searches, threshold).collect()))
        for threshold in (100, 0)
    )
    assert broadcast_paths == join_paths
    assert broadcast_paths[-1] == (21, 24, 3.0, [21, 22, 24])


def test_month_long_and_infeasible_gaps_are_retained_and_flagged(spark):
    fleet_rows = [row for mmsi in range(1, 5) for row in make_lane_track(mmsi)]
    # The lane is about 230 nautical miles long, and its endpoints are 164 nautical miles apart.
    gap_end_by_mmsi = {
        7: make_timestamp(hours=23),
        8: make_timestamp(days=30),
        9: make_timestamp(hours=3),
    }
    endpoint_rows = [
        row
        for mmsi, gap_end in gap_end_by_mmsi.items()
        for row in (
            make_track(mmsi, make_timestamp(), *lane_position(0)),
            make_track(mmsi, gap_end, *lane_position(STEPS)),
        )
    ]
    routes_df = materialize(
        reconstruct_dark_routes(make_tracks_df(spark, fleet_rows + endpoint_rows))
    )
    classifications = collect_sorted_rows(
        routes_df.select(
            "mmsi", "method", "timing", F.round("implied_knots")
        ).distinct()
    )
    assert classifications == [
        (7, "lanes", "steady", 10),
        (8, "lanes", "slack", 0),
        (9, "direct", "impossible", 55),
    ]

    times = collect_sorted_rows(
        routes_df, "mmsi", "point_no", "earliest_time", "estimated_time", "latest_time"
    )
    assert all(
        earliest <= estimated <= latest
        for mmsi, _, earliest, estimated, latest in times
        if mmsi != 8
    )
    first, *intermediate, last = (row[2:] for row in times if row[0] == 8)
    assert (set(first), set(last)) == ({make_timestamp()}, {make_timestamp(days=30)})
    assert intermediate and all(
        earliest < make_timestamp(hours=8)
        and not estimated
        and latest > make_timestamp(days=29)
        for earliest, estimated, latest in intermediate
    )


def test_gap_is_reconstructed_along_lane_instead_of_straight_line(spark):
    fleet_rows = [row for mmsi in range(1, 5) for row in make_lane_track(mmsi)]
    track_with_gap = make_lane_track(9, [*range(10), *range(110, STEPS)])
    off_lane_track = [
        make_track(10, make_timestamp(), 14.0, 52.0),
        make_track(10, make_timestamp(hours=9), 14.0, 53.0),
    ]
    too_fast_track = [
        make_track(11, make_timestamp(), *lane_position(0)),
        make_track(11, make_timestamp(hours=4), *lane_position(STEPS)),
    ]
    routes_df = reconstruct_dark_routes(
        make_tracks_df(
            spark, fleet_rows + track_with_gap + off_lane_track + too_fast_track
        )
    )

    points = collect_sorted_rows(
        routes_df,
        "mmsi",
        "point_no",
        "method",
        "estimated_time",
        "latitude",
        "longitude",
    )
    reconstructed = [point for point in points if point[0] == 9]
    assert (reconstructed[0][3:], reconstructed[-1][3:]) == (
        (make_timestamp(9 * 600), *lane_position(9)),
        (make_timestamp(110 * 600), *lane_position(110)),
    )
    errors = [
        miles(
            coordinates, lane_position((time - make_timestamp()).total_seconds() / 600)
        )
        for _, _, _, time, *coordinates in reconstructed
    ]
    # A straight line between the endpoints passes more than 60 nautical miles from the lane's turn at the headland.
    assert len(errors) > 8 and max(errors) < 10
    assert [point[:3] for point in points if point[0] != 9] == [
        (mmsi, point_no, "direct") for mmsi in (10, 11) for point_no in (1, 2)
    ]


def test_reconstructed_routes_outperform_linear_interpolation_on_held_out_segments(
    spark, large_data
):
    tracks_df = read_table(spark, large_data, "tracks").withColumn(
        "second", unix_seconds("report_time")
    )
    is_masked = is_held_out() & (col("second") % (12 * HOUR) > 2 * HOUR)
    masked_pdf = tracks_df.where(is_masked).toPandas()
    routes_df = reconstruct_dark_routes(tracks_df.where(~is_masked)).withColumn(
        "second", unix_seconds("estimated_time")
    )
    is_evaluation_gap = (
        is_held_out()
        & (seconds_between("gap_start", "gap_end") <= 13 * HOUR)
        & (col("route_nm") > 20)
    )

    def compute_position_errors(
        ground_truth_pdf: pd.DataFrame, route_pdf: pd.DataFrame
    ) -> list[float]:
        estimated_positions = zip(
            *(
                np.interp(ground_truth_pdf.second, route_pdf.second, route_pdf[name])
                for name in ("latitude", "longitude")
            )
        )
        return list(
            map(
                miles,
                zip(ground_truth_pdf.latitude, ground_truth_pdf.longitude),
                estimated_positions,
            )
        )

    route_errors, baseline_errors = [], []
    for (mmsi, _), route_pdf in (
        routes_df.where(is_evaluation_gap)
        .orderBy("point_no")
        .toPandas()
        .groupby(["mmsi", "gap_start"])
    ):
        ground_truth_pdf = masked_pdf[
            (masked_pdf.mmsi == mmsi)
            & masked_pdf.second.between(route_pdf.second.min(), route_pdf.second.max())
        ]
        route_errors += compute_position_errors(ground_truth_pdf, route_pdf)
        baseline_errors += compute_position_errors(
            ground_truth_pdf, route_pdf.iloc[[0, -1]]
        )
    assert len(baseline_errors) > 1_000 and np.median(route_errors) < 0.8 * np.median(
        baseline_errors
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    fleet_rows = [row for mmsi in range(100, 130) for row in make_lane_track(mmsi)]
    # Repeated reports from a single vessel must not make its behaviour count as normal.
    off_lane_track = [
        make_track(3, make_timestamp(step * 20), 14.0, 52.0) for step in range(4_000)
    ]
    rows = (
        fleet_rows
        + make_lane_track(1, sog=28.0)
        + make_lane_track(2, cog=200.0)
        + off_lane_track
        + make_lane_track(4, sog=None, cog=None)
    )
    ranking = collect_sorted_rows(
        score_unusual_movement(make_tracks_df(spark, rows)),
        "unusual_rank",
        "mmsi",
        "main_reason",
    )
    assert {row[1:] for row in ranking[:3]} == {
        (1, "speed"),
        (2, "course"),
        (3, "route"),
    }
    assert [row[0] for row in ranking] == list(range(1, 35))
    assert {row[2] for row in ranking[3:]} == {None}
