"""Test spatial and graph operators against brute-force references, forcing their large-input code paths."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from tests.awkward import write_tables
from tests.builders import (
    make_timestamp,
    miles,
    collect_sorted_rows,
    make_track,
    make_tracks_df,
)
from tests.compare import assert_same_rows, run_sql
from wakeline.operators import areas, periods, proximity, routes
from wakeline.operators.anchorages import cluster_anchorages
from wakeline.operators.components import connected_components
from wakeline.operators.paths import find_shortest_paths
from wakeline.operators.simplify import simplify_tracks
from wakeline.queries import movement_sql, places_sql
from wakeline.sources.inputs import create_small_df, read_table

pytestmark = pytest.mark.usefixtures("many_tasks")

DEGREES_PER_NM = 1 / 60.0405


@pytest.fixture(scope="module")
def crowded_data(spark, tmp_path_factory):
    """Write one report per vessel: coincident points, clusters of varying density and isolated points worldwide."""
    rng = random.Random(3)
    points = [(25.0, 55.0)] * 60 + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)
    ]
    for (lat, lon), spread in itertools.product(
        [(25.0, 55.0), (0.0, 180.0), (89.99, 0.0)], [1e-6, 0.003, 0.01]
    ):
        points += [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(40)
        ]
    rows = [
        make_track(mmsi, make_timestamp(), lat, (lon + 180) % 360 - 180)
        for mmsi, (lat, lon) in enumerate(points)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {"tracks": rows})


def test_tiled_encounters_return_each_pair_exactly_once(spark, crowded_data):
    encounters_df = proximity.find_close_encounters(
        read_table(spark, crowded_data, "tracks"), tile_vessels=16
    )
    assert_same_rows(encounters_df, run_sql(places_sql.CLOSE_ENCOUNTERS, crowded_data))


def test_nearest_vessels_in_dense_and_sparse_regions(spark, crowded_data):
    nearest_df = proximity.find_nearest_vessels(
        read_table(spark, crowded_data, "tracks")
    )
    assert_same_rows(nearest_df, run_sql(places_sql.NEAREST_VESSELS, crowded_data))


def test_nearest_vessels_returns_fewer_neighbours_for_small_fleet(spark):
    rows = [
        make_track(1, make_timestamp(), 10.0, 10.0),
        make_track(2, make_timestamp(), -10.0, -170.0),
    ]
    assert collect_sorted_rows(
        proximity.find_nearest_vessels(make_tracks_df(spark, rows)),
        "mmsi",
        "neighbor_mmsi",
    ) == [(1, 2), (2, 1)]
    assert proximity.find_nearest_vessels(make_tracks_df(spark, rows[:1])).isEmpty()


def brute_force_dbscan(points: list[tuple[float, float]]) -> list[tuple]:
    neighbourhoods = [
        {j for j, other in enumerate(points) if miles(point, other) <= 1}
        for point in points
    ]
    core_indices = {
        i for i, neighbours in enumerate(neighbourhoods) if len(neighbours) > 3
    }
    labels = {}
    for seed in sorted(core_indices):
        frontier = {seed} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, seed)
            frontier = {
                j for i in frontier for j in neighbourhoods[i] & core_indices
            } - labels.keys()
    return [
        (
            i,
            i in core_indices,
            min((labels[j] for j in neighbourhoods[i] & core_indices), default=None),
        )
        for i in range(len(points))
    ]


def test_clusters_match_brute_force_dbscan_near_distance_threshold(spark):
    rng = random.Random(5)
    points = [
        (
            rng.uniform(0, 12 * DEGREES_PER_NM),
            179.9 + rng.uniform(0, 12 * DEGREES_PER_NM),
        )
        for _ in range(150)
    ]
    # Pairs of diagonal lines of stops, just over a nautical mile apart. One extra stop connects the second pair.
    for origin in (10.0, 20.0):
        for offset, step in itertools.product((0.0, 1.004), range(80)):
            points.append(
                (
                    (step / 100 + offset) * DEGREES_PER_NM / math.sqrt(2),
                    origin + (step / 100 - offset) * DEGREES_PER_NM / math.sqrt(2),
                )
            )
    points.append(
        (
            (0.4 + 0.0045) * DEGREES_PER_NM / math.sqrt(2),
            20.0 + (0.4 - 0.0045) * DEGREES_PER_NM / math.sqrt(2),
        )
    )
    points += [(30.0, 30.0)] * 4 + [(31.0, 31.0)] * 3

    rows = [(mmsi, make_timestamp(), *point) for mmsi, point in enumerate(points)]
    stops_df = create_small_df(
        spark,
        rows,
        "mmsi BIGINT, start_time TIMESTAMP, latitude DOUBLE, longitude DOUBLE",
    )
    expected = brute_force_dbscan(points)
    assert len({cluster for _, _, cluster in expected[150:470]}) == 3
    assert (
        collect_sorted_rows(
            cluster_anchorages(stops_df, leaf_points=2),
            "mmsi",
            "is_core",
            "cluster_mmsi",
        )
        == expected
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(-1_000, 1_000)] + [
        (9_999, leaf) for leaf in range(5_000, 6_000)
    ]
    components_df = connected_components(
        create_small_df(spark, [*edges, (2**62, 2**62)], "a BIGINT, b BIGINT")
    )
    expected = [(node, -1_000, 2_001) for node in range(-1_000, 1_001)]
    expected += [(node, 5_000, 1_001) for node in [*range(5_000, 6_000), 9_999]]
    assert collect_sorted_rows(components_df) == [*expected, (2**62, 2**62, 1)]


@pytest.mark.parametrize("broadcast_links", [100, 0])
def test_shortest_paths_with_and_without_broadcast(spark, broadcast_links):
    edges_df = create_small_df(
        spark,
        [(1, 2, 1.0), (3, 2, 1.0), (1, 3, 5.0), (3, 4, 1.0), (8, 9, 1.0)],
        "a BIGINT, b BIGINT, cost DOUBLE",
    )
    searches_df = create_small_df(
        spark,
        [(10, [1], [1, 4, 9]), (20, [4, 8], [2, 9]), (30, [77], [1])],
        "search BIGINT, sources ARRAY<BIGINT>, targets ARRAY<BIGINT>",
    )
    assert sorted(
        map(
            tuple, find_shortest_paths(edges_df, searches_df, broadcast_links).collect()
        )
    ) == [
        (10, 1, 0.0, [1]),
        (10, 4, 3.0, [1, 2, 3, 4]),
        (20, 2, 2.0, [4, 3, 2]),
        (20, 9, 1.0, [8, 9]),
    ]


def test_sailing_distances_without_broadcast(spark, awkward_data):
    tables = (
        read_table(spark, awkward_data, name) for name in ("tracks", "watch_areas")
    )
    assert_same_rows(
        routes.compute_sailing_distances(*tables, broadcast_links=0),
        run_sql(places_sql.SAILING_DISTANCES, awkward_data),
    )


def test_area_join_matches_with_and_without_broadcast(spark, awkward_data):
    tables = [
        read_table(spark, awkward_data, name) for name in ("tracks", "watch_areas")
    ]
    assert_same_rows(
        areas.join_containing_areas(*tables, broadcast_rows=0),
        areas.join_containing_areas(*tables),
    )


def test_long_stop_medians_from_distributed_sort_match_reference_sql(
    spark, awkward_data
):
    stops_df = periods.find_vessel_stops(
        read_table(spark, awkward_data, "tracks"), in_task_rows=3
    )
    assert_same_rows(stops_df, run_sql(movement_sql.VESSEL_STOPS, awkward_data))


def brute_force_simplify(polyline: list[tuple]) -> list[tuple]:
    if len(polyline) < 3:
        return polyline
    start, end = (complex(*row[2:]) for row in (polyline[0], polyline[-1]))

    def distance_to_segment(row: tuple) -> float:
        point = complex(*row[2:])
        segment_fraction = (
            0
            if start == end
            else min(1, max(0, ((point - start) / (end - start)).real))
        )
        return abs(point - start - segment_fraction * (end - start))

    farthest_index = max(
        range(1, len(polyline) - 1),
        key=lambda index: distance_to_segment(polyline[index]),
    )
    if distance_to_segment(polyline[farthest_index]) <= 0.01:
        return [polyline[0], polyline[-1]]
    return brute_force_simplify(polyline[: farthest_index + 1])[
        :-1
    ] + brute_force_simplify(polyline[farthest_index:])


def test_simplify_tracks_matches_recursive_douglas_peucker(spark):
    rng = random.Random(8)
    rows = [make_track(0, make_timestamp())]
    for mmsi, num_points in enumerate([2, 3, 400, 400], start=1):
        latitude, longitude = 20.0, 60.0
        for step in range(num_points):
            latitude = latitude + rng.gauss(0, 0.01)
            longitude = longitude + rng.gauss(0.002, 0.01)
            rows.append(
                make_track(mmsi, make_timestamp(step * 500), latitude, longitude)
            )
    # A collinear round trip: the endpoints coincide and two reports tie for the farthest point.
    rows += [
        make_track(9, make_timestamp(step), 20.0 + lat_offset)
        for step, lat_offset in enumerate([0, 0.5, 1, 1, 0.25, 0])
    ]

    polylines = defaultdict(list)
    for mmsi, _, _, latitude, longitude, _, _, _, report_time in rows:
        polylines[mmsi, report_time.date()].append(
            (mmsi, report_time, latitude, longitude)
        )
    expected = [
        row for polyline in polylines.values() for row in brute_force_simplify(polyline)
    ]
    assert (
        collect_sorted_rows(simplify_tracks(make_tracks_df(spark, rows[::-1])))
        == expected
    )
