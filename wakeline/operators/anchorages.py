"""Exact DBSCAN clustering of vessel stop locations.

Stops are heavily skewed toward a few ports, so enumerating all neighbour pairs would be quadratic. Following Gan
and Tao, "DBSCAN Revisited" (2015), space is partitioned into cubes so small that all points in one are neighbours:

* points in a dense cube are core points, with no distance checks needed;
* only the few points in each sparse cube need a neighbour search;
* clusters are connected components of cubes, and one pair of points within the radius is enough to link two cubes.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)

from wakeline.functions.geo import AXES, chord_nm, to_cartesian, squared_chord
from wakeline.operators.components import find_component_roots
from wakeline.operators.distribution import evaluate_once, skew_join
from wakeline.scratch import materialize

LEAF_POINTS = 32
MIN_RADIUS_NM = 0.01

_STOP_KEY = ["mmsi", "start_time"]
_SPLIT = 4
_SMALLEST_CELL_NM = 1e-13
_CUBE_SPAN = 2**21
# A point's neighbours lie at most two cubes away on each axis. Cube ids are linear, so offsets can be added to them.
_NEIGHBOUR_OFFSETS = [
    (i * _CUBE_SPAN + j) * _CUBE_SPAN + k
    for i, j, k in itertools.product(range(-2, 3), repeat=3)
]


def cluster_anchorages(
    stops: DataFrame,
    radius_nm: float = 1.0,
    min_neighbours: int = 3,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Label each stop with ``is_core`` and its cluster, which is null for noise.

    A stop is a core point if at least ``min_neighbours`` others lie within ``radius_nm``. A cluster is identified
    by its first core stop ordered by ``mmsi, start_time``. A border stop is assigned to the neighbouring cluster
    with the lowest id.
    """
    if radius_nm < MIN_RADIUS_NM:
        raise ValueError(f"radius_nm must be at least {MIN_RADIUS_NM}")
    eps = chord_nm(radius_nm)
    cube_size = eps / math.sqrt(3) * (1 - 1e-6)
    i, j, k = (floor(col(axis) / cube_size) for axis in AXES)
    points = materialize(
        stops.withColumns(to_cartesian()).select(
            struct(*_STOP_KEY).alias("stop"),
            struct(*AXES).alias("point"),
            ((i * _CUBE_SPAN + j) * _CUBE_SPAN + k).alias("cube"),
        )
    )

    sparse_cubes = points.groupBy("cube").count().filter(col("count") <= min_neighbours)
    sparse_points = skew_join(points, sparse_cubes, ["cube"], "left_semi")
    neighbour_counts = (
        _join_neighbours(sparse_points, points, eps).groupBy("centre").count()
    )
    non_core_points = materialize(
        neighbour_counts.filter(col("count") <= min_neighbours).select("centre.*")
    )
    core_points = points.join(non_core_points.select("stop"), "stop", "left_anti")

    roots = _find_cube_roots(
        core_points, cube_size, eps, leaf_points
    ).withColumnRenamed("node", "cube")
    members = skew_join(core_points, roots, ["cube"])
    cluster_ids = members.groupBy("root").agg(F.min("stop").alias("cluster"))
    labelled_core = materialize(skew_join(members, cluster_ids, ["root"]))

    core_neighbours = _join_neighbours(non_core_points, labelled_core, eps)
    border_points = core_neighbours.groupBy(col("centre.stop").alias("stop")).agg(
        F.min("cluster").alias("cluster")
    )
    labelled_non_core = non_core_points.join(border_points, "stop", "left").select(
        "stop", lit(False).alias("is_core"), "cluster"
    )
    return labelled_non_core.union(
        labelled_core.select("stop", lit(True), "cluster")
    ).select(
        "stop.*",
        "is_core",
        col("cluster.mmsi").alias("cluster_mmsi"),
        col("cluster.start_time").alias("cluster_start"),
    )


def _offsets(values: list[int]) -> Column:
    return explode(expr(f"array({', '.join(f'{value}L' for value in values)})"))


def _join_neighbours(centres: DataFrame, points: DataFrame, eps: float) -> DataFrame:
    """Join each point to every ``centre`` within ``eps``. Cubes have few centres, so cost is linear in points."""
    queries = centres.select(
        struct("stop", "point", "cube").alias("centre"),
        _offsets(_NEIGHBOUR_OFFSETS).alias("offset"),
    )
    queries = queries.select(
        "centre", (col("centre.cube") + col("offset")).alias("cube")
    )
    is_neighbour = squared_chord(col("point"), col("centre.point")) <= eps**2
    return points.join(queries.hint("merge"), "cube").filter(is_neighbour)


def _find_cube_roots(
    core_points: DataFrame, cube_size: float, eps: float, leaf_points: int
) -> DataFrame:
    """Return each cube's connected component root, linking cubes that have a pair of points within ``eps``.

    A small sample of points usually confirms a link, and bounding boxes usually rule one out. An unresolved
    pair is only checked further if its cubes are not already in the same component.
    """
    cubes = materialize(
        _summarise_cells(
            core_points.withColumnRenamed("cube", "parent"), cube_size, leaf_points
        )
    )
    forward_offsets = _offsets([offset for offset in _NEIGHBOUR_OFFSETS if offset >= 0])
    pairs = (
        cubes.select(col("parent").alias("a"), forward_offsets.alias("offset"))
        .withColumn("b", col("a") + col("offset"))
        .join(cubes.select(col("parent").alias("b")), "b", "left_semi")
        .withColumns({"first_cell": col("a"), "second_cell": col("b")})
    )
    comparisons = materialize(_compare_cell_pairs(pairs, cubes, eps))
    confirmed_links = comparisons.filter("is_linked").select("a", "b")
    unresolved_pairs = comparisons.filter("NOT is_linked")

    roots = find_component_roots(confirmed_links)
    for endpoint in ("a", "b"):
        unresolved_pairs = unresolved_pairs.join(
            roots.toDF(endpoint, f"{endpoint}_root"), endpoint
        )
    extra_links = list(
        _find_links_by_subdivision(
            unresolved_pairs.filter("a_root != b_root"),
            core_points,
            cube_size,
            eps,
            leaf_points,
        )
    )
    return (
        find_component_roots(reduce(DataFrame.union, extra_links, confirmed_links))
        if extra_links
        else roots
    )


def _find_links_by_subdivision(
    unresolved_pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    eps: float,
    leaf_points: int,
) -> Iterator[DataFrame]:
    """Yield links found by repeatedly subdividing cells until each unresolved pair is linked or fully compared."""
    while cell_size > _SMALLEST_CELL_NM and not unresolved_pairs.isEmpty():
        parents = unresolved_pairs.select(
            explode(array("first_cell", "second_cell")).alias("parent")
        ).distinct()
        keyed_points = points.select("point", _cell(cell_size).alias("parent"))
        points = materialize(skew_join(keyed_points, parents, ["parent"], "left_semi"))
        cell_size /= _SPLIT
        comparisons = materialize(
            _compare_cell_pairs(
                unresolved_pairs, _summarise_cells(points, cell_size, leaf_points), eps
            )
        )
        confirmed_links = comparisons.filter("is_linked").select("a", "b")
        yield confirmed_links
        unresolved_pairs = comparisons.join(confirmed_links, ["a", "b"], "left_anti")


def _cell(cell_size: float) -> Column:
    return struct(*(floor(col("point")[axis] / cell_size).alias(axis) for axis in AXES))


def _summarise_cells(
    points: DataFrame, cell_size: float, leaf_points: int
) -> DataFrame:
    """Return ``parent, summary`` per cell: its bounding box, a point sample, and whether the sample is complete."""
    keys = ["parent", "cell"]
    distinct_points = (
        points.select("parent", "point").distinct().withColumn("cell", _cell(cell_size))
    )
    bounding_boxes = distinct_points.groupBy(*keys).agg(
        (count("*") <= leaf_points).alias("is_whole"),
        struct(*(F.min(col("point")[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(col("point")[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    sample_window = Window.partitionBy(*keys).orderBy(xxhash64("point"))
    samples = (
        distinct_points.withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= leaf_points)
        .groupBy(*keys)
        .agg(collect_list("point").alias("points"))
    )
    summary = struct("cell", "low", "high", "points", "is_whole")
    return bounding_boxes.join(samples, keys).select("parent", summary.alias("summary"))


def _compare_cell_pairs(pairs: DataFrame, cells: DataFrame, eps: float) -> DataFrame:
    """Compare the child cells of each ``first_cell`` and ``second_cell``, keeping linked or unresolved pairs."""
    for side in ("first", "second"):
        pairs = pairs.join(cells.toDF(f"{side}_cell", side), f"{side}_cell")
    first, second = col("first"), col("second")
    gaps = [
        greatest(
            first["low"][axis] - second["high"][axis],
            second["low"][axis] - first["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    ]

    def has_neighbour(point: Column) -> Column:
        return exists(
            second["points"], lambda other: squared_chord(point, other) <= eps**2
        )

    return (
        pairs.filter(sum(gap * gap for gap in gaps) <= eps**2)
        .withColumn("is_linked", evaluate_once(exists(first["points"], has_neighbour)))
        .filter(col("is_linked") | ~(first["is_whole"] & second["is_whole"]))
        .select(
            "a",
            "b",
            "is_linked",
            first["cell"].alias("first_cell"),
            second["cell"].alias("second_cell"),
        )
    )
