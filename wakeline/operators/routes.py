"""Routing over shipping lanes derived from observed vessel tracks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.clock import HOUR, add_seconds
from wakeline.functions.geo import (
    cell_centre,
    cell_id,
    decode_cell_id,
    position_cell_id,
    distance_nm,
)
from wakeline.functions.telemetry import is_jump, speed_knots
from wakeline.operators.areas import (
    BOUNDS_COLUMNS,
    join_containing_areas,
    filter_by_kind,
)
from wakeline.operators.distribution import broadcast_if_small, skew_join
from wakeline.operators.legs import (
    LANE_CELL_DEGREES,
    MAX_PLAUSIBLE_LEG_SECONDS,
    is_cell_transition,
    filter_gap_legs,
    with_incoming_leg,
)
from wakeline.operators.paths import BROADCAST_LINKS, find_shortest_paths
from wakeline.scratch import materialize

# Cost multiplier for off-lane distance, relative to a very busy lane.
_OFF_LANE_COST = 2.0

# The minimum speed of a vessel under way, and a top speed that few vessels exceed.
STEERAGE_KNOTS, FULL_KNOTS = 1.5, 30.0

_GAP_KEY = ["mmsi", "gap_start", "gap_end"]


def compute_sailing_distances(
    tracks: DataFrame, areas: DataFrame, broadcast_links: int = BROADCAST_LINKS
) -> DataFrame:
    """Compute the shortest distance for each port pair over observed transitions, measured between cell centres."""
    transitions = _extract_cell_edges(
        with_incoming_leg(tracks, MAX_PLAUSIBLE_LEG_SECONDS)
    )
    edges = (
        transitions.select("a", "b")
        .distinct()
        .withColumns(_cell_centre_columns("a", "a_") | _cell_centre_columns("b", "b_"))
    )
    edges = materialize(edges.select("a", "b", distance_nm("a_", "b_").alias("cost")))
    nodes = (
        edges.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumns(_cell_centre_columns("node"))
    )

    # A port intersects a cell if and only if its bounding box, snapped to cell centres, contains that cell's centre.
    snapped = {
        bound: (floor(col(bound) / LANE_CELL_DEGREES) + 0.5) * LANE_CELL_DEGREES
        for bound in BOUNDS_COLUMNS
    }
    ports = (
        filter_by_kind(areas, "port")
        .filter("lat_min <= lat_max AND lon_min <= lon_max")
        .withColumns(snapped)
    )
    port_nodes = materialize(
        join_containing_areas(nodes, ports).select("area_id", "node")
    )

    searches = (
        port_nodes.groupBy(col("area_id").alias("search"))
        .agg(collect_list("node").alias("sources"))
        .withColumn("targets", port_nodes.agg(collect_set("node")).scalar())
    )
    return (
        find_shortest_paths(edges, searches, broadcast_links)
        .join(broadcast_if_small(port_nodes), "node")
        .filter(col("search") < col("area_id"))
        .groupBy(col("search").alias("area_a"), col("area_id").alias("area_b"))
        .agg(F.min("cost").alias("distance_nm"))
    )


def reconstruct_dark_routes(
    tracks: DataFrame,
    gap_threshold: int = 2 * HOUR,
    min_vessels: int = 2,
    max_detour: float = 3.0,
    broadcast_links: int = BROADCAST_LINKS,
) -> DataFrame:
    """Estimate a vessel's waypoints during each reporting gap of more than ``gap_threshold`` seconds.

    A route runs from the last report before the gap to the first after it, along the lowest-cost path over
    lanes. Lanes are cell transitions made by at least ``min_vessels`` vessels, so that a vessel's own track
    alone does not form one. ``method`` is ``lanes`` for these routes. It falls back to ``direct``, with no
    intermediate waypoints, if the endpoints are close, no lanes connect them, or the lane route cannot be
    sailed in time or exceeds ``max_detour`` times the direct distance.

    Every gap is returned, and ``timing`` classifies its ``implied_knots``. If ``steady``, waypoints have an
    ``estimated_time`` based on that speed. If ``slack``, the vessel must have stopped or detoured, so intermediate
    waypoints have no estimate. In both cases ``earliest_time`` and ``latest_time`` bound when they were passed,
    assuming a top speed of ``FULL_KNOTS``. If ``impossible``, no single vessel could have sent both reports.
    """
    positions = tracks.select("mmsi", "report_time", "latitude", "longitude")
    legs = materialize(
        with_incoming_leg(positions).filter(
            (col("duration_seconds") > gap_threshold) | is_cell_transition()
        )
    )
    gaps = filter_gap_legs(legs, gap_threshold).select(
        *_GAP_KEY,
        "gap_seconds",
        "distance_nm",
        _position_struct("prev_").alias("origin"),
        _position_struct().alias("destination"),
        position_cell_id(LANE_CELL_DEGREES, "prev_").alias("search"),
        position_cell_id(LANE_CELL_DEGREES).alias("node"),
    )
    cell_positions, edges = _build_lane_network(tracks, legs, min_vessels)
    # Gaps with the same origin and destination cells share one path. Gaps with the same origin cell share one search.
    searches = gaps.groupBy("search").agg(
        array("search").alias("sources"), collect_set("node").alias("targets")
    )
    paths = find_shortest_paths(edges, searches, broadcast_links).filter(
        size("path") > 2
    )
    waypoints = (
        paths.select(
            "search",
            "node",
            posexplode(F.slice("path", 2, size("path") - 2)).alias("step", "cell"),
        )
        .join(broadcast_if_small(cell_positions), "cell")
        .groupBy("search", "node")
        .agg(
            sort_array(collect_list(struct("step", _position_struct().alias("place"))))[
                "place"
            ].alias("via")
        )
    )
    return _build_timed_waypoints(
        skew_join(gaps, waypoints, ["search", "node"], "left"), max_detour
    )


def _position_struct(prefix: str = "") -> Column:
    return struct(
        col(f"{prefix}latitude").alias("latitude"),
        col(f"{prefix}longitude").alias("longitude"),
    )


def _cell_centre_columns(cell_col: str, prefix: str = "") -> dict[str, Column]:
    return cell_centre(*decode_cell_id(col(cell_col)), LANE_CELL_DEGREES, prefix)


def _extract_cell_edges(legs: DataFrame) -> DataFrame:
    """Return an undirected edge ``mmsi, a, b`` for each cell transition."""
    start = position_cell_id(LANE_CELL_DEGREES, "prev_")
    end = position_cell_id(LANE_CELL_DEGREES)
    return legs.filter(is_cell_transition()).select(
        "mmsi", least(start, end).alias("a"), greatest(start, end).alias("b")
    )


def _build_lane_network(
    tracks: DataFrame, legs: DataFrame, min_vessels: int
) -> tuple[DataFrame, DataFrame]:
    """Return each cell's representative position and the edges between cells, with lower costs on busier edges.

    Every lane cell is also connected to its adjacent cells at the off-lane cost. This lets a route enter a
    lane from nearby and cross small gaps in the network.
    """
    edge_traffic = (
        _extract_cell_edges(legs)
        .groupBy("a", "b")
        .agg(count_distinct("mmsi").alias("vessels"))
    )
    lanes = materialize(edge_traffic.filter(col("vessels") >= min_vessels))
    y, x = decode_cell_id(col("lane_cell"))
    neighborhood = array(
        *(cell_id(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    )
    adjacent_cells = (
        lanes.select(explode(array("a", "b")).alias("lane_cell"))
        .distinct()
        .withColumn("cell", explode(neighborhood))
    )

    # Average per vessel first, so that a vessel that reports frequently does not bias the cell's position.
    mean_positions = (
        tracks.groupBy(position_cell_id(LANE_CELL_DEGREES).alias("cell"), "mmsi")
        .agg(avg("latitude").alias("latitude"), avg("longitude").alias("longitude"))
        .groupBy("cell")
        .agg(avg("latitude").alias("latitude"), avg("longitude").alias("longitude"))
    )
    centre_fallback = {
        name: coalesce(name, centre)
        for name, centre in _cell_centre_columns("cell").items()
    }
    cell_positions = materialize(
        adjacent_cells.select("cell")
        .distinct()
        .join(mean_positions, "cell", "left")
        .withColumns(centre_fallback)
    )

    off_lane_edges = adjacent_cells.select(
        least("lane_cell", "cell"), greatest("lane_cell", "cell"), lit(0)
    )
    edges = (
        lanes.union(off_lane_edges)
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.max("vessels").alias("vessels"))
    )
    for endpoint in ("a", "b"):
        edges = edges.join(
            cell_positions.toDF(
                endpoint, f"{endpoint}_latitude", f"{endpoint}_longitude"
            ),
            endpoint,
        )
    cost_factor = 1 + (_OFF_LANE_COST - 1) / sqrt(col("vessels") + 1)
    return cell_positions, materialize(
        edges.select("a", "b", (distance_nm("a_", "b_") * cost_factor).alias("cost"))
    )


def _build_timed_waypoints(routes: DataFrame, max_detour: float) -> DataFrame:
    """Explode routes into timed waypoints. A route has at most one point per cell, so its window is small."""
    points = concat(array("origin"), coalesce("via", array()), array("destination"))
    route_window = Window.partitionBy("mmsi", "gap_start").orderBy("index")
    full_route_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lanes_nm = col("lanes_nm")
    direct_nm = col("distance_nm")
    follows_lanes = (
        col("has_via")
        & (lanes_nm <= direct_nm * max_detour)
        & ~is_jump(lanes_nm, col("gap_seconds"))
    )
    is_first = col("index") == 0
    is_last = col("index") == col("last_index")
    fraction = zeroifnull(try_divide("sailed_nm", lanes_nm))
    route_nm = when(follows_lanes, lanes_nm).otherwise(direct_nm)
    gap_seconds = col("gap_seconds")
    has_slack = speed_knots(route_nm, gap_seconds) < STEERAGE_KNOTS
    min_travel_seconds = least(route_nm / FULL_KNOTS * HOUR, gap_seconds)

    def to_waypoint_time(elapsed: Column) -> Column:
        endpoint_offset = when(is_first, 0).when(is_last, gap_seconds)
        return add_seconds(
            "gap_start", coalesce(endpoint_offset, F.round(elapsed)).cast("bigint")
        )

    return (
        routes.withColumn("has_via", isnotnull("via"))
        .select(
            *_GAP_KEY,
            "gap_seconds",
            direct_nm,
            "has_via",
            posexplode(points).alias("index", "place"),
        )
        .select("*", "place.*")
        .withColumns(
            {
                f"prev_{name}": lag(name).over(route_window)
                for name in ("latitude", "longitude")
            }
        )
        .withColumn("leg_nm", zeroifnull(distance_nm("prev_")))
        .withColumns(
            {
                "sailed_nm": F.sum("leg_nm").over(route_window),
                "lanes_nm": F.sum("leg_nm").over(full_route_window),
                "last_index": F.max("index").over(full_route_window),
            }
        )
        .filter(follows_lanes | is_first | is_last)
        .select(
            *_GAP_KEY,
            row_number().over(route_window).alias("point_no"),
            to_waypoint_time(when(~has_slack, fraction * gap_seconds)).alias(
                "estimated_time"
            ),
            to_waypoint_time(fraction * min_travel_seconds).alias("earliest_time"),
            to_waypoint_time(gap_seconds - (1 - fraction) * min_travel_seconds).alias(
                "latest_time"
            ),
            "latitude",
            "longitude",
            when(follows_lanes, "lanes").otherwise("direct").alias("method"),
            route_nm.alias("route_nm"),
            speed_knots(route_nm, gap_seconds).alias("implied_knots"),
            when(is_jump(direct_nm, gap_seconds), "impossible")
            .when(has_slack, "slack")
            .otherwise("steady")
            .alias("timing"),
        )
    )
