"""Douglas-Peucker simplification of daily tracks, for drawing them on a map."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.operators.sequences import with_day
from wakeline.tasks import runs_in_tasks, whole_groups


def simplify_tracks(tracks: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return the reports needed to draw each vessel's polyline per UTC day to within ``tolerance`` degrees.

    The recursion depth is unbounded, so the algorithm runs in NumPy, vectorised over many vessel-days.
    """
    points = with_day(tracks.select("mmsi", "report_time", "latitude", "longitude"))
    sorted_points = points.repartition("mmsi", "day").sortWithinPartitions(
        "mmsi", "day", "report_time"
    )
    return sorted_points.mapInArrow(
        partial(_simplify_lines, tolerance), sorted_points.schema
    ).drop("day")


@runs_in_tasks
def _simplify_lines(
    tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, group_starts in whole_groups(batches, ["mmsi", "day"]):
        keep_mask = _douglas_peucker(
            rows["longitude"].to_numpy(),
            rows["latitude"].to_numpy(),
            group_starts,
            tolerance,
        )
        yield from rows.filter(keep_mask).to_batches()


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, group_starts: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep.

    Each iteration handles one recursion level, splitting the pending spans of all polylines at their farthest point.
    """
    first = group_starts
    last = np.append(group_starts[1:], len(x)) - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        span_idx = np.repeat(np.arange(len(sizes)), sizes)
        interior_idx = np.arange(len(span_idx)) + (first + 1 - offsets)[span_idx]

        distance = _distance_to_segment(
            x, y, interior_idx, first[span_idx], last[span_idx]
        )
        max_distance = np.maximum.reduceat(distance, offsets)
        farthest_idx = np.minimum.reduceat(
            np.where(distance == max_distance[span_idx], interior_idx, len(x)), offsets
        )

        needs_split = max_distance > tolerance
        split_idx = farthest_idx[needs_split]
        keep_mask[split_idx] = True
        first = np.concatenate([first[needs_split], split_idx])
        last = np.concatenate([split_idx, last[needs_split]])
    return keep_mask


def _distance_to_segment(
    x: np.ndarray,
    y: np.ndarray,
    point_idx: np.ndarray,
    start_idx: np.ndarray,
    end_idx: np.ndarray,
) -> np.ndarray:
    dx = x[end_idx] - x[start_idx]
    dy = y[end_idx] - y[start_idx]
    px = x[point_idx] - x[start_idx]
    py = y[point_idx] - y[start_idx]
    squared_length = dx * dx + dy * dy
    projection = np.divide(
        px * dx + py * dy,
        squared_length,
        out=np.zeros(len(point_idx)),
        where=squared_length > 0,
    )
    projection = projection.clip(0, 1)
    return np.hypot(px - projection * dx, py - projection * dy)
