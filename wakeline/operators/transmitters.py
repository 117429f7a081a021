"""Track association for transmitters that share one MMSI.

Each report is assigned to the nearest feasible track, or starts a new one. The algorithm is sequential, so
it runs on bounded groups: first over the reports of each vessel-day, and then hierarchically over longer
blocks of days. A block emits one segment per track, so however long the history of a widely shared MMSI,
no task holds more than a few segments per transmitter.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    unix_seconds,
)

from wakeline.functions.clock import DAY, HOUR, period_index
from wakeline.functions.geo import EARTH_RADIUS_NM
from wakeline.functions.telemetry import JUMP_KNOTS, JUMP_NM
from wakeline.scratch import materialize
from wakeline.tasks import runs_in_tasks, whole_groups

# A feasible leg of at most this many seconds is "steady": both ends likely come from the same transmitter.
STEADY_SECONDS = HOUR

# Block size in days at each level of the hierarchy. The last level covers all history.
_BLOCK_DAYS = (4, 32, 512, None)

_FIX = ("second", "latitude", "longitude")
_START = tuple(f"start_{name}" for name in _FIX)
_END = tuple(f"end_{name}" for name in _FIX)
_GROUP = ["mmsi", "block"]
_TRACK = [*_GROUP, "track"]
_LABELS = ["track_no", "track_reports", "is_stray"]


def split_shared_mmsi(tracks: DataFrame) -> DataFrame:
    """Assign each report a ``track_no`` within its MMSI, such that no track contains a position jump.

    Tracks are numbered from 1, largest first, and an MMSI without jumps has just one. ``track_reports`` is
    the track's report count. ``is_stray`` flags secondary tracks that consist of scattered outliers, so the
    unflagged tracks correspond to the MMSI's transmitters.
    """
    fixes = tracks.select("mmsi", "report_time", "latitude", "longitude").withColumns(
        {
            "block": period_index("report_time", DAY),
            "second": unix_seconds("report_time"),
            "reports": lit(1),
            "steady": lit(0),
        }
    )
    daily_tracks = materialize(_link_segments(fixes, _FIX, _FIX))
    segments = _collapse_tracks_to_segments(daily_tracks, _FIX, _FIX)
    levels = []
    for days in _BLOCK_DAYS:
        block = col("inner_block") - pmod("inner_block", lit(days)) if days else lit(0)
        inner_segments = segments.withColumnsRenamed(
            {"block": "inner_block", "track": "inner_track"}
        )
        levels.append(
            materialize(
                _link_segments(inner_segments.withColumn("block", block), _START, _END)
            )
        )
        segments = _collapse_tracks_to_segments(levels[-1], _START, _END)

    track_no = row_number().over(
        Window.partitionBy("mmsi").orderBy(desc("reports"), "track")
    )
    is_stray = (track_no > 1) & (col("steady") * 2 <= col("reports"))
    labels = segments.select(*_TRACK, track_no, "reports", is_stray).toDF(
        *_TRACK, *_LABELS
    )
    for level in reversed(levels):
        labels = (
            level.join(labels, _TRACK)
            .select("mmsi", "inner_block", "inner_track", *_LABELS)
            .toDF(*labels.columns)
        )
    return daily_tracks.join(labels, _TRACK).select(
        "mmsi", "report_time", "latitude", "longitude", *_LABELS
    )


def _collapse_tracks_to_segments(
    linked_segments: DataFrame, start: tuple[str, ...], end: tuple[str, ...]
) -> DataFrame:
    return linked_segments.groupBy(*_TRACK).agg(
        F.sum("reports").alias("reports"),
        (F.sum("steady") + count_if("joins_steadily")).alias("steady"),
        *(min_by(source, start[0]).alias(name) for name, source in zip(_START, start)),
        *(max_by(source, end[0]).alias(name) for name, source in zip(_END, end)),
    )


def _link_segments(
    segments: DataFrame, start: tuple[str, ...], end: tuple[str, ...]
) -> DataFrame:
    """Add each segment's ``track`` within its MMSI and block, and ``joins_steadily`` for a steady incoming leg."""

    @runs_in_tasks
    def link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, group_starts in whole_groups(batches, _GROUP):
            fixes = (
                _as_fixes(*(rows[name].to_numpy() for name in names))
                for names in (start, end)
            )
            segment_arrays = _TrackSegments(
                *fixes, rows["reports"].to_numpy(), rows["steady"].to_numpy()
            )
            track, is_steady = _assign_tracks(segment_arrays, group_starts)
            yield from rows.append_column("track", [track]).append_column(
                "joins_steadily", [is_steady]
            ).to_batches()

    ordered = segments.repartition(*_GROUP).sortWithinPartitions(*_GROUP, start[0])
    return ordered.mapInArrow(
        link_groups, f"{ordered.schema.toDDL()}, track BIGINT, joins_steadily BOOLEAN"
    )


def _as_fixes(
    seconds: np.ndarray, latitudes: np.ndarray, longitudes: np.ndarray
) -> np.ndarray:
    """Return ``(second, x, y, z)`` rows. Positions are unit vectors, so a dot product measures proximity."""
    lat = np.radians(latitudes)
    lon = np.radians(longitudes)
    return np.column_stack(
        [seconds, np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@dataclass(frozen=True)
class _TrackSegments:
    """Track segments sorted by start time, with their start and end fixes."""

    start: np.ndarray
    end: np.ndarray
    reports: np.ndarray
    steady: np.ndarray


def _assign_tracks(
    segments: _TrackSegments, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's track index and whether its incoming leg is steady.

    A group in which all consecutive segments are linked by feasible legs is a single track, and skips the loop.
    """
    count = len(segments.reports)
    _, seconds, is_feasible = _measure_legs(
        np.roll(segments.end, 1, axis=0), segments.start
    )
    is_steady = is_feasible & (seconds <= STEADY_SECONDS)
    is_feasible[group_starts], is_steady[group_starts] = True, False

    track = np.zeros(count, dtype=np.int64)
    needs_split = ~np.logical_and.reduceat(is_feasible, group_starts)
    for first, stop in zip(
        group_starts[needs_split], np.append(group_starts[1:], count)[needs_split]
    ):
        _assign_group_tracks(segments, first, stop, track, is_steady)
    return track, is_steady


def _assign_group_tracks(
    segments: _TrackSegments,
    first: int,
    stop: int,
    track: np.ndarray,
    is_steady: np.ndarray,
) -> None:
    """Update ``track`` and ``is_steady`` in place for one group, assigning each steady chain of segments as a unit."""
    chain_starts = np.flatnonzero(~is_steady[first:stop])
    # The score is positive when most reports are reached by a steady leg, and negative for scattered outliers.
    chain_scores = (
        np.add.reduceat(
            2 * (segments.steady[first:stop] + 1) - segments.reports[first:stop],
            chain_starts,
        )
        - 2
    )
    bounds = [*(first + chain_starts).tolist(), stop]
    track_ends = np.empty((len(chain_starts), 4), order="F")
    scores = np.zeros(len(chain_starts))
    track_count = 0
    for start, end, chain_score in zip(bounds, bounds[1:], chain_scores.tolist()):
        fix = segments.start[start]
        track_idx = _choose_track(
            track_ends[:track_count],
            scores[:track_count],
            fix,
            chain_score < 0,
            track[start - 1],
        )
        if track_idx is None:
            track_idx = track_count
            track_count = track_count + 1
        elif fix[0] - track_ends[track_idx, 0] <= STEADY_SECONDS:
            is_steady[start], chain_score = True, chain_score + 2
        track[start:end], track_ends[track_idx] = track_idx, segments.end[end - 1]
        scores[track_idx] += chain_score


def _choose_track(
    track_ends: np.ndarray,
    scores: np.ndarray,
    fix: np.ndarray,
    is_outlier: bool,
    prev_track: int,
) -> int | None:
    """Return the index of the nearest track that can be extended to ``fix``, or None.

    This is almost always the nearest track overall, reached by a steady leg, so that case is the fast path.
    """
    if not len(track_ends):
        return None
    nearest = (track_ends[:, 1:] @ fix[1:]).argmax()
    (end_time, *end_position), (fix_time, *fix_position) = (
        track_ends[nearest].tolist(),
        fix.tolist(),
    )
    nearest_nm = (
        2
        * EARTH_RADIUS_NM
        * math.asin(min(math.dist(end_position, fix_position) / 2, 1))
    )
    if 0 < fix_time - end_time <= STEADY_SECONDS and nearest_nm <= max(
        JUMP_NM, (fix_time - end_time) * JUMP_KNOTS / HOUR
    ):
        return nearest

    distance, seconds, is_feasible = _measure_legs(track_ends, fix)
    candidates = is_feasible & ((seconds <= STEADY_SECONDS) | (scores >= 0))
    if not candidates.any():
        # Group outliers into a few tracks, without letting a real transmitter join one across a long gap.
        candidates = is_feasible & (
            is_outlier | (np.arange(len(track_ends)) == prev_track)
        )
    return np.where(candidates, distance, np.inf).argmin() if candidates.any() else None


def _measure_legs(
    origin: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leg's distance, duration and feasibility (forward in time, with no position jump)."""
    seconds, x, y, z = (target - origin).T
    distance = (
        2
        * EARTH_RADIUS_NM
        * np.arcsin(np.minimum(np.sqrt(x * x + y * y + z * z) / 2, 1))
    )
    return (
        distance,
        seconds,
        (seconds > 0) & (distance <= np.maximum(JUMP_NM, seconds * JUMP_KNOTS / HOUR)),
    )
