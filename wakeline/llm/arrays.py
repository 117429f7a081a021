"""NumPy utilities for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.arange(len(lengths)).repeat(lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Returns the index of the first input span and the end position for each merged span.
    """
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return np.flatnonzero(is_boundary[:-1]), max_ends[is_boundary[1:]]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``width`` hashed values by recursive doubling."""
    if width == 1:
        return values
    if len(values) < width:
        return values[:0]
    if width % 2:
        return (
            rolling_hashes(values[:-1], width - 1) * GOLDEN_GAMMA + values[width - 1 :]
        )
    half = width // 2
    half_hashes = rolling_hashes(values, half)
    return (
        half_hashes[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 2**64))
        + half_hashes[half:]
    )


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``width`` elements stays within one sequence."""
    mask = np.ones(offsets[-1], dtype=bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def minimizers(
    hashes: np.ndarray, offsets: np.ndarray, seed_width: int, window_width: int
) -> np.ndarray:
    """Return the positions of the seeds with the minimum hash in at least one window (winnowing).

    ``hashes[i]`` is the hash of the ``seed_width`` elements starting at ``i``. Identical windows select the
    same seed, so two sequences that share a run of ``window_width`` elements share a selected seed within it.
    """
    seeds_per_window = window_width - seed_width + 1
    if len(hashes) < seeds_per_window:
        return np.zeros(0, dtype=np.int64)
    position_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    positions = minima.astype(np.uint32)[
        valid_window_mask(offsets, window_width)[: len(minima)]
    ]
    return positions[find_runs(positions)[0]].astype(np.int64)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array holding the raw bytes of each sequence."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )
