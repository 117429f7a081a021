"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", 2016).

The first phase sorts suffixes into groups by their Lyndon prefix, which extends to the next smaller suffix.
It visits groups in descending order and appends each group's prefix to that of its members' previous
smaller suffixes, refining those suffixes' groups. The second phase sorts each group using the
ranks of the suffixes that follow the prefix.

Steps within one text are sequential, so the code is vectorized across texts instead: each step processes
one group from every text. Members are ordered with NumPy's sort rather than the paper's counting sort.
"""

import numpy as np

from wakeline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix arrays of the byte strings ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    # End each text with a sentinel smaller than any byte, and offset its symbols above those of earlier texts.
    text_ids = segment_ids(np.diff(offsets) + 1)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0) + 257 * text_ids
    bounds = offsets + np.arange(len(offsets))
    order = np.delete(
        _sort_within_groups(*_build_lyndon_groups(symbols, bounds), text_ids),
        bounds[:-1],
    )
    return order - text_ids[order]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys << 32 | np.arange(len(keys))) & (2**32 - 1)


class _SuffixGroups:
    """A partition of the suffix array into groups, each identified by its first slot.

    A group's member list is written once, on creation. Members that later move to another group stay in it.
    """

    def __init__(self, symbols: np.ndarray):
        self.of = np.empty(len(symbols), dtype=np.int64)
        self.ending_at, self._end, self._listed_at, self._listed = np.empty(
            (4, len(symbols) + 1), dtype=np.int64
        )
        self._lists = np.empty(2 * len(symbols), dtype=np.int64)
        self._used = 0
        by_symbol = _stable_argsort(symbols)
        starts, sizes = find_runs(symbols[by_symbol])
        self._make(by_symbol, starts, sizes, slots=starts)

    def listed(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the current and former members of the groups, in text order within each group."""
        return self._lists[
            concat_ranges(self._listed_at[group_ids], self._listed[group_ids])
        ]

    def promote(self, suffixes: np.ndarray, gains: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their old ones, in ascending order of ``gains``."""
        keys = self.of[suffixes] << 32 | gains
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, moved_counts = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self._end[old_groups] = ends = self._end[old_groups] - moved_counts
        # The lowest new group reuses an emptied group's id. The emptied group must not overwrite the
        # preceding group's ``ending_at`` entry.
        self.ending_at[np.where(ends > old_groups, ends, 0)] = old_groups
        starts, sizes = find_runs(keys)
        self._make(
            suffixes[order],
            starts,
            sizes,
            slots=concat_ranges(ends, moved_counts)[starts],
        )

    def _make(
        self,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        self.of[members] = slots.repeat(sizes)
        self._end[slots] = ends = slots + sizes
        self.ending_at[ends] = slots
        self._listed_at[slots], self._listed[slots] = self._used + starts, sizes
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


def _build_lyndon_groups(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group id and next smaller suffix.

    Unvisited suffixes form a doubly linked list. When a group is visited, all greater groups have been
    unlinked, so the neighbours of a run of members are their previous and next smaller suffixes.
    """
    groups = _SuffixGroups(symbols)
    prev_links = np.arange(-1, len(symbols) - 1)
    next_links = np.arange(1, len(symbols) + 1)
    prev_links[0] = len(symbols) - 1
    is_unvisited = np.ones(len(symbols), dtype=bool)
    cursors = bounds[1:]
    lower_bounds = bounds[:-1] + 1
    while (is_active := cursors > lower_bounds).any():
        cursors = groups.ending_at[cursors[is_active]]
        lower_bounds = lower_bounds[is_active]
        members = groups.listed(cursors)
        members = members[is_unvisited[members]]
        is_unvisited[members] = False

        predecessors = prev_links[members]
        run_bounds = np.append(is_unvisited[predecessors], True).nonzero()[0]
        prev_smaller = predecessors[run_bounds[:-1]]
        next_smaller = next_links[members[run_bounds[1:] - 1]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        groups.promote(prev_smaller, gains=run_bounds[1:] - run_bounds[:-1])
    return groups.of, next_links


def _sort_within_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Sort the members of each group, processing groups in ascending order.

    Each member consists of its group's prefix repeated one or more times, followed by a suffix from a lower
    group whose rank is already known. Members sort by ascending repetition count, with that rank breaking ties.
    """
    order = _stable_argsort(group_ids)
    run_ends = np.flatnonzero(np.append(next_smaller[order[:-1]] != order[1:], True))
    last_in_run = run_ends.repeat(np.diff(run_ends, prepend=-1))
    tail_suffixes = next_smaller[order[last_in_run]]
    keys = (group_ids[order] + last_in_run - np.arange(len(order))) << 32

    starts, sizes = find_runs(group_ids[order])
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    steps = concat_ranges(0, find_runs(text_ids[starts])[1])
    by_step = _stable_argsort(steps)
    all_slots = concat_ranges(starts[by_step], sizes[by_step])
    rank = group_ids.copy()
    for slots in np.split(
        all_slots, lengths_to_offsets(sizes[by_step])[find_runs(steps[by_step])[0][1:]]
    ):
        order[slots] = members = order[slots][
            (keys[slots] | rank[tail_suffixes[slots]]).argsort()
        ]
        rank[members] = slots
    return order
