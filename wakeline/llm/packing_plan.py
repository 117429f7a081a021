"""Bin packing on a histogram of lengths, using large-item matching and best-fit decreasing.

Items of equal length are interchangeable, as are bins with equal free space, so the plan run-length encodes
both. Its size and cost depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``items`` items of one ``length``, from ``first_rank`` on, to consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    items: int
    per_bin: int
    first_bin: int
    first_offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign items to bins, given the item count for each length from 1 to ``capacity``.

    A bin holds at most two items longer than a third of the capacity, so packing them is a matching problem.
    Pairing the longest remaining item with the longest one that fits maximizes the number of pairs. The
    smaller items are then placed by best-fit decreasing.
    """
    packer = _Packer(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for index, length in enumerate(large_lengths):
        first_fitting = bisect_left(
            large_lengths, length - capacity, lo=index, key=lambda x: -x
        )
        for other_length in large_lengths[first_fitting:]:
            if not packer.waiting[length]:
                break
            packer.pair(length, other_length)
        packer.open_bins([length], packer.waiting[length])
    for length in lengths[len(large_lengths) :]:
        packer.best_fit(length)
    return packer.placements


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.waiting = dict(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._by_room: list[_BinRange] = []
        self._opened = 0

    def pair(self, length: int, other_length: int) -> None:
        n_pairs = (
            self.waiting[length] // 2
            if other_length == length
            else min(self.waiting[length], self.waiting[other_length])
        )
        self.open_bins([length, other_length], n_pairs)

    def open_bins(self, lengths: list[int], count: int) -> None:
        """Open ``count`` bins, each holding one item for every entry in ``lengths``."""
        if count:
            bins = _BinRange(self._capacity, self._opened, count)
            self._opened += count
            for length in lengths:
                bins = self._fill(bins, length, 1)
            insort(self._by_room, bins)

    def best_fit(self, length: int) -> None:
        """Place the remaining items of ``length``. A best-fit bin stays the best fit, so it is filled in one step."""
        while remaining := self.waiting[length]:
            best_index = bisect_left(self._by_room, (length,))
            if best_index == len(self._by_room):
                self.open_bins([], -(-remaining // (self._capacity // length)))
            bins = self._by_room.pop(best_index)
            per_bin = min(bins.room // length, remaining)
            bins_used = min(bins.count, remaining // per_bin)
            insort(
                self._by_room,
                self._fill(bins._replace(count=bins_used), length, per_bin),
            )
            if bins_used < bins.count:
                insort(
                    self._by_room,
                    _BinRange(
                        bins.room, bins.first + bins_used, bins.count - bins_used
                    ),
                )

    def _fill(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        first_rank = self._histogram[length] - self.waiting[length]
        n_items = bins.count * per_bin
        self.placements.append(
            Placement(
                length,
                first_rank,
                n_items,
                per_bin,
                bins.first,
                self._capacity - bins.room,
            )
        )
        self.waiting[length] -= n_items
        return bins._replace(room=bins.room - length * per_bin)
