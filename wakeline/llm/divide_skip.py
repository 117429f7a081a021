"""T-occurrence search by DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms", 2008).

A set shares T elements with a query if and only if it appears in T of the query's posting lists. The lists
are split into long and short ones. The short lists are merged with a heap, skipping sets that cannot reach
the remaining threshold, and only the resulting candidates are looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np

from wakeline.llm.arrays import as_binary, lengths_to_offsets, segment_ids, find_runs

# Coefficient from the paper that balances merge cost against probe cost.
_MU = 0.0085


class InvertedIndex:
    """Inverted index over a block of sets with zero-based IDs.

    Similar sets produce many identical posting lists. Each distinct list is scanned once, weighted by the
    number of query elements that share it.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        self.size = len(sizes)
        order = elements.argsort(kind="stable")
        starts, self._lengths = find_runs(elements[order])
        self._elements = elements[order[starts]]
        self._postings = segment_ids(sizes)[order]
        self._offsets = lengths_to_offsets(self._lengths)
        codes = (
            as_binary(self._postings, self._offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        self._first_alike = np.unique(codes, return_index=True)[1][codes]
        self._by_list_and_set = segment_ids(self._lengths) * self.size + self._postings

    def search(
        self, query: np.ndarray, threshold: int, next_candidate: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` in ID order for sets sharing at least ``threshold`` elements with ``query``.

        ``next_candidate(n)`` must return the smallest candidate ID >= ``n``, or ``size`` if there is none.
        Its return values may change between yields.
        """
        indices = np.searchsorted(self._elements, query).clip(
            max=len(self._elements) - 1
        )
        list_ids, weights = np.unique(
            self._first_alike[indices[self._elements[indices] == query]],
            return_counts=True,
        )
        if weights.sum() < threshold:
            return
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]
        max_long_weight = min(
            threshold - 1, threshold / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        n_long = np.searchsorted(weights.cumsum(), max_long_weight, "right")

        short_lists = [
            self._postings[self._offsets[i] : self._offsets[i + 1]].tolist()
            for i in list_ids[n_long:]
        ]
        short_threshold = threshold - int(weights[:n_long].sum())
        for set_id, overlap in merge_skip(
            short_lists, weights[n_long:].tolist(), short_threshold, next_candidate
        ):
            probes = list_ids[:n_long] * self.size + set_id
            found = self._by_list_and_set.take(
                np.searchsorted(self._by_list_and_set, probes), mode="clip"
            )
            overlap += int(weights[:n_long][found == probes].sum())
            if overlap >= threshold:
                yield set_id, overlap


def merge_skip(
    posting_lists: list[list[int]],
    weights: list[int],
    threshold: int,
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Merge sorted lists, yielding ``(set_id, weight)`` for candidates whose total weight is at least ``threshold``."""
    heap = [(postings[0], index) for index, postings in enumerate(posting_lists)]
    heapq.heapify(heap)
    while heap:
        min_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap)[1])
            weight += weights[popped[-1]]
        if weight >= threshold:
            if next_candidate(min_id) == min_id:
                yield min_id, weight
            target = min_id + 1
        else:
            # Lists whose combined weight is below the threshold can skip to the head of the next list.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(heapq.heappop(heap)[1])
                weight += weights[popped[-1]]
            if not heap:
                return
            target = heap[0][0]
        target = next_candidate(target)
        for index in popped:
            pos = bisect_left(posting_lists[index], target)
            if pos < len(posting_lists[index]):
                heapq.heappush(heap, (posting_lists[index][pos], index))
