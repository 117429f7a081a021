"""Matching criteria for repeated passages, and the search bounds derived from them."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np

from wakeline.llm.chaining import Alignment, Match, best_passage


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for detecting repeated passages.

    A passage has at least ``min_words`` words and ``min_identity`` with its source, and starts and ends
    with matching words. Aligned spans are merged across gaps of up to ``max_gap`` words.
    """

    min_words: int = 40
    min_identity: float = 0.8
    max_gap: int = 32

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "A passage needs a word at least, and an identity above 0 and up to 1"
            )

    @cached_property
    def core_edits(self) -> int:
        """The maximum number of edits in a core, a short passage that every passage contains.

        The bound holds because a passage with twice ``min_words`` matching words can be split.
        """
        return int((2 * self.min_words - 1) * (1 / self.min_identity - 1) + 1e-9)

    @cached_property
    def core_words(self) -> int:
        """The maximum length of a core, in words."""
        return 2 * self.min_words - 1 + self.core_edits

    @cached_property
    def seed_words(self) -> int:
        """The length of the longest exact match that every passage is guaranteed to contain."""
        return max(
            width for width in range(1, self.min_words + 1) if self.intact(width) > 0
        )

    def intact(self, width: int) -> int:
        """Return the minimum number of ``width``-word n-grams that a core shares with its source."""
        return min(self.longest_cores(width))

    def longest_cores(self, width: int) -> dict[int, int]:
        """Map each count of intact ``width``-word n-grams to the maximum core length. An edit breaks up to ``width``."""
        lengths = range(self.min_words, self.core_words + 1)
        return {
            n + 1 - width * (1 + int(n * (1 - self.min_identity) + 1e-9)): n
            for n in lengths
        }

    @cached_property
    def equal_words(self) -> int:
        """The minimum number of words that a passage shares with its source."""
        return max(math.ceil(self.min_words * self.min_identity - 1e-9), 1)

    def stretches_of_words(
        self, positions: np.ndarray, in_source: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of candidate spans, given the sorted ``positions`` of words that can match."""
        return _find_dense_spans(
            positions,
            self.min_identity,
            0,
            self.equal_words,
            1 if in_source else self.min_words,
        )

    def stretches_of_runs(
        self, positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``stretches_of_words``, but for the start ``positions`` of ``width``-word n-grams that can match."""
        density = 1 - width * (1 - self.min_identity)
        return _find_dense_spans(
            positions, density, (width - 1) * (1 - density), self.intact(width), 1
        )

    def reach_of_seeds(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return how far a passage can extend left and right of each seed's start, capped at ``core_words + 1``.

        ``positions`` lists all seeds that can match, in sorted order. Each allows ``words_per_seed`` passage words.
        """
        width = self.seed_words
        words_per_seed = 1 / max(1 - width * (1 - self.min_identity), 1e-6)
        deficits = positions - words_per_seed * np.arange(len(positions))
        slack = (words_per_seed - 1) * width + 0.5
        prefix_max = np.maximum.accumulate(deficits)
        suffix_min = np.minimum.accumulate(deficits[::-1])[::-1]
        starts = (
            suffix_min
            - slack
            + words_per_seed * prefix_max.searchsorted(suffix_min - slack)
        )
        ends = (
            prefix_max
            + slack
            + words_per_seed
            * (suffix_min.searchsorted(prefix_max + slack, "right") - 1)
            + width
        )
        max_left, max_right = np.minimum(
            [positions - starts, ends - positions], self.core_words + 1
        ).astype(np.int32)
        return max_left, max_right

    def may_hold_core(
        self, words: Sequence, source: Sequence, seeds: range, source_seeds: range
    ) -> bool:
        """Return whether a match between these seeds could be part of a passage.

        Each text in turn is narrowed to the span with enough words that the other has on the same side of the seeds.
        """
        context = self._around(words, seeds)
        other_context = self._around(source, source_seeds)
        for in_source in (False, True, False):
            if not (narrowed := self._narrow(context, other_context, in_source)):
                return False
            context, other_context = other_context, narrowed
        return (
            _count_common_words(chain(*context), chain(*other_context))
            >= self.equal_words
        )

    def passage_through(
        self, words: Sequence, source: Sequence, match: Match
    ) -> Alignment | None:
        """Return the best passage containing ``match``, or None if there is none.

        With at most ``core_edits`` edits per side, it must have ``equal_words`` matching words near the match.
        """
        start = match.start
        source_start = match.source_start
        radius = self.equal_words + self.core_edits
        left_overlap = _count_common_words(
            words[max(start - radius, 0) : start],
            source[max(source_start - radius, 0) : source_start],
        )
        if (
            left_overlap
            + _count_common_words(
                words[start : start + radius],
                source[source_start : source_start + radius],
            )
            < self.equal_words
        ):
            return None
        return best_passage(
            words, source, match, self.min_words, self.min_identity, self.core_edits
        )

    def is_verbatim(self, words: Sequence, source: Sequence, match: Match) -> bool:
        """Return whether ``match`` ends an exact match of ``min_words`` words, so no alignment is needed."""
        start, source_start, length = match
        lookback = max(self.min_words - length, 0)
        return (
            lookback <= min(start, source_start)
            and words[start - lookback : start]
            == source[source_start - lookback : source_start]
        )

    def _around(self, words: Sequence, seeds: range) -> list[list]:
        """Return the words before, within and after ``seeds`` that a core overlapping them could cover."""
        start = seeds.start
        end = seeds.stop + self.seed_words - 1
        radius = self.core_words
        return [
            words[max(start - radius, 0) : start],
            words[start:end],
            words[end : end + radius],
        ]

    def _narrow(
        self, context: list[list], other_context: list[list], in_source: bool
    ) -> list[list] | None:
        before, inside, after = context
        left = {*other_context[0], *other_context[1]}
        right = {*other_context[1], *other_context[2]}
        matches = (
            bytes(map(left.__contains__, before))
            + b"\1" * len(inside)
            + bytes(map(right.__contains__, after))
        )
        starts, ends = self.stretches_of_words(
            np.frombuffer(matches, bool).nonzero()[0], in_source
        )
        start = len(before)
        end = len(before) + len(inside)
        overlaps_seeds = (starts < end) & (ends > start)
        if not len(starts := starts[overlaps_seeds]):
            return None
        return [
            before[starts.min() :],
            inside,
            after[: max(ends[overlaps_seeds][-1] - end, 0)],
        ]


def _count_common_words(words: Iterable, other_words: Iterable) -> int:
    """Return the size of the multiset intersection of ``words`` and ``other_words``."""
    counts = Counter(words)
    return sum(
        map(min, counts.values(), map(Counter(other_words).get, counts, repeat(0)))
    )


def _find_dense_spans(
    positions: np.ndarray, density: float, slack: float, min_count: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest span ending at each position that starts at a position and meets ``density`` within ``slack``."""
    indices = np.arange(len(positions))
    deficits = density * positions - indices
    start_indices = np.maximum.accumulate(deficits).searchsorted(
        deficits - (1 - density + slack + 1e-4)
    )
    starts = positions[start_indices]
    ends = positions + 1
    is_valid = (indices - start_indices >= min_count - 1) & (
        ends - starts >= min_length
    )
    return starts[is_valid], ends[is_valid]
