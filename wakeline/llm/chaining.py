"""Collinear chaining of exact matches between two word sequences, and alignment along a chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

# Chaining penalty per skipped word in either sequence. Each matched word scores 1.
GAP_COST = 0.125

# Penalty per edit (each matched word scores 1) and X-drop threshold: extension stops once the score
# falls this far below the best score.
_EDIT_COST, _DROP_OFF = 2, 10

# Lookahead implied by the X-drop threshold: the next match must be within this many words.
_SIGHT = _DROP_OFF // _EDIT_COST + 1


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the query and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Two half-open word ranges that differ by ``edits`` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _FenwickMaximum:
    """Fenwick tree with O(log n) updates and prefix-maximum queries."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        index += 1
        while index < len(self._nodes):
            self._nodes[index] = max(self._nodes[index], value)
            index += index & -index

    def before(self, index: int) -> tuple[float, int]:
        best = self._nodes[0]
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def best_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition matches into collinear chains, with the highest-scoring chain first.

    The matches must be sorted by ``start`` and must not overlap in the query. The gap penalty separates
    into a term for the gap's end minus a term for its start, so the best predecessor can be found with a
    prefix-maximum query over the matches' end positions in the source.
    """
    source_ends = sorted(match.source_start + match.length for match in matches)
    tree = _FenwickMaximum(len(matches))
    scores, predecessors = [], []
    for index, (start, source_start, length) in enumerate(matches):
        adjusted_score, predecessor = tree.before(
            bisect_right(source_ends, source_start)
        )
        prefix_score = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
        adjusted_score = scores[-1] + GAP_COST * (start + source_start + 2 * length)
        tree.offer(
            bisect_left(source_ends, source_start + length), (adjusted_score, index)
        )

    chains, unused = [], set(range(len(matches)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence, source: Sequence, chain: Sequence[Match], max_gap: int
) -> list[Alignment]:
    """Return the aligned segments along a chain, alternating with the gaps between them.

    Each match not already covered by a segment is extended in both directions. Gaps longer than
    ``max_gap`` are not aligned and count as one edit per word on their longer side.
    """
    segments: list[Alignment] = []
    end, source_end = 0, 0
    for start, source_start, length in chain:
        overlap = max(end - start, source_end - source_start, 0)
        if overlap >= length:
            continue
        start = start + overlap
        source_start = source_start + overlap
        left_paths = range(start - 1, end - 1, -1), range(
            source_start - 1, source_end - 1, -1
        )
        right_paths = range(start, len(words)), range(source_start, len(source))
        left, source_left, left_edits = _extend_alignment(words, source, *left_paths)
        right, source_right, right_edits = _extend_alignment(
            words, source, *right_paths
        )
        if not left + right:
            continue
        if segments:
            gap = words[end : start - left]
            source_gap = source[source_end : source_start - source_left]
            gap_length = max(len(gap), len(source_gap))
            gap_edits = (
                gap_length if gap_length > max_gap else edit_distance(gap, source_gap)
            )
            segments.append(
                Alignment(
                    end, start - left, source_end, source_start - source_left, gap_edits
                )
            )
        end = start + right
        source_end = source_start + source_right
        segments.append(
            Alignment(
                start - left,
                end,
                source_start - source_left,
                source_end,
                left_edits + right_edits,
            )
        )
    return segments


def best_passage(
    words: Sequence,
    source: Sequence,
    match: Match,
    min_words: int,
    min_identity: float,
    max_edits: int,
) -> Alignment | None:
    """Return the highest-scoring alignment through ``match``, or None if none qualifies.

    An alignment must satisfy ``min_words`` and ``min_identity``, and start and end on matching words.
    All candidates with up to ``max_edits`` edits on each side of the match are evaluated.
    """
    start, source_start, _ = match
    left_paths = range(start - 1, -1, -1), range(source_start - 1, -1, -1)
    right_paths = range(start, len(words)), range(source_start, len(source))
    before, after = (
        _bounds(words, source, *paths, max_edits) for paths in (left_paths, right_paths)
    )
    length, max_length, edits = before[:, :, None] + after[:, None, :]
    slack = (max_length * (1 - min_identity) + 1e-6).astype(int) - edits
    left_indices, right_indices = ((length >= min_words) & (slack >= 0)).nonzero()
    if not len(left_indices):
        return None
    slack = slack[left_indices, right_indices]
    before = _ends(
        words,
        source,
        *left_paths,
        min((before[2, left_indices] + slack).max(), max_edits),
    )
    after = _ends(
        words,
        source,
        *right_paths,
        min((after[2, right_indices] + slack).max(), max_edits),
    )
    length, source_length, edits = before[:, :, None] + after[:, None, :]
    is_valid = (length >= min_words) & (
        1 - edits / np.maximum(length, source_length) >= min_identity
    )
    if not is_valid.any():
        return None
    scores = np.where(
        is_valid, (length + source_length) / 2 - (_EDIT_COST + 1) * edits, -np.inf
    )
    left_idx, right_idx = np.unravel_index(
        (length * (scores == scores.max())).argmax(), scores.shape
    )
    (left, source_left, _), (right, source_right, _) = (
        before[:, left_idx].tolist(),
        after[:, right_idx].tolist(),
    )
    n_edits = int(edits[left_idx, right_idx])
    return Alignment(
        start - left,
        start + right,
        source_start - source_left,
        source_start + source_right,
        n_edits,
    )


def _bounds(
    words: Sequence, source: Sequence, path: range, source_path: range, max_edits: int
) -> np.ndarray:
    """Compute upper bounds on the extension length for each edit count.

    Returns three rows: the maximum steps on ``path``, the maximum steps on the longer path, and the edit
    count. No alignment is needed, since each unpaired word in equal-length prefixes costs an edit.
    """
    bounds = []
    count_diffs = {}
    last_seen = {}
    source_words = set()
    reach = step = paired = 0
    for step, (pos, source_pos) in enumerate(zip_longest(path, source_path), 1):
        prev_reach = reach
        if pos is not None:
            word = words[pos]
            last_seen[word] = step
            count_diffs[word] = diff = count_diffs.get(word, 0) + 1
            paired += diff <= 0
            if word in source_words:
                reach = step
        if source_pos is not None:
            source_words.add(word := source[source_pos])
            count_diffs[word] = diff = count_diffs.get(word, 0) - 1
            paired += diff >= 0
            if last_seen.get(word, 0) > reach:
                reach = last_seen[word]
        if step - paired > len(bounds):
            bounds.append((prev_reach, step - 1, len(bounds)))
            if len(bounds) > max_edits:
                break
    else:
        bounds.append((reach, step, len(bounds)))
    return np.array(bounds).T


def _ends(
    words: Sequence, source: Sequence, path: range, source_path: range, max_edits: int
) -> np.ndarray:
    """Find the furthest matching word pair for each diagonal and edit count.

    Returns three rows: the steps on ``path``, the steps on ``source_path``, and the edit count.
    """
    ends, furthest, wavefront = [], {}, {0: 0}
    steps, source_steps = len(path), len(source_path)
    for edits in range(max_edits + 1):
        reach: dict[int, int] = {}
        for diagonal, pos in wavefront.items():
            limit = (
                steps if steps + diagonal < source_steps else source_steps - diagonal
            )
            first = -diagonal if diagonal < 0 else 0
            prev_pos = furthest.get(diagonal, first - 1)
            if pos > limit:
                pos = limit
            if pos <= prev_pos:
                continue
            while (
                pos < limit and words[path[pos]] == source[source_path[pos + diagonal]]
            ):
                pos += 1
            furthest[diagonal] = pos
            for last in range(
                pos - 1, prev_pos - 1 if prev_pos > first else first - 1, -1
            ):
                if words[path[last]] == source[source_path[last + diagonal]]:
                    ends.append((last + 1, last + 1 + diagonal, edits))
                    break
            _add_edit(reach, diagonal, pos)
        wavefront, ends = reach, ends or [(0, 0, 0)]
    return np.array(ends).T


def edit_distance(first: Sequence, second: Sequence) -> int:
    row = list(range(len(second) + 1))
    for i, item in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (item != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _extend_alignment(
    words: Sequence, source: Sequence, path: range, source_path: range
) -> tuple[int, int, int]:
    """Run X-drop extension along two position ranges using furthest-reaching diagonals.

    Returns the best alignment's steps on each path and its edit count.
    """
    prefix_len = 0
    for pos, source_pos in zip(path, source_path):
        if words[pos] != source[source_pos]:
            break
        prefix_len += 1
    best_score = prefix_len
    best = (prefix_len, prefix_len, 0)
    lookahead = slice(prefix_len, prefix_len + _SIGHT)
    if {words[pos] for pos in path[lookahead]}.isdisjoint(
        [source[pos] for pos in source_path[lookahead]]
    ):
        return best
    wavefront, edits = {0: prefix_len}, 0
    steps, source_steps = len(path), len(source_path)
    while wavefront:
        reach: dict[int, int] = {}
        for diagonal, pos in wavefront.items():
            limit = (
                steps if steps + diagonal < source_steps else source_steps - diagonal
            )
            if pos > limit:
                continue
            while (
                pos < limit and words[path[pos]] == source[source_path[pos + diagonal]]
            ):
                pos += 1
            score = pos + diagonal / 2 - (_EDIT_COST + 1) * edits
            if score >= best_score:
                best_score = score
                best = (pos, pos + diagonal, edits)
            if score > best_score - _DROP_OFF:
                _add_edit(reach, diagonal, pos)
        wavefront, edits = reach, edits + 1
    return best


def _add_edit(reach: dict[int, int], diagonal: int, pos: int) -> None:
    """Update ``reach`` with the positions one edit away from ``pos``. Diagonals must be passed in ascending order."""
    if reach.get(diagonal - 1, 0) <= pos:
        reach[diagonal - 1] = pos + 1
    if reach.get(diagonal, 0) <= pos:
        reach[diagonal] = pos + 1
    reach[diagonal + 1] = pos
