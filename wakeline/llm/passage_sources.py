"""Search every earlier document containing a seed for a passage that includes that seed.

A run of seeds is keyed by the position of its first occurrence, so runs that share a seed overlap there.
Runs are bucketed into cells by that position, each with its context: the hashes of the surrounding words.
Sources with identical contexts are deduplicated to the earliest, and skewed cells are split into tiles.
Consecutive repeats of one seed count as a single run. The filters drop only pairs that cannot share the
core of a passage.

Contexts of neighbouring runs overlap, so their total size can be several times that of the texts. They are
shuffled in passes. Each pass processes a subset of the tiles and frees its shuffle files before the next.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cached_property, partial, reduce
from itertools import compress, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    find_runs,
    mix64,
)
from wakeline.llm.chaining import Match
from wakeline.llm.corpus import checkpointed
from wakeline.llm.passage_rules import PassageRules
from wakeline.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    iter_bounded_slices,
    byte_lengths,
)
from wakeline.operators.distribution import broadcast_if_small, skew_join
from wakeline.scratch import materialize
from wakeline.tasks import whole_groups

BLOCK_RUNS = 8192
MIN_PASS_BYTES = 1 << 26

# The seeds of a cell are stored as a bitmask in a single integer.
_CELL_SEEDS = 62

# Up to ``_FEW`` sources are compared directly. More are prefiltered in growing batches of at most ``_SCREENED``.
_FEW, _SCREENED = 2, 1024

# If sources share at most this many distinct words with a query on average, count all shared words directly.
_COUNTED = 4

_CELL = ["first_doc", "cell"]
_PIECE = [*_CELL, "held", "seeds", "open", "position"]
_REACH = ["low", "high"]
_PAIRS = pa.schema({"doc_id": pa.int64(), "source_id": pa.int64()})
_CONTEXTS = pa.schema(
    dict.fromkeys(["doc_id", *_PIECE], pa.int64()) | {"context": pa.binary()}
)

_HALF = np.uint64(32)
_LOW_HALF = np.uint64(2**32 - 1)


class _SeedRun(NamedTuple):
    """A run of ``seeds`` consecutive seeds starting at ``position``.

    ``held`` is the bitmask of its seeds, relative to the start of the cell. ``open`` is the bitmask of its
    unresolved seeds, relative to ``position``.
    """

    doc_id: int
    held: int
    seeds: int
    open: int
    position: int
    context: bytes

    def words(self) -> np.ndarray:
        return np.frombuffer(self.context, np.uint32)

    def seeds_among(self, held: int) -> int:
        """Return the bitmask, relative to ``position``, of the seeds shared with another run in the cell."""
        if self.held.bit_count() == 1:
            return 2**self.seeds - 1 if self.held & held else 0
        return (self.held & held) // (self.held & -self.held)

    def places(self, seeds: int) -> range:
        """Return the positions from the first to the last seed in the ``seeds`` bitmask."""
        return range(
            self.position + (seeds & -seeds).bit_length() - 1,
            self.position + seeds.bit_length(),
        )


@checkpointed
def further_sources(
    docs: DataFrame,
    shared: DataFrame,
    found: DataFrame,
    rules: PassageRules,
    pass_bytes: int,
) -> DataFrame:
    """Return ``doc_id, source_id`` with a source, if any, for each ``shared`` seed outside the ``found`` passages.

    Each pass shuffles about ``pass_bytes``. The value does not affect the result.
    """
    runs = materialize(_pieces(shared, found, rules.seed_words))
    query_masks = (
        runs.where("open != 0").groupBy(*_CELL).agg(bit_or("asked").alias("asked"))
    )
    relevant_runs = skew_join(runs.drop("asked"), query_masks, _CELL).where(
        "(held & asked) != 0"
    )
    runs_by_doc = relevant_runs.groupBy("doc_id").agg(
        collect_list(struct(*_PIECE, *_REACH)).alias("pieces")
    )
    with_texts = docs.join(runs_by_doc.hint("merge"), "doc_id")
    contexts = materialize(
        with_texts.mapInArrow(
            partial(_extract_contexts, rules), from_arrow_schema(_CONTEXTS)
        )
    )

    def count_blocks(rows: Column) -> Column:
        return ceil(rows / BLOCK_RUNS)

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), count_col)

    def explode_blocks(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    is_unresolved = col("open") != 0
    block_counts = count_blocks(F.count("*")).alias("blocks"), count_blocks(
        count_if(is_unresolved)
    ).alias("query_blocks")
    skewed_cells = broadcast_if_small(
        materialize(contexts.groupBy(*_CELL).agg(*block_counts).where("blocks > 1"))
    )
    skewed_runs = materialize(skew_join(contexts, skewed_cells, _CELL))
    by_context = skewed_runs.groupBy(
        *_CELL, "blocks", "query_blocks", "held", "seeds", "position", "context"
    )
    sources = by_context.agg(F.min("doc_id").alias("doc_id")).withColumns(
        {"open": lit(0), "is_holder": lit(True)}
    )
    sources = sources.withColumn("block", assign_block("blocks")).withColumn(
        "query_block", explode_blocks("query_blocks")
    )
    queries = skewed_runs.where(is_unresolved).withColumn("is_holder", lit(False))
    queries = queries.withColumn("block", explode_blocks("blocks")).withColumn(
        "query_block", assign_block("query_blocks")
    )
    single_tile_cols = {"is_holder": lit(True), "block": lit(0), "query_block": lit(0)}
    tiles = skew_join(contexts, skewed_cells, _CELL, "left_anti").withColumns(
        single_tile_cols
    )
    tiles = tiles.unionByName(
        sources.unionByName(queries).drop("blocks", "query_blocks")
    )
    key = [*_CELL, "block", "query_block"]
    context_bytes = contexts.count() * 2 * rules.core_words * np.uint32().nbytes
    num_passes = max(math.ceil(context_bytes / max(pass_bytes, MIN_PASS_BYTES)), 1)

    def run_pass(pass_index: int) -> DataFrame:
        pass_tiles = tiles.where(pmod(xxhash64(*key), num_passes) == pass_index)
        pass_tiles = pass_tiles.repartition(*key).sortWithinPartitions(
            *key, "doc_id", "position", "context", "held", "seeds"
        )
        return materialize(
            pass_tiles.mapInArrow(
                partial(_search_tiles, rules, key), from_arrow_schema(_PAIRS)
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(num_passes))).distinct()


def _pieces(shared: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """Split runs to fit in cells. ``asked`` is the bitmask of unresolved seeds, relative to the cell's start."""

    def shift_left(value: Column, num_bits: Column) -> Column:
        return call_function("shiftleft", value.cast("long"), num_bits.cast("int"))

    def clear_covered_seeds(seeds: Column, passage: Column) -> Column:
        bounds = passage["start"] - col("position"), passage["end"] - width + 1 - col(
            "position"
        )
        low, high = (
            shift_left(lit(1), least(greatest(bound, lit(0)), lit(_CELL_SEEDS)))
            for bound in bounds
        )
        return seeds.bitwiseAND(bitwise_not(greatest(high - low, lit(0))))

    def to_cell_mask(seeds: Column) -> Column:
        return shift_left(
            when(is_repeated, least(seeds, lit(1))).otherwise(seeds),
            col("first") % _CELL_SEEDS,
        )

    is_repeated = col("repeats") > 1
    length = col("seeds") * col("repeats")
    cell_offset = when(is_repeated, 0).otherwise(col("first_position") % _CELL_SEEDS)
    run_offset = greatest("border", lit(0))
    split_cols = {
        "position": col("position") + run_offset,
        "first": col("first_position") + when(is_repeated, 0).otherwise(run_offset),
        "seeds": least(col("border") + _CELL_SEEDS, length) - run_offset,
    }
    full_mask = shift_left(lit(1), col("seeds")) - 1
    uncovered_mask = coalesce(
        aggregate("passages", full_mask, clear_covered_seeds), full_mask
    )
    return (
        shared.join(found, "doc_id", "left")
        .withColumn(
            "border", explode(sequence(-cell_offset, length - 1, lit(_CELL_SEEDS)))
        )
        .withColumns(split_cols)
        .withColumn("cell", expr(f"`first` DIV {_CELL_SEEDS}"))
        .withColumn(
            "open", when(col("first_doc") < col("doc_id"), uncovered_mask).otherwise(0)
        )
        .withColumns(
            {"held": to_cell_mask(full_mask), "asked": to_cell_mask(col("open"))}
        )
        .select("doc_id", *_PIECE, *_REACH, "asked")
    )


def _extract_contexts(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Attach the hashes of all words a core through each run can span, making ``position`` relative to them."""
    for batch in batches:
        for rows in iter_bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
            texts, runs = TextBuffer(batch["text"][rows]), batch["pieces"][rows]
            words = texts.words()
            doc_indices = segment_ids(runs.value_lengths().to_numpy())
            *columns, low, high = (
                column.to_numpy().astype(np.int64)
                for column in runs.flatten().flatten()
            )
            run_cols = dict(zip(_PIECE, columns))
            low = np.maximum(low, 0)
            high = np.minimum(high, words.counts()[doc_indices])
            starts = np.maximum(run_cols["position"] + 1 - rules.core_words, low)
            lengths = (
                np.minimum(
                    run_cols["position"] + run_cols["seeds"] + rules.core_words, high
                )
                - starts
            )
            hashes = texts.hashes(words).astype(np.uint32)[
                concat_ranges(words.offsets[doc_indices] + starts, lengths)
            ]
            run_cols |= {
                "position": run_cols["position"] - starts,
                "context": as_binary(hashes, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows].take(doc_indices)} | run_cols,
                _CONTEXTS,
            )


def _search_tiles(
    rules: PassageRules, key: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_groups(batches, key):
        offsets, pairs = np.append(starts, len(rows)), set()
        for tiles in iter_bounded_slices(
            np.add.reduceat(byte_lengths(rows["context"]), starts), SLICE_BYTES
        ):
            bounds = offsets[tiles.start : tiles.stop + 1]
            candidates = bounds[0] + _find_candidate_queries(
                rows[bounds[0] : bounds[-1]], np.diff(bounds), rules
            )
            tile_ids = bounds.searchsorted(candidates, "right") - 1
            for first, count in zip(*find_runs(tile_ids)):
                start, end = bounds[tile_ids[first] : tile_ids[first] + 2]
                pairs.update(
                    _search_tile(
                        rows[start:end],
                        candidates[first : first + count] - start,
                        rules,
                    )
                )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_PAIRS.names, pair)) for pair in pairs], _PAIRS
        )


def _find_candidate_queries(
    rows: pa.Table, tile_sizes: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return indices of rows sharing enough shorter n-grams near unresolved seeds with earlier documents in the tile."""
    width = max(rules.seed_words - 1, 1)
    lengths = byte_lengths(rows["context"]) // 4
    words = np.frombuffer(b"".join(rows["context"].to_pylist()), np.uint32)
    tile_ids = segment_ids(tile_sizes)
    row_ids = segment_ids(lengths)
    hashes = (
        rolling_hashes(words + mix64(tile_ids).repeat(lengths), width) * GOLDEN_GAMMA
    )
    packed = np.sort(hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64))
    positions = (packed & _LOW_HALF).astype(np.int64)
    group_starts, counts = find_runs(packed >> _HALF)
    first_positions = np.empty_like(positions)
    first_positions[positions] = positions[group_starts].repeat(counts)

    offsets, (group_starts, counts) = lengths_to_offsets(lengths), find_runs(
        tile_ids, rows["doc_id"].to_numpy()
    )
    limits = np.where(
        rows["open"].to_numpy() != 0, offsets[group_starts].repeat(counts), 0
    )
    positions = np.flatnonzero(
        first_positions < limits.repeat(lengths)[: len(first_positions)]
    )

    # Pad the rows apart. A span that still crosses into the next row only adds false positives.
    padded_offsets = offsets[:-1] + 2 * lengths.max() * np.arange(len(rows))
    starts, ends = rules.stretches_of_runs(
        positions + (padded_offsets - offsets[:-1])[row_ids[positions]], width
    )
    seed_starts = padded_offsets + rows["position"].to_numpy()
    is_candidate = _overlaps_any(
        starts,
        ends,
        seed_starts,
        seed_starts + rows["seeds"].to_numpy() + rules.seed_words - 1,
    )
    return np.flatnonzero(is_candidate & (limits > 0))


def _overlaps_any(
    starts: np.ndarray, ends: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return whether each ``[low, high)`` range overlaps any ``[start, end)`` span. ``ends`` must be sorted."""
    return np.sort(starts).searchsorted(highs) > ends.searchsorted(lows, "right")


def _search_tile(
    tile: pa.Table, query_indices: np.ndarray, rules: PassageRules
) -> Iterator[tuple[int, int]]:
    """Compare each query with earlier sources until passages cover its unresolved seeds or no sources remain."""
    runs = list(
        map(_SeedRun, *(tile[name].to_numpy().tolist() for name in _SeedRun._fields))
    )
    earliest_runs: dict[tuple, _SeedRun] = {}
    for run in compress(runs, tile["is_holder"].to_numpy()):
        earliest_runs.setdefault((run.held, run.seeds, run.position, run.context), run)
    source_index = _SourceIndex(list(earliest_runs.values()), rules)
    for query in map(runs.__getitem__, query_indices):
        unresolved = query.open
        for candidate in source_index.candidates(query):
            if resolved := _seeds_in_passages(
                query, unresolved & query.seeds_among(candidate.held), candidate, rules
            ):
                yield query.doc_id, candidate.doc_id
                if not (unresolved := unresolved & ~resolved):
                    break


def _seeds_in_passages(
    query: _SeedRun, asked: int, candidate: _SeedRun, rules: PassageRules
) -> int:
    """Return the bitmask of query seeds covered by an exact match with ``candidate``.

    A match must start at one of the ``asked`` seeds and lie in a passage.
    """
    if not asked:
        return 0
    words = query.words().tolist()
    source = candidate.words().tolist()
    width = rules.seed_words
    starts = query.places(asked)
    source_positions = candidate.places(candidate.seeds_among(query.held))
    if not rules.may_hold_core(words, source, starts, source_positions):
        return 0
    resolved, seen_diagonals = 0, set()
    for start in starts:
        if not (asked & ~resolved) >> (start - query.position) & 1:
            seen_diagonals.clear()
            continue
        seed = words[start : start + width]
        hits = [
            pos
            for pos in source_positions
            if pos - start not in seen_diagonals and source[pos : pos + width] == seed
        ]
        seen_diagonals.update(pos - start for pos in hits)
        if match := _find_match_in_passage(words, source, start, hits, rules):
            resolved |= (2 ** (match.length - width + 1) - 1) << (
                start - query.position
            )
            seen_diagonals.clear()
    return resolved


def _find_match_in_passage(
    words: list, source: list, start: int, hits: list[int], rules: PassageRules
) -> Match | None:
    """Extend seed hits to exact matches and return one inside a passage, if any. Align only if none is verbatim."""
    matches = []
    for pos in hits:
        matches.append(
            Match(
                start, pos, sum(takewhile(bool, map(eq, words[start:], source[pos:])))
            )
        )
        if rules.is_verbatim(words, source, matches[-1]):
            return matches[-1]
    return next(
        (match for match in matches if rules.passage_through(words, source, match)),
        None,
    )


class _SourceIndex:
    """The source runs of a tile in document order, with an inverted index of their context words."""

    def __init__(self, runs: list[_SeedRun], rules: PassageRules):
        self._pieces, self._rules = runs, rules
        self._doc_ids = [run.doc_id for run in runs]
        self._held = np.array([run.held for run in runs], np.int64)

    def candidates(self, query: _SeedRun) -> Iterator[_SeedRun]:
        """Yield, in order, the earlier sources that share enough words around the query's unresolved seeds."""
        num_earlier = bisect_left(self._doc_ids, query.doc_id)
        if num_earlier <= _FEW:
            yield from self._pieces[:num_earlier]
            return
        unique_words, word_ids, query_freqs = np.unique(
            query.words(), return_inverse=True, return_counts=True
        )
        keys, (index, source_freqs) = (
            unique_words.astype(np.uint64) << _HALF,
            self._index,
        )
        starts = index.searchsorted(keys)
        counts = index.searchsorted(keys | np.uint64(num_earlier)) - starts

        if counts.sum() <= _COUNTED * num_earlier + _SCREENED:
            postings = concat_ranges(starts, counts)
            overlap = np.minimum(source_freqs[postings], query_freqs.repeat(counts))
            is_candidate = (
                np.bincount(index[postings].astype(np.uint32), overlap, num_earlier)
                >= self._rules.equal_words
            )
        else:
            # If the words above a frequency threshold cannot form a passage, a source must contain a rarer word.
            thresholds = 2 ** np.arange(num_earlier.bit_length() + 1) - 1
            is_rare = (
                counts
                <= thresholds[
                    self._suffice(
                        counts[word_ids] > thresholds[:, None], query
                    ).argmin()
                ]
            )
            is_candidate = np.zeros(num_earlier, bool)
            is_candidate[
                index[concat_ranges(starts[is_rare], counts[is_rare])] & _LOW_HALF
            ] = True
        rows = np.flatnonzero(
            is_candidate & (self._held[:num_earlier] & query.held != 0)
        ).astype(np.uint64)
        batch_size = 8 * _FEW
        while len(rows):
            batch = rows[:batch_size]
            rows = rows[batch_size:]
            batch_size = min(4 * batch_size, _SCREENED)
            lookup_keys = keys[:, None] | batch
            positions = np.minimum(index.searchsorted(lookup_keys), len(index) - 1)
            overlap = np.minimum(source_freqs[positions], query_freqs[:, None]) * (
                index[positions] == lookup_keys
            )
            if len(
                eligible := np.flatnonzero(overlap.sum(0) >= self._rules.equal_words)
            ):
                eligible = eligible[
                    self._suffice((overlap[:, eligible] > 0)[word_ids].T, query)
                ]
                yield from map(self._pieces.__getitem__, batch[eligible].tolist())

    def _suffice(self, word_masks: np.ndarray, query: _SeedRun) -> np.ndarray:
        """Return whether the query words selected by each mask can form a passage through an unresolved seed."""
        stride = int(word_masks.shape[1] / self._rules.min_identity + 1) * 2
        rows, positions = word_masks.nonzero()
        starts, ends = self._rules.stretches_of_words(rows * stride + positions)
        row_offsets = stride * np.arange(len(word_masks))
        seed_range = query.places(query.open)
        return _overlaps_any(
            starts, ends, row_offsets + seed_range.start, row_offsets + seed_range.stop
        )

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted unique keys (word hash in the high 32 bits, source row in the low) and their term frequencies."""
        words = np.frombuffer(b"".join(run.context for run in self._pieces), np.uint32)
        rows = segment_ids(np.array([len(run.context) // 4 for run in self._pieces]))
        index = np.sort(words.astype(np.uint64) << _HALF | rows.astype(np.uint64))
        starts, freqs = find_runs(index)
        return index[starts], freqs
