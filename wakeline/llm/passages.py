"""Remove passages that are exact or near duplicates of text in an earlier document.

Every word n-gram is a seed, with n small enough that any passage must contain one. Each seed is joined to its
first occurrence in the corpus, so the number of pairs is linear rather than quadratic in the number of copies.
The seeds of each pair are chained in order, and each chain is aligned against the words of its source.

A first occurrence may be only a fragment, so seeds still not covered by a passage are then compared against
every earlier document that contains them. No retained span of text contains a passage.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import segment_ids, concat_ranges, rolling_hashes, find_runs
from wakeline.llm.chaining import Alignment, Match, align_chain, best_chains
from wakeline.llm.corpus import (
    checkpointed,
    select_id_and_text,
    deduplicate_by_id,
    total_text_bytes,
)
from wakeline.llm.passage_rules import PassageRules
from wakeline.llm.passage_sources import further_sources
from wakeline.llm.postings import match_by_document
from wakeline.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    iter_bounded_slices,
    byte_lengths,
)
from wakeline.operators.distribution import broadcast_if_small, skew_join
from wakeline.scratch import materialize

_RUN_SCHEMA = "doc_id BIGINT, position INT, first_doc BIGINT, first_position INT, seeds INT, repeats INT, low INT, high INT"
_PASSAGE_TYPE = pa.struct(
    {"source_id": pa.int64()} | dict.fromkeys(Alignment._fields, pa.int32())
)
_DOC_PASSAGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "passage": _PASSAGE_TYPE})
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "text": pa.string(),
    }
)

# Maps a seed to its sorted positions in a text.
_SeedIndex = Callable[[tuple], list[int]]


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller id.

    Returns ``doc_id, n_removed_words, passages, text``. Each passage is
    ``source_id, start, end, source_start, source_end, edits``, with zero-based, end-exclusive word offsets.

    Matching uses the original texts, so the first document containing a passage keeps it, and repeats within
    one document are preserved. Null texts become empty strings, rows are deduplicated by
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    with_passages = docs.join(_find_passages(docs, rules), "doc_id", "left")
    return with_passages.mapInArrow(_cut, from_arrow_schema(_CLEANED_SCHEMA))


@checkpointed
def _find_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Return ``doc_id, passages`` for documents with at least one repeated passage."""
    corpus_bytes = total_text_bytes(docs)
    seed_runs = match_by_document(
        docs,
        partial(_hash_seeds, rules.seed_words),
        corpus_bytes // 6,
        partial(_merge_seed_runs, rules),
        _RUN_SCHEMA,
    )
    runs_by_pair = seed_runs.where("first_doc < doc_id").groupBy(
        "doc_id", col("first_doc").alias("source_id")
    )
    candidate_pairs = runs_by_pair.agg(
        F.sum((col("seeds") + rules.seed_words - 1) * col("repeats")).alias("words")
    )
    candidate_pairs = materialize(
        candidate_pairs.where(col("words") >= rules.min_words).drop("words")
    )
    passages = _align_pairs(candidate_pairs, docs, rules)
    extra_pairs = further_sources(
        docs, seed_runs, _group_by_document(passages), rules, corpus_bytes
    )
    extra_pairs = materialize(
        extra_pairs.join(candidate_pairs, candidate_pairs.columns, "left_anti")
    )
    return _group_by_document(passages.union(_align_pairs(extra_pairs, docs, rules)))


def _group_by_document(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(collect_list("passage").alias("passages"))


def _hash_seeds(
    width: int, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = texts.words()
    counts = np.maximum(words.counts() - width + 1, 0)
    hashes = rolling_hashes(texts.hashes(words), width)
    return (
        segment_ids(counts),
        concat_ranges(0, counts),
        hashes[concat_ranges(words.offsets[:-1], counts)],
    )


def _merge_seed_runs(rules: PassageRules, seeds: pa.Table) -> pa.Table:
    """Merge consecutive seeds with consecutive first occurrences into runs, dropping those too sparse for a passage.

    Consecutive repeats of one seed form a single run, with their count in ``repeats``.
    ``low`` and ``high`` bound the words needed to search for a passage through the run.
    """
    doc_indices = (
        seeds["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    positions = (doc_indices.astype(np.int64) << 32) + seeds["position"].to_numpy()
    order = np.argsort(positions)
    positions = positions[order]
    lookbehind, lookahead = rules.reach_of_seeds(positions)
    cluster_sizes = np.zeros(len(positions), np.int32)
    for count, length in sorted(rules.longest_cores(rules.seed_words).items()):
        window_ends = positions[count - 1 :]
        cluster_sizes[: len(window_ends)][
            window_ends - positions[: len(window_ends)] <= length - rules.seed_words
        ] = count
    keep_mask = np.maximum.accumulate(
        cluster_sizes + np.arange(len(positions))
    ) > np.arange(len(positions))
    order, positions = order[keep_mask], positions[keep_mask]
    seed_cols = {name: seeds[name].to_numpy()[order] for name in seeds.column_names}
    first_docs = seed_cols["first_doc"]
    first_positions = seed_cols["first_position"]
    starts, counts = find_runs(
        positions - np.arange(len(positions)),
        first_docs,
        first_positions - seed_cols["position"],
    )
    repeat_starts, repeats = find_runs(
        positions[starts] - np.arange(len(starts)),
        first_docs[starts],
        first_positions[starts],
        counts,
    )
    run_cols = {
        "seeds": counts[repeat_starts].astype(np.int32),
        "repeats": repeats.astype(np.int32),
    }
    run_cols["low"] = np.minimum.reduceat(
        seed_cols["position"] - lookbehind[keep_mask], starts[repeat_starts]
    )
    run_cols["high"] = np.maximum.reduceat(
        seed_cols["position"] + lookahead[keep_mask], starts[repeat_starts]
    )
    return pa.table(
        {name: values[starts[repeat_starts]] for name, values in seed_cols.items()}
        | run_cols
    )


@checkpointed
def _align_pairs(pairs: DataFrame, docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Align the full texts of each ``doc_id, source_id`` pair and return one ``doc_id, passage`` row per passage."""

    def select_texts(join_key: str, text_col: str) -> DataFrame:
        return (
            docs.toDF(join_key, text_col)
            .join(broadcast_if_small(pairs.select(join_key)), join_key, "left_semi")
            .hint("merge")
        )

    with_sources = skew_join(pairs, select_texts("source_id", "source"), ["source_id"])
    text_pairs = skew_join(with_sources, select_texts("doc_id", "text"), ["doc_id"])
    return text_pairs.mapInArrow(
        partial(_align_texts, rules), from_arrow_schema(_DOC_PASSAGE_SCHEMA)
    )


def _align_texts(
    rules: PassageRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_bounded_slices(
            byte_lengths(batch["text"]) + byte_lengths(batch["source"]), SLICE_BYTES
        ):
            passage_rows = [
                {"doc_id": pair["doc_id"], "passage": (pair["source_id"], *passage)}
                for pair in batch[rows].to_pylist()
                for passage in _align(
                    pair["text"].encode().split(),
                    pair["source"].encode().split(),
                    rules,
                )
            ]
            yield pa.RecordBatch.from_pylist(passage_rows, _DOC_PASSAGE_SCHEMA)


def _align(words: list, source: list, rules: PassageRules) -> Iterator[Alignment]:
    """Yield the passages along the match chains of two texts, then those through any seeds still uncovered."""
    if words == source and len(words) >= rules.min_words:
        yield Alignment(0, len(words), 0, len(words), 0)
        return
    shared_words = set(words).intersection(source)
    is_shared = bytes(map(shared_words.__contains__, words))
    starts, ends = rules.stretches_of_words(np.frombuffer(is_shared, bool).nonzero()[0])
    if not len(starts):
        return
    coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        ends, minlength=len(words) + 1
    )
    is_candidate = (coverage_deltas.cumsum() > 0).tobytes()

    width = rules.seed_words
    index = _build_seed_index(source, rules.seed_words)
    is_covered = bytearray(len(words))
    for chain in best_chains(
        _find_exact_matches(words, source, index, is_shared, width)
    ):
        if not any(
            1 in is_candidate[start : start + length] for start, _, length in chain
        ):
            continue
        for passage in _merge_across_gaps(
            align_chain(words, source, chain, rules.max_gap), rules
        ):
            if (
                passage.end - passage.start >= rules.min_words
                and passage.identity() >= rules.min_identity
            ):
                is_covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                yield passage
    yield from _align_seeds(words, source, index, is_candidate, is_covered, rules)


def _build_seed_index(words: list, width: int) -> _SeedIndex:
    """Build a lazy seed-to-positions lookup. Near duplicates need few lookups, so only hashes are sorted up front."""
    hashes = np.fromiter(
        map(hash, zip(*(words[offset:] for offset in range(width)))), np.int64
    )
    order = hashes.argsort()
    hashes, order = memoryview(hashes[order]), memoryview(order)

    @cache
    def find_positions(seed: tuple) -> list[int]:
        key, seed_words = hash(seed), list(seed)
        positions = order[bisect_left(hashes, key) : bisect_right(hashes, key)]
        return [
            pos for pos in sorted(positions) if words[pos : pos + width] == seed_words
        ]

    return find_positions


def _align_seeds(
    words: list,
    source: list,
    index: _SeedIndex,
    is_candidate: bytes,
    is_covered: bytearray,
    rules: PassageRules,
) -> Iterator[Alignment]:
    """For each uncovered candidate seed, yield the passage through the first source hit that produces one.

    Whether a passage exists depends only on the local context, so a line repeated in both texts is tried once.
    """
    width = rules.seed_words
    context_radius = rules.core_words + rules.core_edits

    def make_context_key(text: list, seeds: range) -> tuple:
        return (
            min(seeds.start, context_radius),
            len(seeds),
            *text[
                max(seeds.start - context_radius, 0) : seeds.stop
                + width
                + context_radius
            ],
        )

    @cache
    def find_distinct_runs(seed: tuple) -> list[range]:
        positions = index(seed)
        breaks = [
            0,
            *(
                n
                for n in range(1, len(positions))
                if positions[n] != positions[n - 1] + 1
            ),
            len(positions),
        ]
        runs_by_context: dict[tuple, range] = {}
        for run in (
            range(positions[first], positions[end - 1] + 1)
            for first, end in pairwise(breaks)
        ):
            runs_by_context.setdefault(make_context_key(source, run), run)
        return list(runs_by_context.values())

    may_share_core = cache(partial(rules.may_hold_core, words, source))

    def iter_new_hits(
        seed: tuple, start: int, query_run: range, checked_until: int
    ) -> Iterator[int]:
        for source_run in find_distinct_runs(seed):
            is_first_checked = (
                0 < source_run.start <= checked_until + 1
                and source[source_run.start - 1] == words[start - 1]
            )
            num_skipped = (
                max(checked_until + 1 - source_run.start, 0)
                if checked_until >= 0 and seed[0] == words[start - 1]
                else 0
            )
            new_hits = [*source_run[is_first_checked:1], *source_run[1 + num_skipped :]]
            if new_hits and may_share_core(query_run, source_run):
                yield from new_hits

    # The seed at ``last_start`` was checked against its hits up to ``last_hit``, so their diagonals can be skipped.
    start, last_start, last_hit, query_run, failed_attempts = -1, -2, 0, range(0), set()
    while (gap := is_covered.find(0, start + 1)) >= 0:
        if (start := is_candidate.find(1, max(start + 1, gap - width + 1))) < 0:
            return
        seed = tuple(words[start : start + width])
        if 0 not in is_covered[start : start + width] or not index(seed):
            continue
        if start not in query_run:
            end = start + 1
            while tuple(words[end : end + width]) == seed:
                end += 1
            query_run = range(start, end)
            may_share_core.cache_clear()
        checked_until, last_start, last_hit = (
            last_hit if last_start == start - 1 else -1,
            start,
            len(source),
        )
        if not (hits := list(iter_new_hits(seed, start, query_run, checked_until))):
            continue
        if (
            attempt := (make_context_key(words, range(start, start + 1)), *hits)
        ) in failed_attempts:
            continue
        for pos in hits:
            if passage := rules.passage_through(
                words, source, Match(start, pos, width)
            ):
                is_covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                last_hit = pos
                yield passage
                break
        else:
            failed_attempts.add(attempt)


def _find_exact_matches(
    words: list, source: list, index: _SeedIndex, is_shared: bytes, width: int
) -> list[Match]:
    """Return sorted, non-overlapping matches to chain, using each seed's hit nearest the previous diagonal."""
    matches, end, diagonal, seed_mask = [], 0, 0, b"\1" * width
    while (start := is_shared.find(seed_mask, end)) >= 0:
        end = start + 1
        if hits := index(tuple(words[start : start + width])):
            insertion_point = bisect_left(hits, start + diagonal)
            shifts = [
                pos - start - diagonal
                for pos in hits[max(insertion_point - 1, 0) : insertion_point + 1]
            ]
            end, diagonal = start + width, diagonal + min(shifts, key=abs)
            limit = min(len(words), len(source) - diagonal)
            while end < limit and words[end] == source[end + diagonal]:
                end += 1
            matches.append(Match(start, start + diagonal, end - start))
    return matches


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unchanged = batch.filter(batch["passages"].is_null())
        batch = batch.filter(batch["passages"].is_valid())
        default_cols = {
            "n_removed_words": np.zeros(len(unchanged), np.int64),
            "passages": [[]] * len(unchanged),
        }
        yield pa.record_batch(
            {"doc_id": unchanged["doc_id"], "text": unchanged["text"]} | default_cols,
            _CLEANED_SCHEMA,
        )
        for rows in iter_bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
            cleaned = []
            for doc in batch[rows].to_pylist():
                passages = _drop_nested_passages(doc["passages"])
                text, num_removed = _strip_passages(doc["text"], passages)
                passage_rows = [
                    (source_id, *passage) for passage, source_id in passages
                ]
                cleaned.append(
                    {
                        "doc_id": doc["doc_id"],
                        "n_removed_words": num_removed,
                        "passages": passage_rows,
                        "text": text,
                    }
                )
            yield pa.RecordBatch.from_pylist(cleaned, _CLEANED_SCHEMA)


def _drop_nested_passages(rows: list[dict]) -> list[tuple[Alignment, int]]:
    """Return ``(passage, source_id)`` pairs in text order, dropping any passage contained in another."""
    candidates = [
        (Alignment(*fields), source_id) for source_id, *fields in map(dict.values, rows)
    ]
    passages = []
    for passage, source_id in sorted(
        candidates,
        key=lambda item: (item[0].start, -item[0].end, item[0].edits, item[::-1]),
    ):
        if not passages or passage.end > passages[-1][0].end:
            passages.append((passage, source_id))
    return passages


def _merge_across_gaps(
    segments: list[Alignment], rules: PassageRules
) -> list[Alignment]:
    """Merge aligned spans across gaps of at most ``max_gap`` edits while the result meets ``min_identity``."""
    merged = segments[:1]
    for gap, span in zip(segments[1::2], segments[2::2]):
        edits = merged[-1].edits + gap.edits + span.edits
        extended = merged[-1]._replace(
            end=span.end, source_end=span.source_end, edits=edits
        )
        if gap.edits <= rules.max_gap and extended.identity() >= rules.min_identity:
            merged[-1] = extended
        else:
            merged.append(span)
    return merged


def _strip_passages(
    text: str, passages: list[tuple[Alignment, int]]
) -> tuple[str, int]:
    """Remove the passages and their trailing whitespace. Return the text and the number of words removed."""
    texts = TextBuffer(pa.array([text]))
    word_starts = np.append(texts.words().starts, len(texts.data))
    keep_mask = np.ones(len(texts.data), dtype=bool)
    for passage, _ in passages:
        keep_mask[word_starts[passage.start] : word_starts[passage.end]] = False
    return texts.data[keep_mask].tobytes().decode(), int(
        (~keep_mask[word_starts[:-1]]).sum()
    )
