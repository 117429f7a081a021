"""Quality filters based on repetition coverage: the fraction of a text inside duplicate n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from wakeline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, segment_ids, mix64
from wakeline.llm.texts import (
    SLICE_BYTES,
    Spans,
    TextBuffer,
    iter_bounded_slices,
    byte_lengths,
)

SYMBOLS = b"#*$%&|<>"

# The paper's thresholds for the fraction of characters in duplicate n-grams, by n.
NGRAM_LIMITS = ((5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10))

# Window size, in words, used to compute ``n_repeat_words``.
_BASE_WINDOW = 3

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to be kept. ``max_ngram_coverage`` holds (n, maximum fraction) pairs.

    Up to ``free_chars`` repeated characters pass every coverage check, so a short text may repeat its header
    as a footer.
    """

    min_words: int = 50
    max_repeat_words_percent: int = 50
    max_line_coverage: float = 0.20
    max_ngram_coverage: tuple[tuple[int, float], ...] = NGRAM_LIMITS
    free_chars: int = 160


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id`` and the fields of ``build_quality_struct`` for each row, without a shuffle.

    Rows are evaluated independently, so null ids and duplicate rows pass through; other columns are ignored.
    """
    return docs.select(
        "doc_id", build_quality_struct(col("text"), rules).alias("quality")
    ).select("doc_id", "quality.*")


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the checks in ``build_quality_struct``, with all columns unchanged."""
    return docs.filter(build_quality_struct(col("text"), rules)["kept"])


def build_quality_struct(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Build a struct of quality metrics and flags. A null or empty text has all-zero metrics and too few words.

    - ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (characters in ``SYMBOLS``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in three-word windows that occur twice or more, first occurrences included.
    - ``line_coverage`` and ``ngram_<n>_coverage``: the fraction of ``word_chars`` inside previously seen lines
      or n-grams. First occurrences are excluded, so this is the redundant fraction of the text.
    - ``base_failed``: too few words or too many repeated words. ``kept``: all checks pass.
    """
    coverage_fields = [
        "line_coverage",
        *(f"ngram_{n}_coverage" for n, _ in rules.max_ngram_coverage),
    ]
    fields = [
        *(f"{name} BIGINT" for name in _COUNT_FIELDS),
        "base_failed BOOLEAN",
        "kept BOOLEAN",
    ]
    fields += [f"{name} DOUBLE" for name in coverage_fields]

    @arrow_udf(", ".join(fields))
    def compute_batch_metrics(column: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(byte_lengths(column), SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_metrics(TextBuffer(column[rows]), rules) for rows in slices]
        )

    return compute_batch_metrics(text.cast("string"))


def _compute_metrics(texts: TextBuffer, rules: QualityRules) -> pa.StructArray:
    words = texts.words()
    n_words = words.counts()
    char_offsets = lengths_to_offsets(texts.code_points(words))
    word_chars = np.diff(char_offsets[words.offsets])

    def sum_per_text(word_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(values)[np.searchsorted(word_indices, words.offsets)]
        )

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return sum_per_text(
            starts,
            _compute_incremental_coverage(char_offsets[starts], char_offsets[ends]),
        ) / np.maximum(word_chars, 1)

    repeats = _find_repeated_ngrams(
        texts, words, max([_BASE_WINDOW, *dict(rules.max_ngram_coverage)])
    )
    window_starts, _ = repeats[_BASE_WINDOW]
    n_repeat_words = sum_per_text(
        window_starts,
        _compute_incremental_coverage(window_starts, window_starts + _BASE_WINDOW),
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_words_percent * n_words
    )

    line_starts, line_ends = _find_duplicate_lines(texts, words)
    coverages = {"line_coverage": compute_coverage(line_starts, line_ends)}
    exempt_fraction = rules.free_chars / np.maximum(word_chars, 1)
    passes_checks = ~base_failed & (
        coverages["line_coverage"]
        <= np.maximum(rules.max_line_coverage, exempt_fraction)
    )
    for n, threshold in rules.max_ngram_coverage:
        starts, seen_before = repeats[n]
        coverages[f"ngram_{n}_coverage"] = coverage = compute_coverage(
            starts[seen_before], starts[seen_before] + n
        )
        passes_checks &= coverage <= np.maximum(threshold, exempt_fraction)

    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[texts.data]
    )
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_dup_lines": np.diff(np.searchsorted(line_starts, words.offsets)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": passes_checks,
    }
    return pa.record_batch(metrics | coverages).to_struct_array()


def _compute_incremental_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each span's length excluding overlap with earlier spans. Starts and ends must both be ascending."""
    return ends - np.maximum(starts, np.append(0, ends)[:-1])


def _find_repeated_ngrams(
    texts: TextBuffer, words: Spans, max_n: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each n to the start word indices of n-grams repeated within a text, and a mask of those seen before.

    The rolling hash is extended by one word for each n. Only a repeated n-gram can start a longer repeat.
    """
    word_hashes = texts.hashes(words)
    text_ids = segment_ids(words.counts())
    starts = np.arange(len(word_hashes))
    remaining_words = words.offsets[1:][text_ids] - starts
    hashes = mix64(text_ids + 1)
    repeats = {}
    for n in range(1, max_n + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        is_repeated, seen_before = _flag_duplicates(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        repeats[n] = starts, seen_before[is_repeated]
    return repeats


def _find_duplicate_lines(
    texts: TextBuffer, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = texts.lines()
    _, seen_before = _flag_duplicates(
        mix64(segment_ids(lines.counts()) + 1) * GOLDEN_GAMMA + texts.hashes(lines)
    )
    starts, ends = (
        np.searchsorted(words.starts, bounds[seen_before])
        for bounds in (lines.starts, lines.ends)
    )
    return starts[ends > starts], ends[ends > starts]


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and values already seen at an earlier index."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return (
        np.bincount(codes)[codes] > 1,
        codes <= np.maximum.accumulate(np.append(-1, codes))[:-1],
    )
