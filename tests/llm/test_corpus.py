"""Tests for logic shared by all operators: hashing, the fingerprint join, and null and duplicate handling."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    split_into_words,
)
from wakeline.llm import postings
from wakeline.llm.arrays import (
    minimizers,
    lengths_to_offsets,
    segment_ids,
    rolling_hashes,
    mix64,
)
from wakeline.llm.corpus import deduplicate_by_id
from wakeline.llm.exact_dedup import exact_duplicates
from wakeline.llm.jaccard import count_links, near_duplicate_groups
from wakeline.llm.passages import remove_repeated_passages
from wakeline.llm.suffix_dedup import remove_repeated_strings
from wakeline.llm.texts import TextBuffer
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.tokenizer import TokenizerFile

DIRTY_ROWS = [
    (1, "same"),
    (1, "same"),
    (2, None),
    (2, "b"),
    (2, "a"),
    (3, None),
    (3, None),
    (None, "same"),
    (4, ""),
]


def count_default_tokens(docs):
    return count_tokens(docs, TokenizerFile.read())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a", "é", "\0", "abcdefgh", " ", "\n", "\x1f"])
        ).map("".join)
    )
)
def test_splits_words_and_hashes_match_iff_words_are_equal(raw_texts):
    buffer = TextBuffer(pa.array([None, *raw_texts], pa.string())[1:])
    words = buffer.words()
    expected = [word for text in raw_texts for word in split_into_words(text)]
    assert words.counts().tolist() == [
        len(split_into_words(text)) for text in raw_texts
    ]
    assert buffer.code_points(words).tolist() == list(map(len, expected))
    hashes = buffer.hashes(words).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 2), max_size=25), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(0, 4),
)
def test_equal_windows_share_a_minimizer_offset(sequences, seed_length, slack):
    values = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, sequences))))
    minimizer_positions = set(
        minimizers(
            mix64(rolling_hashes(mix64(values), seed_length)),
            offsets,
            seed_length,
            seed_length + slack,
        )
    )
    shared_offsets = defaultdict(lambda: set(range(slack + 1)))
    for seq_start, seq_end in zip(offsets, offsets[1:]):
        for start in range(seq_start, seq_end - seed_length - slack + 1):
            shared_offsets[tuple(values[start : start + seed_length + slack])] &= {
                pos - start for pos in minimizer_positions
            }
    assert all(shared_offsets.values())


def test_fingerprint_join_matches_reference_for_packed_and_skewed_postings(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(postings, "POSTINGS_IN_MEMORY", 100)

    def fingerprint_words(buffer):
        words = buffer.words()
        rows = segment_ids(words.counts())
        return rows, np.arange(len(rows)) - words.offsets[rows], buffer.hashes(words)

    texts = {
        200
        - n: f"own{n} own{n} own{n} hot w{n % 90} {'burst' if n < 9 or n == 199 else ''}"
        for n in range(200)
    }
    postings_by_word = defaultdict(list)
    for doc_id in sorted(texts):
        for position, word in enumerate(split_into_words(texts[doc_id])):
            postings_by_word[word].append((doc_id, position))
    expected = [
        (*posting, len(group), *group[0])
        for group in postings_by_word.values()
        if group[0][0] != group[-1][0]
        for posting in group
    ]
    matches_df = postings.match_fingerprints(
        make_documents_df(spark, texts), fingerprint_words, 0.2, lambda shared: shared
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected)


def test_deduplicate_by_id_keeps_one_document_per_id(spark):
    docs = with_conflicting_columns(make_documents_df(spark, DIRTY_ROWS))
    deduplicated_df = deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "same"),
        (2, "b"),
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicate_groups,
        count_links,
        remove_repeated_passages,
        remove_repeated_strings,
        count_default_tokens,
    ],
)
def test_operators_return_one_row_per_id_and_handle_empty_input(spark, operator):
    result = operator(with_conflicting_columns(make_documents_df(spark, DIRTY_ROWS)))
    assert collect_by_id(result).keys() == {1, 2, 3, 4}
    empty_result = operator(make_documents_df(spark, []))
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes
