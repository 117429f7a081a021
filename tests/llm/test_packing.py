import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from wakeline.llm import packing, queries
from wakeline.llm.packing_plan import plan_packing


def reference_pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items one at a time using large-item matching followed by best-fit decreasing."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_items:
        bins.append([large_items.pop()])
        if candidate_items := [
            length for length in large_items if length + bins[-1][0] <= capacity
        ]:
            large_items.remove(candidate_items[-1])
            bins[-1].append(candidate_items[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from ``(sequence, offset, length)`` placements, asserting there are no gaps."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


@settings(max_examples=500, deadline=None)
@given(data=st.data(), capacity=st.integers(1, 30))
def test_histogram_plan_matches_reference_packing(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    plan = plan_packing(Counter(lengths), capacity)
    items = [(step, k) for step in plan for k in range(step.items)]
    assert sorted((s.length, s.first_rank + k) for s, k in items) == sorted(
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    )
    placements = [
        (
            s.first_bin + k // s.per_bin,
            s.first_offset + k % s.per_bin * s.length,
            s.length,
        )
        for s, k in items
    ]
    assert get_sequence_lengths(placements) == sorted(
        map(sum, reference_pack(lengths, capacity))
    )


def test_plan_stays_small_for_a_trillion_items():
    assert (
        len(
            plan_packing(
                {length: 10**9 + 7919 * length**2 for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_query_splits_checksums_and_packs_every_document(
    spark, many_tasks, small_data, encode
):
    rows = queries.best_fit_packing(spark, small_data).collect()
    expected = []
    for doc_id, text in read_texts(small_data).items():
        ids = np.array([*encode(text), 2], "<u4")
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        expected += [
            (doc_id, n, a, b - a, zlib.crc32(ids[a:b]))
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    expected_bins = reference_pack([row.length for row in rows], 1024)
    assert get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    ) == sorted(map(sum, expected_bins))


def test_assembled_sequences_preserve_all_tokens_of_every_row(
    spark, many_tasks, tokenizer, encode, monkeypatch
):
    monkeypatch.setattr(packing, "_REMEMBERED_PRE_TOKENS", 3)
    monkeypatch.setattr(packing, "_SLICE_BYTES", 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (50, " a" * 15),
        (51, " a" * 16),
        (52, " a" * 31),
    ]
    pieces = packing.tokenize_and_split(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer, capacity=16
    )
    actual = Counter()
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(pieces, capacity=16)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.length <= 16
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    expected = Counter()
    for doc_id, text in rows:
        ids = (*encode(text), 2)
        expected.update(
            (doc_id, ids[max(end - 16, 0) : end]) for end in range(len(ids), 0, -16)
        )
    assert actual == expected


def test_packing_is_idempotent(spark):
    pieces = spark.range(200).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length", "1 AS rank", "1 AS row"
    )
    packed_df = packing.pack_pieces(pieces, capacity=10)
    assert_same_rows(
        packing.pack_pieces(packed_df.repartition(5), capacity=10), packed_df
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, tokenizer):
    assert (
        packing.pack_pieces(
            packing.tokenize_and_split(make_documents_df(spark, []), tokenizer)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            spark.range(12).selectExpr("id AS doc_id", "0 AS piece", "id AS length"),
            capacity=10,
        )
