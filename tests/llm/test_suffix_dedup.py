import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_words,
    assign_random_ids,
    read_texts,
)
from wakeline.llm import queries
from wakeline.llm.suffix_array import build_suffix_arrays
from wakeline.llm.suffix_dedup import remove_repeated_strings
from wakeline.llm.texts import TextBuffer


def brute_force_dedup(texts: dict[int, str | None], window: int) -> dict[int, dict]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, content in enumerate(windows):
            if content in seen:
                removal_mask[start : start + window] = b"\1" * window
        seen.update(windows)
        result[doc_id] = {
            "n_bytes": len(data),
            "spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removal_mask)
            ],
            "kept_bytes": bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        }
    return result


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(strings):
    texts = TextBuffer(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for string, offset in zip(strings, texts.offsets)
        for start in sorted(range(len(string)), key=lambda start: string[start:])
    ]
    assert build_suffix_arrays(texts.data, texts.offsets).tolist() == expected


def test_query_matches_brute_force(spark, small_data):
    assert collect_by_id(queries.suffix_array_dedup(spark, small_data)) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept_bytes"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept_bytes"]).hexdigest(),
        }
        for doc_id, row in brute_force_dedup(read_texts(small_data), 50).items()
    }


def test_duplicate_requires_fifty_matching_bytes_in_a_single_earlier_document(spark):
    substring = "".join(map(chr, range(65, 115)))
    texts = {
        1: substring[:25],
        2: substring[25:],
        3: f"{substring} {substring}",
        4: f"({substring[1:]})",
        5: f"<{substring}{substring}>",
        6: substring,
    }
    deduplicated = {
        row.doc_id: row.kept_bytes.decode()
        for row in remove_repeated_strings(make_documents_df(spark, texts)).collect()
    }
    assert deduplicated == texts | {5: "<>", 6: ""}


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 400), (8, 100), (21, 1 << 20)]
)
def test_repetitive_and_heavily_duplicated_texts_match_brute_force(
    spark, many_tasks, window, shard_bytes
):
    rng = random.Random(window)
    base_words = random_words(1, 120)
    near_duplicates = [
        " ".join(apply_random_edits(base_words, seed, 2)) for seed in range(60)
    ]
    excerpts = [
        " ".join(
            random_words(100 + n, 5) + base_words[n : n + 25] + random_words(n % 3, 5)
        )
        for n in range(60)
    ]
    repetitive_texts = [
        "".join(rng.choices(["a" * 9, "ab" * 7, "é" * 5, "c"], k=25)) for _ in range(40)
    ]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            *excerpts,
            *repetitive_texts,
            *EDGE_CASE_TEXTS,
            *near_duplicates[:9],
        ]
    )
    assert collect_by_id(
        remove_repeated_strings(make_documents_df(spark, texts), window, shard_bytes)
    ) == brute_force_dedup(texts, window)
