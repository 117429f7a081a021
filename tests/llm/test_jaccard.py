from collections import Counter
from itertools import combinations

import numpy as np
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
from wakeline.llm.divide_skip import InvertedIndex
from wakeline.llm.jaccard import (
    Similarity,
    count_links,
    near_duplicate_groups,
    similar_pairs,
)
from wakeline.scratch import materialize


def build_shingle_sets(
    texts: dict[int, str | None], width: int
) -> dict[int, frozenset]:
    words_by_id = {
        doc_id: (text or "").encode().lower().split()
        for doc_id, text in sorted(texts.items())
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def brute_force_links(
    sets: dict[int, frozenset], min_percent: int
) -> dict[tuple[int, int], int]:
    overlaps = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)}
    return {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n and 100 * n >= min_percent * len(sets[a] | sets[b])
    }


def brute_force_groups(
    texts: dict[int, str | None], similarity: Similarity
) -> dict[int, dict]:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    components = {doc_id: {doc_id} for doc_id in sets}
    representatives = {}
    for a, b in brute_force_links(sets, similarity.min_percent):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: {
            "n_shingles": len(shingles),
            "component_id": min(components[doc_id]),
            "representative_id": (
                representatives.setdefault(shingles, doc_id) if shingles else doc_id
            ),
        }
        for doc_id, shingles in sets.items()
    }


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus with near duplicates on both sides of the threshold, a long chain, a shared passage and exact duplicates."""
    base_words = random_words(1, 100)
    chain_words = random_words(2, 200)
    near_duplicates = [
        " ".join(apply_random_edits(base_words, seed, 1 + seed % 4))
        for seed in range(70)
    ]
    chain = [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 3)]
    with_passage = [
        " ".join(base_words[:60] + random_words(seed, seed % 12))
        for seed in range(100, 140)
    ]
    return assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *near_duplicates,
            *chain,
            *with_passage,
            *EDGE_CASE_TEXTS,
            near_duplicates[0].upper(),
        ]
    )


@settings(max_examples=400, deadline=None)
@given(
    sets=st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=1, max_size=25),
    query=st.sets(st.integers(0, 17), min_size=1),
    required=st.integers(1, 10),
    unwanted=st.sets(st.integers(0, 24), max_size=8),
)
def test_search_finds_exactly_the_sets_with_the_required_overlap(
    sets, query, required, unwanted
):
    index = InvertedIndex(
        np.array([n for tokens in sets for n in tokens], np.uint64),
        np.array(list(map(len, sets))),
    )

    def get_next_candidate(start: int) -> int:
        return min(set(range(start, len(sets))) - unwanted, default=len(sets))

    assert list(
        index.search(np.array(sorted(query), np.uint64), required, get_next_candidate)
    ) == [
        (n, len(tokens & query))
        for n, tokens in enumerate(sets)
        if len(tokens & query) >= required and n not in unwanted
    ]


def test_query_matches_brute_force(spark, small_data):
    texts = read_texts(small_data)
    link_counts = Counter(
        doc_id
        for pair in brute_force_links(build_shingle_sets(texts, 3), 90)
        for doc_id in pair
    )
    expected = {
        i: row | {"n_links": link_counts[i]}
        for i, row in brute_force_groups(texts, Similarity(3, 90)).items()
    }
    assert (
        link_counts
        and collect_by_id(queries.jaccard_join(spark, small_data)) == expected
    )


@pytest.mark.parametrize(
    ("similarity", "block_documents"), [(Similarity(3, 90), 4), (Similarity(), 16)]
)
def test_groups_that_span_many_blocks_match_brute_force(
    spark, many_tasks, similarity, block_documents
):
    texts = make_near_duplicate_corpus()
    groups = near_duplicate_groups(
        make_documents_df(spark, texts), similarity, block_documents
    )
    assert collect_by_id(groups) == brute_force_groups(texts, similarity)


def test_similar_pairs_returns_all_representative_links_with_inclusive_threshold(spark):
    words = random_words(9, 13)
    texts = make_near_duplicate_corpus() | {
        1: " ".join(words[:11]),
        2: " ".join(words[:12]),
        3: " ".join(words[:10]),
    }
    groups = brute_force_groups(texts, Similarity(3, 90))
    sets = build_shingle_sets(
        {i: text for i, text in texts.items() if groups[i]["representative_id"] == i}, 3
    )
    pairs = similar_pairs(
        make_documents_df(spark, texts), Similarity(3, 90), block_documents=10
    ).collect()
    assert sorted(((row.a, row.b), row.overlap) for row in pairs) == sorted(
        brute_force_links(sets, 90).items()
    )
    assert [tuple(row) for row in pairs if row.a in (1, 2, 3)] == [(1, 2, 9, 0.9)]


def test_link_counts_include_duplicates_and_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    texts |= dict(enumerate(list(texts.values())[::3]))
    link_counts = Counter(
        doc_id
        for pair in brute_force_links(build_shingle_sets(texts, 5), 80)
        for doc_id in pair
    )
    expected = {
        doc_id: row | {"n_links": link_counts[doc_id]}
        for doc_id, row in brute_force_groups(texts, Similarity()).items()
    }
    assert (
        collect_by_id(count_links(make_documents_df(spark, texts), block_documents=32))
        == expected
    )


def test_counts_near_duplicate_links_without_materializing_pairs(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("wakeline.llm.jaccard.materialize", materialize_and_count)
    texts = {
        doc_id: " ".join([*random_words(1, 60), f"ending{doc_id % 290}"])
        for doc_id in range(300)
    }
    result = collect_by_id(
        count_links(make_documents_df(spark, texts), Similarity(3, 90))
    )
    assert {
        i: (row["component_id"], row["n_links"]) for i, row in result.items()
    } == dict.fromkeys(texts, (0, 299))
    assert max(row_counts) <= 3 * len(texts)
