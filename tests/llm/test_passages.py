from itertools import combinations, groupby, pairwise, product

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
    read_texts,
    split_into_words,
)
from wakeline.llm import chaining, passage_sources, queries
from wakeline.llm.chaining import (
    GAP_COST,
    Match,
    best_chains,
    best_passage,
    edit_distance,
)
from wakeline.llm.passage_rules import PassageRules
from wakeline.llm.passages import _align, remove_repeated_passages
from wakeline.scratch import materialize


def score_chain(chain: list[Match]) -> float:
    gaps = [
        (b.start - a.start - a.length, b.source_start - a.source_start - a.length)
        for a, b in pairwise(chain)
    ]
    if any(min(gap) < 0 for gap in gaps):
        return float("-inf")
    return sum(match.length for match in chain) - GAP_COST * sum(map(sum, gaps))


def assert_valid_passages(
    result: dict[int, dict], texts: dict[int, str | None]
) -> None:
    """Assert that each passage is within its reported edit distance of its source and nothing else was removed."""
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        words, removed = split_into_words(texts[doc_id]), set()
        for source_id, start, end, source_start, source_end, edits in map(
            dict.values, row["passages"]
        ):
            passage = words[start:end]
            source_passage = split_into_words(texts[source_id])[source_start:source_end]
            assert (
                source_id < doc_id
                and len(passage) >= 40
                and edits <= 0.2 * max(len(passage), len(source_passage))
            )
            assert (
                passage == source_passage
                or edit_distance(passage, source_passage) <= edits
            )
            removed.update(range(start, end))
        assert row["n_removed_words"] == len(removed)
        assert split_into_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row["text"] == (texts[doc_id] or "")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 120), st.integers(1, 12)),
        min_size=1,
        max_size=8,
    )
)
def test_first_chain_has_highest_score_of_all_subsets(match_specs):
    matches, end = [], 0
    for gap, source_start, length in match_specs:
        matches.append(Match(end + gap, source_start, length))
        end += gap + length
    chains = best_chains(matches)
    assert score_chain(chains[0]) == max(
        score_chain(c)
        for n in range(len(matches))
        for c in combinations(matches, n + 1)
    )
    assert sorted(match for chain in chains for match in chain) == matches


@pytest.mark.parametrize(
    ("first", "second", "edits"),
    [("", "ab", 2), ("kitten", "sitting", 3), ("abc", "abc", 0)],
)
def test_edit_distance(first, second, edits):
    assert edit_distance(first, second) == edit_distance(second, first) == edits


def test_removes_injected_passages_and_preserves_clean_documents(spark, many_tasks):
    passage = random_words(1, 120)
    other_passage = random_words(2, 60)
    fragmented = random_words(3, 51)
    edited_passage = [
        f"x{pos}" if pos % 10 == 5 else word for pos, word in enumerate(passage)
    ]
    injected = {
        20: (passage, 120),
        21: (passage[30:81], 51),
        22: (edited_passage, 120),
        23: (passage[:60] + random_words(4, 15) + passage[60:], 135),
        24: (passage[:40] + passage[55:], 105),
        25: (other_passage + random_words(5, 70) + passage, 180),
        26: (passage + random_words(6, 70) + passage, 240),
        27: (passage[:39], 0),
        28: (passage[::-1], 0),
        29: (random_words(7, 60) * 2, 0),
        # Every short seed in documents 33 and 34 first occurs in one of the three fragments (30-32).
        30: (fragmented[:30], 0),
        31: (fragmented[10:40], 0),
        32: (fragmented[20:], 0),
        33: (fragmented, 0),
        34: (fragmented, 51),
    } | {100 + n: (other_passage, 60) for n in range(150)}
    texts = {
        i: " ".join(random_words(1000 + i, 30) + words + random_words(2000 + i, 30))
        for i, (words, _) in injected.items()
    }
    texts |= {
        15: "\n".join(passage + other_passage),
        16: " ".join(apply_random_edits(passage, 1, 6)),
        **dict(enumerate(EDGE_CASE_TEXTS)),
    }
    result = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert_valid_passages(result, texts)
    assert {i: result[i]["n_removed_words"] for i in injected} == {
        i: n_removed for i, (_, n_removed) in injected.items()
    }
    assert result[22]["passages"] == [
        {
            "source_id": 15,
            "start": 30,
            "end": 150,
            "source_start": 0,
            "source_end": 120,
            "edits": 12,
        }
    ]
    assert result[15]["n_removed_words"] == 0 and result[16]["n_removed_words"] >= 110


def test_query_removes_all_50_grams_seen_in_earlier_documents(spark, small_data):
    texts, seen = read_texts(small_data), set()
    result = collect_by_id(queries.substring_dedup(spark, small_data))
    assert_valid_passages(result, texts)

    def get_50_grams(text: str) -> set[tuple]:
        words = split_into_words(text)
        return {tuple(words[start : start + 50]) for start in range(len(words) - 49)}

    for doc_id in sorted(texts):
        assert not seen & get_50_grams(result[doc_id]["text"])
        seen |= get_50_grams(texts[doc_id])
    assert any(row["passages"] for row in result.values())


def replace_periodically(words: list[str], period: int, offsets: set[int]) -> list[str]:
    """Apply synthetic edits by replacing the words at the given offsets within each period."""
    return [
        f"x{pos}" if pos % period in offsets else word for pos, word in enumerate(words)
    ]


def get_removed_positions(spark, corpus: dict[int, list[str]]) -> dict[int, set[int]]:
    texts = {doc_id: " ".join(words) for doc_id, words in corpus.items()}
    result = collect_by_id(remove_repeated_passages(make_documents_df(spark, texts)))
    assert_valid_passages(result, texts)
    return {
        i: {
            pos
            for passage in row["passages"]
            for pos in range(passage["start"], passage["end"])
        }
        for i, row in result.items()
    }


def test_removes_verbatim_passage_inside_loosely_similar_text(spark):
    before = random_words(1, 100)
    passage = random_words(2, 55)
    after = random_words(3, 100)
    edited_copy = (
        replace_periodically(before, 10, {2, 5, 8})
        + passage
        + replace_periodically(after, 10, {2, 5, 8})
    )
    assert get_removed_positions(spark, {1: before + passage + after, 2: edited_copy})[
        2
    ] >= set(range(100, 155))


def test_removes_densely_edited_copies_entirely(spark):
    corpus = {}
    for n, (length, period) in enumerate([(40, 5), (55, 7), (600, 6), (600, 5)]):
        corpus |= {
            n: random_words(n, length),
            10 + n: replace_periodically(random_words(n, length), period, {2}),
        }
    corpus |= {
        5: random_words(5, 660),
        15: random_words(5, 660)[:60]
        + replace_periodically(random_words(5, 660)[60:], 6, {2}),
    }
    expected = {
        i: set(range(len(words) if i >= 10 else 0)) for i, words in corpus.items()
    }
    assert get_removed_positions(spark, corpus) == expected


def contains_passage(words: list[str], source: list[str]) -> bool:
    """Check for a near-duplicate passage by computing a full edit distance table from every pair of equal words."""
    for start, source_start in product(range(len(words) - 39), range(len(source))):
        if words[start] == source[source_start]:
            row = list(range(len(source) - source_start + 1))
            for n, word in enumerate(words[start:], 1):
                prev_row, row = row, [n]
                for m, source_word in enumerate(source[source_start:], 1):
                    row.append(
                        min(
                            prev_row[m - 1] + (word != source_word),
                            prev_row[m] + 1,
                            row[-1] + 1,
                        )
                    )
                    if word == source_word and n >= 40 and 5 * row[-1] <= max(n, m):
                        return True
    return False


def test_edited_copies_preceded_by_fragments_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("wakeline.llm.passage_sources.BLOCK_RUNS", 64)
    passage = random_words(3, 51)
    copies = [apply_random_edits(passage, n, 6 + n % 12) for n in range(60)]
    fragments = [
        words[start : start + 12]
        for words in [passage, *copies]
        for start in range(0, 48, 8)
    ]
    injected = dict(enumerate(fragments)) | dict(
        enumerate([passage, replace_periodically(passage, 51, {25}), *copies], 1000)
    )
    corpus = {
        i: random_words(10_000 + i, 10) + words + random_words(20_000 + i, 10)
        for i, words in injected.items()
    }
    removed = get_removed_positions(spark, corpus)
    assert not removed[1000] and removed[1001] == set(range(10, 61))
    for doc_id, words in corpus.items():
        for is_removed, positions in groupby(
            range(len(words)), removed[doc_id].__contains__
        ):
            segment = [words[pos] for pos in positions]
            assert is_removed or not any(
                contains_passage(segment, corpus[i]) for i in range(1000, doc_id)
            )


def test_removes_repeated_word_runs_only_if_an_earlier_run_is_long_enough(spark):
    # Synthetic runs of a single repeated word.
    lengths = [4, 12, 30, 31, 300, 28, 39, 40, 700]
    corpus = {
        i: random_words(i, 50) + ["la"] * length + random_words(100 + i, 50)
        for i, length in enumerate(lengths)
    }
    expected = {i: set() for i in corpus} | {
        7: set(range(50, 90)),
        8: set(range(50, 750)),
    }
    assert get_removed_positions(spark, corpus) == expected


def test_repeated_word_run_is_searched_once_not_per_word(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "wakeline.llm.passage_sources.materialize", materialize_and_count
    )
    # Synthetic repeated-word runs. The two runs are adjacent only in the last two documents.
    corpus = {
        i: random_words(i, 20) + ["la"] * 25 + random_words(100 + i, 40) + ["di"] * 25
        for i in range(20)
    }
    corpus |= {
        20: ["la"] * 30 + ["di"] * 28,
        21: random_words(21, 20) + ["la"] * 22 + ["di"] * 22 + random_words(121, 20),
    }
    assert get_removed_positions(spark, corpus) == {i: set() for i in corpus} | {
        21: set(range(20, 64))
    }
    assert max(row_counts) <= 3 * len(corpus)


def test_skips_alignment_when_too_few_context_words_match(monkeypatch):
    # Synthetic repeated-word runs.
    words = ["la"] * 25 + ["di"] * 25
    source = ["la"] * 60 + ["di"] * 25
    assert PassageRules().passage_through(words, source, Match(0, 35, 4)) == (
        0,
        50,
        35,
        85,
        0,
    )
    monkeypatch.setattr(
        chaining, "_ends", lambda *_: pytest.fail("A hopeless match was aligned")
    )
    assert PassageRules().passage_through(words, source, Match(0, 0, 4)) is None


def test_alignment_count_does_not_grow_as_similar_lines_repeat(monkeypatch):
    calls = []
    passage_through = PassageRules.passage_through
    monkeypatch.setattr(
        PassageRules,
        "passage_through",
        lambda *args: calls.append(args) or passage_through(*args),
    )

    # Synthetic repeated lines with the same words, but too many are reordered for the lines to match.
    line = random_words(1, 30)
    similar_line = line[:15] + line[:14:-1]
    call_counts = []
    for repeats in (12, 36):
        calls.clear()
        assert not list(_align(line * repeats, similar_line * repeats, PassageRules()))
        call_counts.append(len(calls))
    assert 0 < call_counts[0] == call_counts[1]


def test_prunes_low_overlap_diagonal_of_repeated_word_runs(monkeypatch):
    # Synthetic repeated-word runs that overlap by only ten words on this diagonal.
    words = random_words(1, 50) + ["la"] * 60
    source = ["la"] * 60 + random_words(2, 50)
    monkeypatch.setattr(
        chaining, "_bounds", lambda *_: pytest.fail("A hopeless diagonal was walked")
    )
    assert PassageRules().passage_through(words, source, Match(50, 50, 4)) is None


# Synthetic repeated-word runs.
REPEATED_WORD_LISTS = st.lists(
    st.tuples(st.sampled_from("abc"), st.integers(1, 14)), max_size=5
).map(lambda runs: [word for word, length in runs for _ in range(length)])


@settings(max_examples=500, deadline=None)
@given(
    REPEATED_WORD_LISTS,
    REPEATED_WORD_LISTS,
    REPEATED_WORD_LISTS,
    REPEATED_WORD_LISTS,
    st.sampled_from([0.6, 0.8, 1]),
)
def test_fast_paths_match_full_alignment(
    before, after, source_before, source_after, min_identity
):
    rules = PassageRules(15, min_identity)
    match = Match(len(before), len(source_before), 4)
    words = before + ["a"] * 4 + after
    source = source_before + ["a"] * 4 + source_after
    expected = best_passage(
        words, source, match, rules.min_words, min_identity, rules.core_edits
    )
    assert rules.passage_through(words, source, match) == expected
    assert expected or not rules.is_verbatim(words, source, match)


def test_repeated_word_run_skips_short_sources_and_matches_long_source_without_alignment(
    monkeypatch,
):
    def make_repeated_word_run(doc_id: int, length: int) -> passage_sources._SeedRun:
        n_seeds = length - 3
        return passage_sources._SeedRun(
            doc_id,
            1,
            n_seeds,
            2**n_seeds - 1,
            0,
            np.full(length, 7, np.uint32).tobytes(),
        )

    rules = PassageRules()
    query = make_repeated_word_run(100, 50)
    source_runs = [
        *(make_repeated_word_run(length, length) for length in range(4, 34)),
        make_repeated_word_run(99, 60),
    ]
    assert [
        candidate.doc_id
        for candidate in passage_sources._SourceIndex(source_runs, rules).candidates(
            query
        )
    ] == [32, 33, 99]
    monkeypatch.setattr(
        PassageRules,
        "passage_through",
        lambda *_: pytest.fail("Equal words were aligned"),
    )
    assert (
        passage_sources._seeds_in_passages(query, query.open, source_runs[-1], rules)
        == query.open
    )


def test_does_not_materialize_one_row_per_shared_seed(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("wakeline.llm.postings.materialize", materialize_and_count)
    # Synthetic long duplicates and repeated-word runs.
    corpus = {
        -(2**63): random_words(1, 20_000),
        2**63 - 1: random_words(1, 20_000),
    } | {i: ["la"] * 5_000 for i in (5, 3, 4)}
    removed_counts = {
        i: len(positions)
        for i, positions in get_removed_positions(spark, corpus).items()
    }
    assert removed_counts == {-(2**63): 0, 2**63 - 1: 20_000, 3: 0, 4: 5_000, 5: 5_000}
    assert max(row_counts) < 200


def test_multi_pass_search_splits_work_and_finds_all_sources(spark, monkeypatch):
    pair_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        if materialized_df.columns == ["doc_id", "source_id"]:
            pair_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(passage_sources, "materialize", materialize_and_count)
    monkeypatch.setattr(passage_sources, "MIN_PASS_BYTES", 1)
    # Every seed of a duplicate first occurs in a fragment, so only the search can find its source.
    corpus = {}
    for n in range(0, 200, 10):
        passage = random_words(n, 51)
        corpus |= dict(
            enumerate(
                [
                    passage[:30] + random_words(n + 1, 100),
                    passage[20:],
                    passage,
                    passage,
                ],
                n,
            )
        )
    assert get_removed_positions(spark, corpus) == {
        i: set(range(51 if i % 10 == 3 else 0)) for i in corpus
    }
    assert len(pair_counts) > 1 and 0 < min(pair_counts) <= max(pair_counts) < 40


@pytest.mark.parametrize(
    "rules", [PassageRules(), PassageRules(20, 0.9), PassageRules(15, 0.6)]
)
def test_seed_extension_bounds_cover_every_passage(rules):
    seed_length, n_passages = rules.seed_words, 0
    for n in range(24):
        pair = random_words(n, 70), apply_random_edits(random_words(n, 70), n, n)
        for words, source in (pair, pair[::-1]):
            seed_index = {
                tuple(source[pos : pos + seed_length]): pos
                for pos in range(len(source) - seed_length + 1)
            }
            source_starts = {
                i: seed_index[seed]
                for i in range(len(words))
                if (seed := tuple(words[i : i + seed_length])) in seed_index
            }
            for start, max_left, max_right in zip(
                source_starts, *rules.reach_of_seeds(np.array(list(source_starts)))
            ):
                if passage := rules.passage_through(
                    words, source, Match(start, source_starts[start], seed_length)
                ):
                    assert min(start - passage.start, rules.core_words + 1) <= max_left
                    assert min(passage.end - start, rules.core_words + 1) <= max_right
                    n_passages += 1
    assert n_passages


def test_sparse_seed_extension_bounds_do_not_exceed_min_passage_length():
    max_left, max_right = PassageRules().reach_of_seeds(
        np.array([100, 101, 110, 120, 130])
    )
    # A span with n intact seeds has at most 5 * (n + 3) words.
    assert max_left.tolist() == [20, 21, 26, 31, 36] and max_right.tolist() == [
        40,
        39,
        30,
        25,
        20,
    ]
