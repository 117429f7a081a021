from collections import Counter

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    read_texts,
    with_conflicting_columns,
    split_into_words,
)
from wakeline.llm import queries, queries_sql
from wakeline.llm.quality import NGRAM_LIMITS, assess_quality, keep_good_documents


def brute_force_metrics(text: str | None) -> dict:
    words = split_into_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def get_ngrams(n: int) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(n))))

    def compute_ngram_coverage(n: int) -> float:
        first_seen = {}
        covered = {
            i + k
            for i, ngram in enumerate(get_ngrams(n))
            if first_seen.setdefault(ngram, i) < i
            for k in range(n)
        }
        return sum(len(words[i]) for i in covered) / max(word_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(get_ngrams(3))
            if trigram_counts[ngram] > 1
            for k in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    line_coverage = sum(
        len(word) for line in duplicate_lines for word in split_into_words(line)
    ) / max(word_chars, 1)
    coverage_checks = [
        (line_coverage, 0.2),
        *((compute_ngram_coverage(n), threshold) for n, threshold in NGRAM_LIMITS),
    ]
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and all(
            coverage <= threshold or round(coverage * word_chars) <= 160
            for coverage, threshold in coverage_checks
        ),
        "line_coverage": line_coverage,
    } | {f"ngram_{n}_coverage": compute_ngram_coverage(n) for n, _ in NGRAM_LIMITS}


def test_metrics_match_brute_force(spark, small_data):
    lines = ["a\n \na\n \na\r\n\n\nb", "a b c", "a b c", "a b c a b"]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *lines, *read_texts(small_data).values()])
    )
    assert collect_by_id(assess_quality(make_documents_df(spark, texts))) == {
        i: brute_force_metrics(text) for i, text in texts.items()
    }


def test_base_metrics_match_sql(spark, small_data):
    documents = duckdb.read_parquet(f"{small_data}/documents.parquet")
    expected = documents.query(
        "documents", queries_sql.BASE_QUALITY_METRICS
    ).to_arrow_table()
    assert_same_rows(
        queries.quality_rules(spark, small_data).select(*expected.column_names),
        expected,
    )


@pytest.mark.parametrize(
    ("words", "base_failed", "kept"),
    [
        (random_words(1, 49), True, False),
        (random_words(1, 50), False, True),
        (random_words(1, 910) + random_words(1, 90), False, True),
        (random_words(1, 880) + random_words(1, 120), False, False),
        (random_words(1, 750) + random_words(1, 250), False, False),
        (random_words(1, 749) + random_words(1, 251), True, False),
        (["h" * 160 + "\n", *random_words(1, 50), "\n" + "h" * 160], False, True),
        (["h" * 161 + "\n", *random_words(1, 50), "\n" + "h" * 161], False, False),
        (
            random_words(1, 70)
            + [
                "\nsubscribe",
                *(f"\n{word}\nsubscribe" for word in random_words(2, 25)),
                "",
            ],
            False,
            False,
        ),
    ],
)
def test_enforces_each_quality_threshold(spark, words, base_failed, kept):
    (row,) = assess_quality(make_documents_df(spark, [(1, " ".join(words))])).collect()
    assert (row.base_failed, row.kept) == (base_failed, kept)


def test_filter_evaluates_rows_independently_and_preserves_columns(spark):
    valid_text = " ".join(random_words(3, 80))
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
        )
    )
    filtered_df = keep_good_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(filtered_df.select("doc_id", "kept").collect()) == {
        (1, "extra"): 2,
        (None, "extra"): 1,
    }
    assert assess_quality(docs_df).count() == 5
    assert assess_quality(make_documents_df(spark, [])).collect() == []
