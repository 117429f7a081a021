from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from wakeline.llm import queries
from wakeline.llm.mixing import MixConfig, mix_sources, plan_mix
from wakeline.sources.inputs import create_small_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_corpus(spark, documents_per_source: dict):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [
        source for source, count in documents_per_source.items() for _ in range(count)
    ]
    return create_small_df(
        spark, [(i, "word\n" * 10, source) for i, source in enumerate(sources)], SCHEMA
    )


def validate_and_get_targets(plan, max_epochs: int = 3) -> dict:
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.repeats * row.size and row.repeats <= max_epochs
            for row in rows
        )
        assert max(row.repeats for row in rows) - min(row.repeats for row in rows) <= 1
    return {source: rows[0].target for source, rows in by_source.items()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, many_tasks):
    # The weights are 5, 2, 1, 5 in this order. "B" is capped immediately, "a" only after receiving excess from "B".
    docs = make_corpus(spark, {"B": 2, "a": 6, "é": 50, None: 42})
    plan = plan_mix(docs, MixConfig((5, 2, 1)))
    assert validate_and_get_targets(plan) == pytest.approx(
        {"B": 60, "a": 180, "é": 760 / 6, None: 760 * 5 / 6}
    )
    assert_same_rows(plan_mix(docs.repartition(7), MixConfig((5, 2, 1))), plan)
    assert set(plan_mix(docs, MixConfig((5, 2, 1), seed=1)).collect()) != set(
        plan.collect()
    )


def test_named_weights_with_budget_exceeding_all_caps(spark):
    config = MixConfig({"a": 1, None: 9}, max_epochs=1.5, budget_ratio=10)
    plan = plan_mix(make_corpus(spark, {"a": 10, "unlisted": 5, None: 4}), config)
    assert validate_and_get_targets(plan, max_epochs=2) == {
        "a": 150,
        "unlisted": 0,
        None: 60,
    }


def test_query_targets_sum_to_corpus_size(spark, small_data):
    plan = queries.source_mix(spark, small_data)
    assert sum(validate_and_get_targets(plan).values()) == pytest.approx(
        sum(row.size for row in plan.collect())
    )


def test_mix_repeats_whole_rows_as_planned(spark):
    edge_case_rows = [
        (100, None, "a"),
        (101, "", "void"),
        (None, "no id", "a"),
        (102, "twice", "b"),
        (102, "twice", "b"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, {"a": 10, "b": 30}).union(
            create_small_df(spark, edge_case_rows, SCHEMA)
        )
    )
    plan = plan_mix(docs, MixConfig((1,)))
    mixed_df = mix_sources(docs, MixConfig((1,)))
    assert validate_and_get_targets(plan) == {"a": 202, "b": 202, "void": 0}
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan.collect() for _ in range(row.repeats)
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
