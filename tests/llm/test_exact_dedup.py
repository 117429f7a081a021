import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_random_ids,
    with_conflicting_columns,
)
from wakeline.llm import exact_dedup, queries, queries_sql


def test_query_matches_sql(spark, small_data):
    documents = duckdb.read_parquet(f"{small_data}/documents.parquet")
    expected = documents.query(
        "documents", queries_sql.EXACT_DUPLICATES
    ).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, small_data), expected)


def test_hash_table_distinguishes_texts_when_all_hashes_collide():
    texts = [*"abcabcdd", "", "a ", ""]
    entries = exact_dedup.probe_hash_table(np.full(len(texts), -7), pa.array(texts))
    assert [texts[entry] for entry in entries] == texts
    assert len(set(entries)) == len(set(texts))


@pytest.mark.parametrize(
    ("bucket_bytes", "recurses"), [(exact_dedup.BUCKET_BYTES, False), (1000, True)]
)
def test_duplicate_groups_are_independent_of_bucket_size(
    spark, many_tasks, monkeypatch, bucket_bytes, recurses
):
    depths = []
    original_group_copies = exact_dedup._group_copies
    monkeypatch.setattr(
        exact_dedup,
        "_group_copies",
        lambda rows, size, depth: depths.append(depth)
        or original_group_copies(rows, size, depth),
    )
    skewed_texts = [
        "the same, longer than a bucket " * 40 if i % 3 == 0 else f"text {i % 200}"
        for i in range(450)
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *skewed_texts, *EDGE_CASE_TEXTS, "Text 1", "text 1 "]
    )
    expected = {}
    for doc_id, text in texts.items():
        duplicate_ids = [
            other_id for other_id in texts if (texts[other_id] or "") == (text or "")
        ]
        expected[doc_id] = {
            "keep_id": max(duplicate_ids),
            "group_size": len(duplicate_ids),
            "kept": doc_id == max(duplicate_ids),
        }
    assert (
        collect_by_id(
            exact_dedup.exact_duplicates(
                with_conflicting_columns(make_documents_df(spark, texts)), bucket_bytes
            )
        )
        == expected
    )
    assert (max(depths) > 0) == recurses
