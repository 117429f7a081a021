from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    random_words,
    read_texts,
    with_conflicting_columns,
)
from wakeline.llm.__main__ import QUERIES, main
from wakeline.scratch import materialize
from wakeline.sources.inputs import create_small_df

SCHEMA = "lang STRING, doc_id BIGINT, text STRING, source STRING, n_chars BIGINT"


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, encode):
    texts = {doc_id: " ".join(random_words(doc_id, 200)) for doc_id in range(30)}
    texts |= {
        40: "too short",
        41: None,
        42: "spam " * 300,
        43: texts[3],
        44: " ".join(apply_random_edits(random_words(4, 200), 1, 2)),
    }
    rows = [
        (None, doc_id, text, "rare" if doc_id < 3 else None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, None, " ".join(random_words(99, 200)), None, None)]
    docs_df, ids_by_stage = (
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality_rules"] == Counter([*range(30), 43, 44, 5, None])
    assert ids_by_stage["exact_dedup"] == Counter({*range(30), 43, 44} - {3})
    assert ids_by_stage["jaccard_join"] == Counter({*range(30), 43} - {3})
    sample_counts = ids_by_stage["source_mix"]
    assert (
        [sample_counts[doc_id] for doc_id in range(3)] == [3, 3, 3]
        and sample_counts.total() == 30
        and len(sample_counts) == 24
    )
    token_counts = Counter()
    for piece in docs_df.collect():
        token_counts[piece.doc_id] += len(piece.ids) // 4
    assert token_counts == {
        doc_id: repeats * (len(encode(texts[doc_id])) + 1)
        for doc_id, repeats in sample_counts.items()
    }


def test_returns_no_sequences_when_all_documents_are_filtered_out(spark, tmp_path):
    create_small_df(spark, [("en", 1, "too short", "a", 9)], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []


def test_query_runs_from_cli(spark, small_data, tmp_path):
    assert len(QUERIES) == 10
    main(["quality_rules", small_data, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(read_texts(small_data))
