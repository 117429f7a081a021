import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from wakeline.llm import queries
from wakeline.llm.packing import tokenize_and_split
from wakeline.llm.texts import TextBuffer
from wakeline.llm.token_counts import count_tokens, pre_token_vocabulary
from wakeline.llm.tokenizer import ByteLevelBpe, TokenizerFile

EDGE_CASE_FRAGMENTS = [
    *" \n\t \x85\x1c'sdtmlrev1²é!<|",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def bpe(tokenizer) -> ByteLevelBpe:
    return ByteLevelBpe(tokenizer)


@settings(max_examples=1500, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_pre_tokens_and_ids_match_reference_library(bpe, encode, texts):
    pre_tokens, offsets = bpe.pre_tokens(TextBuffer(pa.array(texts)))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        doc_pre_tokens = pre_tokens[start:end].to_pylist()
        assert [
            token for pre_token in doc_pre_tokens for token in bpe.ids(pre_token)
        ] == encode(text)
        if "<|endoftext|>" not in text:
            expected_splits = pre_tokenizers.ByteLevel(
                add_prefix_space=False
            ).pre_tokenize_str(text)
            assert doc_pre_tokens == [
                text[char_start:char_end].encode()
                for _, (char_start, char_end) in expected_splits
            ]


@pytest.mark.parametrize("broadcast", [0, 200])
def test_counts_match_reference_library_regardless_of_broadcast_size(
    spark, many_tasks, tokenizer, encode, small_data, broadcast
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *read_texts(small_data).values()]))
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, texts)), tokenizer, broadcast
    )
    assert collect_by_id(counts_df) == {
        i: {"n_bytes": len((text or "").encode()), "n_tokens": len(encode(text))}
        for i, text in texts.items()
    }


def test_query_flags_documents_exceeding_sequence_capacity(spark, tmp_path):
    make_documents_df(spark, {1: " a" * 1024, 2: " a" * 1025}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    counts_df = queries.token_counts(spark, str(tmp_path))
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 2048, 1024, False),
        (2, 2050, 1025, True),
    ]


def test_vocabulary_lists_each_pre_token_once(spark, tokenizer, encode):
    vocabulary_df = pre_token_vocabulary(
        make_documents_df(spark, {1: "a zzyqx zzyqx", 2: "a zzyqx"}), tokenizer
    )
    assert sorted(map(tuple, vocabulary_df.collect())) == [
        (b" zzyqx", 3, len(encode(" zzyqx"))),
        (b"a", 2, 1),
    ]


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model", "spaced.json"]
)
def other_kind(request, tokenizer, tmp_path_factory):
    """Return an alternative tokenizer's file, loaded instance and reference library function for encoding full texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    if request.param == "spaced.json":
        pre_tokenizer_config = json.loads(tokenizer.definition)["pre_tokenizer"] | {
            "add_prefix_space": True
        }
        path = write_modified_tokenizer(
            tokenizer,
            tmp_path_factory.mktemp("spaced"),
            {"pre_tokenizer": pre_tokenizer_config},
        )
    tokenizer_file = TokenizerFile.read(path)
    if path.endswith(".model"):
        return (
            tokenizer_file,
            tokenizer_file.load(),
            SentencePieceProcessor(model_file=path).encode,
        )
    reference_tokenizer = Tokenizer.from_file(path)
    return (
        tokenizer_file,
        tokenizer_file.load(),
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def write_modified_tokenizer(
    tokenizer: TokenizerFile, output_dir: Path, overrides: dict
) -> str:
    (output_dir / "altered.json").write_text(
        json.dumps(json.loads(tokenizer.definition) | overrides)
    )
    return str(output_dir / "altered.json")


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        TEXTS | st.tuples(TEXTS, TEXTS).map("▁".join), min_size=1, max_size=3
    )
)
def test_alternative_tokenizer_ids_match_reference_library(other_kind, texts):
    _, loaded_tokenizer, encode = other_kind
    pre_tokens, offsets = loaded_tokenizer.pre_tokens(TextBuffer(pa.array(texts)))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert [
            token
            for pre_token in pre_tokens[start:end].to_pylist()
            for token in loaded_tokenizer.ids(pre_token)
        ] == encode(text)


def test_alternative_tokenizers_count_tokens_and_encode_full_documents(
    spark, other_kind, small_data
):
    tokenizer_file, _, encode = other_kind
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *read_texts(small_data).values()]))
    expected = {doc_id: encode(text or "") for doc_id, text in texts.items()}
    counts = collect_by_id(
        count_tokens(make_documents_df(spark, texts), tokenizer_file, 200)
    )
    assert {i: row["n_tokens"] for i, row in counts.items()} == {
        i: len(ids) for i, ids in expected.items()
    }
    tokenized = collect_by_id(
        tokenize_and_split(
            make_documents_df(spark, texts), tokenizer_file, capacity=10**6
        )
    )
    assert {
        i: np.frombuffer(row["ids"], "<u4").tolist()[:-1]
        for i, row in tokenized.items()
    } == expected


@pytest.mark.parametrize(
    "changes",
    [
        {"pre_tokenizer": None},
        {"pre_tokenizer": {"type": "Metaspace", "prepend_scheme": "first"}},
        {"model": {"type": "BPE", "dropout": 0.1}},
        {"added_tokens": [{"content": "<mask>", "lstrip": True}]},
    ],
)
def test_rejects_tokenizers_that_cannot_encode_pre_tokens_independently(
    tokenizer, tmp_path, changes
):
    with pytest.raises(ValueError, match="on its own"):
        TokenizerFile.read(write_modified_tokenizer(tokenizer, tmp_path, changes))
