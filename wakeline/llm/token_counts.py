"""Count tokens per document without materializing token ids.

Each distinct pre-token in the corpus is encoded once. A document's token count is the sum of frequency
times piece count over its distinct pre-tokens. The most frequent pre-tokens would skew that join, so a
bounded number of them are broadcast and only the long tail is shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, length, lit, log2, when

from wakeline.llm.arrays import segment_ids
from wakeline.llm.corpus import checkpointed, select_id_and_text, deduplicate_by_id
from wakeline.llm.texts import iter_text_slices
from wakeline.llm.tokenizer import TokenizerFile
from wakeline.operators.distribution import skew_join

BROADCAST_PRE_TOKENS = 500_000

# Longer pre-tokens are never broadcast, which bounds the broadcast to about 20 MB.
_MAX_BROADCAST_LENGTH = 32

_SLICE_BYTES = 4 << 20

_FREQUENCY_SCHEMA = "doc_id BIGINT, pre_token BINARY, frequency BIGINT, n_bytes BIGINT, known_tokens BIGINT"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` per document, without adding BOS or EOS tokens.

    Null or empty text has zero tokens. Rows are deduplicated by ``corpus.deduplicate_by_id``, other columns
    are ignored, and empty input returns no rows. The broadcast size does not affect the result.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    vocabulary = pre_token_vocabulary(docs, tokenizer)
    frequent = docs.sparkSession.sparkContext.broadcast(
        _get_top_pre_tokens(vocabulary, broadcast_pre_tokens)
    )
    frequencies = docs.mapInArrow(
        partial(_count_pre_tokens_per_document, tokenizer, frequent), _FREQUENCY_SCHEMA
    )

    # Per-document summary rows have a null pre-token. Salt them by doc_id to avoid skewing the join.
    salted = frequencies.withColumn(
        "salt", when(isnull("pre_token"), F.hash("doc_id")).otherwise(0)
    )
    piece_counts = vocabulary.select("pre_token", "pieces", lit(0).alias("salt"))
    token_count = coalesce("known_tokens", col("frequency") * col("pieces"))
    joined = skew_join(salted, piece_counts, ["pre_token", "salt"], "left")
    return joined.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"), F.sum(token_count).alias("n_tokens")
    )


@checkpointed
def pre_token_vocabulary(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` (binary), its ``frequency`` across all rows and its number of ``pieces``."""
    partial_counts = select_id_and_text(docs).mapInArrow(
        partial(_count_pre_tokens_per_slice, tokenizer),
        "pre_token BINARY, frequency BIGINT",
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return frequencies.mapInArrow(
        partial(_count_pieces, tokenizer),
        "pre_token BINARY, frequency BIGINT, pieces INT",
    )


def _get_top_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` of the most frequent short pre-tokens.

    The cutoff comes from a log-frequency histogram of a few hundred rows.
    """
    candidates = vocabulary.filter(length("pre_token") <= _MAX_BROADCAST_LENGTH)
    bucketed = candidates.withColumn("grade", floor(4 * log2("frequency")))
    top_buckets, total = [], 0
    for bucket, count in sorted(
        bucketed.groupBy("grade").count().collect(), reverse=True
    ):
        total += count
        if total > limit:
            break
        top_buckets.append(bucket)
    return (
        bucketed.filter(col("grade").isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_tokens_per_slice(
    tokenizer: TokenizerFile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.load()
    for _, texts in iter_text_slices(batches, _SLICE_BYTES):
        pre_tokens, _ = encoder.pre_tokens(texts)
        yield pa.record_batch(
            {
                "pre_token": pre_tokens.dictionary,
                "frequency": np.bincount(pre_tokens.indices.to_numpy()),
            }
        )


def _count_pieces(
    tokenizer: TokenizerFile, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.load()
    for batch in batches:
        piece_counts = [
            len(encoder.ids(pre_token))
            for pre_token in batch["pre_token"].to_numpy(zero_copy_only=False)
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))


def _count_pre_tokens_per_document(
    tokenizer: TokenizerFile, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, emit one row per rare pre-token and a summary row with the frequent ones' token count."""
    encoder = tokenizer.load()
    for doc_ids, texts in iter_text_slices(batches, _SLICE_BYTES):
        pre_tokens, offsets = encoder.pre_tokens(texts)
        pairs, frequency = np.unique(
            segment_ids(np.diff(offsets)) << 32 | pre_tokens.indices.to_numpy(),
            return_counts=True,
        )
        rows, codes = pairs >> 32, pairs.astype(np.int32)
        matches = pc.index_in(pre_tokens.dictionary, frequent.value["pre_token"])
        piece_counts = (
            frequent.value["pieces"].take(matches).fill_null(0).to_numpy()[codes]
        )
        is_rare = piece_counts == 0
        rare_counts = {
            "doc_id": doc_ids.take(rows[is_rare]),
            "pre_token": pre_tokens.dictionary.take(codes[is_rare]),
            "frequency": frequency[is_rare],
        }
        known_tokens = np.bincount(rows, frequency * piece_counts, len(texts)).astype(
            np.int64
        )
        totals = {
            "doc_id": doc_ids,
            "n_bytes": np.diff(texts.offsets),
            "known_tokens": known_tokens,
        }
        yield from pa.concat_tables(
            [pa.table(rare_counts), pa.table(totals)], promote_options="default"
        ).to_batches()
