"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

Run ``tokenize_and_split``, ``pack_pieces`` and ``assemble_sequences`` to turn texts into sequences. A single
plan covers the whole corpus, so no capacity is wasted at partition boundaries.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from wakeline.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from wakeline.llm.corpus import checkpointed, select_id_and_text, small_arrow_batches
from wakeline.llm.packing_plan import Placement, plan_packing
from wakeline.llm.texts import iter_text_slices
from wakeline.llm.tokenizer import TokenizerFile
from wakeline.operators.ordering import number_rows
from wakeline.scratch import materialize
from wakeline.session import temporary_setting
from wakeline.sources.inputs import create_small_df

CAPACITY = 1024
END_OF_DOCUMENT = 2

_SLICE_BYTES = 2 << 20

# Each task caches token ids for this many pre-tokens. It keeps the first seen, which tend to be the frequent ones.
_REMEMBERED_PRE_TOKENS = 500_000

_PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 values. All pieces
    but the first are full. A null or empty text yields only ``end_id``. Rows with a null id are included, and
    duplicate rows yield duplicate pieces, as multi-epoch mixes require. Extra columns are ignored.
    """
    return select_id_and_text(docs).mapInArrow(
        partial(_cut, tokenizer, capacity, end_id), _PIECES
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id, piece, length``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in id order,
    so the result is deterministic. Empty input gives an empty result, and a length outside 1 to ``capacity``
    raises ``ValueError``. Token ids and other columns are written once and shuffled once.
    """
    spark = pieces.sparkSession
    row = struct("*").dropFields("sequence_id", "offset")
    # Use zstd because token ids need entropy coding to compress, which the default codec lacks.
    with temporary_setting(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ), small_arrow_batches(spark):
        stored = materialize(
            pieces.select(
                monotonically_increasing_id().alias("handle"), row.alias("row")
            )
        )
    placements = _compute_placements(
        stored.select("handle", "row.doc_id", "row.piece", "row.length"), capacity
    )
    return stored.join(placements, "handle").select("row.*", "sequence_id", "offset")


@checkpointed
def _compute_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a sequence and offset, collecting only the length histogram and broadcasting only the plan."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    schema = ", ".join(f"{name} BIGINT" for name in Placement._fields)
    plan = create_small_df(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )

    ranked = number_rows(
        pieces, "rank", ["doc_id", "piece", "handle"], group=["length"]
    )
    position = col("rank") - 1 - col("first_rank")
    placed = (
        ranked.join(broadcast(plan), "length")
        .withColumn("place", position)
        .filter("place >= 0 AND place < items")
    )
    return placed.selectExpr(
        "handle",
        "first_bin + place DIV per_bin AS sequence_id",
        "first_offset + place % per_bin * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, length, ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _cut(
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, offsets in _tokenize_batches(tokenizer, batches):
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_index = segment_ids(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        ends = token_counts[doc_index] - capacity * (
            piece_counts[doc_index] - 1 - piece_index
        )
        lengths = np.minimum(ends, capacity)
        pieces = {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": ends - lengths,
        }
        token_bytes = as_binary(
            np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False),
            lengths_to_offsets(lengths),
        )
        yield pa.record_batch(pieces | {"length": lengths, "ids": token_bytes})


def _tokenize_batches(
    tokenizer: TokenizerFile, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, flattened token ids and per-document offsets for each slice of documents."""
    encoder = tokenizer.load()
    cache_keys = pa.array([], pa.binary())
    cached_ids = pa.array([], pa.list_(pa.uint32()))
    for doc_ids, texts in iter_text_slices(batches, _SLICE_BYTES):
        pre_tokens, offsets = encoder.pre_tokens(texts)
        cache_indices = (
            pc.index_in(pre_tokens.dictionary, cache_keys)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = pre_tokens.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache_keys) + np.arange(
            len(cache_misses)
        )
        new_ids = pa.array(
            map(encoder.ids, cache_misses.to_numpy(zero_copy_only=False)),
            cached_ids.type,
        )
        cache_keys = pa.concat_arrays([cache_keys, cache_misses])
        cached_ids = pa.concat_arrays([cached_ids, new_ids])
        token_ids = cached_ids.take(cache_indices).take(pre_tokens.indices)
        yield doc_ids, token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            offsets
        ].astype(np.int64)
        cache_keys = cache_keys[:_REMEMBERED_PRE_TOKENS]
        cached_ids = cached_ids[:_REMEMBERED_PRE_TOKENS]
