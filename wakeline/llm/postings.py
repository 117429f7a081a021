"""Join every fingerprint in a corpus to its first occurrence.

A posting records that a document has a fingerprint at a position. There is about one per word and most
are unique, so they are shuffled in compressed binary blocks (``cell``) of a few bytes per posting instead
of as rows. A fingerprint that is frequent in a task's input is treated as a hot key: its postings become
ordinary rows, which Spark aggregates before the shuffle and splits in a skew join. This keeps the postings
of a hot key from all landing in one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from wakeline.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from wakeline.llm.corpus import bucket_count, checkpointed, total_text_bytes
from wakeline.llm.texts import TextBuffer, byte_lengths, iter_text_slices
from wakeline.operators.distribution import skew_join
from wakeline.scratch import materialize

# Maps a batch of texts to the text index, position and 64-bit fingerprint of each posting.
Fingerprinter = Callable[[TextBuffer], tuple[np.ndarray, np.ndarray, np.ndarray]]

POSTINGS_IN_MEMORY = 1_000_000

# A fingerprint is a hot key if it occurs at least this many times among the buffered postings.
_CROWD = 3

_PACKED = np.dtype([("key", "<u4"), ("doc_step", "<i8"), ("position", "<i4")])
_INDEX = "bucket INT, key INT, doc_id BIGINT, position INT, postings INT, cell BINARY"
_ANSWERS = "bucket INT, key INT, doc_id BIGINT, position INT, occurrences BIGINT, first_doc BIGINT, first_position INT"
_RESULT = ("doc_id", "position", "occurrences", "first_doc", "first_position")

_MATCH = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("first_doc", "<i8"),
        ("first_position", "<i4"),
    ]
)
_MATCHES = "bucket INT, key INT, first_doc BIGINT, first_position INT, lot INT, postings INT, cell BINARY"


@checkpointed
def match_fingerprints(
    docs: DataFrame,
    fingerprints: Fingerprinter,
    per_byte: float,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarize`` to the postings whose fingerprint occurs in more than one document.

    It receives ``doc_id, position, occurrences, first_doc, first_position``, where "first" is the lowest
    document id and position. ``per_byte`` is the expected number of postings per byte of text.

    There are no false negatives. Fingerprints are truncated for the shuffle, so about one in 4,000 collides
    with another, consistently across its postings. The rows are candidates to verify against the texts.
    """
    buckets = bucket_count(
        docs.sparkSession, total_text_bytes(docs) * per_byte, POSTINGS_IN_MEMORY
    )
    index = materialize(
        docs.mapInArrow(partial(_index_postings, fingerprints, buckets), _INDEX)
    )
    matches = materialize(
        _cogroup_by_bucket(index).applyInArrow(_match_bucket, _ANSWERS)
    )

    hot_postings = index.where("postings IS NULL").select(
        "bucket", "key", "doc_id", "position"
    )
    hot_matches = matches.where("key IS NOT NULL").drop("doc_id", "position")
    shared_postings = skew_join(hot_postings, hot_matches, ["bucket", "key"]).select(
        *_RESULT
    )
    return summarize(
        shared_postings.unionByName(matches.where("key IS NULL").select(*_RESULT))
    )


@checkpointed
def match_by_document(
    docs: DataFrame,
    fingerprints: Fingerprinter,
    expected: int,
    summarize: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like ``match_fingerprints``, but run ``summarize`` on executors, over the shared postings of whole documents.

    It receives ``doc_id, position, first_doc, first_position`` unordered, and returns rows of ``schema``.
    ``expected`` is the estimated total number of postings. Matches are also shuffled back to their documents
    in blocks, one per hash partition of documents (``lot``), so Spark never handles a row per posting.
    """
    buckets = bucket_count(docs.sparkSession, expected, POSTINGS_IN_MEMORY)
    # Each bucket may emit a block per partition, so use only as many partitions as memory and parallelism require.
    lots = max(
        math.ceil(expected / POSTINGS_IN_MEMORY),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    index = materialize(
        docs.mapInArrow(
            partial(_index_by_document, fingerprints, buckets, lots),
            f"{_INDEX}, lot INT",
        )
    )
    by_bucket = _cogroup_by_bucket(
        index.where("postings IS NOT NULL OR position IS NOT NULL")
    )
    matches = by_bucket.applyInArrow(
        lambda cells, crowds: _pack_matches(_match_bucket(cells, crowds), lots),
        _MATCHES,
    )
    matches = materialize(matches)

    hot_postings = index.where("postings IS NULL").select(
        "bucket", "key", "doc_id", "cell", col("lot").alias("own_lot")
    )
    hot_matches = matches.where("key IS NOT NULL").select(
        "bucket", "key", "first_doc", "first_position"
    )
    hot_postings = skew_join(hot_postings, hot_matches, ["bucket", "key"]).drop(
        "bucket", "key"
    )
    packed = matches.where("key IS NULL").select("lot", "postings", "cell")
    by_partition = packed.groupBy("lot").cogroup(hot_postings.groupBy("own_lot"))
    return by_partition.applyInArrow(
        lambda cells, hot_rows: summarize(_unpack_matches(cells, hot_rows)), schema
    )


def _cogroup_by_bucket(index: DataFrame) -> PandasCogroupedOps:
    """Cogroup each bucket's compressed blocks with one aggregated row per hot key."""
    cells = index.where("postings IS NOT NULL").select(
        col("bucket").alias("cell_bucket"), "postings", "cell"
    )
    hot_postings = index.where("postings IS NULL").select(
        "bucket", "key", "doc_id", "position"
    )
    hot_key_stats = (
        hot_postings.groupBy("bucket", "key")
        .agg(
            F.min(struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last_doc"),
            F.count("*").alias("occurrences"),
        )
        .select("bucket", "key", "first.*", "last_doc", "occurrences")
    )
    return cells.groupBy("cell_bucket").cogroup(hot_key_stats.groupBy("bucket"))


def _index_postings(
    fingerprints: Fingerprinter, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, positions, hashes in _buffer_postings(fingerprints, batches):
        bucket_ids = (
            ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        ).astype(np.int32)
        keys = hashes.astype(np.int32)
        sorted_hashes = np.sort(hashes)
        hot_hashes = sorted_hashes[_CROWD - 1 :][
            sorted_hashes[_CROWD - 1 :] == sorted_hashes[: 1 - _CROWD]
        ]
        is_hot = pc.is_in(pa.array(hashes), pa.array(hot_hashes)).to_numpy(
            zero_copy_only=False
        )
        hot_rows = pa.table(
            {
                "bucket": bucket_ids,
                "key": keys,
                "doc_id": doc_ids,
                "position": positions,
            }
        ).filter(is_hot)

        cold_idx = np.flatnonzero(~is_hot)
        cold_idx = cold_idx[_stable_argsort(bucket_ids[cold_idx])]
        starts, counts = find_runs(bucket_ids[cold_idx])
        groups = (
            cold_idx[start : start + count] for start, count in zip(starts, counts)
        )
        cells = pa.array(
            [_pack_postings(keys[idx], doc_ids[idx], positions[idx]) for idx in groups],
            pa.binary(),
        )
        packed = pa.table(
            {
                "bucket": bucket_ids[cold_idx[starts]],
                "postings": counts.astype(np.int32),
                "cell": cells,
            }
        )
        yield from pa.concat_tables(
            [hot_rows, packed], promote_options="default"
        ).to_batches()


def _index_by_document(
    fingerprints: Fingerprinter,
    buckets: int,
    lots: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build the index with one row per hot key and document, storing the positions in ``cell``.

    Only a key's lowest and highest document ids in a batch affect the match, so only their rows have a ``position``.
    """
    for batch in _index_postings(fingerprints, buckets, batches):
        cells, hot_rows = batch.filter(batch["postings"].is_valid()), batch.filter(
            batch["postings"].is_null()
        )
        if len(cells):
            yield cells.append_column("lot", pa.nulls(len(cells), pa.int32()))
        if len(hot_rows):
            order = _stable_argsort(hot_rows["key"].to_numpy())
            *columns, positions = (
                hot_rows[name].to_numpy()[order]
                for name in ("bucket", "key", "doc_id", "position")
            )
            starts, counts = find_runs(*columns)
            grouped = dict(
                zip(("bucket", "key", "doc_id"), (column[starts] for column in columns))
            )
            key_starts, n_docs = find_runs(grouped["bucket"], grouped["key"])
            min_doc, max_doc = (
                op.reduceat(grouped["doc_id"], key_starts).repeat(n_docs)
                for op in (np.minimum, np.maximum)
            )
            is_between = (min_doc < grouped["doc_id"]) & (grouped["doc_id"] < max_doc)
            grouped["position"] = pa.array(
                np.minimum.reduceat(positions, starts), mask=is_between
            )
            grouped |= {
                "postings": pa.nulls(len(starts), pa.int32()),
                "cell": as_binary(positions, lengths_to_offsets(counts)),
            }
            yield pa.record_batch(
                grouped | {"lot": _compute_salts(grouped["doc_id"], lots)}
            )


def _compute_salts(doc_ids: np.ndarray, lots: int) -> np.ndarray:
    return (mix64(doc_ids) % np.uint64(lots)).astype(np.int32)


def _buffer_postings(
    fingerprints: Fingerprinter, batches: Iterable[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    buffer, count = [], 0
    for doc_ids, texts in iter_text_slices(batches):
        rows, positions, hashes = fingerprints(texts)
        buffer.append(
            (doc_ids.to_numpy()[rows], positions.astype(np.int32), mix64(hashes))
        )
        count += len(rows)
        if count >= POSTINGS_IN_MEMORY:
            columns, buffer, count = (
                [np.concatenate(parts) for parts in zip(*buffer)],
                [],
                0,
            )
            yield columns
    if count:
        yield [np.concatenate(parts) for parts in zip(*buffer)]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return indices that stably sort 32-bit values. Sorting packed (value, index) pairs is faster than ``argsort``."""
    packed = (values.astype(np.int64) << 32) | np.arange(len(values))
    return np.sort(packed) & (2**32 - 1)


def _compress(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. Grouping bytes by significance helps the high zero bytes compress."""
    return pa.compress(
        records.view(np.uint8).reshape(len(records), -1).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress(cell: bytes, count: int, record: np.dtype) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(cell, count * record.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(-1, count).T.ravel()


def _pack_postings(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> bytes:
    postings = np.empty(len(keys), _PACKED)
    postings["key"], postings["doc_step"], postings["position"] = (
        keys,
        np.diff(doc_ids, prepend=0),
        positions,
    )
    return _compress(postings)


def _unpack_postings(
    cell: bytes, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    postings = _decompress(cell, count, _PACKED).view(_PACKED)
    return (
        postings["key"].astype(np.int32),
        postings["doc_step"].cumsum(),
        postings["position"].copy(),
    )


def _pack_matches(matches: pa.Table, lots: int) -> pa.Table:
    """Keep hot-key matches as rows and compress the rest into one block per document partition."""
    hot_matches = matches.select(
        ["bucket", "key", "first_doc", "first_position"]
    ).filter(matches["key"].is_valid())
    salts = _compute_salts(matches["doc_id"].to_numpy(), lots)
    cold_idx = np.flatnonzero(matches["key"].is_null().to_numpy())
    cold_idx = cold_idx[_stable_argsort(salts[cold_idx])]
    records = np.empty(len(cold_idx), _MATCH)
    for name in _MATCH.names:
        records[name] = matches[name].to_numpy()[cold_idx]
    starts, counts = find_runs(salts[cold_idx])
    cells = pa.array(
        [
            _compress(records[start : start + count])
            for start, count in zip(starts, counts)
        ],
        pa.binary(),
    )
    packed = pa.table(
        {
            "lot": salts[cold_idx[starts]],
            "postings": counts.astype(np.int32),
            "cell": cells,
        }
    )
    return pa.concat_tables([hot_matches, packed], promote_options="default")


def _unpack_matches(cells: pa.Table, hot_rows: pa.Table) -> pa.Table:
    parts = map(
        partial(_decompress, record=_MATCH),
        cells["cell"].to_pylist(),
        cells["postings"].to_pylist(),
    )
    matches = np.frombuffer(b"".join(parts), _MATCH)
    counts = byte_lengths(hot_rows["cell"]) // 4
    hot_matches = {
        name: hot_rows[name].to_numpy().repeat(counts)
        for name in ("doc_id", "first_doc", "first_position")
    }
    hot_matches["position"] = np.frombuffer(
        b"".join(hot_rows["cell"].to_numpy()), np.int32
    )
    return pa.table(
        {
            name: np.concatenate([matches[name], hot_matches[name]])
            for name in _MATCH.names
        }
    )


def _match_bucket(cells: pa.Table, crowds: pa.Table) -> pa.Table:
    """Match one bucket. Each hot key in ``crowds`` acts as one posting, and only hot-key matches have a ``key``."""
    parts = [tuple(crowds[name].to_numpy() for name in ("key", "doc_id", "position"))]
    parts += map(
        _unpack_postings, cells["cell"].to_pylist(), cells["postings"].to_pylist()
    )
    keys, doc_ids, positions = (np.concatenate(column) for column in zip(*parts))
    weights = np.ones(len(keys), dtype=np.int64)
    last_docs = doc_ids.copy()
    weights[: len(crowds)], last_docs[: len(crowds)] = (
        crowds["occurrences"].to_numpy(),
        crowds["last_doc"].to_numpy(),
    )

    order = _stable_argsort(keys)
    starts, counts = find_runs(keys[order])
    is_repeated = (counts > 1) | (order[starts] < len(crowds))
    order = order[concat_ranges(starts[is_repeated], counts[is_repeated])]
    starts, counts = find_runs(keys[order])

    def aggregate_over_key(op: np.ufunc, values: np.ndarray) -> np.ndarray:
        return op.reduceat(values, starts).repeat(counts)

    doc_ids = doc_ids[order]
    positions = positions[order]
    first_doc = aggregate_over_key(np.minimum, doc_ids)
    is_packed = order >= len(crowds)
    matches = {
        "bucket": crowds["bucket"].take(pa.array(order, mask=is_packed)),
        "key": pa.array(keys[order], mask=is_packed),
        "doc_id": doc_ids,
        "position": positions,
        "occurrences": aggregate_over_key(np.add, weights[order]),
        "first_doc": first_doc,
        "first_position": aggregate_over_key(
            np.minimum,
            np.where(doc_ids == first_doc, positions, np.iinfo(np.int32).max),
        ),
    }
    return pa.table(matches).filter(
        aggregate_over_key(np.maximum, last_docs[order]) > first_doc
    )
