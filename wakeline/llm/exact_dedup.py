"""Exact deduplication by Grace hashing.

Records are spilled to the shared scratch space and partitioned by content hash. Buckets that fit in memory
are deduplicated with an open-addressing hash table that compares full texts. Oversized buckets are spilled
and repartitioned recursively with a new hash until all of them fit. Identical texts always hash to the
same bucket, so each task deduplicates its records locally before spilling them.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from wakeline.llm.corpus import (
    bucket_count,
    checkpointed,
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from wakeline.llm.texts import iter_bounded_slices
from wakeline.operators.distribution import broadcast_if_small
from wakeline.scratch import materialize

BUCKET_BYTES = 16 << 20

# Buckets with at most this many records are never split, so recursion terminates for texts larger than a bucket.
_FEWEST_RECORDS = 4

# Per-record memory overhead, excluding the text.
_RECORD_BYTES = 64

_SPILL = (
    "doc_id BIGINT, leader BIGINT, copies BIGINT, hash BIGINT, size BIGINT, text STRING"
)
_GROUPS = "doc_id BIGINT, keep_id BIGINT, group_size BIGINT"


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` per document, keeping the largest ID among identical texts.

    Null and empty texts are treated as equal. The input first goes through ``corpus.deduplicate_by_id``,
    other columns are ignored, and empty input produces an empty result. ``bucket_bytes`` limits per-task
    memory and does not affect the result.
    """
    records = select_id_and_text(deduplicate_by_id(docs)).withColumn(
        "copies", lit(1).cast("long")
    )
    return _group_copies(records, bucket_bytes, depth=0).withColumn(
        "kept", col("doc_id") == col("keep_id")
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the documents kept by ``exact_duplicates``, preserving all columns."""
    return exclude_documents(
        docs, exact_duplicates(docs, bucket_bytes).filter(~col("kept"))
    )


@checkpointed
def _group_copies(records: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """Return ``doc_id, keep_id, group_size`` for records that each represent ``copies`` documents."""
    hashed = records.withColumns(
        {
            "hash": xxhash64(lit(depth), "text"),
            "size": octet_length("text").cast("long") + _RECORD_BYTES,
        }
    )
    spill = materialize(
        hashed.mapInArrow(partial(_deduplicate_locally, bucket_bytes), _SPILL)
    )
    leaders = spill.filter("doc_id = leader").drop("leader")

    n_buckets = bucket_count(
        records.sparkSession,
        leaders.agg(F.sum("size")).first()[0] or 0,
        bucket_bytes / 2,
    )
    leaders = leaders.withColumn("bucket", pmod("hash", lit(n_buckets)))
    bucket_stats = leaders.groupBy("bucket").agg(
        F.sum("size").alias("size"), count("*").alias("records")
    )
    n_splits = ceil(least(col("size") / bucket_bytes, col("records") / _FEWEST_RECORDS))
    oversized = materialize(
        bucket_stats.select("bucket", n_splits.alias("shares")).filter("shares > 1")
    )

    if oversized.isEmpty():
        groups = _deduplicate_buckets(leaders)
    else:
        oversized = broadcast_if_small(oversized)
        overflow = (
            leaders.join(oversized, "bucket")
            .repartition("bucket", pmod(xxhash64(lit(depth), "doc_id"), "shares"))
            .sortWithinPartitions("hash")
            .select(*records.columns)
        )
        groups = _deduplicate_buckets(leaders.join(oversized, "bucket", "left_anti"))
        groups = groups.unionByName(_group_copies(overflow, bucket_bytes, depth + 1))
    members = spill.select("doc_id", "leader")
    return members.join(groups.withColumnRenamed("doc_id", "leader"), "leader").drop(
        "leader"
    )


def _deduplicate_buckets(leaders: DataFrame) -> DataFrame:
    return (
        leaders.drop("size")
        .groupBy("bucket")
        .applyInArrow(_deduplicate_bucket, _GROUPS)
    )


def _deduplicate_locally(
    bucket_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map duplicates within each batch slice to one representative (``leader``) and null out the others' text."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            batch["size"].to_numpy(), bucket_bytes, _FEWEST_RECORDS
        ):
            records = pa.table(batch[row_slice])
            doc_ids, leader_ids, group_sizes = _deduplicate_bucket(records).columns
            is_duplicate = doc_ids.to_numpy() != leader_ids.to_numpy()
            text = records["text"].take(
                pa.array(np.arange(len(records)), mask=is_duplicate)
            )
            columns = {"doc_id": doc_ids, "leader": leader_ids, "copies": group_sizes}
            yield from pa.table(
                columns
                | {"hash": records["hash"], "size": records["size"], "text": text}
            ).to_batches()


def _deduplicate_bucket(records: pa.Table) -> pa.Table:
    doc_ids = records["doc_id"].to_numpy()
    group_ids = probe_hash_table(records["hash"].to_numpy(), records["text"])
    keep_ids = doc_ids.copy()
    group_sizes = np.zeros(len(doc_ids), dtype=np.int64)
    np.maximum.at(keep_ids, group_ids, doc_ids)
    np.add.at(group_sizes, group_ids, records["copies"].to_numpy())
    return pa.table(
        {
            "doc_id": doc_ids,
            "keep_id": keep_ids[group_ids],
            "group_size": group_sizes[group_ids],
        }
    )


def probe_hash_table(
    hashes: np.ndarray, texts: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each text's representative row index, using an open-addressing hash table with linear probing.

    Probing is vectorized across rows. Hash matches are verified against the full text, so collisions do
    not affect the result.
    """
    slots = np.full(2 * len(hashes) + 1, -1)
    group_ids = np.arange(len(hashes))
    pending = group_ids.copy()
    probe = (hashes >> 32) % len(slots)
    while len(pending):
        is_free = slots[probe] < 0
        slots[probe[is_free]] = pending[is_free]
        slot_rows = slots[probe]
        found = slot_rows == pending
        same_hash = ~found & (hashes[slot_rows] == hashes[pending])
        found[same_hash] = pc.equal(
            texts.take(pending[same_hash]), texts.take(slot_rows[same_hash])
        ).to_numpy(zero_copy_only=False)
        group_ids[pending[found]] = slot_rows[found]
        pending = pending[~found]
        probe = (probe[~found] + 1) % len(slots)
    return group_ids
