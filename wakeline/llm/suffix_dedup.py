"""Exact substring deduplication across documents, using suffix arrays.

A corpus-wide suffix array would not fit on one machine. Identical byte windows have the same minimizer,
so they can be co-located: the region around each shared minimizer is partitioned by *site*, the block where
that minimizer first occurs. Each site gets its own suffix array, in which identical windows are adjacent.
Hashes are only used for partitioning; duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    merge_spans,
    minimizers,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    valid_window_mask,
)
from wakeline.llm.corpus import checkpointed, select_id_and_text, deduplicate_by_id
from wakeline.llm.postings import match_fingerprints
from wakeline.llm.suffix_array import build_suffix_arrays
from wakeline.llm.texts import (
    SLICE_BYTES,
    TextBuffer,
    iter_bounded_slices,
    byte_lengths,
)
from wakeline.operators.distribution import broadcast_if_small, skew_join
from wakeline.scratch import materialize
from wakeline.session import temporary_setting
from wakeline.tasks import whole_groups

WINDOW_BYTES = 50

# Size of a site: a block of the document in which a minimizer first occurs.
_SITE_BYTES = 256

# Sites with more text than this are split into shards, each with its own suffix array.
SHARD_BYTES = 16 << 10

# Bytes of text per batch of suffix array construction.
_BATCH_BYTES = 1 << 19

_SHARD_RESULT_SCHEMA = (
    "site BIGINT, region BIGINT, first_doc BIGINT, start INT, end INT, undecided BINARY"
)
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_strings(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte window that also occurs in a document with a smaller id.

    Returns ``doc_id, n_bytes, spans, kept_bytes``. Matching uses the original UTF-8 bytes, and ``window``
    must be at least 8. ``spans`` are the maximal removed ranges, zero-based and end-exclusive. They may
    split a character, so ``kept_bytes`` is binary. Repeats within a single document are kept.

    Rows are deduplicated by ``corpus.deduplicate_by_id``, null text is treated as empty, other columns are
    ignored, and empty input returns no rows. ``shard_bytes`` does not affect the result.
    """
    if window < 8:
        raise ValueError("The window must have at least 8 bytes")
    docs = select_id_and_text(deduplicate_by_id(docs))
    duplicate_spans = _find_duplicate_spans(
        _extract_regions(docs, window), window, shard_bytes
    )
    return docs.join(duplicate_spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        f"doc_id BIGINT, n_bytes BIGINT, spans {_SPANS_TYPE}, kept_bytes BINARY",
    )


@checkpointed
def _extract_regions(docs: DataFrame, window: int) -> DataFrame:
    """Return candidate regions as ``doc_id, offset, site, content, digest``. All copies of a window share a site."""
    seed = 8 * max(1, window // 12)

    def build_extents(postings: DataFrame) -> DataFrame:
        site = xxhash64("first_doc", floor(col("first_position") / _SITE_BYTES))
        shift = floor((col("position") - col("first_position")) / _SITE_BYTES + 0.5)
        start = greatest(F.min("position") + seed - window, lit(0))
        extents = postings.groupBy("doc_id", site.alias("site"), shift).agg(
            start.alias("offset"), (F.max("position") + window - start).alias("length")
        )
        return extents.groupBy("doc_id").agg(
            collect_list(struct("site", "offset", "length")).alias("extents")
        )

    extents = match_fingerprints(
        docs,
        partial(_select_seeds, seed, window),
        2 / (window - seed + 2),
        build_extents,
    )
    texts = docs.join(extents, "doc_id").select(
        "doc_id", col("text").cast("binary"), "extents"
    )
    content = substring("text", col("offset") + 1, col("length"))
    regions = texts.select("*", inline("extents")).select(
        "doc_id", "offset", "site", content.alias("content")
    )
    return regions.withColumn("digest", unhex(sha2("content", 256)))


def _get_uint64_offsets(length: int) -> tuple[int, ...]:
    """Return the start offsets of the 8-byte chunks that cover ``length`` bytes."""
    return length - 8, *range(0, length - 8, 8)


def _select_seeds(
    seed: int, window: int, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    chunk_hashes = texts.octets * GOLDEN_GAMMA
    chunk_hashes ^= chunk_hashes >> np.uint64(32)
    hashes = np.zeros(max(0, len(chunk_hashes) - seed), dtype=np.uint64)
    for offset in _get_uint64_offsets(seed):
        hashes += chunk_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    positions = minimizers(hashes, texts.offsets, seed, window)
    rows = segment_ids(np.diff(np.searchsorted(positions, texts.offsets)))
    return rows, positions - texts.offsets[rows], hashes[positions]


@checkpointed
def _find_duplicate_spans(
    regions: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping ``spans`` for each document that contains duplicates.

    Identical regions are added to the suffix array once, under their earliest document. In later
    documents the entire region is marked as a duplicate.
    """
    key_cols = ["site", "digest"]
    distinct = regions.groupBy(*key_cols, "content").agg(
        F.min("doc_id").alias("first_doc")
    )
    distinct = distinct.withColumns(
        {"region": monotonically_increasing_id(), "length": F.length("content")}
    )
    distinct = materialize(distinct)
    duplicates = _find_duplicates_in_regions(
        distinct.drop("digest", "length"), window, shard_bytes
    )
    duplicates = duplicates.groupBy("region").agg(
        collect_list(struct("start", "end")).alias("repeats")
    )
    region_results = distinct.drop("content").join(duplicates, "region", "left")

    full_span = array(struct(lit(0).alias("start"), col("length").alias("end")))
    to_remove = when(col("doc_id") > col("first_doc"), full_span).otherwise(
        col("repeats")
    )
    spans = skew_join(regions.drop("content"), region_results, key_cols).select(
        "doc_id", "offset", inline(to_remove)
    )
    span = struct(
        *((col("offset") + col(field)).alias(field) for field in ("start", "end"))
    )
    return spans.groupBy("doc_id").agg(collect_list(span).alias("spans"))


def _find_duplicates_in_regions(
    regions: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``region, start, end`` for the duplicate spans in distinct regions. Skewed sites are sharded."""
    shard_counts = regions.groupBy("site").agg(
        ceil(F.sum(F.length("content")) / shard_bytes).alias("shards")
    )
    skewed_sites = broadcast_if_small(materialize(shard_counts.filter("shards > 1")))
    shard = xxhash64("site", pmod(xxhash64("content"), "shards"))
    sharded = skew_join(regions, skewed_sites, ["site"], "left").withColumn(
        "shard", shard
    )
    sorted_regions = sharded.repartition("shard").sortWithinPartitions("shard")
    shard_results = sorted_regions.mapInArrow(
        partial(_scan_shard_batches, window), _SHARD_RESULT_SCHEMA
    )
    # A batch needs as many iterations as its largest shard, so limit batches by bytes only, not by row count.
    with temporary_setting(
        regions.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", 0
    ):
        shard_results = materialize(
            shard_results.withColumn("stretch", monotonically_increasing_id())
        )
    cross_shard_spans = _find_cross_shard_duplicates(
        shard_results.filter(isnotnull("undecided")), window
    )
    return (
        shard_results.filter(isnull("undecided"))
        .select(*cross_shard_spans.columns)
        .union(cross_shard_spans)
    )


def _find_cross_shard_duplicates(candidates: DataFrame, window: int) -> DataFrame:
    """Find windows that are first occurrences in their shard but occur earlier in another shard of the site.

    These windows form contiguous runs that are mostly identical across shards, so only the earliest copy
    of each run is compared window by window.
    """

    def with_earliest_doc(df: DataFrame) -> DataFrame:
        return skew_join(
            df,
            df.groupBy("content").agg(F.min("first_doc").alias("earliest")),
            ["content"],
        )

    def substring_columns(length: Column | int) -> list[Column | str]:
        content = substring("content", col("place") + 1, length)
        return [
            "region",
            "first_doc",
            expr("start + place AS start"),
            content.alias("content"),
        ]

    def verify_matches(postings: DataFrame) -> DataFrame:
        run_id = col("position") - row_number().over(
            Window.partitionBy("doc_id").orderBy("position")
        )
        extents = postings.withColumn("run", run_id).groupBy(
            col("doc_id").alias("stretch"), "run"
        )
        extents = extents.agg(
            F.min("position").alias("place"), F.max("position").alias("last")
        )
        runs = candidates.withColumnRenamed("undecided", "content").join(
            extents, "stretch"
        )
        runs = materialize(
            with_earliest_doc(
                runs.select(*substring_columns(col("last") - col("place") + window))
            )
        )

        offsets = explode(sequence(lit(0), F.length("content") - window))
        windows = (
            runs.filter("first_doc = earliest")
            .withColumn("place", offsets)
            .select(*substring_columns(window))
        )
        duplicates = runs.unionByName(with_earliest_doc(windows)).filter(
            "first_doc > earliest"
        )
        return duplicates.selectExpr(
            "region", "start", "start + length(content) AS end"
        )

    prefixed = candidates.selectExpr(
        "stretch AS doc_id",
        "concat(unhex(lpad(hex(site), 16, '0')), undecided) AS text",
    )
    return match_fingerprints(
        prefixed, partial(_hash_windows_by_site, window), 1, verify_matches
    )


def _hash_windows_by_site(
    window: int, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every window together with its site id, which is the 8-byte prefix of each text."""
    rows, positions, hashes = _select_seeds(window, window, texts)
    hashes += texts.octets[texts.offsets[rows]]
    return rows[positions >= 8], positions[positions >= 8] - 8, hashes[positions >= 8]


def _scan_shard_batches(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for regions, starts in whole_groups(batches, ["shard"]):
        # Skip sites with a single region, since there is nothing to compare it with.
        counts = np.diff(starts, append=len(regions))
        regions = regions.filter(
            (counts > 1).repeat(counts) | regions["shards"].is_valid().to_numpy()
        )
        if not len(regions):
            continue
        starts, counts = find_runs(regions["shard"].to_numpy())
        # Suffix arrays in a batch are built in lockstep, so batch shards of similar size together.
        sizes = np.add.reduceat(byte_lengths(regions["content"]), starts)
        size_order = np.argsort(sizes.repeat(counts), kind="stable")
        regions = regions.take(size_order).combine_chunks().to_batches()[0]
        bounds = lengths_to_offsets(find_runs(regions["shard"].to_numpy())[1])
        for shards in iter_bounded_slices(np.sort(sizes), _BATCH_BYTES):
            yield from _find_duplicates_in_shards(
                regions[bounds[shards.start] : bounds[shards.stop]], window
            )


def _find_duplicates_in_shards(
    regions: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a batch of complete shards.

    For multi-shard sites, also yield the text of first occurrences for the cross-shard comparison.
    """
    texts = TextBuffer(regions["content"])
    row_ids = segment_ids(np.diff(texts.offsets))
    is_window = valid_window_mask(texts.offsets, window)
    suffixes = build_suffix_arrays(
        texts.data,
        texts.offsets[lengths_to_offsets(find_runs(regions["shard"].to_numpy())[1])],
    )
    suffixes = suffixes[is_window[suffixes]]

    matches = np.arange(1, len(suffixes))
    for offset in _get_uint64_offsets(window):
        matches = matches[
            texts.octets[suffixes[matches] + offset]
            == texts.octets[suffixes[matches - 1] + offset]
        ]
    group_starts = np.delete(np.arange(len(suffixes)), matches)
    doc_ids = regions["first_doc"].to_numpy()[row_ids[suffixes]]
    is_duplicate = np.zeros(len(texts.data), dtype=bool)
    is_duplicate[suffixes] = doc_ids > np.minimum.reduceat(
        doc_ids, group_starts
    ).repeat(np.diff(group_starts, append=len(suffixes)))

    def mask_to_spans(mask: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
        starts, stops = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        rows = row_ids[starts]
        lengths = stops - starts - 1 + window
        start = (starts - texts.offsets[rows]).astype(np.int32)
        id_columns = {
            name: regions[name].take(rows) for name in ("site", "region", "first_doc")
        }
        return (
            id_columns | {"start": start, "end": start + lengths.astype(np.int32)},
            starts,
            lengths,
        )

    duplicates, starts, _ = mask_to_spans(is_duplicate)
    yield pa.record_batch(
        duplicates | {"undecided": pa.nulls(len(starts), pa.binary())}
    )
    is_sharded = regions["shards"].is_valid().to_numpy(zero_copy_only=False)
    candidates, starts, lengths = mask_to_spans(
        is_window & ~is_duplicate & is_sharded[row_ids]
    )
    yield pa.record_batch(
        candidates
        | {
            "undecided": as_binary(
                texts.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_bounded_slices(byte_lengths(batch["text"]), 4 * SLICE_BYTES):
            texts, span_lists = TextBuffer(batch["text"][rows]), batch["spans"][rows]
            row_ids = segment_ids(span_lists.value_lengths().fill_null(0).to_numpy())
            # Leave a gap between texts so that spans from adjacent documents are not merged.
            base_offsets = (texts.offsets[:-1] + np.arange(len(texts)))[row_ids]
            starts, ends = (
                span_lists.flatten().field(field).to_numpy() + base_offsets
                for field in ("start", "end")
            )
            order = starts.argsort()
            first, ends = merge_spans(starts[order], ends[order])
            first = order[first]
            row_ids = row_ids[first]
            starts = starts[first] - base_offsets[first]
            ends = ends - base_offsets[first]

            boundaries = np.stack([starts, ends], axis=1) + texts.offsets[row_ids, None]
            segment_lengths = np.diff(
                boundaries.ravel(), prepend=0, append=len(texts.data)
            )
            kept_bytes = texts.data[
                (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
            ]
            span_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
            spans = pa.record_batch(
                {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
            )
            output_columns = {
                "doc_id": batch["doc_id"][rows],
                "n_bytes": np.diff(texts.offsets),
                "spans": pa.ListArray.from_arrays(
                    span_offsets, spans.to_struct_array()
                ),
                "kept_bytes": as_binary(
                    kept_bytes,
                    texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
            yield pa.record_batch(output_columns)
