"""An exact Jaccard self-join on word shingles, using T-occurrence search.

Documents with identical shingle sets are collapsed to one representative. Prefix filtering then assigns
the representatives to candidate groups so that every similar pair shares a group. Each block of a group
gets an inverted index, which is queried with DivideSkip. Shingles are compared by their 64-bit hashes.
"""

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from wakeline.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    lengths_to_offsets,
    segment_ids,
    rolling_hashes,
    valid_window_mask,
)
from wakeline.llm.corpus import (
    checkpointed,
    select_id_and_text,
    deduplicate_by_id,
    exclude_documents,
)
from wakeline.llm.divide_skip import InvertedIndex
from wakeline.llm.postings import match_fingerprints
from wakeline.llm.texts import TextBuffer, iter_text_slices
from wakeline.operators.components import connected_components
from wakeline.operators.distribution import (
    BROADCAST_ROWS,
    broadcast_if_small,
    has_at_most_rows,
    skew_join,
)
from wakeline.scratch import materialize
from wakeline.tasks import whole_groups

BLOCK_DOCUMENTS = 128

# A document with more shingles than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_DOCUMENT = 2048

_DIGEST_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY"
_LINK_SCHEMA = "a BIGINT, b BIGINT, overlap BIGINT, jaccard DOUBLE"
_LINK_COUNT_SCHEMA = "doc_id BIGINT, label BIGINT, n_links BIGINT"


@dataclass(frozen=True)
class Similarity:
    """Two documents are linked if their shingle sets have a Jaccard index of at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text yields
    one shingle. A text with no words, such as a null text, has an empty set and is never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and the similarity must be 1 to 100 percent"
            )


@checkpointed
def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, representative_id`` per document.

    ``component_id`` is the minimum id in the connected component, and ``representative_id`` is the minimum
    id with the same shingle set. Components are exact, but pairs that are already connected are skipped,
    so even a very large cluster of near-duplicates takes linear time.

    Rows are deduplicated by ``corpus.deduplicate_by_id``, extra columns are ignored, and empty input gives
    an empty result. ``block_documents`` bounds memory per task and does not affect the result.
    """
    sets, members = _build_sets_and_members(docs, similarity, all_links=False)
    members = _with_block_count(members, block_documents, "blocks").withColumn(
        "label", col("doc_id")
    )

    # Hash into blocks with two independent seeds so near-duplicates in a large group connect across blocks.
    tiles = members.withColumn(
        "tile",
        explode(array_distinct(array(_block_id("blocks", 0), _block_id("blocks", 1)))),
    )
    tiles = tiles.withColumns({"is_indexed": lit(True), "is_query": lit(True)})
    links = materialize(_find_links(tiles, similarity, all_links=False))
    labels = _component_labels(links)

    multi_block = (
        members.filter("blocks > 1").drop("label").join(labels, "doc_id", "left")
    )
    multi_block = multi_block.withColumn("label", coalesce("label", "doc_id"))
    unresolved = materialize(_exclude_largest_component(multi_block))
    if not unresolved.isEmpty():
        new_links = materialize(
            _find_links(
                _build_tiles(multi_block, unresolved, block_documents),
                similarity,
                all_links=False,
            )
        )
        labels = (
            labels if new_links.isEmpty() else _component_labels(links.union(new_links))
        )
    return _with_components(sets, labels)


@checkpointed
def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return every link ``a, b, overlap, jaccard`` with ``a < b`` between representatives of distinct sets.

    The output is quadratic in the size of a near-duplicate cluster, so prefer ``near_duplicate_groups``
    unless the links themselves are needed. Both functions handle input edge cases the same way.
    """
    _, members = _build_sets_and_members(docs, similarity, all_links=True)
    return _find_links(
        _build_self_join_tiles(members, block_documents), similarity, all_links=True
    )


@checkpointed
def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``near_duplicate_groups`` plus ``n_links``, the number of other documents each one links to.

    Documents with identical sets are counted without being paired. All near-duplicates are compared, as in
    ``similar_pairs``, but their links are counted and merged within each tile instead of emitted as rows.
    """
    sets, members = _build_sets_and_members(docs, similarity, all_links=True)
    tiles = _build_self_join_tiles(members, block_documents)
    tile_counts = materialize(
        _map_tiles(
            tiles,
            partial(_count_tile_links, similarity.min_percent),
            _LINK_COUNT_SCHEMA,
            all_links=True,
        )
    )
    aggregations = F.min("label").alias("least"), F.sum("n_links").alias("n_links")
    linked = materialize(tile_counts.groupBy("doc_id").agg(*aggregations))

    # Connect each of a document's labels to its minimum label. Near-duplicates share the same few labels.
    edges = (
        skew_join(tile_counts, linked, ["doc_id"])
        .select("label", "least")
        .union(linked.select("doc_id", "least"))
    )
    groups = _with_components(
        sets,
        _component_labels(
            materialize(edges.toDF("a", "b").filter("a != b").distinct())
        ),
    )
    copies = sets.select(
        "representative_id",
        (col("doc_id") != col("representative_id")).cast("long").alias("n"),
    )
    counts = copies.union(linked.select("doc_id", "n_links"))
    totals = counts.groupBy("representative_id").agg(F.sum("n").alias("n_links"))
    return skew_join(groups, totals, ["representative_id"]).select(
        *groups.columns, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each of the ``near_duplicate_groups``, with all its columns."""
    return exclude_documents(
        docs, near_duplicate_groups(docs, similarity).filter("doc_id != component_id")
    )


def _build_sets_and_members(
    docs: DataFrame, similarity: Similarity, all_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set size and representative, and the candidate group members with their shingles.

    With ``all_links``, members also get ``copies`` (the number of documents represented) and ``earlier_groups``.
    """
    docs = select_id_and_text(deduplicate_by_id(docs))
    width = similarity.shingle_words
    digests = materialize(docs.mapInArrow(partial(_digest_sets, width), _DIGEST_SCHEMA))
    min_ids = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    sets = skew_join(digests, min_ids, ["digest"], "left")
    sets = materialize(
        sets.select(
            "doc_id",
            "n_shingles",
            coalesce("first", "doc_id").alias("representative_id"),
        )
    )

    representatives = sets.filter("doc_id = representative_id").select(
        "doc_id", "n_shingles"
    )
    build_groups = partial(_candidate_groups, representatives, similarity)
    groups = match_fingerprints(
        docs, partial(_shingle_postings, width), 1 / 6, build_groups
    )
    if all_links:
        copies = sets.groupBy(col("representative_id").alias("doc_id")).agg(
            count("*").alias("copies")
        )
        doc_groups = groups.groupBy("doc_id", "n_shingles").agg(
            sort_array(collect_list("group")).alias("groups")
        )
        strategy = "broadcast" if has_at_most_rows(groups, BROADCAST_ROWS) else "merge"
        groups = materialize(doc_groups.join(copies, "doc_id")).hint(strategy)
    else:
        groups = broadcast_if_small(groups)
    candidates = docs.join(groups, "doc_id", "left_semi")
    shingles = candidates.mapInArrow(
        partial(_pack_sets, width), "doc_id BIGINT, shingles BINARY"
    )
    members = shingles.join(groups, "doc_id")
    if all_links:
        members = members.select("*", posexplode("groups").alias("rank", "group"))
        members = members.withColumn(
            "earlier_groups", F.slice("groups", 1, col("rank"))
        ).drop("groups", "rank")
    return sets, materialize(members)


def _candidate_groups(
    representatives: DataFrame, similarity: Similarity, shared: DataFrame
) -> DataFrame:
    """Apply prefix filtering and return ``group, doc_id, n_shingles``. Linked documents always share a group.

    With shingles ordered from rare to common, the rarest one that two linked documents share is followed
    in both by the rest of their overlap. A document is therefore added to a shingle's group only if enough
    shingles follow it. Shingles that first occur in the same document share a group to limit the group count.
    """

    def meets_threshold(shingle_count: Column) -> Column:
        return 100 * shingle_count >= similarity.min_percent * col("n_shingles")

    # Prune early: most documents have too many unique shingles to reach the threshold.
    candidates = (
        shared.groupBy("doc_id")
        .count()
        .join(representatives, "doc_id")
        .filter(meets_threshold(col("count")))
    )
    candidates = broadcast_if_small(materialize(candidates.drop("count")))
    shingle_counts = (
        shared.join(candidates, "doc_id")
        .groupBy("doc_id", "n_shingles", "occurrences", "first_doc")
        .count()
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy(desc("occurrences"), desc("first_doc"))
    )
    prefixes = shingle_counts.withColumn(
        "in_prefix", meets_threshold(suffix_size)
    ).filter("in_prefix")
    members = materialize(
        prefixes.selectExpr("first_doc AS group", "doc_id", "n_shingles").distinct()
    )
    return skew_join(
        members,
        members.groupBy("group").count().filter("count > 1"),
        ["group"],
        "left_semi",
    )


def _with_block_count(
    members: DataFrame, block_documents: int, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of blocks that the member's group needs."""
    load = F.sum(greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1)))
    blocks = members.groupBy("group").agg(
        least(ceil(load / block_documents), count("*")).alias(output_col)
    )
    return skew_join(members, broadcast_if_small(materialize(blocks)), ["group"])


def _block_id(block_count_col: str, seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), block_count_col)


def _build_tiles(
    members: DataFrame, queries: DataFrame, block_documents: int
) -> DataFrame:
    """Build one tile for each pair of a ``queries`` block and a ``members`` block within a group."""
    queries = _with_block_count(queries, block_documents, "query_blocks")
    members = skew_join(
        members, queries.select("group", "query_blocks").distinct(), ["group"]
    )

    def explode_blocks(block_count_col: str) -> Column:
        return explode(sequence(lit(0), col(block_count_col) - 1))

    members = members.withColumn("block", _block_id("blocks", 0)).withColumn(
        "query_block", explode_blocks("query_blocks")
    )
    queries = queries.withColumn("block", explode_blocks("blocks")).withColumn(
        "query_block", _block_id("query_blocks", 0)
    )
    combined = members.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    return combined.withColumns(
        {
            "tile": expr("block * query_blocks + query_block"),
            "is_indexed": ~col("is_query"),
        }
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    """Return the members outside each group's largest component. Any missing link involves one of them."""
    sizes = members.groupBy("group", "label").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    return skew_join(members, largest, ["group", "label"], "left_anti")


def _build_self_join_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that cover each pair of group members exactly once. The higher block queries the lower one."""
    members = _with_block_count(members, block_documents, "blocks").withColumn(
        "block", _block_id("blocks", 0)
    )
    return members.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).withColumns(
        {
            "tile": expr("least(block, other) * blocks + greatest(block, other)"),
            "is_indexed": expr("block <= other"),
            "is_query": expr("block >= other"),
            "label": col("doc_id"),
        }
    )


def _with_components(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = skew_join(
        sets,
        labels.withColumnRenamed("doc_id", "representative_id"),
        ["representative_id"],
        "left",
    )
    component = coalesce("label", "representative_id")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), "representative_id"
    )


def _component_labels(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links).selectExpr("node AS doc_id", "component AS label")
    )


def _find_links(tiles: DataFrame, similarity: Similarity, all_links: bool) -> DataFrame:
    return _map_tiles(
        tiles,
        partial(_list_links, similarity.min_percent, all_links),
        _LINK_SCHEMA,
        all_links,
    )


def _map_tiles(
    tiles: DataFrame, work: Callable, schema: str, all_links: bool
) -> DataFrame:
    extra_cols = ["copies", "earlier_groups"] if all_links else []
    rows = tiles.select(
        "group",
        "tile",
        "doc_id",
        "label",
        "is_indexed",
        "is_query",
        "shingles",
        *extra_cols,
    )
    ordered = rows.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "doc_id"
    )
    return ordered.mapInArrow(partial(_apply_per_tile, work), schema)


def _apply_per_tile(
    work: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, starts in whole_groups(batches, ["group", "tile"]):
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            yield from work(rows[start:end])


def _list_links(
    min_percent: int, all_links: bool, tile: pa.Table
) -> Iterator[pa.RecordBatch]:
    doc_ids = tile["doc_id"].to_pylist()
    if links := [
        (doc_ids[a], doc_ids[b], *metrics)
        for a, b, *metrics in _search_tile(tile, min_percent, all_links)
    ]:
        yield pa.record_batch(
            list(map(pa.array, zip(*links))), names=["a", "b", "overlap", "jaccard"]
        )


def _count_tile_links(min_percent: int, tile: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield each linked row's count of linked documents and the minimum id of its component within the tile."""
    copies = tile["copies"].to_pylist()
    counts = [0] * len(tile)
    roots = np.arange(len(tile))
    for a, b, *_ in _search_tile(tile, min_percent, all_links=True):
        counts[a] += copies[b]
        counts[b] += copies[a]
        if roots[a] != roots[b]:
            min_root, max_root = sorted((roots[a], roots[b]))
            roots[roots == max_root] = min_root
    if linked_rows := np.flatnonzero(counts).tolist():
        doc_ids = tile["doc_id"].to_numpy()
        yield pa.record_batch(
            {"doc_id": doc_ids, "label": doc_ids[roots], "n_links": counts}
        ).take(linked_rows)


def _search_tile(
    tile: pa.Table, min_percent: int, all_links: bool
) -> Iterator[tuple[int, int, int, float]]:
    """Yield links, by row index, between query rows and indexed rows with different labels.

    With ``all_links``, a link is emitted only in the first group its rows share. Otherwise it merges their labels.
    """
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    doc_ids = tile["doc_id"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    sizes = np.array(list(map(len, sets)))
    is_indexed = tile["is_indexed"].to_numpy()
    indexed = np.flatnonzero(is_indexed)
    if not len(indexed):
        return
    index = InvertedIndex(
        np.concatenate([sets[row] for row in indexed]), sizes[indexed]
    )
    candidates: list[int] = []
    earlier_groups = (
        tile["earlier_groups"].to_pylist() if all_links else [()] * len(tile)
    )
    rows_by_group = defaultdict(list)
    for row in indexed.tolist():
        for group in earlier_groups[row]:
            rows_by_group[group].append(row)

    def next_candidate(set_id: int) -> int:
        return candidates[bisect_left(candidates, set_id)]

    def update_candidates(is_eligible: np.ndarray, label: int) -> None:
        candidates[:] = [
            *np.flatnonzero((is_eligible & (labels != label))[indexed]).tolist(),
            index.size,
        ]

    for query in np.flatnonzero(tile["is_query"].to_numpy()):
        size = int(sizes[query])
        is_eligible = 100 * np.minimum(sizes, size) >= min_percent * np.maximum(
            sizes, size
        )
        if is_indexed[query]:
            is_eligible &= doc_ids < doc_ids[query]
        for group in rows_by_group.keys() & earlier_groups[query]:
            is_eligible[rows_by_group[group]] = False
        update_candidates(is_eligible, labels[query])
        if len(candidates) == 1:
            continue
        min_overlap = -(
            -min_percent
            * (size + int(sizes[indexed[candidates[:-1]]].min()))
            // (100 + min_percent)
        )
        for set_id, overlap in index.search(sets[query], min_overlap, next_candidate):
            row = indexed[set_id]
            union = size + int(sizes[row]) - overlap
            if 100 * overlap >= min_percent * union:
                yield *sorted((row, query)), overlap, overlap / union
                if not all_links:
                    labels[labels == labels[row]] = labels[query]
                    update_candidates(is_eligible, labels[query])


def _shingle_sets(width: int, texts: TextBuffer) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    texts.data[(texts.data >= ord("A")) & (texts.data <= ord("Z"))] += ord("a") - ord(
        "A"
    )
    words = texts.words()
    padding = np.where(words.counts() > 0, np.maximum(width - words.counts(), 0), 0)
    padded = np.insert(
        texts.hashes(words), words.offsets[1:].repeat(padding), GOLDEN_GAMMA
    )
    lengths = words.counts() + padding
    hashes = rolling_hashes(padded, width)
    hashes = hashes[
        valid_window_mask(lengths_to_offsets(lengths), width)[: len(hashes)]
    ]
    sorted_hashes = map(
        np.sort,
        np.split(hashes, lengths_to_offsets(np.maximum(lengths - width + 1, 0))[1:-1]),
    )
    return [
        np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
        for shingles in sorted_hashes
    ]


def _digest_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_text_slices(batches):
        sets = _shingle_sets(width, texts)
        digests = [hashlib.sha256(shingles).digest() for shingles in sets]
        yield pa.record_batch(
            {"doc_id": doc_ids, "n_shingles": list(map(len, sets)), "digest": digests}
        )


def _shingle_postings(
    width: int, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sets = _shingle_sets(width, texts)
    rows = segment_ids(np.array(list(map(len, sets))))
    return rows, np.zeros_like(rows), np.concatenate(sets)


def _pack_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_text_slices(batches):
        sets = _shingle_sets(width, texts)
        packed = as_binary(
            np.concatenate(sets), lengths_to_offsets(np.array(list(map(len, sets))))
        )
        yield pa.record_batch({"doc_id": doc_ids, "shingles": packed})
