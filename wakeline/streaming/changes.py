"""Change data capture (CDC) for the track store.

The store rewrites entire date partitions, so its data files cannot be streamed. Its version manifests are
streamed instead: each appears once, when a write commits, and identifies where to find that write's changes.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.changes import DELETE, INSERT
from wakeline.schemas import TRACK_KEY, TRACK_SCHEMA
from wakeline.scratch import materialize, scratch_scope
from wakeline.sources.inputs import create_empty_df
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.track_store import CHANGE_ORDER, CHANGE_SCHEMA, TrackStore
from wakeline.sources.versions import LOG_FOLDER
from wakeline.streaming.feeds import Feed

CHANGES_LAYOUT = TableLayout(
    CHANGE_SCHEMA,
    (*CHANGE_ORDER, *TRACK_KEY, "change_type"),
    lambda: col("store_version"),
)

_VERSIONS_PER_BATCH = 16


@dataclass(frozen=True)
class TrackUpdate:
    """A micro-batch of ``CHANGE_SCHEMA`` rows and, if the source is a store, its snapshot after those changes."""

    epoch: int
    changes: DataFrame
    store: TrackStore | None

    def removes_rows(self) -> bool:
        """Return whether the update contains deletes, which only come from maintenance such as downsampling.

        Views that cannot retract rows are rebuilt in that case.
        """
        return (
            self.store is not None
            and not self.changes.filter(col("change_type") == DELETE).isEmpty()
        )


def follow_tracks(
    spark: SparkSession, feed: Feed, apply_update: Callable[[TrackUpdate], None]
) -> StreamingQuery:
    """Stream all changes from the store at ``feed.folder`` to ``apply_update``, starting at its first version.

    ``feed.max_files`` limits the versions per micro-batch. A plain directory of Parquet track rows is also
    supported: it is append-only, so all rows are inserts. After a failure, the same update is replayed.
    """
    if not TrackStore(spark, feed.folder).exists():
        inserts = feed.parquet(spark, TRACK_SCHEMA).withColumn(
            "change_type", lit(INSERT)
        )
        empty_df = create_empty_df(spark, CHANGE_SCHEMA)
        return feed.start(
            inserts,
            lambda df, epoch: apply_update(
                TrackUpdate(epoch, empty_df.unionByName(df, True), None)
            ),
        )

    @scratch_scope()
    def process_versions(versions: DataFrame, epoch: int) -> None:
        snapshots = [
            TrackStore(spark, feed.folder, version)
            for (version,) in sorted(versions.collect())
        ]
        changes = reduce(
            lambda acc, df: acc.union(df),
            (snapshot.last_changes() for snapshot in snapshots),
        )
        apply_update(TrackUpdate(epoch, materialize(changes), snapshots[-1]))

    log_feed = replace(
        feed,
        folder=f"{feed.folder}/{LOG_FOLDER}",
        max_files=feed.max_files or _VERSIONS_PER_BATCH,
    )
    versions = log_feed.whole_files(spark).select(
        substring_index("file_name", ".", 1).cast("bigint")
    )
    return log_feed.writer(versions).foreachBatch(process_versions).start()


def record_changes(spark: SparkSession, feed: Feed, table_path: str) -> StreamingQuery:
    """Write each of a store's changes exactly once to a ``CHANGES_LAYOUT`` table.

    Raises ``MissingTableError`` if the store does not exist.
    """
    TrackStore(spark, feed.folder).require_exists()
    return follow_tracks(
        spark,
        feed,
        lambda update: Table(spark, table_path, CHANGES_LAYOUT).replace(
            update.changes, []
        ),
    )
