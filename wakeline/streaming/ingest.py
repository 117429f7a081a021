"""Ingest JSON files into the track table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules
from wakeline.operators.distribution import coalesce_file_splits, ensure_min_parallelism
from wakeline.plans.ingest import load_json_files
from wakeline.schemas import ARCHIVE_SCHEMA
from wakeline.sources import deliveries
from wakeline.sources.track_store import TrackStore
from wakeline.streaming.feeds import Feed


def ingest_folder(
    spark: SparkSession,
    feed: Feed,
    store_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load each new JSON array file from a directory or an append-only archive as a separate batch.

    Files are named and ordered as in ``sources.deliveries`` and cleaned independently, so the result does not
    depend on micro-batch size. The store commits each epoch with its rows and load report, so a committed batch
    that is replayed after a failure is skipped. Hidden files are listed once at startup, not per micro-batch.
    """
    is_archive = deliveries.is_archive(feed.folder)
    file_stream = (
        feed.parquet(spark, ARCHIVE_SCHEMA) if is_archive else feed.whole_files(spark)
    )
    pending_hidden_files = (
        [] if is_archive else [deliveries.list_hidden_files(spark, feed.folder)]
    )

    def load_batch(files: DataFrame, epoch: int) -> None:
        store = TrackStore(spark, store_path)
        epoch_key = f"epoch of stream {feed.job_id(spark)}"
        if store.progress.get(epoch_key) == epoch:
            return
        if is_archive:
            load_json_files(
                store,
                ensure_min_parallelism(files, "file_id"),
                rules,
                progress={epoch_key: epoch},
            )
            return
        # Zero-byte files produce no rows, but the checkpoint still lists them among the micro-batch's inputs.
        empty_files = (
            feed.files_taken(spark, epoch)
            .join(files, "file_name", "left_anti")
            .withColumn("body", lit(""))
        )
        hidden_files = pending_hidden_files.pop() if pending_hidden_files else None
        load_json_files(
            store,
            empty_files.unionByName(coalesce_file_splits(files)),
            rules,
            hidden_files,
            {epoch_key: epoch},
        )

    return feed.writer(file_stream).foreachBatch(load_batch).start()
