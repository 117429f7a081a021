"""Source, checkpoint and trigger configuration for streaming jobs."""

import json
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wakeline.errors import WriteConflictError
from wakeline.files import SharedPath
from wakeline.scratch import materialize, scratch_scope
from wakeline.session import temporary_setting
from wakeline.sources import deliveries
from wakeline.sources.inputs import require_input, decode_uri
from wakeline.sources.journal import Journal
from wakeline.sources.table import Table

# By default Spark ignores files a week older than the newest one, and moved files keep their modification time.
_MAX_FILE_AGE = "3650000d"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming job's input directory and its checkpoint location on shared storage.

    Without a trigger ``interval`` such as ``"1 minute"``, the job processes the available files and stops.
    When restarted with the same ``progress_path`` and outputs, it resumes from its checkpoint. No job uses a
    watermark, because late reports and old files must always be processed.

    ``state_partitions`` is fixed when the job first starts and defaults to one per core. Every state partition
    is checkpointed on each micro-batch, so the high partition count used for batch shuffles would be wasteful.
    """

    folder: str
    progress_path: str
    interval: str | None = None
    max_files: int | None = None
    state_partitions: int | None = None

    def parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        return self._stream(spark, "parquet", schema)

    def whole_files(self, spark: SparkSession) -> DataFrame:
        """Stream ``file_id, file_name, body`` for each file in the input directory or its subdirectories."""
        files = self._stream(
            spark, "binaryFile", deliveries.BINARY_FILE_SCHEMA, recursiveFileLookup=True
        )
        return deliveries.as_deliveries(files, self.folder)

    def job_id(self, spark: SparkSession) -> str:
        """Return the streaming query ID, which is stable across restarts but changes with a new checkpoint."""
        return json.loads(
            SharedPath(spark, f"{self.progress_path}/metadata").read_text()
        )["id"]

    def files_taken(self, spark: SparkSession, epoch: int) -> DataFrame:
        """Return ``file_id, file_name`` for a micro-batch's input files, read from the checkpoint's source log."""

        def get_log_offset(batch_id: int) -> int:
            offset_file = SharedPath(spark, f"{self.progress_path}/offsets/{batch_id}")
            return (
                json.loads(offset_file.read_text().splitlines()[-1])["logOffset"]
                if batch_id >= 0
                else -1
            )

        offsets = list(range(get_log_offset(epoch - 1) + 1, get_log_offset(epoch) + 1))
        log_names = ",".join(f"{offset},{offset}.compact" for offset in offsets)
        reader = spark.read.schema("path STRING, timestamp BIGINT, batchId BIGINT")
        entries = reader.json(f"{self.progress_path}/sources/0/{{{log_names}}}").filter(
            col("batchId").isin(offsets)
        )
        file_name = deliveries.relative_file_name(
            spark, self.folder, decode_uri("path")
        )
        return entries.select(col("timestamp").alias("file_id"), file_name)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return stream.writeStream.option(
            "checkpointLocation", self.progress_path
        ).trigger(**trigger)

    def start(
        self,
        stream: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``apply_batch(df, epoch)`` for each micro-batch. Failed batches are replayed.

        Each batch is materialized first, so ``apply_batch`` can read it repeatedly without recomputing the
        decoding or the state update, and runs with the session's own shuffle and adaptive execution settings.
        """
        spark = stream.sparkSession

        @scratch_scope()
        def process_batch(df: DataFrame, epoch: int) -> None:
            apply_batch(materialize(df, spark), epoch)

        writer = self.writer(stream).outputMode(mode).foreachBatch(process_batch)
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        # A streaming query copies the session configuration when it starts.
        with _query_start_lock, temporary_setting(
            spark, "spark.sql.shuffle.partitions", num_partitions
        ):
            return writer.start()

    def _stream(
        self, spark: SparkSession, file_format: str, schema: str, **options: bool
    ) -> DataFrame:
        reader = (
            spark.readStream.format(file_format)
            .schema(schema)
            .options(maxFileAge=_MAX_FILE_AGE, **options)
        )
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(require_input(spark, self.folder))


def is_epoch_applied(table: Table | Journal, epoch: int) -> bool:
    """Return whether this micro-batch was already applied to a table that commits the ``epoch`` with its data."""
    last_epoch = table.progress.get("epoch", -1)
    if epoch < last_epoch:
        raise WriteConflictError(
            f"{table.path} is at epoch {last_epoch}; it was built with another progress folder"
        )
    return epoch == last_epoch
