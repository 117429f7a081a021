"""The track table: one row per vessel and second, partitioned by UTC date and sorted by vessel."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
)

from wakeline.errors import MissingTableError, WriteConflictError
from wakeline.files import SharedPath
from wakeline.functions.clock import DAY, to_epoch_day, utc_date
from wakeline.operators.changes import INITIAL, compute_batch_changes, diff_tracks
from wakeline.schemas import LOAD_KEY, TRACK_KEY, TRACK_REQUIRED, TRACK_SCHEMA
from wakeline.sources.inputs import create_empty_df
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.versions import LOG_FOLDER, VersionedFolder

CHANGE_SCHEMA = f"store_version BIGINT, batch_id BIGINT, file_name STRING, change_type STRING, {TRACK_SCHEMA}"
CHANGE_ORDER = ("store_version", "batch_id", "file_name")

_BATCHES = "batches"
_BATCH_SCHEMA = f"load_id BIGINT, file_name STRING, {TRACK_SCHEMA}"
_TIME_COLUMNS = ("report_time", "time_text", "timestamp")


def _constraint_violations() -> dict[str, Column]:
    return {
        **{f"a row without {name}": isnull(name) for name in TRACK_REQUIRED},
        "a time with a fraction of a second": unix_micros("report_time") % 1_000_000
        != 0,
    }


TRACK_LAYOUT = TableLayout(
    TRACK_SCHEMA,
    TRACK_KEY,
    lambda: utc_date("report_time"),
    _constraint_violations,
    keeps_count=True,
)


@dataclass(frozen=True)
class StagedLoad:
    """Cleaned batches staged for a store. They and their attachments become visible when the load commits."""

    spark: SparkSession
    store_path: str
    name: str

    @property
    def batches(self) -> DataFrame:
        return self.spark.read.schema(_BATCH_SCHEMA).parquet(self.attachment(_BATCHES))

    def attachment(self, kind: str) -> str:
        """Return the path of this load's Parquet side table of the given kind, such as its load report."""
        return f"{self.store_path}/{kind}/load={self.name}"

    def has(self, kind: str) -> bool:
        return SharedPath(self.spark, self.attachment(kind)).exists()


class TrackStore(Table):
    """A track ``Table`` enforcing non-null ``TRACK_REQUIRED`` columns, whole-second timestamps and unique keys.

    The last two constraints limit a vessel to 86,400 rows per day, which the track operators rely on.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        super().__init__(spark, path, TRACK_LAYOUT, version)

    @classmethod
    def create(cls, tracks: DataFrame, path: str) -> "TrackStore":
        """Create a new store from existing track rows."""
        store = cls(tracks.sparkSession, path)
        if store.exists():
            raise WriteConflictError(f"A track table already exists at {path}")
        store.upsert(tracks)
        return store

    def begin_load(self, batches: DataFrame) -> StagedLoad:
        """Stage track rows with their ``LOAD_KEY``. The store is unchanged until ``finish_load`` commits them."""
        load = StagedLoad(
            self.spark, self.path, self._folder.new_folder().rpartition("/")[2]
        )
        batches.to(create_empty_df(self.spark, _BATCH_SCHEMA).schema).write.parquet(
            load.attachment(_BATCHES)
        )
        return load

    def finish_load(
        self, load: StagedLoad, progress: Mapping[str, int] | None = None
    ) -> None:
        """Upsert the staged batches in a single commit, with the same result as applying them sequentially."""
        self._upsert(
            load.batches.withColumn("_batch", struct(*LOAD_KEY)).drop(*LOAD_KEY),
            progress,
            load.name,
        )

    def attachments(self, kind: str, schema: str) -> DataFrame:
        """Read the side tables of the given kind from all committed loads into one DataFrame."""
        self.require_exists()
        if not SharedPath(self.spark, f"{self.path}/{kind}").exists():
            return create_empty_df(self.spark, schema)
        attachment_rows = self.spark.read.schema(f"{schema}, load STRING").parquet(
            f"{self.path}/{kind}"
        )
        commits = self.spark.read.schema("attachment STRING").json(
            f"{self.path}/{LOG_FOLDER}/*.json", multiLine=True
        )
        return attachment_rows.join(
            commits, col("load") == col("attachment"), "left_semi"
        ).drop("load")

    def last_changes(self) -> DataFrame:
        """Return the changes between the previous version and this one as ``CHANGE_SCHEMA`` rows.

        Changes are computed on demand, so they add no write overhead, but superseded directories must be
        retained until every consumer has processed them. Only changes from loads have a ``batch_id``.
        """
        previous = TrackStore(self.spark, self.path, self.version - 1)
        if load_name := self._folder.version.attachment:
            existing = previous.read_if_present(
                self.partitions(changed_after=previous.version)
            )
            changes = compute_batch_changes(
                StagedLoad(self.spark, self.path, load_name).batches, existing
            )
        elif previous.exists():
            changed_dates = self.partitions_changed_since(previous.version)
            changes = diff_tracks(
                previous.read(changed_dates), self.read(changed_dates)
            )
        else:
            changes = self.read().withColumn("change_type", lit(INITIAL))
        changes = changes.withColumnRenamed("load_id", "batch_id").withColumn(
            "store_version", lit(self.version)
        )
        return create_empty_df(self.spark, CHANGE_SCHEMA).unionByName(
            changes, allowMissingColumns=True
        )


def read_tracks(
    spark: SparkSession,
    path: str,
    first_date: str | None = None,
    last_date: str | None = None,
) -> DataFrame:
    """Read a ``TrackStore`` or a plain Parquet track table. Raises ``MissingTableError`` if neither exists.

    The optional UTC date bounds are inclusive. Store partitions outside the range are pruned before file listing.
    """
    if not VersionedFolder(spark, path).holds_foreign_data():
        store = TrackStore(spark, path)
        first_day = -math.inf if first_date is None else to_epoch_day(first_date)
        last_day = math.inf if last_date is None else to_epoch_day(last_date)
        return store.read(
            [
                date
                for date in store.partitions()
                if first_day <= to_epoch_day(date) <= last_day
            ]
        )
    tracks = spark.read.schema(TRACK_SCHEMA).parquet(path)
    if first_date is not None:
        tracks = tracks.filter(
            col("report_time") >= timestamp_seconds(lit(to_epoch_day(first_date) * DAY))
        )
    if last_date is not None:
        tracks = tracks.filter(
            col("report_time")
            < timestamp_seconds(lit((to_epoch_day(last_date) + 1) * DAY))
        )
    return tracks


def read_any_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_tracks``, but also accept plain tables with string timestamps, returned as ``time_text``."""
    if not VersionedFolder(spark, path).holds_foreign_data():
        return TrackStore(spark, path).read()
    tracks = spark.read.parquet(path)
    for name, data_type in tracks.dtypes:
        if name in _TIME_COLUMNS:
            return tracks.withColumnRenamed(
                name, "time_text" if data_type == "string" else "report_time"
            )
    raise MissingTableError(
        f"The table at {path} has none of the columns {', '.join(_TIME_COLUMNS)}"
    )
