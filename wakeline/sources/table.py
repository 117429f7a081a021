"""A keyed Parquet table that is updated by rewriting only the affected partitions."""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    raise_error,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from wakeline.errors import ConstraintError, MissingTableError
from wakeline.files import SharedPath
from wakeline.operators.distribution import BROADCAST_ROWS
from wakeline.session import limit_listing_parallelism
from wakeline.sources.inputs import create_empty_df
from wakeline.sources.versions import UNPARTITIONED, VersionedFolder

_PART = "part"
_BREACH_MARK = "<breach>"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, unique key, partitioning and constraints.

    ``partition`` derives a date or month from the key. ``breaches`` maps descriptions of constraint violations
    to predicates matching the rows an upsert must reject. With ``keeps_count``, upserts store the row count
    in the version metadata, so retrieving it needs no scan.
    """

    schema: str
    key: tuple[str, ...]
    partition: Callable[[], Column] | None = None
    breaches: Callable[[], Mapping[str, Column]] = dict
    keeps_count: bool = False


class Table:
    """A versioned table with atomic writes. Columns are cast to the layout's schema on write.

    Partition names are the partition values as strings. An earlier ``version`` can be read as long as its
    directories exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        version: int | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self._folder = VersionedFolder(spark, path, version)
        self._empty = create_empty_df(spark, layout.schema)

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def progress(self) -> Mapping[str, int]:
        """Progress counters that writers committed atomically with their data."""
        return self._folder.version.progress

    @property
    def version(self) -> int:
        return self._folder.version.number

    def exists(self) -> bool:
        return self.version > 0

    def require_exists(self) -> None:
        if not self.exists():
            raise MissingTableError(f"No table at {self.path}")

    def partitions(self, changed_after: int = 0) -> list[str]:
        """List non-empty partitions, optionally only those last written after version ``changed_after``."""
        folders = self._folder.version.folders
        return sorted(
            name
            for name in folders
            if self._folder.written_in(folders[name]) > changed_after
        )

    def partitions_changed_since(self, version: int) -> list[str]:
        """List the partitions written or dropped after ``version``."""
        previous_folders = VersionedFolder(
            self.spark, self.path, version
        ).version.folders
        return sorted(
            {
                name
                for name, _ in previous_folders.items()
                ^ self._folder.version.folders.items()
            }
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the partitions that ``rows`` belong to. Date-based partitioning bounds the size of the result."""
        return (
            [UNPARTITIONED]
            if self.layout.partition is None
            else sorted(self._count_by_partition(rows))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        self.require_exists()
        return self.read_if_present(partitions)

    def read_if_present(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        folders = self._folder.version.folders
        names = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return self._scan([folders[name] for name in sorted(names)])

    def row_count(self) -> int:
        if (stored_count := self._folder.version.row_count) is not None:
            return stored_count
        return self.read().count() if self._folder.version.folders else 0

    def overwrite(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(rows, self.partitions(), progress)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        progress: Mapping[str, int] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Drop ``partitions`` and overwrite the partitions that ``rows`` belong to.

        ``check`` is called with the written rows before the commit and may raise to abort it.
        """
        written_folders = self._write(self._spread(rows.to(self._empty.schema)))
        if check is not None:
            check(self._scan(list(written_folders.values())))
        retained_folders = {
            name: folder
            for name, folder in self._folder.version.folders.items()
            if name not in partitions
        }
        self._folder.commit(retained_folders | written_folders, progress)

    def upsert(self, rows: DataFrame) -> list[str]:
        """Insert or replace rows by key and return the affected partitions.

        Raises ``ConstraintError`` if ``rows`` contains duplicate keys or violates the layout's constraints.
        ``rows`` is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        return self._upsert(rows.to(self._empty.schema).withColumn("_batch", lit(0)))

    def superseded(self) -> list[str]:
        return self._folder.superseded()

    def _upsert(
        self,
        rows: DataFrame,
        progress: Mapping[str, int] | None = None,
        attachment: str | None = None,
    ) -> list[str]:
        """Upsert ``rows``, keeping the highest ``_batch`` for each key. Keys must be unique within a batch.

        If the incoming keys are few enough to broadcast, existing rows are copied without a shuffle. Otherwise
        incoming and existing rows share a single shuffle, which both distributes them across output files and
        co-locates rows with the same key.
        """
        partition_counts = (
            self._count_by_partition(rows) if self.exists() or attachment else {}
        )
        if self.exists() and not (partition_counts or progress or attachment):
            return []
        key_cols = list(self.layout.key)
        existing = self.read_if_present(partition_counts)
        rows = rows.withColumn("_is_new", lit(True))
        if 0 < sum(partition_counts.values()) <= BROADCAST_ROWS:
            candidates = self._with_partition(rows).repartition(
                self.spark.sparkContext.defaultParallelism, _PART
            )
            unchanged = existing.join(
                broadcast(rows.select(key_cols)), key_cols, "left_anti"
            )
        else:
            combined = rows.unionByName(
                existing.withColumn("_is_new", lit(False)), allowMissingColumns=True
            )
            candidates = self._spread(combined)
            unchanged = self._empty

        dedup_window = Window.partitionBy(_PART, *key_cols).orderBy(
            desc("_is_new"), desc("_batch")
        )
        rank_cols = {
            "_rank": row_number().over(dedup_window),
            "_shared_rank": rank().over(dedup_window),
        }
        violation = self._first_breach()
        is_latest = when(violation.isNull(), col("_rank") == 1).otherwise(
            raise_error(violation)
        )
        deduplicated = (
            candidates.withColumns(rank_cols)
            .filter(is_latest)
            .select(*self._empty.columns, _PART)
        )
        try:
            written_folders = self._write(
                deduplicated.unionByName(self._with_partition(unchanged))
            )
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(f"{_BREACH_MARK}(.*?){_BREACH_MARK}", str(error)):
                raise ConstraintError(
                    f"Refused to write to {self.path}: {match[1]}"
                ) from None
            raise
        row_count = None
        if self.layout.keeps_count and self.exists():
            row_count = self.row_count() + self._growth(
                existing, self._scan(list(written_folders.values()))
            )
        elif self.layout.keeps_count and attachment is None:
            row_count = rows.count()
        self._folder.commit(
            {**self._folder.version.folders, **written_folders},
            progress,
            attachment,
            row_count,
        )
        return sorted(written_folders)

    @staticmethod
    def _growth(before: DataFrame, after: DataFrame) -> int:
        """Return the net change in row count from ``before`` to ``after``. Only Parquet footers are read."""
        deltas = before.select(lit(-1).alias("sign")).union(after.select(lit(1)))
        return deltas.agg(zeroifnull(F.sum("sign"))).first()[0]

    def _first_breach(self) -> Column:
        """Return an error message for an incoming row's first constraint violation, or null if there is none.

        The message contains the violation and the row's key, delimited by ``_BREACH_MARK``.
        """
        predicates = {
            "a repeated key": col("_rank") > col("_shared_rank"),
            **self.layout.breaches(),
        }
        violation = coalesce(
            *(when(predicate, name) for name, predicate in predicates.items())
        )
        message = concat_ws(" at ", violation, struct(*self.layout.key).cast("string"))
        return when(
            col("_is_new") & violation.isNotNull(),
            concat(lit(_BREACH_MARK), message, lit(_BREACH_MARK)),
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            _PART,
            (
                lit(UNPARTITIONED)
                if self.layout.partition is None
                else self.layout.partition()
            ),
        )

    def _count_by_partition(self, rows: DataFrame) -> dict[str, int]:
        counts = self._with_partition(rows).groupBy(_PART).count()
        return dict(counts.select(col(_PART).cast("string"), "count").collect())

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by key for writing.

        Partitioned tables use range partitioning, so a large partition is split evenly into many files with
        non-overlapping key ranges.
        """
        if self.layout.partition is None:
            return self._with_partition(rows.repartition(*self.layout.key))
        return self._with_partition(rows).repartitionByRange(_PART, *self.layout.key)

    def _write(self, repartitioned: DataFrame) -> dict[str, str]:
        """Write to a new directory and return a mapping from partition name to subdirectory."""
        folder = self._folder.new_folder()
        sorted_rows = repartitioned.sortWithinPartitions(
            _PART, *self.layout.key
        ).select(*self._empty.columns, _PART)
        sorted_rows.write.partitionBy(_PART).parquet(f"{self.path}/{folder}")
        names = SharedPath(self.spark, f"{self.path}/{folder}").names()
        return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in names}

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._empty
        paths = (f"{self.path}/{folder}" for folder in folders)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self.layout.schema).parquet(*paths)
