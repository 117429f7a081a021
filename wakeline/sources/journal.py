"""A keyed merge-on-read table for frequent small upserts."""

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from wakeline.operators.distribution import broadcast_if_small, get_max_row_per_key
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.versions import UNPARTITIONED

MAX_ENTRIES = 32


class Journal:
    """A table where each append adds one entry per affected partition, and reads return the latest row per key.

    An append writes only its own rows. Once a partition reaches ``max_entries``, the next append compacts it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        max_entries: int = MAX_ENTRIES,
    ):
        self._layout = layout
        self._max_entries = max_entries
        entry_layout = replace(
            layout, schema=f"{layout.schema}, entry BIGINT", partition=self._entry_name
        )
        self._table = Table(spark, path, entry_layout)

    @property
    def path(self) -> str:
        return self._table.path

    @property
    def progress(self) -> Mapping[str, int]:
        return self._table.progress

    def partitions_of(self, df: DataFrame) -> list[str]:
        if self._layout.partition is None:
            return [UNPARTITIONED]
        return [_partition_of(entry) for entry in self._table.partitions_of(df)]

    def read(self) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been appended."""
        return self._current(self._table.read_if_present())

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``. Only matching rows are shuffled."""
        join_keys = list(self._layout.key)
        return self._current(
            self._table.read_if_present().join(
                broadcast_if_small(keys_df.select(join_keys)), join_keys, "left_semi"
            )
        )

    def appended(self, partitions: Collection[str]) -> DataFrame:
        """Return all rows appended to ``partitions``, without a shuffle. Matches ``read`` if keys are unique."""
        return self._table.read_if_present(self._entries(partitions)).drop("entry")

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        """Atomically append ``df``, which must have unique keys."""
        entry_counts = Counter(map(_partition_of, self._table.partitions()))
        entries_to_compact = self._entries(
            [
                partition
                for partition, count in entry_counts.items()
                if count >= self._max_entries
            ]
        )
        df = df.withColumn("entry", lit(self._table.version + 1))
        if entries_to_compact:
            existing_df = self._table.read(entries_to_compact)
            df = get_max_row_per_key(
                existing_df.union(df.select(*existing_df.columns)),
                self._layout.key,
                "entry",
            )
        self._table.replace(df, entries_to_compact, progress)

    def _entry_name(self) -> Column:
        partition = (
            lit(UNPARTITIONED)
            if self._layout.partition is None
            else self._layout.partition()
        )
        return concat(partition.cast("string"), lit(f"_{self._table.version + 1}"))

    def _entries(self, partitions: Collection[str]) -> list[str]:
        return [
            entry
            for entry in self._table.partitions()
            if _partition_of(entry) in partitions
        ]

    def _current(self, df: DataFrame) -> DataFrame:
        return get_max_row_per_key(df, self._layout.key, "entry").drop("entry")


def _partition_of(entry: str) -> str:
    return entry.rpartition("_")[0]
