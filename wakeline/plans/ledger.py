"""Multi-batch loading that can resume after an interruption at any point."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lit, row_number, when

from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_messages
from wakeline.operators.feed_quality import build_cleaning_report
from wakeline.plans.ingest import load_and_report
from wakeline.schemas import TRACK_KEY
from wakeline.scratch import materialize, scratch_scope
from wakeline.sources.inputs import create_small_df
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.track_store import TrackStore

LEDGER_LAYOUT = TableLayout(
    "batch_id BIGINT, clean_rows BIGINT, inserted_rows BIGINT, replaced_rows BIGINT, stored_rows BIGINT,"
    " is_finished BOOLEAN",
    key=("batch_id",),
)
BATCHES_PER_STEP = 100

log = logging.getLogger(__name__)


class LedgeredLoad:
    """Loads batches in steps, recording each batch's inserted and replaced row counts in a ledger.

    A step has three phases. ``begin`` computes the counts before the store is modified and saves them as
    unfinished entries, ``write`` upserts, and ``finish`` marks the entries finished. The store commits the ledger
    version together with the rows, so after an interruption a new instance can tell whether the write committed,
    and no batch is counted or reported twice. Only the current step's entries are collected to the driver.
    """

    def __init__(
        self,
        messages: DataFrame,
        store_path: str,
        ledger_path: str,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        self._messages = messages
        self._rules = rules
        self._store = TrackStore(messages.sparkSession, store_path)
        self._ledger = Table(messages.sparkSession, ledger_path, LEDGER_LAYOUT)
        self._mark = f"version of ledger {self._ledger.path}"
        self._begun: DataFrame | None = None

    def run(self, batches_per_step: int = BATCHES_PER_STEP) -> DataFrame:
        """Load all unfinished batches in ``batch_id`` order and return the ledger.

        A batch that arrives after higher batch IDs have finished is loaded after them, overwriting matching keys.
        """
        while self.step(batches_per_step):
            log.info("Finished a step of the load into %s", self._store.path)
        return self.finished()

    @scratch_scope()
    def step(self, max_batches: int) -> bool:
        """Run one complete step and return whether there were any batches to load."""
        if (cleaned_df := self.begin(max_batches)) is None:
            return False
        self.write(cleaned_df)
        self.finish()
        return True

    def finished(self) -> DataFrame:
        return self._ledger.read_if_present().filter("is_finished").drop("is_finished")

    def begin(self, max_batches: int) -> DataFrame | None:
        """Return cleaned rows for interrupted batches and up to ``max_batches`` new ones, or None if none remain."""
        if self._store.progress.get(self._mark) == self._ledger.version:
            self.finish()
        entries = self._ledger.read_if_present()
        unfinished_entries = entries.filter(~col("is_finished")).collect()
        pending_batches = (
            self._messages.select("batch_id")
            .distinct()
            .join(entries, "batch_id", "left_anti")
        )
        new_ids = [
            row.batch_id
            for row in pending_batches.orderBy("batch_id").take(max_batches)
        ]
        batch_ids = [entry.batch_id for entry in unfinished_entries] + new_ids
        if not batch_ids:
            return None

        self._begun = self._messages.filter(col("batch_id").isin(batch_ids))
        cleaned_df = materialize(clean_messages(self._begun, self._rules))
        stored_count = (
            max(entry.stored_rows for entry in unfinished_entries)
            if unfinished_entries
            else self._store.row_count()
        )
        self._ledger.overwrite(
            entries.union(self._new_entries(new_ids, cleaned_df, stored_count))
        )
        return cleaned_df

    def write(self, cleaned_df: DataFrame) -> None:
        cleaning_report = build_cleaning_report(self._begun, self._rules)
        load_and_report(
            self._store,
            cleaned_df,
            cleaning_report,
            progress={self._mark: self._ledger.version},
        )

    def finish(self) -> None:
        self._ledger.overwrite(self._ledger.read().withColumn("is_finished", lit(True)))

    def _new_entries(
        self, batch_ids: list[int], cleaned_df: DataFrame, stored_count: int
    ) -> DataFrame:
        """Build ledger entries. A key not in the store or an interrupted batch is an insert for its first batch."""
        stored_keys = self._store.read_if_present(
            self._store.partitions_of(cleaned_df)
        ).select(*TRACK_KEY)
        new_batch_id = when(col("batch_id").isin(batch_ids), col("batch_id"))
        counts_df = (
            cleaned_df.select(*TRACK_KEY, new_batch_id.alias("batch_id"))
            .unionByName(stored_keys, allowMissingColumns=True)
            .withColumn(
                "rank",
                row_number().over(Window.partitionBy(*TRACK_KEY).orderBy("batch_id")),
            )
            .groupBy("batch_id")
            .agg(count("*"), count_if(col("rank") == 1))
        )
        counts = {
            batch_id: (row_count, insert_count)
            for batch_id, row_count, insert_count in counts_df.collect()
        }
        entries = []
        for batch_id in batch_ids:
            row_count, insert_count = counts.get(batch_id, (0, 0))
            stored_count += insert_count
            entries.append(
                (
                    batch_id,
                    row_count,
                    insert_count,
                    row_count - insert_count,
                    stored_count,
                    False,
                )
            )
        return create_small_df(cleaned_df.sparkSession, entries, LEDGER_LAYOUT.schema)
