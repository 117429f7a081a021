"""Ingestion of feed deliveries into the track table.

Within a batch, deduplication keeps the first valid report per vessel and second. Across batches the latest
takes precedence, but even a late-arriving batch overwrites a stored row. Reloading the same input leaves
the track rows unchanged.

Every load writes a report with a row per batch or file. Rows, report and quarantine are committed atomically.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wakeline.functions.categories import OTHER
from wakeline.operators import cleaning
from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.feed_quality import (
    DROP_REASONS,
    build_cleaning_funnel,
    build_cleaning_report,
)
from wakeline.operators.ordering import with_offsets
from wakeline.plans.inspection import KNOWN_TYPES_LAYOUT
from wakeline.schemas import LOAD_KEY, MESSAGE_COLUMNS, TRACK_KEY
from wakeline.scratch import materialize, scratch_scope
from wakeline.sources import deliveries, json_feed
from wakeline.sources.csv_reports import read_csv_files
from wakeline.sources.table import Table
from wakeline.sources.track_store import StagedLoad, TrackStore

CSV_RULES = CleaningRules(day_first=True)

REPORTS, QUARANTINE = "reports", "quarantine"

_FUNNEL_COLUMNS = ("message_count", "position_count", *DROP_REASONS, "kept_count")
_CATEGORY_COUNT_COLUMNS = {
    category: f"{category.lower()}_count"
    for category in ("Cargo", "Tanker", "Fishing", OTHER)
}
_COUNT_COLUMNS = (*_FUNNEL_COLUMNS, *_CATEGORY_COUNT_COLUMNS.values())
_REPORT_SCHEMA = ", ".join(
    ["source STRING, load_id BIGINT, file_name STRING, is_readable BOOLEAN"]
    + [f"{name} BIGINT" for name in (*_COUNT_COLUMNS, "stored_rows")]
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Summary metrics for a load. ``read_load_reports`` returns the metrics per batch and file.

    ``dropped`` counts reports by cleaning rule, and under ``superseded`` those replaced by a later batch of
    the same load. ``quarantine_path`` is a Parquet table of the input that could not be read.
    """

    messages_read: int
    dropped: dict[str, int]
    loaded_by_category: dict[str, int]
    rows_stored: int
    quarantine_path: str | None


def read_load_reports(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per loaded batch or file, with its cleaning funnel, category counts and resulting store size."""
    return TrackStore(spark, store_path).attachments(REPORTS, _REPORT_SCHEMA)


def read_quarantined_files(spark: SparkSession, store_path: str) -> DataFrame:
    """Return ``file_name, reason`` for the files quarantined by any load into the store."""
    quarantined = TrackStore(spark, store_path).attachments(
        QUARANTINE, json_feed.QUARANTINE_SCHEMA
    )
    return quarantined.filter(isnotnull("reason")).distinct()


def upsert_batches(
    messages: DataFrame, store: TrackStore, rules: CleaningRules = DEFAULT_RULES
) -> int:
    """Upsert decoded batches in one write, without a load report. Return the store's resulting row count."""
    store.finish_load(
        store.begin_load(_with_load_key(cleaning.clean_messages(messages, rules)))
    )
    rows_stored = store.row_count()
    log.info("%s now holds %d rows", store.path, rows_stored)
    return rows_stored


@scratch_scope()
def ingest_messages(
    messages: DataFrame,
    store_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    types_path: str | None = None,
) -> LoadReport:
    """Load decoded batches, creating the store if it does not exist.

    If ``types_path`` is set, vessel types are forward-filled from earlier batches and from the
    ``KNOWN_TYPES_LAYOUT`` table at that path, which is updated once the load has succeeded.
    """
    store = TrackStore(messages.sparkSession, store_path)
    funnel = build_cleaning_report(messages, rules)
    if types_path is None:
        return _summarise_load(
            store,
            load_and_report(store, cleaning.clean_messages(messages, rules), funnel),
        )
    types_table = Table(messages.sparkSession, types_path, KNOWN_TYPES_LAYOUT)
    history = materialize(
        cleaning.build_type_history(messages, types_table.read_if_present())
    )
    load = load_and_report(
        store,
        cleaning.clean_with_forward_filled_types(messages, history, rules),
        funnel,
    )
    types_table.overwrite(cleaning.get_latest_types(history))
    return _summarise_load(store, load)


def ingest_json_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    rules: CleaningRules = DEFAULT_RULES,
    by_name: bool = False,
) -> LoadReport:
    """Load the JSON array files found by ``deliveries.read_deliveries``. Unreadable files do not fail the load."""
    files = deliveries.read_deliveries(spark, input_path, by_name)
    store = TrackStore(spark, store_path)
    skipped = (
        None
        if deliveries.is_archive(input_path)
        else deliveries.list_skipped_files(spark, input_path)
    )
    return _summarise_load(store, load_json_files(store, files, rules, skipped))


@scratch_scope()
def ingest_json_lines(
    lines: DataFrame, store_path: str, rules: CleaningRules = DEFAULT_RULES
) -> LoadReport:
    """Load a log of ``line_no, line_text`` as one batch. Use ``json_feed.read_log_lines`` to read it from files."""
    is_corrupt = col("line_kind") == "corrupt"
    store = TrackStore(lines.sparkSession, store_path)
    decoded = materialize(
        json_feed.decode_lines(lines).withColumn(
            "line_text", when(is_corrupt, col("line_text"))
        )
    )
    messages = decoded.filter(col("line_kind") == "envelope").select(*MESSAGE_COLUMNS)
    corrupt_lines = decoded.filter(is_corrupt).select("line_no", "line_text")
    clean = cleaning.clean_messages(messages, rules)
    return _summarise_load(
        store,
        load_and_report(
            store, clean, build_cleaning_report(messages, rules), corrupt_lines
        ),
    )


@scratch_scope()
def ingest_csv_files(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    rules: CleaningRules = CSV_RULES,
    by_name: bool = False,
) -> LoadReport:
    """Load CSV files of flat reports, discovered and ordered like JSON files. Dates are day-first by default."""
    records = materialize(read_csv_files(spark, input_path, by_name))
    store = TrackStore(spark, store_path)
    is_report = isnull("rejected_text")
    rejected = records.filter(~is_report).select("batch_id.file_name", "rejected_text")
    if not deliveries.is_archive(input_path):
        rejected = rejected.unionByName(
            deliveries.list_hidden_files(spark, input_path), allowMissingColumns=True
        )
    clean = cleaning.clean_flat_reports(records.filter(is_report), rules)
    return _summarise_load(
        store,
        load_and_report(
            store, clean, build_cleaning_funnel(records, is_report, rules), rejected
        ),
    )


@scratch_scope()
def load_json_files(
    store: TrackStore,
    files: DataFrame,
    rules: CleaningRules,
    skipped: DataFrame | None = None,
    progress: Mapping[str, int] | None = None,
) -> StagedLoad:
    """Load rows of ``file_id, file_name, body``, quarantining both unreadable and ``skipped`` files."""
    decoded = materialize(
        json_feed.decode_files(
            files.withColumn("batch_id", deliveries.file_batch_id())
        ),
        store.spark,
    )
    messages = json_feed.extract_messages(decoded)
    unreadable = json_feed.get_unreadable_files(decoded)
    files_without_messages = decoded.filter(isnull("seq")).select(
        "batch_id", "is_readable"
    )
    funnel = build_cleaning_report(messages, rules).unionByName(
        files_without_messages, allowMissingColumns=True
    )
    quarantine = unreadable if skipped is None else unreadable.union(skipped)
    return load_and_report(
        store, cleaning.clean_messages(messages, rules), funnel, quarantine, progress
    )


@scratch_scope()
def load_and_report(
    store: TrackStore,
    clean: DataFrame,
    funnel: DataFrame,
    quarantine: DataFrame | None = None,
    progress: Mapping[str, int] | None = None,
) -> StagedLoad:
    """Upsert cleaned batches, committing them with their load report, quarantine and the caller's ``progress``."""
    load = store.begin_load(_with_load_key(clean))
    _build_load_report(store, load.batches, _with_load_key(funnel)).write.parquet(
        load.attachment(REPORTS)
    )
    if quarantine is not None:
        quarantine.write.parquet(load.attachment(QUARANTINE))
    store.finish_load(load, progress)
    return load


def _with_load_key(df: DataFrame) -> DataFrame:
    """Replace ``batch_id``, a number or a ``deliveries.file_batch_id`` struct, with the ``LOAD_KEY`` columns."""
    if isinstance(df.schema["batch_id"].dataType, StructType):
        return df.select("batch_id.*", "*").drop("batch_id")
    return df.withColumnRenamed("batch_id", "load_id").withColumn(
        "file_name", lit(None).cast("string")
    )


def _build_load_report(
    store: TrackStore, batches: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Build one report row per batch or file. A new key counts as an insert in the first batch that contains it."""
    keys = batches.select(*TRACK_KEY, *LOAD_KEY)
    if store.exists():
        stored_keys = store.read(store.partitions_of(batches)).select(*TRACK_KEY)
        matched_keys = stored_keys.join(
            broadcast_if_small(batches.select(*TRACK_KEY)), list(TRACK_KEY), "left_semi"
        )
        keys = keys.unionByName(matched_keys, allowMissingColumns=True)
    first_seen = keys.groupBy(*TRACK_KEY).agg(F.min(struct(*LOAD_KEY)).alias("first"))
    inserts = first_seen.select("first.*", lit(1).alias("count")).filter(
        isnotnull("load_id")
    )
    category_flags = batches.select(
        *LOAD_KEY,
        *(
            (col("ship_category") == category).cast("int").alias(name)
            for category, name in _CATEGORY_COUNT_COLUMNS.items()
        ),
    )
    is_readable = (
        bool_and("is_readable") if "is_readable" in funnel.columns else lit(None)
    )
    batch_metrics = (
        funnel.unionByName(category_flags, allowMissingColumns=True)
        .unionByName(inserts, allowMissingColumns=True)
        .groupBy(*LOAD_KEY)
        .agg(
            coalesce(is_readable, lit(True)).alias("is_readable"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in (*_COUNT_COLUMNS, "count")
            ),
        )
    )
    source = when(isnull("file_name"), "batch").otherwise("file")
    stored_rows = store.row_count() + col("offset") + col("count")
    return with_offsets(batch_metrics, LOAD_KEY).select(
        source.alias("source"),
        *LOAD_KEY,
        "is_readable",
        *_COUNT_COLUMNS,
        stored_rows.alias("stored_rows"),
    )


def _summarise_load(store: TrackStore, load: StagedLoad) -> LoadReport:
    report = store.spark.read.schema(_REPORT_SCHEMA).parquet(load.attachment(REPORTS))
    totals = (
        zeroifnull(F.sum(name))
        for name in ("message_count", "kept_count", *DROP_REASONS)
    )
    rows_stored, messages_read, kept_count, *drop_counts = report.agg(
        F.max("stored_rows"), *totals
    ).first()
    latest_rows = load.batches.groupBy(*TRACK_KEY).agg(
        max_by("ship_category", struct(*LOAD_KEY)).alias("category")
    )
    loaded_counts = dict(sorted(latest_rows.groupBy("category").count().collect()))
    summary = LoadReport(
        messages_read=messages_read,
        dropped={
            **dict(zip(DROP_REASONS, drop_counts)),
            "superseded": kept_count - sum(loaded_counts.values()),
        },
        loaded_by_category=loaded_counts,
        rows_stored=store.row_count() if rows_stored is None else rows_stored,
        quarantine_path=load.attachment(QUARANTINE) if load.has(QUARANTINE) else None,
    )
    log.info("Loaded into %s: %s", store.path, summary)
    return summary
