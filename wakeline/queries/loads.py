"""Queries that load, correct or repair a track table. Each runs on a copy and reads back the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size, struct, when

from wakeline.errors import AuditFailedError
from wakeline.operators.audit import repair_rows
from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules
from wakeline.operators.distribution import ensure_min_parallelism
from wakeline.operators.statistics import DOCUMENT_SCHEMA
from wakeline.plans import ingest, maintenance, publish, summaries
from wakeline.plans.ledger import LedgeredLoad
from wakeline.scratch import materialize, create_scratch_folder
from wakeline.sources.inputs import create_empty_df, read_table, table_path
from wakeline.sources.track_store import TrackStore, read_tracks


def copy_tracks_to_store(spark: SparkSession, data_dir: str) -> TrackStore:
    """Copy the ``tracks`` table into a new scratch store."""
    return TrackStore.create(
        read_table(spark, data_dir, "tracks"), create_scratch_folder(spark)
    )


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived JSON files into a new store and return its tracks."""
    store_path = create_scratch_folder(spark)
    ingest.ingest_json_files(spark, table_path(data_dir, "json_files"), store_path)
    return read_tracks(spark, store_path)


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the receiver's JSON Lines log into a new store and return its tracks."""
    store_path = create_scratch_folder(spark)
    ingest.ingest_json_lines(
        ensure_min_parallelism(read_table(spark, data_dir, "json_lines"), "line_no"),
        store_path,
    )
    return read_tracks(spark, store_path)


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files into a new store and return its tracks."""
    store_path = create_scratch_folder(spark)
    ingest.ingest_csv_files(spark, table_path(data_dir, "csv_files"), store_path)
    return read_tracks(spark, store_path)


def upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending batches and return the updated track table."""
    store = copy_tracks_to_store(spark, data_dir)
    ingest.upsert_batches(read_table(spark, data_dir, "ais_messages"), store)
    return store.read()


def reprocess_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches with month-first date parsing, reprocess them as day-first, and return the changes."""
    messages = read_table(spark, data_dir, "ais_messages")
    store = copy_tracks_to_store(spark, data_dir)
    ingest.upsert_batches(messages, store)
    baseline_tracks = read_table(spark, data_dir, "tracks")
    day_first_rules = CleaningRules(day_first=True)
    return maintenance.reprocess_store(
        baseline_tracks, messages, store.path, DEFAULT_RULES, day_first_rules
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted during its second batch, resume it, and return the ledger."""
    messages = read_table(spark, data_dir, "ais_messages")
    store_path = copy_tracks_to_store(spark, data_dir).path
    ledger_path = create_scratch_folder(spark)

    interrupted_loader = LedgeredLoad(messages, store_path, ledger_path)
    interrupted_loader.step(max_batches=1)
    if (second_batch := interrupted_loader.begin(max_batches=1)) is not None:
        interrupted_loader.write(second_batch)
    return LedgeredLoad(messages, store_path, ledger_path).run()


def load_verify_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, audit and publish, then return a one-row summary. Dashboard metrics are null if the audit fails."""
    store_path = copy_tracks_to_store(spark, data_dir).path
    output_path = create_scratch_folder(spark)
    try:
        _, audit_result = publish.load_verify_publish(
            spark, table_path(data_dir, "ais_messages"), store_path, output_path
        )
        snapshot, document = publish.read_dashboard(spark, output_path)
    except AuditFailedError as exc:
        audit_result = exc
        snapshot, document = create_empty_df(
            spark, publish.SNAPSHOT_RECORD
        ), create_empty_df(spark, DOCUMENT_SCHEMA)

    audit_passed = lit(not audit_result.failed_checks)
    dashboard_metrics = struct(
        "average_speed_overall",
        size("density_grid").cast("bigint").alias("grid_cells"),
        size("traffic_trend").cast("bigint").alias("trend_buckets"),
    )
    counts = snapshot.agg(
        lit(audit_result.total_rows).cast("bigint").alias("stored_rows"),
        audit_passed.alias("audit_passed"),
        when(audit_passed, count("*")).alias("snapshot_rows"),
        when(audit_passed, count_if(col("ship_category") == "Tanker")).alias(
            "tanker_rows"
        ),
    )
    return counts.withColumn(
        "figures", document.select(dashboard_metrics).scalar()
    ).select(*counts.columns, "figures.*")


def refresh_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, upsert the pending batches, and return the refreshed summary."""
    store = copy_tracks_to_store(spark, data_dir)
    summary_path = create_scratch_folder(spark)
    summaries.refresh_daily_stats(spark, store.path, summary_path)
    ingest.upsert_batches(read_table(spark, data_dir, "ais_messages"), store)
    return summaries.refresh_daily_stats(spark, store.path, summary_path)


def recategorize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``Other`` category with each vessel's known category and return the updated rows."""
    messages = read_table(spark, data_dir, "ais_messages")
    return maintenance.recategorize_store(
        messages, copy_tracks_to_store(spark, data_dir).path
    )


def thin_old_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track table with data older than 30 days downsampled to one report per vessel per 10 minutes."""
    store_path = copy_tracks_to_store(spark, data_dir).path
    maintenance.thin_old_tracks(spark, store_path)
    return read_tracks(spark, store_path)


def repair_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repairable rows of ``unchecked_tracks`` to a store that passes the audit and return them."""
    unchecked_tracks = read_table(spark, data_dir, "unchecked_tracks")
    return maintenance.repair_tracks(
        unchecked_tracks, create_scratch_folder(spark), create_scratch_folder(spark)
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ``tracks`` with the repaired ``unchecked_tracks`` and return reconciliation counts per date."""
    repaired_tracks = materialize(
        repair_rows(read_table(spark, data_dir, "unchecked_tracks"))
    )
    daily_counts = maintenance.reconcile_stores(
        read_table(spark, data_dir, "tracks"),
        repaired_tracks,
        create_scratch_folder(spark),
    )
    return daily_counts.withColumnsRenamed(
        {"only_ours": "only_tracks", "only_theirs": "only_unchecked"}
    )
