"""Maintenance jobs for track tables. An interrupted job leaves its table unchanged."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, xxhash64

from wakeline.errors import ConstraintError
from wakeline.functions.clock import MINUTE, to_epoch_day
from wakeline.operators import audit, upkeep
from wakeline.operators.changes import AFTER, BEFORE, DELETE, INSERT, diff_tracks
from wakeline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    prepare_load_rows,
    extract_vessel_types,
)
from wakeline.operators.distribution import broadcast_if_small
from wakeline.plans.verify import audit_rows
from wakeline.schemas import TRACK_COLUMNS, TRACK_KEY
from wakeline.scratch import materialize
from wakeline.sources.track_store import TrackStore
from wakeline.sources.versions import publishing

KEEP_DAYS = 30

log = logging.getLogger(__name__)


def recategorize_store(messages: DataFrame, store_path: str) -> DataFrame:
    """Backfill rows stored as Other with their vessel's known category. Return the changes and their evidence."""
    store = TrackStore(messages.sparkSession, store_path)
    tracks = store.read()
    known_categories = materialize(
        upkeep.resolve_known_categories(tracks, extract_vessel_types(messages))
    )
    changes = materialize(upkeep.find_category_changes(tracks, known_categories))
    if dates := store.partitions_of(changes):
        before = store.read(dates)
        store.replace(
            upkeep.with_known_categories(before, known_categories),
            dates,
            check=partial(_validate_keys_unchanged, before),
        )
    return changes


def reprocess_store(
    base_tracks: DataFrame,
    messages: DataFrame,
    store_path: str,
    old_rules: CleaningRules,
    new_rules: CleaningRules,
) -> DataFrame:
    """Correct a store as if ``messages`` had been loaded with ``new_rules`` instead of ``old_rules``.

    ``base_tracks`` is the table before those loads, such as an earlier version of the store, and ``messages``
    holds all batches loaded since. Only keys whose results differ between the rule sets are modified, in one write.
    Returns the rows that were ``removed``, ``added`` or ``changed``; empty if the store was already correct.
    """
    store = TrackStore(messages.sparkSession, store_path)
    join_keys = list(TRACK_KEY)
    rules_diff = diff_tracks(
        prepare_load_rows(messages, old_rules), prepare_load_rows(messages, new_rules)
    )
    rules_diff = materialize(rules_diff.filter(col("change_type") != BEFORE))
    is_delete = col("change_type") == DELETE
    restored_rows = base_tracks.join(
        rules_diff.filter(is_delete), join_keys, "left_semi"
    )
    expected_rows = (
        rules_diff.filter(~is_delete).select(*TRACK_COLUMNS).unionByName(restored_rows)
    )
    affected_dates = store.partitions_of(rules_diff)
    affected_keys = broadcast_if_small(rules_diff.select(join_keys))

    def read_affected_rows() -> DataFrame:
        return store.read(affected_dates).join(affected_keys, join_keys, "left_semi")

    existing_rows = read_affected_rows()
    pending_changes = materialize(diff_tracks(existing_rows, expected_rows))
    if dates := store.partitions_of(pending_changes):
        unchanged_rows = store.read(dates).join(
            broadcast_if_small(pending_changes.select(join_keys)),
            join_keys,
            "left_anti",
        )
        upserts = pending_changes.filter(col("change_type").isin(INSERT, AFTER)).drop(
            "change_type"
        )
        store.replace(unchanged_rows.unionByName(upserts), dates)
    applied_changes = diff_tracks(existing_rows, read_affected_rows()).filter(
        col("change_type") != BEFORE
    )
    return applied_changes.replace(
        {DELETE: "removed", INSERT: "added", AFTER: "changed"}, subset="change_type"
    )


def thin_old_tracks(
    spark: SparkSession,
    store_path: str,
    keep_days: int = KEEP_DAYS,
    bucket_seconds: int = 10 * MINUTE,
    as_of: str | None = None,
) -> list[str]:
    """Downsample dates more than ``keep_days`` days before ``as_of`` to one report per vessel and time bucket.

    ``as_of`` defaults to the store's latest date, so pass it explicitly if reports may be affected by clock skew.
    Partitions downsampled by an earlier run are skipped unless a load has modified them since. Returns
    the dates that were rewritten.
    """
    store = TrackStore(spark, store_path)
    store.require_exists()
    epoch_days = {date: to_epoch_day(date) for date in store.partitions()}
    cutoff = (
        max(epoch_days.values(), default=0) if as_of is None else to_epoch_day(as_of)
    ) - keep_days

    version_key = f"thinned_{bucket_seconds}s_version"
    cutoff_key = f"thinned_{bucket_seconds}s_before_day"
    changed_dates = set(
        store.partitions(changed_after=store.progress.get(version_key, 0))
    )
    last_cutoff = store.progress.get(cutoff_key, cutoff)
    dates = [
        date
        for date, day in epoch_days.items()
        if day < cutoff and (date in changed_dates or day >= last_cutoff)
    ]
    if dates:
        downsampled_tracks = upkeep.get_latest_per_bucket(
            store.read(dates), bucket_seconds
        )
        store.replace(
            downsampled_tracks,
            dates,
            {version_key: store.version + 1, cutoff_key: cutoff},
        )
    log.info("Thinned %d dates of %s", len(dates), store.path)
    return dates


def repair_tracks(
    raw_tracks: DataFrame,
    store_path: str,
    quarantine_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the recoverable rows of an unvalidated table to a new store, audit it, and return its rows.

    Unrepairable rows are published as Parquet at ``quarantine_path``, each with its ``reason``.
    """
    repaired_rows = materialize(audit.repair_rows(raw_tracks, rules))
    with publishing(raw_tracks.sparkSession, quarantine_path) as version_dir:
        audit.find_unrepairable_rows(raw_tracks, repaired_rows, rules).write.parquet(
            version_dir
        )
    tracks = TrackStore.create(repaired_rows.drop("row_id"), store_path).read()
    result = audit_rows(tracks, store_path, rules.box)
    if result.total_rows:
        result.require_pass()
    return tracks


def reconcile_stores(
    left_df: DataFrame, right_df: DataFrame, output_path: str
) -> DataFrame:
    """Compare two track tables by date, and publish the keys whose rows differ along with both versions."""
    shared_keys = materialize(audit.find_shared_keys(left_df, right_df))
    with publishing(left_df.sparkSession, output_path) as version_dir:
        shared_keys.filter(isnotnull("versions")).select(
            *TRACK_KEY, "versions.*"
        ).write.parquet(version_dir)
    return audit.compare_by_date(left_df, right_df, shared_keys)


def _validate_keys_unchanged(before: DataFrame, after: DataFrame) -> None:
    def compute_key_checksum(tracks: DataFrame) -> Row:
        return tracks.agg(
            count("*"), F.sum(xxhash64(*TRACK_KEY).cast("decimal(38, 0)"))
        ).first()

    if compute_key_checksum(before) != compute_key_checksum(after):
        raise ConstraintError(
            "The rewritten rows do not have the keys of the rows they were to replace"
        )
