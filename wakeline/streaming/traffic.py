"""Streaming traffic counts and area alerts.

Their state grows with history and can never expire, so it is stored in date-partitioned tables instead of
the state store. Each micro-batch reads only the affected partitions, and applying it is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.clock import MINUTE, period_start, utc_date
from wakeline.operators.areas import (
    build_area_alerts,
    join_containing_areas,
    filter_by_kind,
)
from wakeline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    extract_valid_reports,
)
from wakeline.operators.distribution import broadcast_if_small
from wakeline.operators.statistics import TREND_MINUTES
from wakeline.schemas import MESSAGE_SCHEMA, TRACK_KEY
from wakeline.scratch import materialize
from wakeline.sources.journal import Journal
from wakeline.sources.table import TableLayout, Table
from wakeline.streaming.feeds import Feed

TREND_LAYOUT = TableLayout(
    "bucket_start TIMESTAMP, report_count BIGINT, vessel_count BIGINT",
    key=("bucket_start",),
)
ALERTS_LAYOUT = TableLayout(
    "area_id BIGINT, mmsi BIGINT, report_date DATE, first_time TIMESTAMP, last_time TIMESTAMP",
    key=("area_id", "mmsi", "report_date"),
    partition=lambda: col("report_date"),
)
_SEEN_KEYS_LAYOUT = TableLayout(
    "mmsi BIGINT, report_time TIMESTAMP", TRACK_KEY, lambda: utc_date("report_time")
)


def follow_traffic_trend(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a ``TREND_LAYOUT`` journal from a message feed, deduplicating reports by vessel and second.

    Only new keys are written, and only their buckets are recomputed. Counts are written before the keys
    are marked as seen, so a retried micro-batch finds the same new keys.
    """
    bucket = period_start("report_time", TREND_MINUTES * MINUTE)

    def filter_to_affected_buckets(
        new_keys: DataFrame, existing_keys: DataFrame
    ) -> DataFrame:
        buckets = new_keys.select(bucket.alias("bucket_start")).distinct()
        return existing_keys.join(
            broadcast_if_small(buckets), bucket == col("bucket_start"), "left_semi"
        )

    def update_bucket_counts(batch_keys: DataFrame, _epoch: int) -> None:
        seen_keys_journal = Journal(spark, f"{table_path}/_seen", _SEEN_KEYS_LAYOUT)
        existing_keys = seen_keys_journal.appended(
            seen_keys_journal.partitions_of(batch_keys)
        )
        duplicate_keys = existing_keys.join(
            broadcast_if_small(batch_keys), list(TRACK_KEY), "left_semi"
        )
        new_keys = materialize(
            batch_keys.distinct().join(duplicate_keys, list(TRACK_KEY), "left_anti")
        )
        counts = (
            filter_to_affected_buckets(new_keys, existing_keys)
            .union(new_keys)
            .groupBy(bucket.alias("bucket_start"))
            .agg(
                count("*").alias("report_count"),
                count_distinct("mmsi").alias("vessel_count"),
            )
        )
        Journal(spark, table_path, TREND_LAYOUT).append(counts)
        seen_keys_journal.append(new_keys)

    return feed.start(
        extract_valid_reports(feed.parquet(spark, MESSAGE_SCHEMA), rules).select(
            *TRACK_KEY
        ),
        update_bucket_counts,
    )


def follow_area_alerts(
    spark: SparkSession,
    feed: Feed,
    areas: DataFrame,
    table_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain an ``ALERTS_LAYOUT`` table of vessels reported in restricted areas, one row per area, vessel and day."""

    def upsert_alerts(restricted_reports: DataFrame, _epoch: int) -> None:
        alerts_table = Table(spark, table_path, ALERTS_LAYOUT)
        new_alerts = build_area_alerts(restricted_reports)
        affected_dates = alerts_table.partitions_of(new_alerts)
        merged_alerts = (
            new_alerts.unionByName(alerts_table.read_if_present(affected_dates))
            .groupBy(*ALERTS_LAYOUT.key)
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )
        alerts_table.replace(merged_alerts, affected_dates)

    reports = extract_valid_reports(feed.parquet(spark, MESSAGE_SCHEMA), rules)
    return feed.start(
        join_containing_areas(reports, filter_by_kind(areas, "restricted")).select(
            "area_id", *TRACK_KEY
        ),
        upsert_alerts,
    )
