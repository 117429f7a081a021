"""Daily summary tables, refreshed incrementally from the track store so dashboards avoid full table scans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.clock import format_month
from wakeline.operators.statistics import daily_stats
from wakeline.operators.traffic import daily_cell_sketches
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.track_store import TrackStore, read_tracks

DAILY_STATS = TableLayout(
    "report_date DATE, ship_category STRING, report_count BIGINT, vessel_count BIGINT, speed_count BIGINT,"
    " avg_speed DOUBLE",
    key=("report_date", "ship_category"),
    partition=lambda: format_month("report_date"),
)
CELL_SKETCHES = TableLayout(
    "lat_min INT, lon_min INT, report_date DATE, report_count BIGINT, vessels BINARY",
    key=("report_date", "lat_min", "lon_min"),
    partition=lambda: format_month("report_date"),
)


def refresh_daily_stats(
    spark: SparkSession, store_path: str, summary_path: str
) -> DataFrame:
    """Create or refresh the ``daily_stats`` summary table and return it."""
    return _refresh_summary(
        spark, store_path, Table(spark, summary_path, DAILY_STATS), daily_stats
    )


def refresh_cell_sketches(
    spark: SparkSession, store_path: str, summary_path: str
) -> DataFrame:
    """Create or refresh the ``daily_cell_sketches`` summary table and return it."""
    return _refresh_summary(
        spark,
        store_path,
        Table(spark, summary_path, CELL_SKETCHES),
        daily_cell_sketches,
    )


def _refresh_summary(
    spark: SparkSession,
    store_path: str,
    summary: Table,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute the summary only for dates that changed since the last processed store version.

    If a refresh is skipped or fails, the next one catches up. A plain Parquet table is unversioned,
    so it always requires a full refresh.
    """
    store = TrackStore(spark, store_path)
    processed_version = summary.progress.get("store_version", 0)
    progress = {"store_version": store.version}
    if not 0 < processed_version <= store.version:
        summary.overwrite(summarise(read_tracks(spark, store_path)), progress)
    elif changed_dates := store.partitions_changed_since(processed_version):
        months = {date.rpartition("-")[0] for date in changed_dates}
        unchanged_rows = summary.read(months).filter(
            ~col("report_date").cast("string").isin(changed_dates)
        )
        summary.replace(
            unchanged_rows.unionByName(summarise(store.read(changed_dates))),
            months,
            progress,
        )
    return summary.read()
