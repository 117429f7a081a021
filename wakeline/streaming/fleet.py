"""Live fleet views. A vessel's row is replaced only by a newer report, and only changed vessels are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.categories import category_from_code, parse_type_code
from wakeline.functions.geo import cell_corner
from wakeline.operators import cleaning
from wakeline.operators.changes import BEFORE
from wakeline.operators.cleaning import DEFAULT_RULES, REPORT_VALUES, CleaningRules
from wakeline.operators.distribution import get_max_row_per_key
from wakeline.operators.statistics import GRID_DEGREES
from wakeline.schemas import MESSAGE_SCHEMA, TRACK_SCHEMA
from wakeline.scratch import materialize
from wakeline.sources.journal import Journal
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.track_store import CHANGE_ORDER
from wakeline.streaming.changes import TrackUpdate, follow_tracks
from wakeline.streaming.feeds import Feed, is_epoch_applied

SNAPSHOT_LAYOUT = TableLayout(TRACK_SCHEMA, key=("mmsi",))
GRID_LAYOUT = TableLayout(
    "lat_min INT, lon_min INT, ship_category STRING, vessel_count BIGINT",
    key=("lat_min", "lon_min", "ship_category"),
)

# The grid cell each vessel is counted in. ``place`` is null if all of the vessel's reports were deleted.
_VESSEL_CELLS_LAYOUT = TableLayout(
    "mmsi BIGINT, place STRUCT<report_time: TIMESTAMP, lat_min: INT, lon_min: INT, ship_category: STRING>",
    ("mmsi",),
)


def follow_active_vessels(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain a ``SNAPSHOT_LAYOUT`` ``Journal`` from a message feed, keeping vessel types in state across batches.

    As in a batch load, ties on ``report_time`` are broken by highest ``batch_id``, then lowest ``seq``.
    """
    messages = cleaning.validate_reports(
        cleaning.with_report_fields(feed.parquet(spark, MESSAGE_SCHEMA)), rules
    )
    is_report = cleaning.is_position() & isnull("fault")
    is_static = cleaning.is_usable_static()
    report = struct(
        "report_time", "batch_id", bitwise_not("seq").alias("earliness"), *REPORT_VALUES
    )
    static_data = struct(
        "batch_id", "seq", parse_type_code(cleaning.reported_ship_type()).alias("code")
    )
    updated_vessels = (
        messages.filter(is_report | is_static)
        .groupBy("mmsi")
        .agg(
            F.max(when(is_report, report)).alias("report"),
            F.max(when(is_static, static_data)).alias("statement"),
        )
        .filter(isnotnull("report"))
        .select(
            "mmsi",
            "report.*",
            category_from_code(col("statement.code")).alias("ship_category"),
        )
    )
    return feed.start(
        updated_vessels,
        lambda df, _epoch: Journal(spark, table_path, SNAPSHOT_LAYOUT).append(df),
        "update",
    )


def follow_density_grid(
    spark: SparkSession, feed: Feed, table_path: str, degrees: int = GRID_DEGREES
) -> StreamingQuery:
    """Maintain a ``GRID_LAYOUT`` table of vessel counts per cell and category.

    The source is a track store or a directory of track rows. When a vessel moves, its old cell is decremented
    and its new cell is incremented. The grid is committed before the per-vessel cells, so a replayed
    micro-batch computes the same cell changes.
    """

    def apply_update(update: TrackUpdate) -> None:
        grid = Table(spark, table_path, GRID_LAYOUT)
        vessel_cells = Journal(spark, f"{table_path}/_places", _VESSEL_CELLS_LAYOUT)
        if is_epoch_applied(vessel_cells, update.epoch):
            return
        cell_changes = materialize(
            _get_vessel_cell_changes(update, vessel_cells, degrees)
        )
        progress = {"epoch": update.epoch}
        if not is_epoch_applied(grid, update.epoch):
            deltas = cell_changes.select(
                stack(lit(2), "old", lit(-1), "place", lit(1)).alias(
                    "place", "vessel_count"
                )
            )
            deltas = (
                deltas.filter(isnotnull("place"))
                .select("place.*", "vessel_count")
                .drop("report_time")
            )
            by_cell = (
                grid.read_if_present().unionByName(deltas).groupBy(*GRID_LAYOUT.key)
            )
            grid.overwrite(
                by_cell.agg(F.sum("vessel_count").alias("vessel_count")).filter(
                    "vessel_count > 0"
                ),
                progress,
            )
        vessel_cells.append(cell_changes, progress)

    return follow_tracks(spark, feed, apply_update)


def _get_vessel_cell_changes(
    update: TrackUpdate, vessel_cells: Journal, degrees: int
) -> DataFrame:
    """Return ``mmsi, old, place`` for vessels whose latest report is inserted, updated or deleted by ``update``."""
    cell = struct("report_time", *cell_corner(degrees), "ship_category").alias("place")
    if update.removes_rows():
        latest = update.store.read().groupBy("mmsi").agg(F.max(cell).alias("place"))
        return latest.join(
            vessel_cells.read().toDF("mmsi", "old"), "mmsi", "full"
        ).filter("NOT old <=> place")
    upserts = update.changes.filter(col("change_type") != BEFORE).select(
        "mmsi", cell, *CHANGE_ORDER
    )
    latest = get_max_row_per_key(
        upserts, ["mmsi"], struct("place.report_time", *CHANGE_ORDER)
    ).select("mmsi", "place")
    latest = materialize(latest)
    previous = vessel_cells.look_up(latest).toDF("mmsi", "old")
    return latest.join(previous, "mmsi", "left").filter(
        "old IS NULL OR place.report_time >= old.report_time"
    )
