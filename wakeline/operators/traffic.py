"""Spatial and temporal aggregations of vessel traffic over all history."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from wakeline.functions.clock import HOUR, format_month, period_index, utc_date
from wakeline.functions.geo import (
    cell_corner,
    cell_id,
    cell_index,
    decode_cell_id,
    position_cell_id,
)
from wakeline.functions.telemetry import known_speed
from wakeline.operators.components import connected_components
from wakeline.operators.statistics import GRID_DEGREES
from wakeline.scratch import materialize

SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A sketch of 2**13 registers takes at most 8 KiB and has a typical relative error of about 1%.
_SKETCH_BITS = 13
_BASELINE_DAYS = 7
_HALF_NEIGHBOURHOOD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def build_heatmap_cells(
    tracks: DataFrame, degrees: float = GRID_DEGREES, max_zoom: int = 6
) -> DataFrame:
    """Count reports and distinct vessels per cell. The cell size starts at ``degrees`` and halves per zoom level.

    ``intensity`` is a cell's vessel count divided by the maximum at its zoom level. Reports are aggregated to
    one row per vessel and finest cell, and a vessel's coarser cells are rolled up from those without a shuffle.
    """
    min_cell_size = degrees / 2**max_zoom
    y = cell_index("latitude", min_cell_size).alias("y")
    x = cell_index("longitude", min_cell_size).alias("x")
    visits = tracks.groupBy("mmsi", y, x).count()
    zoom_levels = (
        struct(
            lit(zoom).alias("zoom"),
            shiftright("y", max_zoom - zoom).alias("cell_y"),
            shiftright("x", max_zoom - zoom).alias("cell_x"),
        )
        for zoom in range(max_zoom + 1)
    )
    cells = materialize(
        visits.withColumn(
            "coarsest", cell_id(shiftright("y", max_zoom), shiftright("x", max_zoom))
        )
        .repartition("mmsi", "coarsest")
        .select("*", inline(array(*zoom_levels)))
        .groupBy("mmsi", "coarsest", "zoom", "cell_y", "cell_x")
        .agg(F.sum("count").alias("count"))
        .groupBy("zoom", "cell_y", "cell_x")
        .agg(F.sum("count").alias("report_count"), count("*").alias("vessel_count"))
    )
    peak_per_zoom = broadcast(
        cells.groupBy("zoom").agg(F.max("vessel_count").alias("peak"))
    )
    return (
        cells.join(peak_per_zoom, "zoom")
        .withColumn("intensity", col("vessel_count") / col("peak"))
        .drop("peak")
    )


def find_traffic_corridors(tracks: DataFrame, degrees: float = 0.125) -> DataFrame:
    """Group adjacent cells with at least the average vessel count into connected components (corridors).

    A corridor is identified by its minimum cell, ordered by ``cell_y, cell_x``.
    """
    cells = materialize(
        tracks.groupBy(position_cell_id(degrees).alias("node")).agg(
            count_distinct("mmsi").alias("vessel_count")
        )
    )
    dense_cells = cells.filter(
        col("vessel_count") >= cells.agg(avg("vessel_count")).scalar()
    )
    y, x = decode_cell_id(col("node"))
    neighbour_ids = array(*(cell_id(y + dy, x + dx) for dy, dx in _HALF_NEIGHBOURHOOD))
    edges = dense_cells.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    ).join(dense_cells.select(col("node").alias("b")), "b", "left_semi")
    corridor_y, corridor_x = decode_cell_id(col("component"))
    return dense_cells.join(connected_components(materialize(edges)), "node").select(
        y.alias("cell_y"),
        x.alias("cell_x"),
        "vessel_count",
        corridor_y.alias("corridor_y"),
        corridor_x.alias("corridor_x"),
        col("component_size").alias("corridor_cells"),
    )


def count_reports_by_hour(tracks: DataFrame) -> DataFrame:
    """Return ``report_count`` per epoch ``hour`` from the first report to the last, filling gaps with zero."""
    counts = tracks.groupBy(period_index("report_time", HOUR).alias("hour")).count()
    bounds = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    days = bounds.withColumn("start", explode(sequence("first", "last", lit(24))))
    hours = days.select(
        explode(sequence("start", least(col("start") + 23, "last"))).alias("hour")
    )
    return hours.join(counts, "hour", "left").select(
        "hour", zeroifnull("count").alias("report_count")
    )


def detect_traffic_anomalies(tracks: DataFrame, factor: float = 4) -> DataFrame:
    """Compare each hour's report count with the median for the same hour over the previous seven days.

    The status is ``drop`` or ``surge`` if it deviates by more than ``factor``, and ``unknown`` in the first week.
    """
    baseline_window = (
        Window.partitionBy(pmod("hour", 24))
        .orderBy("hour")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    report_count = col("report_count")
    prior_counts = col("week")
    baseline = when(
        size(prior_counts) == _BASELINE_DAYS, get(prior_counts, _BASELINE_DAYS // 2)
    )
    status = (
        when(baseline.isNull(), "unknown")
        .when(report_count * factor < baseline, "drop")
        .when((baseline > 0) & (report_count > baseline * factor), "surge")
        .otherwise("normal")
    )
    return (
        count_reports_by_hour(tracks)
        .withColumn(
            "week", sort_array(collect_list(report_count).over(baseline_window))
        )
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            report_count,
            baseline.alias("baseline"),
            status.alias("traffic_status"),
        )
    )


def daily_cell_sketches(tracks: DataFrame, degrees: int = GRID_DEGREES) -> DataFrame:
    """Compute the report count and a HyperLogLog sketch of the vessels per cell and UTC date."""
    return tracks.groupBy(
        *cell_corner(degrees), utc_date("report_time").alias("report_date")
    ).agg(
        count("*").alias("report_count"),
        hll_sketch_agg("mmsi", _SKETCH_BITS).alias("vessels"),
    )


def date_range_labels() -> Column:
    """Return the date range labels for ``report_date``: its month as ``yyyy-MM``, and ``all``."""
    return array(format_month("report_date"), lit("all"))


def estimate_cell_vessels(sketches: DataFrame, range_labels: Column) -> DataFrame:
    """Merge ``daily_cell_sketches`` by date range. ``range_labels`` lists the labels for a ``report_date``."""
    return (
        sketches.withColumn("date_range", explode(range_labels))
        .groupBy("lat_min", "lon_min", "date_range")
        .agg(
            F.sum("report_count").alias("report_count"),
            hll_sketch_estimate(hll_union_agg("vessels")).alias("vessel_estimate"),
        )
    )


def compute_speed_quantiles(
    tracks: DataFrame,
    degrees: int = GRID_DEGREES,
    quantiles: Mapping[str, float] = SPEED_QUANTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of known speeds per category and cell, with a rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("sog", list(quantiles.values()), accuracy)
    return (
        tracks.filter(known_speed().isNotNull())
        .groupBy("ship_category", *cell_corner(degrees))
        .agg(
            count("*").alias("speed_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
