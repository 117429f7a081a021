"""Dashboard statistics. Means weight every report equally and use speeds as stored, including the 102.3 sentinel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    grouping,
    inline,
    lit,
    map_entries,
    map_from_entries,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from wakeline.functions.clock import MINUTE, format_chart_label, period_start, utc_date
from wakeline.functions.geo import cell_corner
from wakeline.operators.fleet import get_latest_coordinates

GRID_DEGREES = 2
TREND_MINUTES = 10

DOCUMENT_SCHEMA = """
    total_active_ships BIGINT,
    average_speed_overall DOUBLE,
    vessel_count_by_type MAP<STRING, BIGINT>,
    avg_speed_by_type MAP<STRING, DOUBLE>,
    density_grid ARRAY<STRUCT<lat_min: INT, lat_max: INT, lon_min: INT, lon_max: INT, count: BIGINT>>,
    traffic_trend ARRAY<STRUCT<time: STRING, count: BIGINT>>
"""


def fleet_summary(tracks: DataFrame) -> DataFrame:
    """Return a single row with the report count, distinct vessel count and mean speed."""
    return tracks.agg(
        count("*").alias("report_count"),
        count_distinct("mmsi").alias("total_active_ships"),
        F.round(avg("sog"), 2).alias("average_speed_overall"),
    )


def count_vessels_by_category(tracks: DataFrame) -> DataFrame:
    """Count distinct vessels per category over all history. A vessel with two categories counts in both."""
    return tracks.groupBy("ship_category").agg(
        count_distinct("mmsi").alias("vessel_count")
    )


def compute_speed_by_category(tracks: DataFrame) -> DataFrame:
    """Compute the mean speed per category, omitting categories whose speeds are all null."""
    return (
        tracks.dropna(subset=["sog"])
        .groupBy("ship_category")
        .agg(F.round(avg("sog"), 2).alias("avg_speed"))
    )


def density_grid(tracks: DataFrame, degrees: int = GRID_DEGREES) -> DataFrame:
    """Count vessels per grid cell by their latest position. Empty cells are omitted."""
    cells = (
        get_latest_coordinates(tracks)
        .groupBy(*cell_corner(degrees))
        .agg(count("*").alias("vessel_count"))
    )
    return cells.select(*_cell_bounds(degrees), "vessel_count")


def traffic_trend(tracks: DataFrame, minutes: int = TREND_MINUTES) -> DataFrame:
    """Count reports per time bucket and add the chart label. Empty buckets are omitted."""
    buckets = tracks.groupBy(
        period_start("report_time", minutes * MINUTE).alias("bucket_start")
    ).count()
    return buckets.select(
        "bucket_start",
        format_chart_label("bucket_start").alias("time_label"),
        col("count").alias("report_count"),
    )


def daily_stats(tracks: DataFrame) -> DataFrame:
    """Compute the report count, vessel count and mean speed per UTC date and category."""
    return tracks.groupBy(
        utc_date("report_time").alias("report_date"), "ship_category"
    ).agg(
        count("*").alias("report_count"),
        count_distinct("mmsi").alias("vessel_count"),
        count("sog").alias("speed_count"),
        avg("sog").alias("avg_speed"),
    )


def build_statistics_document(
    tracks: DataFrame, degrees: int = GRID_DEGREES, minutes: int = TREND_MINUTES
) -> DataFrame:
    """Return all dashboard statistics as a single row of ``DOCUMENT_SCHEMA``.

    Five of the six sections come from a single table scan. The row's size depends on the number of grid
    cells and time buckets, not on the number of reports.
    """
    is_category = col("by_cell") == 0
    is_cell = (col("by_cell") == 1) & (col("latest") > 0)
    mean_speed = F.round(try_divide("speed_sum", "speeds"), 2)

    def sum_categories(name: str) -> Column:
        return F.sum(when(is_category, col(name)))

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    buckets = sort_array(
        collect_list(struct("bucket_start", "time_label", "report_count"))
    )
    trend = traffic_trend(tracks, minutes).agg(
        transform(
            buckets,
            lambda b: struct(
                b["time_label"].alias("time"), b["report_count"].alias("count")
            ),
        )
    )
    sections = _aggregate_by_category_and_cell(tracks, degrees).agg(
        zeroifnull(sum_categories("latest")).alias("total_active_ships"),
        F.round(
            try_divide(sum_categories("speed_sum"), sum_categories("speeds")), 2
        ).alias("average_speed_overall"),
        map_from_entries(collect_sorted(is_category, "ship_category", "vessels")).alias(
            "vessel_count_by_type"
        ),
        map_from_entries(
            collect_sorted(
                is_category & (col("speeds") > 0), "ship_category", mean_speed
            )
        ).alias("avg_speed_by_type"),
        collect_sorted(
            is_cell, *_cell_bounds(degrees), col("latest").alias("count")
        ).alias("density_grid"),
    )
    return sections.withColumn("traffic_trend", trend.scalar())


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten a statistics document into rows of ``section, label, stat_value``."""

    def make_entry(section: str, label: Column | str, value: Column) -> Column:
        return struct(
            lit(section).alias("section"),
            lit(label).alias("label"),
            value.cast("double").alias("stat_value"),
        )

    def scalar_to_entries(section: str) -> Column:
        return array(make_entry(section, "all", col(section)))

    def map_to_entries(section: str) -> Column:
        return transform(
            map_entries(section),
            lambda pair: make_entry(section, pair["key"], pair["value"]),
        )

    def cell_to_entry(cell: Column) -> Column:
        return make_entry(
            "density_grid",
            format_string("%d,%d", cell["lat_min"], cell["lon_min"]),
            cell["count"],
        )

    entries = concat(
        scalar_to_entries("total_active_ships"),
        scalar_to_entries("average_speed_overall"),
        map_to_entries("vessel_count_by_type"),
        map_to_entries("avg_speed_by_type"),
        transform("density_grid", cell_to_entry),
        transform(
            "traffic_trend",
            lambda bucket: make_entry("traffic_trend", bucket["time"], bucket["count"]),
        ),
    )
    return document.select(inline(entries))


def _cell_bounds(degrees: int) -> list[Column]:
    south, west = col("lat_min"), col("lon_min")
    return [
        south,
        (south + degrees).alias("lat_max"),
        west,
        (west + degrees).alias("lon_max"),
    ]


def _aggregate_by_category_and_cell(tracks: DataFrame, degrees: int) -> DataFrame:
    """Aggregate per category (``by_cell`` 0) and cell (``by_cell`` 1). ``latest`` counts each vessel exactly once."""
    per_vessel = tracks.groupBy("mmsi", "ship_category").agg(
        F.sum("sog").alias("speed_sum"),
        count("sog").alias("speeds"),
        F.max("report_time").alias("last_time"),
        max_by("latitude", "report_time").alias("latitude"),
        max_by("longitude", "report_time").alias("longitude"),
    )
    is_latest = (
        row_number().over(Window.partitionBy("mmsi").orderBy(desc("last_time"))) == 1
    )
    return (
        per_vessel.select("*", is_latest.alias("is_latest"), *cell_corner(degrees))
        .groupingSets(
            [["ship_category"], ["lat_min", "lon_min"]],
            "ship_category",
            "lat_min",
            "lon_min",
        )
        .agg(
            grouping("ship_category").alias("by_cell"),
            count("*").alias("vessels"),
            count_if("is_latest").alias("latest"),
            F.sum("speed_sum").alias("speed_sum"),
            F.sum("speeds").alias("speeds"),
        )
    )
