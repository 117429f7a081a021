"""Vessel traffic in monitored areas, defined as bounding boxes that have inclusive bounds and may overlap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wakeline.functions.clock import DAY, HOUR, period_index, seconds_between, utc_date
from wakeline.functions.geo import cell_id
from wakeline.functions.telemetry import known_speed
from wakeline.operators.distribution import BROADCAST_ROWS, broadcast_if_small
from wakeline.operators.sequences import (
    NEXT,
    PREVIOUS,
    find_runs,
    neighbour_in_day,
    with_day,
    with_neighbours,
)

BOUNDS_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")


def filter_by_kind(areas: DataFrame, *kinds: str) -> DataFrame:
    return areas.filter(col("area_kind").isin(*kinds))


def join_containing_areas(
    positions: DataFrame, areas: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join each position to every area that contains it, adding ``area_id`` and ``BOUNDS_COLUMNS``.

    Areas are indexed by the one-degree grid cells they intersect, so a position is only tested against the few
    areas in its own cell. ``positions`` may be a streaming DataFrame.
    """
    grid_index = (
        areas.filter("lat_min <= lat_max AND lon_min <= lon_max")
        .withColumn(
            "y",
            explode(sequence(_degree_cell("lat_min", 90), _degree_cell("lat_max", 90))),
        )
        .withColumn(
            "x",
            explode(
                sequence(_degree_cell("lon_min", 180), _degree_cell("lon_max", 180))
            ),
        )
        .select(cell_id(col("y"), col("x")).alias("_cell"), "area_id", *BOUNDS_COLUMNS)
    )
    return (
        positions.withColumn(
            "_cell",
            cell_id(_degree_cell("latitude", 90), _degree_cell("longitude", 180)),
        )
        .join(broadcast_if_small(grid_index, broadcast_rows), "_cell")
        .filter(_is_inside())
        .drop("_cell")
    )


def aggregate_area_traffic(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute report count, vessel count and mean known speed per area, UTC date and ship category."""
    totals = (
        join_containing_areas(tracks, areas)
        .groupBy(
            "area_id", utc_date("report_time").alias("report_date"), "ship_category"
        )
        .agg(
            count("*").alias("report_count"),
            count_distinct("mmsi").alias("vessel_count"),
            avg(known_speed()).alias("avg_speed"),
        )
    )
    return areas.select("area_id", "area_name").join(totals, "area_id")


def find_area_visits(
    tracks: DataFrame, areas: DataFrame, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Sessionize each vessel's reports into continuous area visits.

    A visit ends at a report outside the area or a reporting gap longer than ``max_gap`` seconds.
    ``exit_time`` is the time of the report that ended the visit, if it came within ``max_gap`` seconds.
    """
    vessel_day_window = Window.partitionBy("mmsi", "day").orderBy("report_time")
    reports = (
        with_neighbours(tracks, [NEXT], max_gap)
        .withColumns(neighbour_in_day(PREVIOUS, max_gap))
        .withColumn("place", row_number().over(vessel_day_window))
    )

    def is_inside_same_day(prefix: str) -> Column:
        return period_index(f"{prefix}time", DAY).eqNullSafe(col("day")) & _is_inside(
            prefix
        )

    # Keep only the first and last report of each visit within a day. Their row numbers give the number of
    # reports in between.
    area_reports = join_containing_areas(reports, areas).withColumns(
        {"opens": ~is_inside_same_day("prev_"), "closes": ~is_inside_same_day("next_")}
    )
    visits = find_runs(
        area_reports.filter("opens OR closes"),
        ["mmsi", "area_id"],
        # A run continues past a closing report only if the vessel's very next report is also in the area.
        reach=when(col("closes"), coalesce("next_time", "report_time")),
        sums={"report_count": expr("if(closes, place, 0) - if(opens, place - 1, 0)")},
        lasts={"exit_time": col("next_time")},
    )
    return visits.select(
        "area_id",
        "mmsi",
        col("start_time").alias("first_time"),
        col("end_time").alias("last_time"),
        seconds_between("start_time", "end_time").alias("dwell_seconds"),
        "report_count",
        "exit_time",
    )


def compute_daily_occupancy(visits: DataFrame) -> DataFrame:
    """Compute vessel count, arrivals, peak occupancy, peak time and vessel-hours per area and UTC date.

    ``visits`` is the output of ``find_area_visits``. A vessel is present from its first report to its last,
    inclusive. Entries and exits are pre-aggregated per second before the running sum, so even the busiest port
    has at most 86,401 rows in a daily window partition.
    """
    visit_start = unix_seconds("first_time")
    visit_end = unix_seconds("last_time")
    day_start = col("day") * DAY
    days = explode(
        sequence(period_index("first_time", DAY), period_index("last_time", DAY))
    )
    entry_second = greatest(visit_start, day_start)
    exit_second = least(visit_end + 1, day_start + DAY)
    is_first_visit = (
        row_number().over(
            Window.partitionBy("area_id", "day", "mmsi").orderBy("first_time")
        )
        == 1
    )
    daily_visits = visits.withColumn("day", days).withColumn(
        "is_new_vessel", is_first_visit
    )

    events = daily_visits.select(
        "*",
        stack(lit(2), entry_second, lit(1), exit_second, lit(-1)).alias(
            "second", "step"
        ),
    )
    is_entry = col("step") == 1
    per_second_totals = events.groupBy("area_id", "day", "second").agg(
        F.sum("step").alias("step"),
        count_if(is_entry & col("is_new_vessel")).alias("vessels"),
        count_if(is_entry & (visit_start >= day_start)).alias("arrivals"),
        F.sum(when(is_entry, least(visit_end, day_start + DAY) - entry_second)).alias(
            "stayed"
        ),
    )
    occupancy = F.sum("step").over(
        Window.partitionBy("area_id", "day").orderBy("second")
    )
    return (
        per_second_totals.withColumn("present", occupancy)
        .groupBy("area_id", "day")
        .agg(
            date_from_unix_date(col("day").cast("int")).alias("report_date"),
            F.sum("vessels").alias("vessel_count"),
            F.sum("arrivals").alias("arrival_count"),
            F.max("present").alias("peak_vessels"),
            timestamp_seconds(
                min_by("second", struct(-col("present"), "second"))
            ).alias("peak_time"),
            (F.sum("stayed") / HOUR).alias("vessel_hours"),
        )
        .drop("day")
    )


def find_port_calls(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """Group each vessel's consecutive in-port reports at the same port into port calls using ``find_runs``.

    Where ports overlap, a report is assigned to the lowest ``area_id``.
    """
    port_reports = with_day(
        join_containing_areas(tracks, filter_by_kind(areas, "port"))
    ).repartition("mmsi", "day")
    deduplicated = port_reports.groupBy("mmsi", "day", "report_time").agg(
        F.min("area_id").alias("area_id")
    )
    return find_runs(deduplicated, state=["area_id"])


def find_port_trips(
    tracks: DataFrame, areas: DataFrame, max_duration: int = 72 * HOUR
) -> DataFrame:
    """Find trips from a vessel's last report in one port to its first report in another."""
    trips = find_port_calls(tracks, areas).select(
        "mmsi",
        col("end_time").alias("depart_time"),
        col("following_time").alias("arrive_time"),
        col("area_id").alias("from_area_id"),
        col("following_area_id").alias("to_area_id"),
    )
    return trips.filter(seconds_between("depart_time", "arrive_time") <= max_duration)


def aggregate_port_flows(trips: DataFrame) -> DataFrame:
    """Compute trip count, vessel count and exact median trip duration per origin and destination.

    The median keeps one counter per distinct duration. Durations are whole seconds up to the maximum trip
    duration, so aggregation state is bounded regardless of a route's traffic volume.
    """
    return trips.groupBy("from_area_id", "to_area_id").agg(
        count("*").alias("trip_count"),
        count_distinct("mmsi").alias("vessel_count"),
        (median(seconds_between("depart_time", "arrive_time")) / HOUR).alias(
            "median_hours"
        ),
    )


def build_area_alerts(area_reports: DataFrame) -> DataFrame:
    """Aggregate ``join_containing_areas`` output to the first and last report time per area, vessel and UTC date."""
    return area_reports.groupBy(
        "area_id", "mmsi", utc_date("report_time").alias("report_date")
    ).agg(
        F.min("report_time").alias("first_time"),
        F.max("report_time").alias("last_time"),
    )


def _is_inside(prefix: str = "") -> Column:
    return expr(
        f"{prefix}latitude BETWEEN lat_min AND lat_max AND {prefix}longitude BETWEEN lon_min AND lon_max"
    )


def _degree_cell(coordinate: str, limit: int) -> Column:
    """Floor a coordinate to a whole degree, clamping out-of-range values to the outermost cell."""
    return least(greatest(floor(coordinate), lit(-limit)), lit(limit))
