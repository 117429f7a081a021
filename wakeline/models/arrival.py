"""Predict the remaining time to arrival for a vessel under way.

The initial estimate is the straight-line distance divided by the vessel's average cruising speed so far.
A correction factor per destination and location is learned from past trips, since lanes follow the coast
and vessels slow down near ports. Groups with too few trips fall back to a coarser grouping.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    lit,
    log2,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from wakeline.functions.clock import DAY, HOUR, period_index, seconds_between
from wakeline.functions.geo import position_cell_id, distance_nm
from wakeline.functions.telemetry import JUMP_KNOTS, speed_knots
from wakeline.models.evaluation import compute_score
from wakeline.operators.distribution import skew_join
from wakeline.operators.legs import LANE_CELL_DEGREES
from wakeline.operators.sequences import with_day

# Minimum cruising speed (anything slower is manoeuvring), and the default used until a cruising speed is observed.
_CRUISING_KNOTS, _USUAL_KNOTS = 4.0, 12.0

# Grouping columns and minimum trip count for each correction factor, from most to least specific.
_CONTEXTS = {
    "by_place": (["to_area_id", "cell", "distance_band"], 2),
    "by_route": (["to_area_id", "from_area_id", "distance_band"], 2),
    "by_distance": (["distance_band"], 1),
}
_TRIP_KEY = ["mmsi", "depart_time"]


def build_arrival_samples(
    tracks: DataFrame, areas: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return each trip's reports before arrival, with the trip columns, ``actual_hours`` and the features.

    Features use only the destination and the vessel's reports so far. Trip length bounds each window partition.
    """
    area_centres = areas.selectExpr(
        "area_id AS to_area_id",
        "(lat_min + lat_max) / 2 AS port_latitude",
        "(lon_min + lon_max) / 2 AS port_longitude",
    )
    days = explode(
        sequence(period_index("depart_time", DAY), period_index("arrive_time", DAY))
    )
    trip_days = skew_join(trips, area_centres, ["to_area_id"]).withColumn("day", days)
    reports = with_day(
        tracks.select("mmsi", "report_time", "latitude", "longitude", "sog")
    )
    trip_reports = reports.join(trip_days, ["mmsi", "day"]).filter(
        "report_time >= depart_time AND report_time < arrive_time"
    )

    running_window = (
        Window.partitionBy(*_TRIP_KEY)
        .orderBy("report_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    speed_made_good = speed_knots(
        distance_nm("depart_"), seconds_between("depart_time", "report_time")
    )
    speed = coalesce(
        avg(_speed_if_cruising(col("sog"))).over(running_window),
        _speed_if_cruising(speed_made_good),
        lit(_USUAL_KNOTS),
    )
    return (
        trip_reports.withColumns(
            {
                f"depart_{name}": first(name).over(running_window)
                for name in ("latitude", "longitude")
            }
        )
        .withColumn("distance_nm", distance_nm("port_"))
        .select(
            *trips.columns,
            "report_time",
            "distance_nm",
            (seconds_between("report_time", "arrive_time") / HOUR).alias(
                "actual_hours"
            ),
            (col("distance_nm") / speed).alias("straight_hours"),
            position_cell_id(LANE_CELL_DEGREES).alias("cell"),
            floor(2 * log2(col("distance_nm") + 1)).alias("distance_band"),
        )
    )


def predict(samples: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, which is never null or negative, even with an empty training set."""
    with_factors = samples
    for name, (group_cols, min_trips) in _CONTEXTS.items():
        # Weight trips equally, so a transmitter that reports every second cannot outweigh the others.
        ratio = try_divide(F.sum("actual_hours"), F.sum("straight_hours"))
        trip_ratios = training.groupBy(*group_cols, *_TRIP_KEY).agg(
            F.round(ratio, 3).alias("ratio")
        )
        factors = trip_ratios.groupBy(*group_cols).agg(
            when(count("ratio") >= min_trips, _approx_median("ratio")).alias(name)
        )
        with_factors = skew_join(with_factors, factors, group_cols, "left")
    factor = coalesce(*_CONTEXTS, lit(1.0))
    return with_factors.select(
        *samples.columns, (col("straight_hours") * factor).alias("predicted_hours")
    )


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute median absolute error in hours, against a baseline of straight-line distance at the median pace."""
    pace = training.agg(
        _approx_median(try_divide("actual_hours", "distance_nm"))
    ).scalar()
    errors = (
        _approx_median(F.abs(col(name) - col("actual_hours")))
        for name in ("predicted_hours", "paced_hours")
    )
    return compute_score(
        predictions.withColumn("paced_hours", col("distance_nm") * pace),
        "median_error_hours",
        *errors,
    )


def _speed_if_cruising(speed: Column) -> Column:
    return when(speed.between(_CRUISING_KNOTS, JUMP_KNOTS), speed)


def _approx_median(values: Column | str) -> Column:
    """Approximate the median in bounded memory, with a relative rank error of at most 1/10,000."""
    return percentile_approx(values, 0.5)
