"""Forecast one week of hourly report counts per grid cell with a weighted ensemble of baselines.

The weights are fitted by least squares on all earlier weeks. To avoid leakage, each week's baseline
forecasts use only data from before that week.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from wakeline.functions.clock import HOUR, to_epoch_day, period_index
from wakeline.functions.geo import cell_corner
from wakeline.models.evaluation import compute_score
from wakeline.operators.ordering import sum_preceding
from wakeline.operators.statistics import GRID_DEGREES
from wakeline.scratch import materialize

WEEK_HOURS = 168

# Prior weight of each baseline forecast. These dominate when there is too little history to fit weights.
_PRIOR_WEIGHTS = {
    "mean": 0.7,
    "last_week_mean": 0.1,
    "same_hour": 0.2,
    "same_weekday_hour": 0.0,
    "week_ago": 0.0,
}
_PRIOR_STRENGTH = 0.01
_CELL = ["lat_min", "lon_min"]

# Dates with less than this fraction of the typical daily report count are attributed to clock errors.
_STRAY_SHARE = 0.1


def forecast_week(
    tracks: DataFrame,
    backtest: bool,
    cell_degrees: int = GRID_DEGREES,
    as_of: str | None = None,
) -> DataFrame:
    """Return one week of ``forecast_count`` per cell and ``hour_start``, trained on all earlier reports.

    The week starts the day after the UTC date ``as_of`` or, with ``backtest``, ends on that date. ``as_of``
    defaults to the table's last date for a backtest, and otherwise to the last date that is not a
    low-volume outlier. ``actual_count`` and ``week_ago`` are included for comparison. Cells with no
    earlier reports are omitted.
    """
    hourly_df = materialize(
        tracks.groupBy(
            *cell_corner(cell_degrees), period_index("report_time", HOUR).alias("hour")
        ).count()
    )
    daily_counts = dict(
        hourly_df.groupBy(floor(col("hour") / 24)).sum("count").collect()
    ) or {0: 0}
    last_day = (
        to_epoch_day(as_of)
        if as_of
        else max(daily_counts) if backtest else _find_last_busy_day(daily_counts)
    )
    first_day = last_day + 1 - (7 if backtest else 0)

    baselines_df = materialize(
        _build_baseline_forecasts(
            hourly_df, [day - first_day for day in daily_counts], 24 * first_day
        )
    )
    weights = _fit_weights(baselines_df.filter("week < 0 AND weeks_of_history >= 1"))
    weighted_forecast = sum(col(name) * weight for name, weight in weights.items())
    return baselines_df.filter("week = 0").select(
        *_CELL,
        timestamp_seconds((24 * first_day + col("slot")) * HOUR).alias("hour_start"),
        "actual_count",
        greatest(weighted_forecast, lit(0.0)).alias("forecast_count"),
        "week_ago",
    )


def evaluate(forecast_df: DataFrame) -> DataFrame:
    """Return the RMSE of the forecast and of a seasonal naive baseline that repeats the previous week."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("actual_count"), 2)))

    return compute_score(forecast_df, "rmse", rmse("forecast_count"), rmse("week_ago"))


def _find_last_busy_day(daily_counts: dict[int, int]) -> int:
    """Return the last day with at least ``_STRAY_SHARE`` of the typical daily report count.

    The typical count is the median weighted by report count, so it is robust to many nearly empty days.
    """
    sorted_counts = np.sort(list(daily_counts.values()))
    weighted_median = sorted_counts[
        np.searchsorted(sorted_counts.cumsum(), sorted_counts.sum() / 2)
    ]
    return max(
        day
        for day, count in daily_counts.items()
        if count >= _STRAY_SHARE * weighted_median
    )


def _build_baseline_forecasts(
    hourly_df: DataFrame, days: list[int], first_hour: int
) -> DataFrame:
    """Return the actual count and baseline forecasts per ``week``, cell and hourly ``slot``.

    Each forecast uses only earlier weeks. Weeks and the table's ``days`` are offsets from ``first_hour``.
    Weeks with no reports are excluded from the history, so a timestamp that is off by decades adds one
    week rather than thousands.
    """
    weeks = sorted({day // 7 for day in days if day < 0} | {0})
    first_week_missing_fraction = min(days) % 7 / 7
    offset = col("hour") - first_hour
    week_and_slot = floor(offset / WEEK_HOURS).alias("week"), pmod(
        offset, WEEK_HOURS
    ).alias("slot")
    observed_df = hourly_df.select(*_CELL, *week_and_slot, "count").filter("week <= 0")
    zero_fill_df = (
        observed_df.groupBy(*_CELL)
        .agg(F.min("week").alias("first_week"))
        .withColumn("week", explode(lit(weeks)))
        .filter("week > first_week")
        .select(*_CELL, "week", explode(sequence(lit(0), lit(WEEK_HOURS - 1))), lit(0))
    )
    slots_df = (
        observed_df.union(zero_fill_df)
        .groupBy(*_CELL, "week", "slot")
        .agg(F.sum("count").alias("actual_count"))
    )

    history = array_position(lit(weeks), col("week")) - 1 - first_week_missing_fraction
    previous_week_window = (
        Window.partitionBy(*_CELL, "slot").orderBy("week").rangeBetween(-1, -1)
    )
    slots_df = slots_df.withColumns(
        {
            "weeks_of_history": history,
            "week_ago": zeroifnull(F.sum("actual_count").over(previous_week_window)),
            "same_weekday_hour": try_divide(
                sum_preceding("actual_count", [*_CELL, "slot"], ["week"]), history
            ),
        }
    )
    week_window = Window.partitionBy("week", *_CELL)
    hour_of_day_window = week_window.orderBy(col("slot") % 24).rangeBetween(0, 0)
    mean_cols = {
        "mean": avg("same_weekday_hour").over(week_window),
        "last_week_mean": avg("week_ago").over(week_window),
        "same_hour": avg("same_weekday_hour").over(hour_of_day_window),
    }
    return slots_df.withColumns(mean_cols).filter(col("mean") > 0)


def _fit_weights(history: DataFrame) -> dict[str, float]:
    """Fit the ensemble weights by ridge regression, regularized toward ``_PRIOR_WEIGHTS``.

    Spark aggregates the 5x5 normal equations, which are then solved on the driver.
    """
    features = list(_PRIOR_WEIGHTS)
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    agg_exprs = (
        expr(f"zeroifnull(sum(double({a}) * {b}))")
        for a in features
        for b in (*features, "actual_count")
    )
    sums = np.reshape(history.agg(*agg_exprs).first(), (len(features), -1))
    gram, moments = sums[:, :-1], sums[:, -1]
    penalty = _PRIOR_STRENGTH * gram[0, 0] + 1.0
    return dict(
        zip(
            features,
            np.linalg.solve(
                gram + penalty * np.eye(len(features)), moments + penalty * prior
            ).tolist(),
        )
    )
