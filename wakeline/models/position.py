"""Predict a moving vessel's position one to two hours ahead by dead reckoning with two learned corrections.

Both are expressed as along-track and cross-track drift relative to the reported course, as fractions of the
projected distance. Where shipping lanes bend or end, a lookup table gives the drift of other vessels with the
same location and course. Elsewhere, the drift on the vessel's own previous leg, which is mostly sensor error,
is assumed to partly persist.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    hypot,
    last,
    least,
    lit,
    log2,
    median,
    percentile_approx,
    pmod,
    radians,
    sin,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wakeline.functions.clock import (
    DAY,
    HOUR,
    period_index,
    add_seconds,
    seconds_between,
)
from wakeline.functions.geo import position_cell_id, distance_nm
from wakeline.functions.telemetry import is_valid_reading
from wakeline.models.evaluation import compute_score
from wakeline.operators.distribution import skew_join
from wakeline.operators.ordering import preceding_rows_window
from wakeline.operators.sequences import (
    NEXT,
    PREVIOUS,
    copy_across_midnight,
    neighbour_in_day,
)

MIN_HORIZON, MAX_HORIZON = HOUR, 2 * HOUR
MIN_KNOTS = 1.0

_NM_PER_DEGREE = 60.04
_DIRECTIONS = ("along", "across")
# Drift above this fraction of the projected distance is treated as a manoeuvre, not sensor error.
_MAX_STEADY_DRIFT = 0.15
_MIN_VESSELS = 3


@dataclass(frozen=True)
class PositionModel:
    """Fitted corrections: ``turns`` holds drift per ``situation``; ``persistence`` is one row of two coefficients."""

    turns: DataFrame
    persistence: DataFrame

    def save(self, path: str) -> None:
        self.turns.write.parquet(f"{path}/turns")
        self.persistence.write.parquet(f"{path}/persistence")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionModel":
        return cls(
            spark.read.schema("situation BIGINT, along DOUBLE, across DOUBLE").parquet(
                f"{path}/turns"
            ),
            spark.read.schema("along DOUBLE, across DOUBLE").parquet(
                f"{path}/persistence"
            ),
        )


def build_position_samples(tracks: DataFrame) -> DataFrame:
    """Return reports of vessels under way, with the ``last_drift`` feature and ``target_*`` labels.

    The target is the vessel's first report one to two hours later, found by a forward as-of lookup. Each
    eligible report is duplicated as a query row at the start of that interval, and a single descending window
    over the vessel-day resolves all queries.
    """
    is_under_way = (
        is_valid_reading("sog") & (col("sog") >= MIN_KNOTS) & is_valid_reading("cog")
    )
    needs_target = is_under_way & (col("day") == period_index("report_time", DAY))
    is_query = col("is_question")
    sort_time = when(is_query, add_seconds("report_time", MIN_HORIZON)).otherwise(
        col("report_time")
    )
    descending_window = preceding_rows_window(
        ["mmsi", "day"], [sort_time.desc(), is_query]
    )
    target_fields = {
        "target_time": "report_time",
        "target_latitude": "latitude",
        "target_longitude": "longitude",
    }
    target = struct(
        *(col(source).alias(name) for name, source in target_fields.items())
    )
    return (
        copy_across_midnight(tracks, [PREVIOUS, NEXT], MAX_HORIZON)
        .withColumns(neighbour_in_day(PREVIOUS, within=HOUR))
        .withColumn(
            "last_drift",
            _drift("prev_", "", seconds_between("prev_time", "report_time")),
        )
        .withColumn(
            "is_question",
            explode(when(needs_target, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn(
            "target",
            last(when(~is_query, target), ignorenulls=True).over(descending_window),
        )
        .filter(
            is_query
            & (seconds_between("report_time", "target.target_time") <= MAX_HORIZON)
        )
        .select(
            "mmsi",
            "report_time",
            "latitude",
            "longitude",
            "sog",
            "cog",
            "last_drift",
            "target.*",
        )
    )


def train(samples: DataFrame) -> PositionModel:
    """Fit the median drift per ``situation`` and the least-squares persistence coefficients for steady drift."""
    labelled = samples.withColumn(
        "drift", _drift("", "target_", seconds_between("report_time", "target_time"))
    )
    drift = col("drift")
    last_drift = col("last_drift")

    # Average per vessel first, so each has equal weight however often it reports. Clipping limits the effect
    # of bad positions, and rounding to two decimals bounds the exact median to 401 distinct values.
    clipped_means = (
        F.round(avg(_clip(drift[name], 2.0)), 2).alias(name) for name in _DIRECTIONS
    )
    medians = (median(name).alias(name) for name in _DIRECTIONS)
    turns = (
        labelled.groupBy(_context_key().alias("situation"), "mmsi")
        .agg(*clipped_means)
        .groupBy("situation")
        .agg(count("*").alias("vessels"), *medians)
        .filter(
            (col("vessels") >= _MIN_VESSELS) & (hypot(*_DIRECTIONS) > _MAX_STEADY_DRIFT)
        )
        .drop("vessels")
    )
    slopes = (
        try_divide(
            F.sum(drift[name] * last_drift[name]), F.sum(last_drift[name] ** 2)
        ).alias(name)
        for name in _DIRECTIONS
    )
    return PositionModel(
        turns, labelled.filter(_is_steady(drift) & _is_steady(last_drift)).agg(*slopes)
    )


def predict(samples: DataFrame, model: PositionModel) -> DataFrame:
    """Add ``predicted_latitude`` and ``predicted_longitude`` for each row's ``target_time``."""
    turns = model.turns.select("situation", struct(*_DIRECTIONS).alias("turn"))
    enriched = skew_join(
        samples.withColumn("situation", _context_key()), turns, ["situation"], "left"
    )
    enriched = enriched.withColumn(
        "persistence", model.persistence.select(struct(*_DIRECTIONS)).scalar()
    )

    def expected_drift(direction: str) -> Column:
        persistent_drift = when(
            _is_steady(col("last_drift")),
            col("persistence")[direction] * col("last_drift")[direction],
        )
        return coalesce(col("turn")[direction], persistent_drift, lit(0.0))

    along = (1 + expected_drift("along")) * _projected_distance_nm()
    across = expected_drift("across") * _projected_distance_nm()
    course = radians("cog")
    north = along * cos(course) - across * sin(course)
    east = along * sin(course) + across * cos(course)
    return enriched.select(
        *samples.columns,
        _clip(col("latitude") + north / _NM_PER_DEGREE, 90.0).alias(
            "predicted_latitude"
        ),
        _wrap_longitude(col("longitude") + east / _nm_per_degree_east()).alias(
            "predicted_longitude"
        ),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the median error in nautical miles for the model and for a baseline that assumes no movement."""

    def median_error(prediction_prefix: str) -> Column:
        return percentile_approx(distance_nm("target_", prediction_prefix), 0.5, 1_000)

    return compute_score(
        predictions, "median_error_nm", median_error("predicted_"), median_error("")
    )


def _drift(start_prefix: str, end_prefix: str, elapsed_seconds: Column) -> Column:
    """Return the relative deviation of a displacement from dead reckoning at the row's speed and course."""
    north = (
        col(f"{end_prefix}latitude") - col(f"{start_prefix}latitude")
    ) * _NM_PER_DEGREE
    east = (
        _wrap_longitude(col(f"{end_prefix}longitude") - col(f"{start_prefix}longitude"))
        * _nm_per_degree_east()
    )
    course = radians("cog")
    projected_nm = col("sog") * elapsed_seconds / HOUR
    return struct(
        (try_divide(north * cos(course) + east * sin(course), projected_nm) - 1).alias(
            "along"
        ),
        try_divide(east * cos(course) - north * sin(course), projected_nm).alias(
            "across"
        ),
    )


def _is_steady(drift: Column) -> Column:
    return hypot(drift["along"], drift["across"]) <= _MAX_STEADY_DRIFT


def _context_key() -> Column:
    """Hash a sample's grid cell, course sector and projected distance bucket into a join key."""
    return xxhash64(
        position_cell_id(0.125),
        floor(col("cog") / 30),
        floor(log2(_projected_distance_nm()) * 2),
    )


def _projected_distance_nm() -> Column:
    return col("sog") * seconds_between("report_time", "target_time") / HOUR


def _nm_per_degree_east() -> Column:
    return _NM_PER_DEGREE * greatest(cos(radians("latitude")), lit(0.01))


def _clip(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))


def _wrap_longitude(longitude: Column) -> Column:
    return pmod(longitude + 180, 360) - 180
