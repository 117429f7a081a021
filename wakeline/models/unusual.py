"""Rank vessel-days by anomaly score relative to similar vessels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from wakeline.functions.clock import utc_date
from wakeline.functions.geo import position_cell_id
from wakeline.functions.telemetry import STATIONARY_KNOTS, is_valid_reading
from wakeline.operators.distribution import skew_join
from wakeline.operators.ordering import number_rows
from wakeline.scratch import materialize

ASPECTS = ("route", "speed", "course")

_BAND_KNOTS = 3
_SECTOR_DEGREES = 45
# A day with this many reports gets half weight, so a single outlier report does not top the ranking.
_HALF_WEIGHT_REPORTS = 4
_CONTEXT_KEY = ["aspect", "ship_category", "place"]
_VESSEL_DAY_KEY = ["mmsi", "report_date"]


def score_unusual_movement(tracks: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Return each vessel-day with its anomaly score per aspect, total score, main reason and 1-based rank.

    A report has high surprisal if few other vessels of its category ever visited its cell (route), or if few
    of those that did shared its speed or course. Baselines count distinct vessels, not reports, and exclude the
    vessel being scored, so it cannot bias its own baseline. A score is the z-score of the day's mean surprisal
    across all vessel-days, floored at 0 and down-weighted for days with few reports.
    """
    observations = materialize(_count_observations(tracks, cell_degrees))
    aspects = observations.unpivot(
        [*_VESSEL_DAY_KEY, "ship_category", "cell", "reports"],
        list(ASPECTS),
        "aspect",
        "value",
    )
    # Speed and course are compared within a cell; the route (the cell itself) is compared globally.
    comparison_scope = when(col("aspect") != "route", col("cell")).otherwise(0)
    aspects = aspects.filter(isnotnull("value")).withColumn("place", comparison_scope)

    value_counts = aspects.groupBy(*_CONTEXT_KEY, "value").agg(
        count_distinct("mmsi").alias("alike")
    )
    peer_counts = aspects.groupBy(*_CONTEXT_KEY).agg(
        count_distinct("mmsi").alias("peers")
    )
    # Use the fraction of other vessels with the same value, with additive smoothing of 0.5 to avoid log(0).
    baselines = skew_join(value_counts, peer_counts, _CONTEXT_KEY).withColumn(
        "surprise", -log((col("alike") - 0.5) / col("peers"))
    )

    def mean_surprisal(aspect: str) -> Column:
        weight = when(col("aspect") == aspect, col("reports"))
        return (F.sum(weight * col("surprise")) / F.sum(weight)).alias(aspect)

    report_count = F.sum(when(col("aspect") == "route", col("reports"))).alias(
        "report_count"
    )
    surprisals = skew_join(aspects, baselines, [*_CONTEXT_KEY, "value"])
    vessel_days = surprisals.groupBy(*_VESSEL_DAY_KEY).agg(
        report_count, *map(mean_surprisal, ASPECTS)
    )
    return number_rows(
        _with_scores(materialize(vessel_days)),
        "unusual_rank",
        [desc("unusual_score"), *_VESSEL_DAY_KEY],
    )


def _count_observations(tracks: DataFrame, cell_degrees: float) -> DataFrame:
    """Count reports per vessel-day, category, cell, speed band and course sector."""
    is_moving = is_valid_reading("sog") & (col("sog") > STATIONARY_KNOTS)
    return (
        tracks.groupBy(
            "mmsi",
            utc_date("report_time").alias("report_date"),
            "ship_category",
            position_cell_id(cell_degrees).alias("cell"),
            when(
                is_valid_reading("sog"),
                ceil((col("sog") - STATIONARY_KNOTS) / _BAND_KNOTS),
            ).alias("speed"),
            when(
                is_moving & is_valid_reading("cog"), floor(col("cog") / _SECTOR_DEGREES)
            ).alias("course"),
        )
        .agg(count("*").alias("reports"))
        .withColumn("route", col("cell"))
    )


def _with_scores(vessel_days: DataFrame) -> DataFrame:
    moments = (
        struct(avg(name).alias("mean"), stddev_pop(name).alias("spread")).alias(name)
        for name in ASPECTS
    )
    weight = col("report_count") / (col("report_count") + _HALF_WEIGHT_REPORTS)

    def aspect_score(aspect: str) -> Column:
        stats = col("usual")[aspect]
        z_score = (col(aspect) - stats["mean"]) / greatest(stats["spread"], lit(1e-6))
        return F.round(greatest(z_score, lit(0.0)) * weight, 6)

    scores = {f"{aspect}_score": aspect_score(aspect) for aspect in ASPECTS}
    reasons = (
        when(col(f"{aspect}_score") == greatest(*scores), aspect) for aspect in ASPECTS
    )
    return (
        vessel_days.withColumn("usual", vessel_days.agg(struct(*moments)).scalar())
        .withColumns(scores)
        .select(
            *_VESSEL_DAY_KEY,
            "report_count",
            *scores,
            F.round(sum(map(col, scores)), 6).alias("unusual_score"),
            when(greatest(*scores) > 0, coalesce(*reasons)).alias("main_reason"),
        )
    )
