"""Operators over time-ordered reports that never put a vessel's whole track into one task.

One transmitter can send a large share of all reports, so windows partitioned by ``mmsi`` alone are skewed.
Both operators here partition by vessel-day, which the track table's key limits to 86,400 rows, and handle
day boundaries with at most two rows per day. They preserve a ``day`` column and its partitioning, so
chaining them shuffles the reports only once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from wakeline.functions.clock import DAY, period_index, add_seconds, seconds_between

PREVIOUS, NEXT = -1, 1

_PREFIX = {PREVIOUS: "prev_", NEXT: "next_"}
_NEIGHBOUR_FIELDS = {
    "time": "report_time",
    "latitude": "latitude",
    "longitude": "longitude",
}


def with_day(reports: DataFrame) -> DataFrame:
    """Add ``day``, the UTC day since the epoch. An existing column is reused to preserve its partitioning."""
    return (
        reports
        if "day" in reports.columns
        else reports.withColumn("day", period_index("report_time", DAY))
    )


def copy_across_midnight(
    tracks: DataFrame, directions: Sequence[int], within: int
) -> DataFrame:
    """Assign each report to its own day, and replicate it to adjacent days where it could be a neighbour."""
    first_day = period_index(
        add_seconds("report_time", -within if NEXT in directions else 0), DAY
    )
    last_day = period_index(
        add_seconds("report_time", within if PREVIOUS in directions else 0), DAY
    )
    return tracks.withColumn("day", explode(sequence(first_day, last_day)))


def with_neighbours(
    tracks: DataFrame, directions: Sequence[int], within: int | None = None
) -> DataFrame:
    """Add the time and position of the vessel's ``PREVIOUS`` and/or ``NEXT`` report.

    The columns are ``prev_time``, ``prev_latitude``, ``prev_longitude`` and likewise ``next_*``. If
    ``within`` is set, neighbours more than that many seconds away are null, which saves a table scan.
    """
    if within is not None and within <= DAY:
        padded = copy_across_midnight(tracks, directions, within)
    else:
        padded = with_day(tracks).unionByName(
            _get_cross_day_neighbours(tracks, directions), allowMissingColumns=True
        )
    columns = {
        name: value
        for direction in directions
        for name, value in neighbour_in_day(direction, within).items()
    }
    return padded.withColumns(columns).filter(
        col("day") == period_index("report_time", DAY)
    )


def neighbour_in_day(direction: int, within: int | None = None) -> dict[str, Column]:
    """Build the ``with_neighbours`` columns for one direction, over a window partitioned by vessel and ``day``."""
    window = Window.partitionBy("mmsi", "day").orderBy("report_time")
    shift = F.lag if direction == PREVIOUS else lead
    columns = {
        _PREFIX[direction] + name: shift(source).over(window)
        for name, source in _NEIGHBOUR_FIELDS.items()
    }
    if within is None:
        return columns
    is_within_limit = (
        F.abs(seconds_between("report_time", shift("report_time").over(window)))
        <= within
    )
    return {name: when(is_within_limit, value) for name, value in columns.items()}


def find_runs(
    reports: DataFrame,
    keys: Sequence[str] = ("mmsi",),
    *,
    reach: Column | None = None,
    state: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    firsts: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sessionise each key's time-ordered reports into maximal runs, and return one row per run.

    A report continues a run if its ``state`` columns equal those of the previous report and it is no
    later than that report's ``reach``: a timestamp, or null for no limit. Runs have ``start_time``,
    ``end_time``, ``report_count``, the aggregates named in ``sums``, ``firsts`` and ``lasts``, and
    ``following_time`` and ``following_<state>`` from the key's next run.
    """
    sums = {"report_count": lit(1), **(sums or {})}
    firsts = dict(firsts or {})
    lasts = {"_reach": lit(reach).cast("timestamp"), **(lasts or {})}
    following = {
        "following_time": "start_time",
        **{f"following_{name}": name for name in state},
    }

    def merge_runs(partial_runs: DataFrame, partition_col: str) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy("start_time")

        def lag(name: str) -> Column:
            return F.lag(name).over(window)

        # A partial run with following_time already set is closed and cannot be extended.
        conditions = [
            lag("start_time").isNotNull() & lag("following_time").isNull(),
            lag("_reach").isNull() | (col("start_time") <= lag("_reach")),
            *(col(name).eqNullSafe(lag(name)) for name in state),
        ]
        next_run_cols = {
            name: coalesce(name, lead(source).over(window))
            for name, source in following.items()
        }
        return (
            partial_runs.withColumns(
                {"_opens": (~reduce(and_, conditions)).cast("int"), **next_run_cols}
            )
            .withColumn(
                "_run",
                F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .withColumnRenamed("start_time", "_time")
            .groupBy(*keys, partition_col, "_run", *state)
            .agg(
                F.min("_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                *(F.sum(name).alias(name) for name in sums),
                *(min_by(name, "_time").alias(name) for name in firsts),
                *(max_by(name, "_time").alias(name) for name in (*lasts, *following)),
            )
        )

    time_cols = {"start_time": col("report_time"), "end_time": col("report_time")}
    initial_runs = with_day(reports).withColumns(
        {**time_cols, **sums, **firsts, **lasts}
    )
    null_cols = {
        name: lit(None).cast(initial_runs.schema[source].dataType)
        for name, source in following.items()
    }
    daily_runs = merge_runs(initial_runs.withColumns(null_cols), "day")
    # Only a day's first and last runs can cross midnight. The others stay partitioned by day.
    is_interior = (col("_run") > 1) & isnotnull("following_time")
    return merge_runs(
        daily_runs.withColumn("_lane", when(is_interior, col("day"))), "_lane"
    ).drop("_lane", "_run", "_reach")


def _get_cross_day_neighbours(
    tracks: DataFrame, directions: Sequence[int]
) -> DataFrame:
    """Copy each vessel-day's last report to the next active day, and its first to the previous active day."""
    window = Window.partitionBy("mmsi").orderBy("day")
    agg_exprs, copies = [], []
    for direction in directions:
        agg_fn, shift = (max_by, lead) if direction == PREVIOUS else (min_by, F.lag)
        fields = {
            _PREFIX[direction] + source: source for source in _NEIGHBOUR_FIELDS.values()
        }
        agg_exprs += [
            agg_fn(source, "report_time").alias(name) for name, source in fields.items()
        ]
        renamed = (col(name).alias(source) for name, source in fields.items())
        copies.append(struct(shift("day").over(window).alias("day"), *renamed))
    boundaries = (
        with_day(tracks)
        .groupBy("mmsi", "day")
        .agg(*agg_exprs)
        .select("mmsi", array(*copies).alias("copies"))
    )
    return boundaries.select("mmsi", inline("copies")).filter(isnotnull("day"))
