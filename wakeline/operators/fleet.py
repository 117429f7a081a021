"""Queries for the fleet's latest positions and per-vessel track history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    contains,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    max_by,
    struct,
    zeroifnull,
)

from wakeline.functions.clock import DAY, period_index, seconds_between
from wakeline.functions.geo import Box
from wakeline.functions.text import ascii_lower
from wakeline.operators.distribution import get_max_row_per_key
from wakeline.operators.ordering import number_rows, sum_preceding
from wakeline.schemas import TRACK_COLUMNS

# Names use Spark's default sort order: byte order, nulls first.
LIST_ORDER = ("ship_name", "mmsi")
HISTORY_COLUMNS = ("latitude", "longitude", "report_time", "sog", "cog", "heading")


def get_latest_positions(tracks: DataFrame) -> DataFrame:
    """Return the latest row for each vessel, regardless of age and with null values preserved."""
    return get_max_row_per_key(tracks, ["mmsi"], "report_time")


def get_latest_coordinates(
    tracks: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each vessel's latest coordinates. Unlike ``get_latest_positions``, this avoids a sort."""
    return tracks.groupBy("mmsi", *group_by).agg(
        max_by("latitude", "report_time").alias("latitude"),
        max_by("longitude", "report_time").alias("longitude"),
    )


def max_report_time(tracks: DataFrame) -> Column:
    """Return the maximum ``report_time`` as a scalar subquery, so results never depend on wall-clock time."""
    return tracks.agg(F.max("report_time")).scalar()


def get_snapshot(
    tracks: DataFrame, category: str | None = None, mmsi: int | None = None
) -> DataFrame:
    """Return the latest positions, optionally filtered by vessel or category (ASCII case-insensitive).

    The category filter applies only to each vessel's latest row and never falls back to an older one.
    """
    latest = get_latest_positions(
        tracks if mmsi is None else filter_by_vessel(tracks, mmsi)
    ).select(*TRACK_COLUMNS)
    if category is None:
        return latest
    return latest.filter(
        ascii_lower(col("ship_category")) == ascii_lower(lit(category))
    )


def list_active_vessels(
    tracks: DataFrame, category: str | None = None, mmsi: int | None = None
) -> DataFrame:
    """Return the ``get_snapshot`` rows with ``list_position``, a row number ordered by vessel name."""
    return number_rows(
        get_snapshot(tracks, category, mmsi), "list_position", LIST_ORDER
    )


def search_vessels(latest: DataFrame, search_terms: Sequence[str]) -> DataFrame:
    """Return one row per search term and vessel whose name (case-insensitive) or MMSI contains the literal term."""
    distinct_terms = array(*map(lit, dict.fromkeys(search_terms))).cast("array<string>")
    matches_name = contains(lower("ship_name"), lower("search_text"))
    matches_mmsi = contains(col("mmsi").cast("string"), col("search_text"))
    return latest.select(explode(distinct_terms).alias("search_text"), "*").filter(
        matches_name | matches_mmsi
    )


def exclude_categories(latest: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Filter out rows whose category exactly matches one of ``categories``."""
    return latest.filter(~col("ship_category").isin(list(categories)))


def get_map_view(
    tracks: DataFrame, viewport: Box, hidden_categories: Sequence[str] = ()
) -> DataFrame:
    """Return the vessels whose latest position is in the viewport and whose latest category is not hidden."""
    return exclude_categories(
        get_snapshot(tracks).filter(viewport.contains()), hidden_categories
    )


def look_up_vessels(tracks: DataFrame, requests: DataFrame) -> DataFrame:
    """For each distinct ``mmsi`` in ``requests``, return whether it exists in ``tracks`` and its latest position."""
    vessel_summaries = tracks.groupBy("mmsi").agg(
        count("*").alias("reports"),
        F.max("report_time").alias("last_seen"),
        max_by(struct("ship_name", "latitude", "longitude"), "report_time").alias(
            "latest"
        ),
    )
    return (
        requests.select("mmsi")
        .dropna()
        .distinct()
        .join(vessel_summaries, "mmsi", "left")
        .select(
            "mmsi",
            isnotnull("reports").alias("is_found"),
            zeroifnull("reports").alias("report_count"),
            "last_seen",
            "latest.*",
        )
    )


def get_last_seen(tracks: DataFrame) -> DataFrame:
    """Return each vessel's first and last report times and its seconds of inactivity as of the table's latest report."""
    return (
        tracks.groupBy("mmsi")
        .agg(
            F.min("report_time").alias("first_seen"),
            F.max("report_time").alias("last_seen"),
            count("*").alias("report_count"),
            count_distinct(period_index("report_time", DAY)).alias("active_days"),
        )
        .withColumn(
            "silent_seconds", seconds_between("last_seen", max_report_time(tracks))
        )
    )


def filter_by_vessel(tracks: DataFrame, mmsi: int) -> DataFrame:
    """Return one vessel's rows. Store files are sorted by MMSI, so the scan skips most row groups."""
    return tracks.filter(col("mmsi") == mmsi)


def vessel_exists(tracks: DataFrame, mmsi: int) -> bool:
    return not filter_by_vessel(tracks, mmsi).isEmpty()


def find_busiest_vessel(tracks: DataFrame) -> int | None:
    """Return the MMSI with the most rows (the lowest on a tie), or None if the table is empty."""
    top_row = tracks.groupBy("mmsi").count().orderBy(desc("count"), "mmsi").first()
    return None if top_row is None else top_row.mmsi


def track_histories(tracks: DataFrame) -> DataFrame:
    """Return all tracks sorted by vessel and time, with each track's points numbered from 1.

    Each vessel-day is numbered independently, starting from an offset row that holds the vessel's point
    count over all previous days. This distributes a long track across many tasks.
    """
    points = tracks.select(
        "mmsi", period_index("report_time", DAY).alias("day"), *HISTORY_COLUMNS
    )
    daily_counts = points.groupBy("mmsi", "day").count()
    offsets = daily_counts.select(
        "mmsi", "day", sum_preceding("count", ["mmsi"], ["day"]).alias("step")
    )
    cumulative_window = (
        Window.partitionBy("mmsi", "day")
        .orderBy("report_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        points.withColumn("step", lit(1))
        .unionByName(offsets, allowMissingColumns=True)
        .repartitionByRange("mmsi", "day")
        .withColumn("point_no", F.sum("step").over(cumulative_window))
        .filter(isnotnull("report_time"))
        .sortWithinPartitions("mmsi", "day", "report_time")
        .select("mmsi", "point_no", *HISTORY_COLUMNS)
    )


def get_vessel_history(tracks: DataFrame, mmsi: int) -> DataFrame:
    """Return one vessel's full track in chronological order, or no rows if the vessel is unknown."""
    return track_histories(filter_by_vessel(tracks, mmsi)).drop("mmsi")
