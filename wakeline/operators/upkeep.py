"""Maintenance of stored tracks: backfilling categories and downsampling old history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, when

from wakeline.functions.categories import NAMED_CATEGORIES, OTHER
from wakeline.functions.clock import period_index
from wakeline.operators.distribution import get_max_row_per_key, skew_join
from wakeline.schemas import TRACK_COLUMNS, TRACK_KEY


def resolve_known_categories(tracks: DataFrame, types: DataFrame) -> DataFrame:
    """Return each vessel's ``known_category`` and its ``category_source``.

    The latest named category from ``extract_vessel_types`` (``feed``) takes precedence over the latest
    stored one (``history``). Vessels with neither are omitted.
    """

    def get_latest_category(
        df: DataFrame, order_col: str, output_col: str
    ) -> DataFrame:
        categorised = df.filter(col("ship_category").isin(*NAMED_CATEGORIES))
        return categorised.groupBy("mmsi").agg(
            max_by("ship_category", order_col).alias(output_col)
        )

    return (
        get_latest_category(types, "batch_id", "feed")
        .join(get_latest_category(tracks, "report_time", "history"), "mmsi", "full")
        .select(
            "mmsi",
            coalesce("feed", "history").alias("known_category"),
            when(isnotnull("feed"), "feed")
            .otherwise("history")
            .alias("category_source"),
        )
    )


def find_category_changes(tracks: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the keys of the rows that ``with_known_categories`` changes, with their new category."""
    changed = skew_join(
        tracks.filter(col("ship_category") == OTHER), categories, ["mmsi"]
    )
    return changed.select(
        *TRACK_KEY, col("known_category").alias("ship_category"), "category_source"
    )


def with_known_categories(tracks: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace the Other category with the vessel's known category, where there is one."""
    category = coalesce(
        when(col("ship_category") == OTHER, col("known_category")), "ship_category"
    )
    return (
        skew_join(tracks, categories, ["mmsi"], "left")
        .withColumn("ship_category", category)
        .select(*TRACK_COLUMNS)
    )


def get_latest_per_bucket(tracks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return the latest row per vessel and time bucket."""
    bucketed = tracks.withColumn("bucket", period_index("report_time", bucket_seconds))
    return get_max_row_per_key(bucketed, ["mmsi", "bucket"], "report_time").drop(
        "bucket"
    )
