"""K-means clustering of vessels by movement behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from wakeline.functions.telemetry import STATIONARY_KNOTS, known_speed
from wakeline.scratch import materialize

FEATURES = ("avg_speed", "speed_stddev", "stopped_share")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def build_speed_profiles(tracks: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute ``FEATURES`` for each vessel with at least ``min_reports`` known speed readings."""
    return (
        tracks.filter(known_speed().isNotNull())
        .groupBy("mmsi")
        .agg(
            avg("sog").alias("avg_speed"),
            stddev_pop("sog").alias("speed_stddev"),
            avg((col("sog") <= STATIONARY_KNOTS).cast("int")).alias("stopped_share"),
            count("*").alias("speeds"),
        )
        .filter(col("speeds") >= min_reports)
        .drop("speeds")
    )


def cluster_vessel_behavior(
    tracks: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Add a ``cluster_id`` to the ``build_speed_profiles`` output. Features are standardized; categories are unused."""
    profiles = materialize(build_speed_profiles(tracks))
    feature_stats = profiles.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (
            (col(name) - mean) / stddev
            if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE
            else lit(0.0)
        )

    points = profiles.withColumn(
        "features", array_to_vector(array(*map(standardize, FEATURES)))
    )
    # K-means fails if k exceeds the number of distinct points.
    num_clusters = points.select("features").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    model = KMeans(
        k=num_clusters, maxIter=60, tol=1e-3, seed=seed, predictionCol="cluster_id"
    ).fit(points)
    return model.transform(points).drop("features")
