"""Join, aggregation and partitioning helpers that keep work balanced when data is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    max_by,
    min_by,
    struct,
    xxhash64,
)

BROADCAST_ROWS = 500_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark only splits a skewed join if both sides have their own shuffle and no downstream operator relies
    on its partitioning. A plain join to an aggregate on the same keys, or followed by one, is never split.
    Adding a hash to the join keys avoids both cases. A side that turns out to be small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    joined = left.withColumn("_spread", key_hash).join(
        right.withColumn("_spread", key_hash), ["_spread", *keys], how
    )
    return joined.drop("_spread")


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Check whether ``df`` has at most ``max_rows`` rows without running a full count."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and hint a broadcast join if it has at most ``max_rows`` rows, else a sort-merge join.

    Use this when Spark's size estimate is unreliable, such as after an explode or an aggregation.
    """
    return broadcast(df) if has_at_most_rows(df, max_rows) else df.hint("merge")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum ``order_by`` for each key. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, max_by, order_by)


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the minimum ``order_by`` for each key. Each task shuffles at most one row per key."""
    return _select_row_per_key(df, keys, min_by, order_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func, order_by: Column | str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), order_by).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so downstream filters reuse its result instead of recomputing it."""
    return explode(array(expr))


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` if it has fewer partitions than the cluster has cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def coalesce_file_splits(df: DataFrame) -> DataFrame:
    """Coalesce an input file scan by up to a factor of eight, but not below two tasks per core.

    Spark packs at most 32 files into a split, however small they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(2 * parallelism, df.rdd.getNumPartitions() // 8))
