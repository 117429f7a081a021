"""Spark session configuration. The CLI builds its session here, but the library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has row-group statistics, which enable data skipping for time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load compiles more than the default 100 classes, so a stream would recompile them for every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark zero-pads part file numbers to five digits, so any more files would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000
_SHUFFLE_PARTITION_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("wakeline").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session setting and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing at the default parallelism to avoid one task per path, unless already configured."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        return nullcontext()
    return temporary_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


@contextmanager
def files_in_name_order(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions so that file name order matches row order in sorted output."""
    with ExitStack() as stack:
        for key in _SHUFFLE_PARTITION_KEYS:
            if int(spark.conf.get(key, None) or 0) > _MAX_ORDERED_FILES:
                stack.enter_context(temporary_setting(spark, key, _MAX_ORDERED_FILES))
        yield
