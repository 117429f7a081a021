"""Shared Spark helpers for corpus operators: document IDs, bucket sizing and checkpointing."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from wakeline.operators.distribution import broadcast_if_small, get_max_row_per_key
from wakeline.scratch import materialize, create_scratch_folder, scratch_scope
from wakeline.session import temporary_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Buckets are hash-partitioned across tasks, so each task needs several to avoid skew.
_BUCKETS_PER_TASK = 4


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results reference documents by ID.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is kept. Only the
    IDs and the rows with duplicate IDs are shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = get_max_row_per_key(
        docs.join(duplicate_ids, "doc_id", "left_semi"), ["doc_id"], struct("text")
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select(*docs.columns)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop documents whose ``doc_id`` is in ``excluded``, preserving all columns."""
    remaining = deduplicate_by_id(docs).join(
        broadcast_if_small(excluded.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.select(*docs.columns)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def bucket_count(spark: SparkSession, total_size: float, bucket_size: float) -> int:
    """Return enough buckets to average at most ``bucket_size`` each and keep all shuffle partitions busy."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(_BUCKETS_PER_TASK * n_partitions, math.ceil(total_size / bucket_size))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size, since the JVM and Python both hold off-heap copies of a batch."""
    return temporary_setting(spark, _ARROW_BATCH_BYTES_CONF, "8m")


def checkpointed(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to run eagerly and checkpoint its result to the shared scratch space.

    The step's intermediate tables and shuffle files are deleted as soon as they are no longer needed, so
    a pipeline's peak disk usage is that of its largest step. The first argument must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark)}/rows"
        with scratch_scope(), temporary_setting(
            spark, _SHUFFLE_CLEANUP_CONF, True
        ), small_arrow_batches(spark):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
