"""Read delivered files with consistent identifiers and ordering across all loaders.

A file's name is its path relative to the delivery folder. Files are ordered by ``file_id`` and then by name,
where ``file_id`` is the modification time in milliseconds. Streams process files in the same order, so
results do not depend on how many arrive together. An archive is a Parquet table with one row per file,
the columns of ``ARCHIVE_SCHEMA`` and any ascending ``file_id``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    unix_millis,
)

from wakeline.files import SharedPath
from wakeline.operators.distribution import coalesce_file_splits, ensure_min_parallelism
from wakeline.schemas import ARCHIVE_SCHEMA
from wakeline.sources.inputs import read_parquet, require_input, decode_uri

BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

_SCHEME_AND_HOST_PATTERN = r"\A[\w+.-]+:(//[^/]*)?"


def is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def file_batch_id() -> Column:
    """Build the ``batch_id`` column, treating each file as a separate batch."""
    return struct(col("file_id").alias("load_id"), "file_name").alias("batch_id")


def read_deliveries(
    spark: SparkSession, path: str, order_by_name: bool = False
) -> DataFrame:
    """Read ``file_id, file_name, body`` from an archive, a single file, or a folder (recursively).

    ``order_by_name`` ignores modification times, for folders that were copied without preserving them.
    """
    if is_archive(path):
        return ensure_min_parallelism(
            read_parquet(spark, path, ARCHIVE_SCHEMA), "file_id"
        )
    return coalesce_file_splits(as_deliveries(_scan(spark, path), path, order_by_name))


def as_deliveries(
    binary_files: DataFrame, path: str, order_by_name: bool = False
) -> DataFrame:
    """Select ``file_id, file_name, body`` from a batch or streaming ``binaryFile`` scan of ``path``."""
    body = col("content").cast("string").alias("body")
    return binary_files.select(
        *file_identity_columns(binary_files.sparkSession, path, order_by_name), body
    )


def file_identity_columns(
    spark: SparkSession, path: str, order_by_name: bool = False
) -> list[Column]:
    """Build the ``file_id`` and ``file_name`` columns for a scan of the files at ``path``."""
    file_id = (
        lit(0).cast("bigint")
        if order_by_name
        else unix_millis("_metadata.file_modification_time")
    )
    return [
        file_id.alias("file_id"),
        relative_file_name(spark, path, decode_uri("_metadata.file_path")),
    ]


def relative_file_name(spark: SparkSession, path: str, file_path: Column) -> Column:
    """Build ``file_name`` as ``file_path`` relative to ``path``, or its base name if ``path`` is the file itself."""
    folder = re.sub(_SCHEME_AND_HOST_PATTERN, "", str(SharedPath(spark, path))).rstrip(
        "/"
    )
    relative_path = substr(
        regexp_replace(file_path, _SCHEME_AND_HOST_PATTERN, ""), lit(len(folder) + 2)
    )
    return coalesce(
        nullif(relative_path, lit("")), substring_index(file_path, "/", -1)
    ).alias("file_name")


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, reason`` for the ``empty`` and ``hidden`` files that Spark's readers silently skip."""
    scan = _scan(spark, path)
    listed_files = _java_array_to_df(spark, scan._jdf.inputFiles()).select(
        relative_file_name(spark, path, decode_uri("value"))
    )
    empty_files = listed_files.join(
        scan.select(*file_identity_columns(spark, path)), "file_name", "left_anti"
    )
    return empty_files.withColumn("reason", lit("empty")).union(
        list_hidden_files(spark, path)
    )


def list_hidden_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name, reason`` for entries whose names begin with an underscore.

    Names that begin with a dot are not reported, since they mark in-progress uploads.
    """
    hidden_path = explode(
        split(lit(SharedPath(spark, path).find_below("_*", separator="\0")), "\0")
    )
    entries = (
        spark.range(1)
        .select(hidden_path.alias("path"))
        .filter("path != '' AND NOT endswith(path, '/_SUCCESS')")
    )
    return entries.select(
        relative_file_name(spark, path, col("path")), lit("hidden").alias("reason")
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(
        require_input(spark, path), "binaryFile", recursiveFileLookup=True
    )


def _java_array_to_df(spark: SparkSession, java_array) -> DataFrame:
    """Convert a JVM string array to a DataFrame with a ``value`` column, without passing the data through Python."""
    entries = spark._jvm.scala.Predef.genericWrapArray(java_array).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(entries, string_encoder).toDF(), spark
    )
