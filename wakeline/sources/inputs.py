"""Read Parquet inputs with explicit schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.errors import MissingInputError
from wakeline.files import SharedPath

TABLE_SCHEMAS = {
    "tracks": schemas.TRACK_SCHEMA,
    "unchecked_tracks": schemas.UNCHECKED_TRACK_SCHEMA,
    "ais_messages": schemas.MESSAGE_SCHEMA,
    "json_files": schemas.ARCHIVE_SCHEMA,
    "csv_files": schemas.ARCHIVE_SCHEMA,
    "json_lines": schemas.LINE_SCHEMA,
    "watch_areas": schemas.AREA_SCHEMA,
}


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not SharedPath(spark, path).exists():
        raise MissingInputError(f"No input at {path}")
    return path


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(require_input(spark, path))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its schema from ``TABLE_SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"STRUCT<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def decode_uri(path_column: str) -> Column:
    """Decode a column of file paths or names, which Spark returns percent-encoded."""
    return url_decode(replace(path_column, lit("+"), lit("%2B")))
