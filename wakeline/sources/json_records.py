"""Read and write published results as UTF-8 JSON Lines, preserving row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from wakeline.functions.clock import format_utc
from wakeline.operators.ordering import number_rows_in_read_order
from wakeline.session import files_in_name_order


def write_records(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields. ``report_time`` is written as the string field ``timestamp``."""
    fields = (
        format_utc(name).alias("timestamp") if name == "report_time" else col(name)
        for name in df.columns
    )
    with files_in_name_order(df.sparkSession):
        df.select(*fields).write.json(path, ignoreNullFields=False)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read published records, failing on any record that does not match the schema."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_numbered_reports(
    spark: SparkSession, path: str, schema: str, row_number_col: str
) -> DataFrame:
    """Read published reports, restore ``report_time`` and number the rows from 1 in file order, without sorting."""
    records = read_records(spark, path, schema).select(
        "*", "_metadata.file_name", "_metadata.file_block_start"
    )
    split_cols = ["file_name", "file_block_start"]
    parsed = records.withColumn(
        "timestamp", concat("timestamp", lit("Z")).cast("timestamp")
    )
    return number_rows_in_read_order(
        parsed.withColumnRenamed("timestamp", "report_time"), row_number_col, split_cols
    ).drop(*split_cols)
