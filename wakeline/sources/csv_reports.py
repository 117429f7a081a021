"""Read and write flattened reports as UTF-8 CSV with a header row and RFC 4180 quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    when,
)

from wakeline.functions.text import to_finite_double, to_integer
from wakeline.operators.distribution import evaluate_once, coalesce_file_splits
from wakeline.operators.ordering import number_rows_in_read_order
from wakeline.schemas import REPORT_FIELDS, REPORT_SCHEMA
from wakeline.session import files_in_name_order
from wakeline.sources import deliveries
from wakeline.sources.inputs import require_input

# Spark's defaults would trim names and escape quotes with a backslash.
_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

_FIELDS = (*REPORT_FIELDS, "timestamp")

# Matches one CSV field. Possessive quantifiers avoid slow backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'


def read_csv_files(
    spark: SparkSession, path: str, order_by_name: bool = False
) -> DataFrame:
    """Read delivered or archived CSV files as flattened reports, with one ``deliveries.file_batch_id`` per file.

    ``rejected_text`` is set for records without exactly nine fields. Empty fields and malformed numbers
    become null. Spark only validates the field count when it reads all columns, so materialise
    the result before selecting from it.
    """
    if deliveries.is_archive(path):
        records = _parse_file_bodies(deliveries.read_deliveries(spark, path))
    else:
        records = coalesce_file_splits(_scan_records(spark, path, order_by_name))
    return records.select(
        col("seq").cast("bigint"),
        deliveries.file_batch_id(),
        to_integer(col("mmsi"), "bigint").alias("mmsi"),
        nullif("ship_name", lit("")).alias("ship_name"),
        to_integer(col("ship_type_code")).alias("ship_type_code"),
        *(
            to_finite_double(col(name)).alias(name)
            for name in ("latitude", "longitude", "sog", "cog")
        ),
        to_integer(col("heading")).alias("heading"),
        nullif("timestamp", lit("")).alias("time_text"),
        "rejected_text",
    )


def _scan_records(spark: SparkSession, path: str, order_by_name: bool) -> DataFrame:
    string_schema = ", ".join(f"{name} STRING" for name in (*_FIELDS, "rejected_text"))
    reader = spark.read.schema(string_schema).options(
        **_RFC_4180_OPTIONS, multiLine=True, columnNameOfCorruptRecord="rejected_text"
    )
    records = reader.csv(require_input(spark, path), recursiveFileLookup=True).select(
        "*",
        monotonically_increasing_id().alias("seq"),
        *deliveries.file_identity_columns(spark, path, order_by_name),
    )
    # Splitting on LF only preserves line breaks inside quotes, but leaves the CR of a CRLF in the last field.
    return records.withColumn("timestamp", regexp_replace("timestamp", r"\r\z", ""))


def _parse_file_bodies(files: DataFrame) -> DataFrame:
    """Parse the CSV text in each row's ``body`` into the same columns as ``_scan_records``."""
    lines = regexp_extract_all(
        "body", lit(rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), 0
    )
    records = files.select(
        "file_id", "file_name", posexplode(lines).alias("seq", "record")
    ).filter("seq > 0")
    fields = evaluate_once(
        regexp_extract_all(concat("record", lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    )

    def unquote_field(index: int) -> Column:
        field = get("fields", index)
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    return records.withColumn("fields", fields).withColumns(
        {name: unquote_field(index) for index, name in enumerate(_FIELDS)}
        | {"rejected_text": when(size("fields") != len(_FIELDS), col("record"))}
    )


def write_reports_csv(reports: DataFrame, folder: str) -> None:
    """Write reports partitioned by batch. Reading a partition's files in name order preserves ``seq`` order."""
    sorted_reports = reports.orderBy("batch_id", "seq")
    records = sorted_reports.select(
        *REPORT_FIELDS, col("time_text").alias("timestamp"), "batch_id"
    )
    with files_in_name_order(reports.sparkSession):
        records.write.partitionBy("batch_id").options(
            **_RFC_4180_OPTIONS, emptyValue=""
        ).csv(folder)


def read_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``write_reports_csv``, adding a 1-based ``record_no`` within each batch."""
    reader = spark.read.schema(f"{REPORT_SCHEMA}, batch_id BIGINT").options(
        **_RFC_4180_OPTIONS, multiLine=True
    )
    records = reader.csv(folder, mode="FAILFAST").withColumn(
        "file_name", col("_metadata.file_name")
    )
    numbered = number_rows_in_read_order(
        records, "record_no", block=["file_name"], group=["batch_id"]
    )
    return numbered.select(
        "batch_id", "record_no", *REPORT_FIELDS, col("timestamp").alias("time_text")
    )
