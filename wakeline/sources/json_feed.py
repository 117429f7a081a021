"""Read and parse JSON input: files containing one array of envelopes, and logs with one envelope per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from wakeline.functions.envelopes import decode_array, decode_object, message_columns
from wakeline.functions.text import is_full_match
from wakeline.operators.distribution import evaluate_once
from wakeline.operators.ordering import number_rows_in_read_order
from wakeline.schemas import MESSAGE_COLUMNS
from wakeline.sources.deliveries import file_identity_columns
from wakeline.sources.inputs import require_input

QUARANTINE_SCHEMA = "file_name STRING, reason STRING"


def decode_files(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into one message per element, using the array index as ``seq``.

    The output also includes ``file_name, is_readable, is_empty``. A file with no messages produces one row
    with a null ``seq``. A file is readable only if it contains exactly one well-formed JSON array of objects.
    """
    is_empty = col("body").eqNullSafe("")
    envelopes = evaluate_once(decode_array(col("body")))
    decoded = files.select(
        "batch_id",
        "file_name",
        is_empty.alias("is_empty"),
        envelopes.alias("envelopes"),
    )
    is_readable = isnotnull("envelopes") & ~exists("envelopes", isnull)
    return (
        decoded.withColumn("is_readable", is_readable)
        .select(
            "*",
            posexplode_outer(when(col("is_readable"), col("envelopes"))).alias(
                "index", "envelope"
            ),
        )
        .select(
            "file_name",
            "is_readable",
            "is_empty",
            col("index").cast("bigint").alias("seq"),
            "batch_id",
            *message_columns(col("envelope")),
        )
    )


def extract_messages(decoded: DataFrame) -> DataFrame:
    """Return the message rows from the output of ``decode_files``."""
    return decoded.filter(isnotnull("seq")).select(*MESSAGE_COLUMNS)


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return ``file_name, reason`` for each file that ``decode_files`` could not parse."""
    reason = when(col("is_empty"), "empty").otherwise("unreadable")
    return decoded.filter(~col("is_readable")).select(
        "file_name", reason.alias("reason")
    )


def read_log_lines(spark: SparkSession, path: str, by_name: bool = False) -> DataFrame:
    """Read a text log as ``line_no, line_text``, numbering lines across files in delivery order.

    Large files are read in multiple splits.
    """
    lines = spark.read.text(
        require_input(spark, path), recursiveFileLookup=True
    ).select(
        col("value").alias("line_text"),
        *file_identity_columns(spark, path, by_name),
        "_metadata.file_block_start",
    )
    return number_rows_in_read_order(
        lines, "line_no", ["file_id", "file_name", "file_block_start"]
    ).select("line_no", "line_text")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the message columns and ``line_kind`` (``blank``, ``corrupt`` or ``envelope``).

    All lines are assigned to batch 0, with ``line_no`` as ``seq``. Also supports streaming DataFrames.
    """
    text = col("line_text")
    line_kind = (
        when(isnotnull("envelope"), "envelope")
        .when(_is_blank(text), "blank")
        .otherwise("corrupt")
    )
    return lines.withColumn("envelope", evaluate_once(decode_object(text))).select(
        "line_no",
        "line_text",
        line_kind.alias("line_kind"),
        col("line_no").alias("seq"),
        lit(0).cast("bigint").alias("batch_id"),
        *message_columns(col("envelope")),
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | is_full_match(text, r"[ \t]*")
