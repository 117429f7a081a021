"""Validate a streaming feed of JSON lines.

``route_lines`` parses each line once and appends it to a partition based on its outcome. Spark's file sink
guarantees exactly-once writes. ``count_outcomes`` consumes the routed lines and maintains running totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    validate_reports,
    is_position,
    with_report_fields,
)
from wakeline.schemas import LINE_SCHEMA, MESSAGE_COLUMNS, MESSAGE_SCHEMA, STATIC_DATA
from wakeline.sources.json_feed import decode_lines
from wakeline.sources.table import TableLayout, Table
from wakeline.streaming.feeds import Feed

ACCEPTED = "accepted"
DEAD_LETTER = "dead_letter"
IGNORED = "ignored"
OUTCOME_COUNTS_LAYOUT = TableLayout(
    "outcome STRING, line_count BIGINT, last_line_no BIGINT", key=("outcome",)
)

_ROUTED_SCHEMA = (
    f"line_no BIGINT, outcome STRING, line_text STRING, {MESSAGE_SCHEMA}, route STRING"
)


def classify_lines(lines: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse each line and assign its ``outcome`` and ``route``. Only dead-letter rows retain the raw text."""
    outcome = (
        when(col("line_kind") != "envelope", col("line_kind"))
        .when(col("message_type") == STATIC_DATA, "static")
        .when(is_position(), coalesce("fault", lit("valid")))
        .otherwise("other_type")
    )
    route = (
        when(col("outcome").isin("valid", "static"), ACCEPTED)
        .when(col("outcome").isin("blank", "other_type"), IGNORED)
        .otherwise(DEAD_LETTER)
    )
    raw_text = when(route == DEAD_LETTER, col("line_text"))
    validated = validate_reports(
        with_report_fields(decode_lines(lines)), rules
    ).withColumn("outcome", outcome)
    return validated.select(
        "line_no",
        "outcome",
        raw_text.alias("line_text"),
        *MESSAGE_COLUMNS,
        route.alias("route"),
    )


def route_lines(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Classify a feed of ``line_no, line_text`` and append it to ``route=<name>`` partitions in ``output_path``."""
    routed = classify_lines(feed.parquet(spark, LINE_SCHEMA), rules)
    return feed.writer(routed).partitionBy("route").format("parquet").start(output_path)


def read_route(spark: SparkSession, output_path: str, route: str) -> DataFrame:
    """Read the lines for one route. Reading from the sink's root excludes uncommitted files from failed attempts."""
    return (
        spark.read.schema(_ROUTED_SCHEMA)
        .parquet(output_path)
        .filter(col("route") == route)
        .drop("route")
    )


def count_outcomes(
    spark: SparkSession, routed_feed: Feed, table_path: str
) -> StreamingQuery:
    """Maintain an ``OUTCOME_COUNTS_LAYOUT`` table from a feed that reads the output of ``route_lines``."""
    counts = (
        routed_feed.parquet(spark, _ROUTED_SCHEMA)
        .groupBy("outcome")
        .agg(count("*").alias("line_count"), F.max("line_no").alias("last_line_no"))
    )
    return routed_feed.start(
        counts,
        lambda df, _epoch: Table(spark, table_path, OUTCOME_COUNTS_LAYOUT).overwrite(
            df
        ),
        "complete",
    )
