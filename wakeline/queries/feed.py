"""Queries over the raw feed: parsing, cleaning and rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.categories import has_type, parse_type_code
from wakeline.functions.timestamps import RECEIVER_FORMATS
from wakeline.operators import cleaning, feed_quality
from wakeline.operators.distribution import ensure_min_parallelism
from wakeline.plans import inspection, publish
from wakeline.scratch import create_scratch_folder
from wakeline.sources.inputs import read_table


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message envelope in the archived JSON files into a typed row with its position in the file."""
    archive = ensure_min_parallelism(
        read_table(spark, data_dir, "json_files"), "file_id"
    )
    messages = inspection.scan_files(
        archive.withColumnRenamed("file_id", "batch_id"), create_scratch_folder(spark)
    )
    meta = col("meta_data")
    body = col("message.position_report")
    return messages.select(
        col("batch_id").alias("file_id"),
        col("seq").alias("message_no"),
        "message_type",
        meta["mmsi"].alias("meta_mmsi"),
        "meta_data.ship_name",
        "meta_data.time_utc",
        *(meta[field].alias(f"meta_{field}") for field in ("latitude", "longitude")),
        *(
            body[field].alias(f"body_{field}")
            for field in ("mmsi", "latitude", "longitude")
        ),
        body["sog"].alias("sog"),
        body["cog"].alias("cog"),
        body["true_heading"].alias("heading"),
        has_type(cleaning.reported_ship_type()).alias("has_type"),
        parse_type_code(cleaning.reported_ship_type()).alias("ship_type_code"),
    )


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each position message into a report, without cleaning."""
    return cleaning.position_reports(_messages(spark, data_dir))


def vessel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-batch lookup table mapping each vessel to its type code and category."""
    return cleaning.extract_vessel_types(_messages(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report's timestamp to UTC using both month-first and day-first formats."""
    return feed_quality.normalize_timestamps(_messages(spark, data_dir))


def recover_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with unparseable timestamps and the result of trying four fallback formats."""
    return feed_quality.recover_timestamps(_messages(spark, data_dir))


def resolve_ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ambiguous day/month order using the same vessel's neighbouring reports."""
    return feed_quality.resolve_ambiguous_dates(_messages(spark, data_dir))


def valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with an MMSI, a parseable timestamp and a position in the bounding box, before deduplication."""
    return cleaning.extract_valid_reports(_messages(spark, data_dir))


def distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reports with exact duplicates (retransmissions) removed."""
    return feed_quality.get_distinct_reports(_messages(spark, data_dir))


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each batch into categorised track rows."""
    return cleaning.clean_messages(_messages(spark, data_dir))


def clean_recovered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each batch into track rows, resolving ambiguous dates and accepting fallback timestamp formats."""
    messages = feed_quality.with_resolved_dates(_messages(spark, data_dir))
    return cleaning.clean_messages(
        messages, cleaning.CleaningRules(extra_formats=RECEIVER_FORMATS)
    )


def carry_vessel_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each batch into track rows, forward-filling vessel types from earlier batches."""
    return inspection.clean_and_update_known_types(
        _messages(spark, data_dir), create_scratch_folder(spark)
    )


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected reports and read them back, each with the first rule it failed."""
    quarantined = inspection.quarantine_rejects(
        _messages(spark, data_dir), create_scratch_folder(spark)
    )
    return quarantined.select("seq", "batch_id", "reason", "kept_seq")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch row counts for each cleaning stage, from input messages to retained reports."""
    return feed_quality.build_cleaning_report(_messages(spark, data_dir))


def reports_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categories in each batch by cleaned report count."""
    return feed_quality.count_reports_by_category(clean_messages(spark, data_dir))


def collision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure discrepancies between receivers' reports for the same vessel and second."""
    return feed_quality.collision_conflicts(_messages(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each batch arrived out of event-time order."""
    return feed_quality.measure_feed_lateness(_messages(spark, data_dir))


def heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transmitters that account for at least 1% of a batch."""
    return feed_quality.find_heavy_senders(_messages(spark, data_dir))


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flattened reports as CSV and read them back."""
    return publish.export_reports_csv(
        _messages(spark, data_dir), create_scratch_folder(spark)
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ais_messages")
