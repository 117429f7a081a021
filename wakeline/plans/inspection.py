"""Jobs that inspect the raw feed and persist their results without loading it into the track table."""

from pyspark.sql import DataFrame

from wakeline.operators import cleaning, feed_quality
from wakeline.operators.cleaning import DEFAULT_RULES, CleaningRules
from wakeline.scratch import materialize
from wakeline.sources import json_feed
from wakeline.sources.table import TableLayout, Table
from wakeline.sources.versions import publishing

KNOWN_TYPES_LAYOUT = TableLayout(
    "mmsi BIGINT, type_batch_id BIGINT, ship_type_code INT, ship_category STRING",
    key=("mmsi",),
)


def scan_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Extract the messages from ``batch_id, file_name, body`` rows, and publish the unreadable files as Parquet."""
    decoded = materialize(json_feed.decode_files(files))
    with publishing(files.sparkSession, quarantine_path) as output_dir:
        json_feed.get_unreadable_files(decoded).write.parquet(output_dir)
    return json_feed.extract_messages(decoded)


def quarantine_rejects(
    messages: DataFrame, quarantine_path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Publish the result of ``get_rejected_reports`` as Parquet, and return a DataFrame that reads it back."""
    rejected = feed_quality.get_rejected_reports(messages, rules)
    with publishing(messages.sparkSession, quarantine_path) as output_dir:
        rejected.write.parquet(output_dir)
    return messages.sparkSession.read.schema(rejected.schema).parquet(output_dir)


def clean_and_update_known_types(
    messages: DataFrame, types_path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean batches using the types in a ``KNOWN_TYPES_LAYOUT`` table, and update that table for the next load."""
    types_table = Table(messages.sparkSession, types_path, KNOWN_TYPES_LAYOUT)
    history = materialize(
        cleaning.build_type_history(messages, types_table.read_if_present())
    )
    types_table.overwrite(cleaning.get_latest_types(history))
    return cleaning.clean_with_forward_filled_types(messages, history, rules)
