"""Transform raw message envelopes into cleaned, categorised track rows.

Messages follow ``MESSAGE_SCHEMA``. ``batch_id`` may be of any orderable type, and ``seq`` only needs
to be unique within a batch. Batches are cleaned independently, in a single pass.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    nanvl,
    struct,
    when,
)

from wakeline.functions.categories import category_from_code, has_type, parse_type_code
from wakeline.functions.geo import OPERATING_BOX, Box
from wakeline.functions.timestamps import TimeFormat, parse_time
from wakeline.operators.distribution import (
    evaluate_once,
    get_max_row_per_key,
    get_min_row_per_key,
    skew_join,
)
from wakeline.schemas import (
    POSITION_REPORT,
    REPORT_FIELDS,
    STATIC_DATA,
    TRACK_COLUMNS,
    TRACK_KEY,
)

REPORT_KEY = ("batch_id", *TRACK_KEY)
REPORT_VALUES = ("ship_name", "latitude", "longitude", "sog", "cog", "heading")

# Row-level validation errors, in the order they are checked.
VALIDATION_ERRORS = (
    "bad_timestamp",
    "missing_coordinate",
    "outside_box",
    "missing_mmsi",
)


@dataclass(frozen=True)
class CleaningRules:
    """Bounding box and timestamp parsing options used to validate reports."""

    box: Box = OPERATING_BOX
    day_first: bool = False
    extra_formats: tuple[TimeFormat, ...] = ()


DEFAULT_RULES = CleaningRules()


def is_position() -> Column:
    return col("message_type") == POSITION_REPORT


def is_usable_static() -> Column:
    """Check for a static message with a ship type (even an invalid one) and a non-zero MMSI in its metadata."""
    has_mmsi = col("meta_data.mmsi") != 0
    return (
        (col("message_type") == STATIC_DATA) & has_mmsi & has_type(reported_ship_type())
    )


def reported_ship_type() -> Column:
    """Return a static message's ship type as JSON text."""
    return col("message.ship_static_data.ship_type")


def with_report_fields(messages: DataFrame) -> DataFrame:
    """Add the flattened position report fields to every message.

    MMSI and coordinates come from the metadata, falling back to the body when null or zero.
    NaN is converted to null afterwards, so it does not trigger the fallback.
    """
    meta = col("meta_data")
    body = col("message.position_report")

    def get_with_fallback(field: str) -> Column:
        return when(meta[field] != 0, meta[field]).otherwise(body[field])

    def nan_to_null(value: Column) -> Column:
        return nanvl(value, lit(None))

    return messages.withColumns(
        {
            "mmsi": get_with_fallback("mmsi"),
            "ship_name": meta["ship_name"],
            "latitude": nan_to_null(get_with_fallback("latitude")),
            "longitude": nan_to_null(get_with_fallback("longitude")),
            "sog": nan_to_null(body["sog"]),
            "cog": nan_to_null(body["cog"]),
            "heading": body["true_heading"],
            "time_text": meta["time_utc"],
        }
    )


def flatten_reports(messages: DataFrame) -> DataFrame:
    """Filter to position messages and add their flattened fields."""
    return with_report_fields(messages.filter(is_position()))


def extract_vessel_types(messages: DataFrame) -> DataFrame:
    """Return the ship type from the last usable static message, in arrival order, per batch and vessel."""
    static_messages = messages.filter(is_usable_static()).select(
        "batch_id",
        "meta_data.mmsi",
        "seq",
        parse_type_code(reported_ship_type()).alias("code"),
    )
    return (
        static_messages.groupBy("batch_id", "mmsi")
        .agg(
            F.max("seq").alias("source_seq"),
            max_by("code", "seq").alias("ship_type_code"),
        )
        .withColumn("ship_category", category_from_code(col("ship_type_code")))
    )


def with_type_code(reports: DataFrame, vessel_types: DataFrame) -> DataFrame:
    """Add ``ship_type_code`` from the report's own batch, even if the static message arrived after the report."""
    return skew_join(
        reports,
        vessel_types.select("batch_id", "mmsi", "ship_type_code"),
        ["batch_id", "mmsi"],
        "left",
    )


def position_reports(messages: DataFrame) -> DataFrame:
    """Return every position message as a flattened, uncleaned report with its vessel's type code."""
    enriched = with_type_code(flatten_reports(messages), extract_vessel_types(messages))
    return enriched.select("seq", "batch_id", *REPORT_FIELDS, "time_text")


def with_report_time(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``report_time``, parsed from ``time_text``; null if parsing fails."""
    parsed = parse_time(col("time_text"), rules.day_first, rules.extra_formats)
    return reports.withColumn("report_time", evaluate_once(parsed))


def validate_reports(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``report_time`` and ``fault``: the first of ``VALIDATION_ERRORS`` that applies, or null."""
    validation_error = (
        when(isnull("report_time"), "bad_timestamp")
        .when(isnull("latitude") | isnull("longitude"), "missing_coordinate")
        .when(~rules.box.contains(), "outside_box")
        .when(isnull("mmsi"), "missing_mmsi")
    )
    return with_report_time(reports, rules).withColumn("fault", validation_error)


def drop_invalid_reports(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the flattened reports with an MMSI, a parseable timestamp and a position inside the bounding box."""
    in_bounds = reports.filter(isnotnull("mmsi") & rules.box.contains())
    return with_report_time(in_bounds, rules).filter(isnotnull("report_time"))


def extract_valid_reports(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid position reports in ``messages``, including duplicates."""
    return drop_invalid_reports(flatten_reports(messages), rules).select(
        "seq", *REPORT_KEY, *REPORT_VALUES
    )


def deduplicate_reports(valid_reports: DataFrame) -> DataFrame:
    """Keep the first report to arrive per batch, vessel and second. This also removes exact duplicates."""
    return get_min_row_per_key(valid_reports, REPORT_KEY, "seq")


def categorize(reports: DataFrame) -> DataFrame:
    """Add ``ship_category`` from ``ship_type_code``."""
    return reports.withColumn(
        "ship_category", category_from_code(col("ship_type_code"))
    )


def clean_messages(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one track row per batch, vessel and second. Ship types do not carry over between batches."""
    deduplicated = deduplicate_reports(extract_valid_reports(messages, rules))
    return categorize(
        with_type_code(deduplicated, extract_vessel_types(messages))
    ).select("batch_id", *TRACK_COLUMNS)


def deduplicate_across_batches(cleaned_batches: DataFrame) -> DataFrame:
    """Keep the latest batch's row per vessel and second, as upserting the batches in order would."""
    return get_max_row_per_key(cleaned_batches, TRACK_KEY, "batch_id").select(
        *TRACK_COLUMNS
    )


def prepare_load_rows(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``deduplicate_across_batches(clean_messages(messages))`` with one fewer shuffle."""
    deduplicated = get_max_row_per_key(
        extract_valid_reports(messages, rules),
        TRACK_KEY,
        struct("batch_id", bitwise_not("seq")),
    )
    return categorize(
        with_type_code(deduplicated, extract_vessel_types(messages))
    ).select(*TRACK_COLUMNS)


def clean_flat_reports(
    reports: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``clean_messages``, for reports that are already flattened and include a type code."""
    valid_reports = drop_invalid_reports(reports, rules).select(
        "seq", *REPORT_KEY, *REPORT_VALUES, "ship_type_code"
    )
    return categorize(deduplicate_reports(valid_reports)).select(
        "batch_id", *TRACK_COLUMNS
    )


def build_type_history(
    messages: DataFrame, known_types: DataFrame | None = None
) -> DataFrame:
    """Return ``mmsi, type_batch_id, ship_type_code`` from the messages, merged with a previous load's types."""
    reported_types = extract_vessel_types(messages).select(
        "mmsi", col("batch_id").alias("type_batch_id"), "ship_type_code"
    )
    if known_types is None:
        return reported_types
    previous_types = known_types.select(*reported_types.columns).join(
        reported_types, ["mmsi", "type_batch_id"], "left_anti"
    )
    return reported_types.unionByName(previous_types)


def get_latest_types(type_history: DataFrame) -> DataFrame:
    """Return each vessel's latest entry from the output of ``build_type_history``."""
    return categorize(get_max_row_per_key(type_history, ["mmsi"], "type_batch_id"))


def clean_with_forward_filled_types(
    messages: DataFrame, type_history: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``clean_messages``, but use each vessel's latest type as of the row's batch.

    ``type_batch_id`` identifies the batch that reported the type. The forward fill runs over one row per
    vessel and batch rather than over every report.
    """
    lookup_keys = (
        flatten_reports(messages)
        .select("mmsi", "batch_id")
        .distinct()
        .withColumn("is_asked", lit(True))
    )
    reported_types = type_history.select(
        "mmsi", col("type_batch_id").alias("batch_id"), struct("*").alias("entry")
    )
    fill_window = Window.partitionBy("mmsi").orderBy(
        "batch_id", asc_nulls_first("is_asked")
    )
    effective_types = (
        lookup_keys.unionByName(reported_types, allowMissingColumns=True)
        .withColumn("entry", last("entry", ignorenulls=True).over(fill_window))
        .filter("is_asked")
        .select("batch_id", "mmsi", "entry.type_batch_id", "entry.ship_type_code")
    )
    enriched = skew_join(
        deduplicate_reports(extract_valid_reports(messages, rules)),
        effective_types,
        ["batch_id", "mmsi"],
        "left",
    )
    return categorize(enriched).select("batch_id", *TRACK_COLUMNS, "type_batch_id")
