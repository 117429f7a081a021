"""Data quality metrics for the raw feed, including which reports cleaning rejects and why.

Lateness metrics and ambiguous date resolution span batches, so they require ``seq`` to be unique across the feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from wakeline.functions.clock import DAY, HOUR, seconds_between, format_utc
from wakeline.functions.geo import distance_nm
from wakeline.functions.timestamps import RECEIVER_FORMATS, TimeFormat, parse_day_first
from wakeline.operators.cleaning import (
    DEFAULT_RULES,
    VALIDATION_ERRORS,
    REPORT_KEY,
    REPORT_VALUES,
    CleaningRules,
    validate_reports,
    drop_invalid_reports,
    flatten_reports,
    is_position,
    extract_valid_reports,
    extract_vessel_types,
    with_report_fields,
    with_report_time,
    with_type_code,
)
from wakeline.operators.distribution import skew_join
from wakeline.operators.ordering import with_preceding_max
from wakeline.schemas import MESSAGE_COLUMNS, REPORT_FIELDS
from wakeline.scratch import materialize

DROP_REASONS = (*VALIDATION_ERRORS, "exact_duplicate", "key_collision")


def normalize_timestamps(messages: DataFrame) -> DataFrame:
    """Parse each position report's timestamp as both month-first and day-first."""
    return _with_day_first(with_report_time(flatten_reports(messages))).select(
        "seq", "report_time", "day_first_time"
    )


def recover_timestamps(
    messages: DataFrame, formats: Sequence[TimeFormat] = RECEIVER_FORMATS
) -> DataFrame:
    """Return the reports whose timestamp fails default parsing, with the first of ``formats`` that parses it, if any.

    Add any formats that prove useful here to ``CleaningRules.extra_formats``.
    """
    unparsed = with_report_time(flatten_reports(messages)).filter(isnull("report_time"))
    parsed_by_format = {fmt.name: fmt.parse(col("time_text")) for fmt in formats}
    format_names = (
        when(timestamp.isNotNull(), name)
        for name, timestamp in parsed_by_format.items()
    )
    return unparsed.select(
        "seq",
        "time_text",
        coalesce(*format_names, lit(None).cast("string")).alias("format_name"),
        coalesce(*parsed_by_format.values(), "report_time").alias("report_time"),
    )


def resolve_ambiguous_dates(messages: DataFrame) -> DataFrame:
    """Resolve dates like 02/07 using the vessel's nearest unambiguous report as an anchor.

    The anchor is the preceding unambiguous report in arrival order, or the next one if none precedes it.
    The interpretation closest to the anchor is used, defaulting to month-first on a tie or without an anchor.
    """
    parsed = _with_day_first(with_report_time(flatten_reports(messages))).filter(
        isnotnull("report_time")
    )
    is_unambiguous = col("report_time") == col("day_first_time")
    timestamps = materialize(
        parsed.select("seq", "mmsi", "report_time", "day_first_time")
    )
    vessel_timestamps = timestamps.filter(isnotnull("mmsi")).withColumn(
        "plain", when(is_unambiguous, struct("seq", "report_time"))
    )

    ambiguous = (
        with_preceding_max(vessel_timestamps, ["mmsi"], "seq", "plain", "before")
        .unionByName(timestamps.filter(isnull("mmsi")), allowMissingColumns=True)
        .filter(~is_unambiguous)
    )
    # If no unambiguous report precedes a row, the next one must be the vessel's first unambiguous report.
    fallback_anchors = (
        vessel_timestamps.filter(is_unambiguous)
        .groupBy("mmsi")
        .agg(
            struct(
                F.min("seq").alias("seq"),
                min_by("report_time", "seq").alias("report_time"),
            ).alias("first")
        )
    )
    anchor = coalesce("before", "first")

    def seconds_from_anchor(time_column: str) -> Column:
        return F.abs(seconds_between(anchor["report_time"], time_column))

    is_day_first = coalesce(
        seconds_from_anchor("day_first_time") < seconds_from_anchor("report_time"),
        lit(False),
    )
    return skew_join(ambiguous, fallback_anchors, ["mmsi"], "left").select(
        "seq",
        "mmsi",
        anchor["seq"].alias("anchor_seq"),
        when(is_day_first, col("day_first_time"))
        .otherwise(col("report_time"))
        .alias("resolved_time"),
        is_day_first.alias("is_day_first"),
    )


def with_resolved_dates(messages: DataFrame) -> DataFrame:
    """Replace ambiguous dates in the messages with the timestamps from ``resolve_ambiguous_dates``.

    Apply this before loading a feed that mixes day-first and month-first dates, so reports land in the right month.
    """
    resolved = materialize(
        resolve_ambiguous_dates(messages).select(
            "seq", format_utc("resolved_time").alias("resolved")
        )
    )
    meta_data = col("meta_data").withField(
        "time_utc", coalesce("resolved", "meta_data.time_utc")
    )
    return (
        messages.join(resolved, "seq", "left")
        .withColumn("meta_data", meta_data)
        .select(*messages.columns)
    )


def measure_feed_lateness(messages: DataFrame) -> DataFrame:
    """Per batch, count valid reports that arrived after a newer one from the same vessel, and measure the delay.

    Ambiguous dates are excluded, since a misparsed month would make all subsequent reports look late.
    """
    valid_reports = _with_day_first(drop_invalid_reports(flatten_reports(messages)))
    unambiguous = materialize(
        valid_reports.filter("report_time = day_first_time").select("seq", *REPORT_KEY)
    )
    delay = greatest(seconds_between("report_time", "newest_before"), lit(0))
    return (
        with_preceding_max(unambiguous, ["mmsi"], "seq", "report_time", "newest_before")
        .groupBy("batch_id")
        .agg(
            count("*").alias("report_count"),
            count_if(delay > 0).alias("late_count"),
            count_if(delay > HOUR).alias("late_over_hour"),
            count_if(delay > DAY).alias("late_over_day"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def get_distinct_reports(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid reports with exact duplicates removed, keeping all conflicting versions of a report."""
    enriched = with_type_code(
        _get_report_versions(extract_valid_reports(messages, rules)),
        extract_vessel_types(messages),
    )
    return enriched.select(
        "first_seq", "batch_id", *REPORT_FIELDS, "report_time", "copy_count"
    )


def get_rejected_reports(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw position messages that cleaning rejects, with the first of ``DROP_REASONS`` that applies.

    For duplicates and key collisions, ``kept_seq`` identifies the report that was kept instead.
    """
    validated = validate_reports(flatten_reports(messages), rules)
    duplicate_keys = (
        extract_valid_reports(messages, rules)
        .groupBy(*REPORT_KEY)
        .agg(F.min("seq").alias("kept_seq"), count("*").alias("rivals"))
        .filter(col("rivals") > 1)
    )
    reject_candidates = materialize(
        skew_join(validated, duplicate_keys, REPORT_KEY, "left")
        .filter(isnotnull("fault") | isnotnull("kept_seq"))
        .withColumn("kept_seq", when(isnull("fault"), col("kept_seq")))
    )
    first_occurrences = _get_report_versions(
        reject_candidates.filter(isnull("fault"))
    ).withColumnRenamed("first_seq", "seq")
    duplicate_reason = when(isnull("copy_count"), "exact_duplicate").otherwise(
        "key_collision"
    )
    return (
        reject_candidates.filter(~col("seq").eqNullSafe(col("kept_seq")))
        .join(
            first_occurrences.select("batch_id", "seq", "copy_count"),
            ["batch_id", "seq"],
            "left",
        )
        .select(
            *MESSAGE_COLUMNS,
            coalesce("fault", duplicate_reason).alias("reason"),
            "kept_seq",
        )
    )


def collision_conflicts(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Measure position and speed differences between conflicting reports for the same batch, vessel and second."""
    versions = _get_report_versions(extract_valid_reports(messages, rules))
    conflicts = (
        versions.groupBy(*REPORT_KEY)
        .agg(
            (F.max("copy_count") < F.sum("copy_count")).alias("disagrees"),
            min_by("latitude", "first_seq").alias("kept_latitude"),
            min_by("longitude", "first_seq").alias("kept_longitude"),
        )
        .filter("disagrees")
    )
    # Both sides of the join use the same columns of `versions`, so Spark scans the messages only once.
    return (
        skew_join(versions, conflicts, REPORT_KEY)
        .groupBy(*REPORT_KEY)
        .agg(
            F.min("first_seq").alias("kept_seq"),
            F.sum("copy_count").alias("report_count"),
            count("*").alias("variant_count"),
            F.max(distance_nm("kept_")).alias("max_offset_nm"),
            (F.max("sog") - F.min("sog")).alias("sog_spread"),
        )
    )


def build_cleaning_report(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Per batch, count messages read, reports dropped for each of ``DROP_REASONS``, and reports kept."""
    return build_cleaning_funnel(with_report_fields(messages), is_position(), rules)


def build_cleaning_funnel(
    records: DataFrame, is_report: Column, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cleaning funnel for flattened records, where ``is_report`` identifies position reports.

    Duplicate counts are derived from the differences between row, version and key counts. This needs one
    scan and no join, and duplicates are aggregated before the shuffle.
    """
    outcome = when(is_report, coalesce("fault", lit("valid"))).otherwise("no_report")
    is_valid = col("outcome") == "valid"
    version_columns = (
        when(is_valid, col(name)).alias(name)
        for name in ("mmsi", "report_time", *REPORT_VALUES)
    )
    key_counts = (
        validate_reports(records, rules)
        .withColumn("outcome", outcome)
        .groupBy("batch_id", "outcome", *version_columns)
        .count()
        .groupBy("outcome", *REPORT_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
    )
    row_count = col("copies")
    version_count = col("versions")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    report_count = sum_if(row_count, col("outcome") != "no_report")
    kept_count = count_if(is_valid)
    return key_counts.groupBy("batch_id").agg(
        F.sum(row_count).alias("message_count"),
        report_count.alias("position_count"),
        *(
            sum_if(row_count, col("outcome") == error).alias(error)
            for error in VALIDATION_ERRORS
        ),
        sum_if(row_count - version_count, is_valid).alias("exact_duplicate"),
        sum_if(version_count - 1, is_valid).alias("key_collision"),
        (report_count - kept_count).alias("dropped_count"),
        kept_count.alias("kept_count"),
    )


def count_reports_by_category(cleaned_batches: DataFrame) -> DataFrame:
    """Rank the categories in each cleaned batch by report count."""
    rank_window = Window.partitionBy("batch_id").orderBy(
        desc("report_count"), "ship_category"
    )
    counts = cleaned_batches.groupBy("batch_id", "ship_category").agg(
        count("*").alias("report_count")
    )
    return counts.withColumn("category_rank", row_number().over(rank_window))


def find_heavy_senders(messages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the senders that account for at least ``min_percent`` of a batch's messages with a non-zero MMSI.

    Partial aggregation reduces each sender to one row per task, so counts are exact and no sketch is needed.
    """
    sender_counts = (
        messages.filter(col("meta_data.mmsi") != 0)
        .groupBy("batch_id", col("meta_data.mmsi").alias("mmsi"))
        .agg(count("*").alias("message_estimate"))
    )
    batch_totals = sender_counts.groupBy("batch_id").agg(
        F.sum("message_estimate").alias("batch_messages")
    )
    return (
        skew_join(sender_counts, batch_totals, ["batch_id"])
        .filter(col("message_estimate") * 100 >= col("batch_messages") * min_percent)
        .select("batch_id", "mmsi", "batch_messages", "message_estimate")
    )


def _with_day_first(reports: DataFrame) -> DataFrame:
    return reports.withColumn(
        "day_first_time", parse_day_first(col("time_text"), col("report_time"))
    )


def _get_report_versions(valid_reports: DataFrame) -> DataFrame:
    """Return one row per distinct version of a report."""
    return valid_reports.groupBy(*REPORT_KEY, *REPORT_VALUES).agg(
        F.min("seq").alias("first_seq"), count("*").alias("copy_count")
    )
