"""Data quality checks, diagnostics and repairs for stored track tables.

Tables may store timestamps either as strings in ``time_text`` or as typed values in ``report_time``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
    year,
    zeroifnull,
)

from wakeline.functions.categories import is_valid_category, normalize_category
from wakeline.functions.clock import utc_date, format_utc
from wakeline.functions.geo import OPERATING_BOX, Box
from wakeline.functions.telemetry import NOT_AVAILABLE_CODES, is_valid_reading
from wakeline.functions.text import mask_digits, is_full_match
from wakeline.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    validate_reports,
    drop_invalid_reports,
)
from wakeline.operators.distribution import get_max_row_per_key, skew_join
from wakeline.operators.ordering import number_rows
from wakeline.schemas import TRACK_COLUMNS, TRACK_KEY, TRACK_VALUES
from wakeline.sources.inputs import create_empty_df

OVERALL = "overall"

EVIDENCE_SCHEMA = """
    section STRING, item_no BIGINT, item STRING, item_count BIGINT,
    mmsi BIGINT, ship_name STRING, ship_category STRING, latitude DOUBLE, longitude DOUBLE
"""

_STORED_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def audit(table: DataFrame, box: Box = OPERATING_BOX) -> DataFrame:
    """Return ``check_name, violations, passed, total_rows`` for five quality checks and the overall result.

    ``bounds`` and ``time_format`` count rows, ``unique_key`` counts keys, ``categories`` counts distinct
    values and ``overall`` counts failed checks. An empty table fails ``non_empty`` and skips the rest.
    """
    is_out_of_bounds = ~box.contains()
    duplicate_key_count = (
        table.groupBy("mmsi", _time_column(table))
        .count()
        .filter("count > 1")
        .agg(count("*"))
    )
    totals = (
        table.groupBy("ship_category")
        .agg(
            count("*").alias("rows"),
            count_if(is_out_of_bounds).alias("outside"),
            count_if(_is_malformed(table)).alias("malformed"),
        )
        .agg(
            zeroifnull(F.sum("rows")).alias("total_rows"),
            (count("*") == 0).cast("bigint").alias("non_empty"),
            zeroifnull(F.sum("outside")).alias("bounds"),
            zeroifnull(F.sum("malformed")).alias("time_format"),
            count_if(~is_valid_category(col("ship_category"))).alias("categories"),
        )
        .withColumn("unique_key", duplicate_key_count.scalar())
    )
    checks = ["non_empty", "bounds", "unique_key", "time_format", "categories"]
    return (
        totals.withColumn(
            OVERALL, sum((col(check) > 0).cast("bigint") for check in checks)
        )
        .unpivot("total_rows", [*checks, OVERALL], "check_name", "violations")
        .filter((col("total_rows") > 0) | col("check_name").isin("non_empty", OVERALL))
        .select(
            "check_name",
            "violations",
            (col("violations") == 0).alias("passed"),
            "total_rows",
        )
    )


def evidence(table: DataFrame, checks: DataFrame, max_examples: int = 5) -> DataFrame:
    """Combine the ``checks`` from ``audit`` with supporting examples, as rows of ``EVIDENCE_SCHEMA``.

    The sections are ``check``, ``bad_time`` (the first malformed timestamps in sort order), ``bad_category``
    (all invalid categories) and ``sample`` (the first rows by key). ``item_count`` is a check's violation count,
    an invalid value's row count or, for a sample, the table's row count. Items are numbered in ascending
    order, nulls last.
    """
    item_order = asc_nulls_last("item")

    def take_examples(df: DataFrame, *order_by: str) -> DataFrame:
        sort_order = [asc_nulls_last(name) for name in order_by]
        row_number = F.row_number().over(
            Window.partitionBy("section").orderBy(*sort_order)
        )
        return (
            df.orderBy(*sort_order)
            .limit(max_examples)
            .withColumn("item_no", row_number)
        )

    def count_by_value(section: str, df: DataFrame, column: str) -> DataFrame:
        grouped = df.groupBy(lit(section).alias("section"), col(column).alias("item"))
        return grouped.agg(count("*").alias("item_count"))

    check_results = checks.selectExpr(
        "'check' AS section", "check_name AS item", "violations AS item_count"
    )
    detail_columns = ("ship_name", "ship_category", "latitude", "longitude")
    samples = with_time_text(table).selectExpr(
        "'sample' AS section", "mmsi", "time_text AS item", *detail_columns
    )
    invalid_category_rows = table.filter(~is_valid_category(col("ship_category")))
    sections = (
        check_results.withColumn(
            "item_no",
            F.row_number().over(Window.partitionBy("section").orderBy(item_order)),
        ),
        take_examples(
            count_by_value(
                "bad_time",
                with_time_text(table.filter(_is_malformed(table))),
                "time_text",
            ),
            "item",
        ),
        number_rows(
            count_by_value("bad_category", invalid_category_rows, "ship_category"),
            "item_no",
            [item_order],
        ),
        take_examples(samples, "mmsi", "item", *detail_columns).withColumn(
            "item_count", table.agg(count("*")).scalar()
        ),
    )
    empty_df = create_empty_df(table.sparkSession, EVIDENCE_SCHEMA)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        sections,
        empty_df,
    )


def with_time_text(table: DataFrame) -> DataFrame:
    """Add ``time_text`` by formatting ``report_time``, unless the column already exists."""
    return (
        table
        if "time_text" in table.columns
        else table.withColumn("time_text", format_utc("report_time"))
    )


def find_duplicate_keys(table: DataFrame) -> DataFrame:
    """Return duplicate ``(mmsi, time_text)`` keys with their counts of rows and distinct versions."""
    return (
        with_time_text(table)
        .groupBy("mmsi", "time_text", *TRACK_VALUES)
        .count()
        .groupBy("mmsi", "time_text")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter("row_count > 1")
    )


def find_malformed_timestamps(table: DataFrame, max_examples: int = 5) -> DataFrame:
    """Return the row count and the first examples by ``row_id`` for each malformed timestamp pattern."""
    pattern = mask_digits(col("time_text"))
    malformed = table.filter(_is_malformed(table)).select(
        "row_id", "time_text", pattern.alias("time_shape")
    )
    pattern_counts = malformed.groupBy(col("time_shape").alias("shape")).agg(
        count("*").alias("shape_rows")
    )
    # Spark applies the rank limit in each task before the shuffle, so even a common pattern shuffles few rows.
    rank = F.row_number().over(Window.partitionBy("time_shape").orderBy("row_id"))
    examples = (
        malformed.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_examples)
    )
    return examples.join(
        pattern_counts, col("time_shape").eqNullSafe(col("shape"))
    ).drop("rank", "shape")


def profile_category_values(table: DataFrame) -> DataFrame:
    """Return each distinct category with its row count, vessel count and whether it is allowed."""
    return table.groupBy("ship_category").agg(
        count("*").alias("row_count"),
        count_distinct("mmsi").alias("vessel_count"),
        is_valid_category(col("ship_category")).alias("is_allowed"),
    )


def sample_tracks(tracks: DataFrame, size: int = 5) -> DataFrame:
    """Return a deterministic preview of the first rows by key, with the table's row count."""
    preview = tracks.select(
        "mmsi", "ship_name", "ship_category", "latitude", "longitude", "report_time"
    )
    return (
        preview.orderBy(*TRACK_KEY)
        .limit(size)
        .withColumn("total_rows", tracks.agg(count("*")).scalar())
    )


def profile_telemetry_quality(tracks: DataFrame) -> DataFrame:
    """Count null, "not available", out-of-range and valid readings per vessel and field."""

    def profile_field(field: str) -> Column:
        unavailable_count = count_if(col(field) == NOT_AVAILABLE_CODES[field])
        usable_count = count_if(is_valid_reading(field))
        return struct(
            lit(field).alias("field_name"),
            count_if(isnull(field)).alias("null_count"),
            unavailable_count.alias("unavailable_count"),
            (count(field) - unavailable_count - usable_count).alias("invalid_count"),
            usable_count.alias("usable_count"),
        )

    profiles = tracks.groupBy("mmsi").agg(
        array(*map(profile_field, NOT_AVAILABLE_CODES)).alias("fields")
    )
    return profiles.select("mmsi", inline("fields"))


def repair_rows(table: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Recover valid track rows and their ``row_id`` from an unvalidated table, keeping the latest write per key."""
    valid = drop_invalid_reports(table, rules).select("row_id", *TRACK_COLUMNS)
    latest = get_max_row_per_key(valid, TRACK_KEY, "row_id")
    return latest.withColumn("ship_category", normalize_category(col("ship_category")))


def find_unrepairable_rows(
    table: DataFrame, repaired: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct rows missing from ``repaired``, with their validation error or ``superseded`` as ``reason``."""
    dropped = skew_join(
        table, repaired.select("row_id"), ["row_id"], "left_anti"
    ).distinct()
    reason = coalesce("fault", lit("superseded"))
    return validate_reports(dropped, rules).select(
        *table.columns, reason.alias("reason")
    )


def find_shared_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the keys present in both track tables. Where the rows differ, ``versions`` holds both of them."""

    def pack_values(tracks: DataFrame, alias: str) -> DataFrame:
        return tracks.select(*TRACK_KEY, struct(*TRACK_VALUES).alias(alias))

    versions = when(col("ours") != col("theirs"), struct("ours", "theirs"))
    joined = pack_values(left, "ours").join(
        pack_values(right, "theirs"), list(TRACK_KEY)
    )
    return joined.select(*TRACK_KEY, versions.alias("versions"))


def compare_by_date(
    left: DataFrame, right: DataFrame, shared_keys: DataFrame
) -> DataFrame:
    """Per UTC date, count the keys unique to each table and the shared keys with equal or different rows.

    ``shared_keys`` is the output of ``find_shared_keys``. Keys unique to one table are counted by
    subtraction, which avoids a full outer join.
    """

    def tag_rows(df: DataFrame, tag: Column | str) -> DataFrame:
        return df.select(
            utc_date("report_time").alias("report_date"), lit(tag).alias("tag")
        )

    def count_tags(*tags: str) -> Column:
        return count_if(col("tag").isin(*tags))

    match_status = when(isnull("versions"), "equal").otherwise("different")
    tagged = (
        tag_rows(left, "ours")
        .union(tag_rows(right, "theirs"))
        .union(tag_rows(shared_keys, match_status))
    )
    return tagged.groupBy("report_date").agg(
        (count_tags("ours") - count_tags("equal", "different")).alias("only_ours"),
        (count_tags("theirs") - count_tags("equal", "different")).alias("only_theirs"),
        count_tags("equal").alias("equal_rows"),
        count_tags("different").alias("different_rows"),
    )


def _time_column(table: DataFrame) -> Column:
    """Return the time component of the key: ``time_text`` if present, else ``report_time`` in epoch seconds."""
    return (
        col("time_text")
        if "time_text" in table.columns
        else unix_seconds("report_time")
    )


def _is_malformed(table: DataFrame) -> Column:
    """Check whether a timestamp, as stored or once formatted, fails the digit pattern ``0000-00-00 00:00:00``."""
    if "time_text" in table.columns:
        is_well_formed = is_full_match(col("time_text"), _STORED_TIME_PATTERN)
    else:
        is_well_formed = year(utc_date("report_time")).between(0, 9999)
    return ~coalesce(is_well_formed, lit(False))
