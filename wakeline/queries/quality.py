"""Data quality queries that audit stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.operators import audit
from wakeline.plans.verify import audit_table
from wakeline.sources.inputs import read_table, table_path


def audit_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the five data quality checks on the unchecked table, plus the overall result."""
    return audit_table(spark, table_path(data_dir, "unchecked_tracks")).checks


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same checks as ``audit_tracks`` on the track table, which has typed timestamps."""
    return audit_table(spark, table_path(data_dir, "tracks")).checks


def audit_with_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check results, malformed timestamps, invalid categories and sample rows for both track tables."""
    tracks_evidence, unchecked_evidence = (
        audit_table(spark, table_path(data_dir, name))
        .evidence()
        .select(lit(name).alias("table_name"), "*")
        for name in ("tracks", "unchecked_tracks")
    )
    return tracks_evidence.union(unchecked_evidence)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the unchecked table."""
    return audit.find_duplicate_keys(read_table(spark, data_dir, "unchecked_tracks"))


def malformed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five examples of each invalid timestamp format in the unchecked table."""
    return audit.find_malformed_timestamps(
        read_table(spark, data_dir, "unchecked_tracks")
    )


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the category values in the unchecked table, including invalid ones."""
    return audit.profile_category_values(
        read_table(spark, data_dir, "unchecked_tracks")
    )


def sample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-row preview of the track table."""
    return audit.sample_tracks(read_table(spark, data_dir, "tracks"))


def telemetry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the quality of each vessel's speed, course and heading readings."""
    return audit.profile_telemetry_quality(read_table(spark, data_dir, "tracks"))
