"""Data quality audits for persisted track tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.errors import AuditFailedError
from wakeline.functions.geo import OPERATING_BOX, Box
from wakeline.operators.audit import OVERALL, audit, evidence
from wakeline.sources.inputs import create_small_df
from wakeline.sources.track_store import read_any_tracks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    """Result of a table audit. ``checks`` holds ``check_name, violations, passed`` per check and overall."""

    path: str
    total_rows: int
    failed_checks: dict[str, int]
    checks: DataFrame
    table: DataFrame

    @property
    def passed(self) -> bool:
        return not self.failed_checks

    def evidence(self) -> DataFrame:
        """Return the check results with example invalid timestamps, all invalid categories and sample rows."""
        return evidence(self.table, self.checks)

    def examples(self, max_per_section: int = 20) -> dict[str, list[dict]]:
        """Collect the first entries of each ``evidence`` section for log or console output."""
        examples_df = self.evidence().filter(
            f"section != 'check' AND item_no <= {max_per_section}"
        )
        sections: dict[str, list[dict]] = {}
        for row in sorted(
            examples_df.collect(), key=lambda row: (row.section, row.item_no)
        ):
            sample = {"time": row.item, **dict(list(row.asDict().items())[4:])}
            entry = (
                sample
                if row.section == "sample"
                else {"value": row.item, "rows": row.item_count}
            )
            sections.setdefault(row.section, []).append(entry)
        return sections

    def require_pass(self) -> None:
        if not self.passed:
            raise AuditFailedError(
                self.path, self.failed_checks, self.total_rows, self.examples()
            )


def audit_table(
    spark: SparkSession, path: str, box: Box = OPERATING_BOX
) -> AuditResult:
    """Run a read-only audit of a store, or of a plain Parquet table with typed or string timestamps."""
    return audit_rows(read_any_tracks(spark, path), path, box)


def audit_rows(tracks: DataFrame, path: str, box: Box = OPERATING_BOX) -> AuditResult:
    """Audit rows already read from ``path``, so downstream steps can use exactly the data that was audited."""
    results = audit(tracks, box).collect()
    checks = create_small_df(
        tracks.sparkSession,
        results,
        "check_name STRING, violations BIGINT, passed BOOLEAN",
    )
    failed_checks = {
        row.check_name: row.violations
        for row in results
        if not row.passed and row.check_name != OVERALL
    }
    log.info(
        "Audited %d rows at %s; failed checks: %s",
        results[0].total_rows,
        path,
        failed_checks or "none",
    )
    return AuditResult(path, results[0].total_rows, failed_checks, checks, tracks)
