"""Exception types that callers can handle individually."""


class WakelineError(Exception):
    """Base class for all errors raised by this library."""


class MissingInputError(WakelineError, FileNotFoundError):
    """The job's input path does not exist."""


class MissingTableError(WakelineError, FileNotFoundError):
    """No table or published output exists at the path."""


class VesselNotFoundError(WakelineError, LookupError):
    """The track table exists but contains no reports for the vessel."""


class ConstraintError(WakelineError, ValueError):
    """A write was rejected because it would violate a table constraint. The table is unchanged."""


class WriteConflictError(WakelineError):
    """A concurrent writer committed first, or the folder contains unrelated data. Nothing was changed."""


class AuditFailedError(WakelineError):
    """A table failed a required audit. ``examples`` contains sample violations."""

    def __init__(
        self,
        path: str,
        failed_checks: dict[str, int],
        total_rows: int,
        examples: dict[str, list[dict]],
    ):
        summary = ", ".join(
            f"{name} ({violation_count})"
            for name, violation_count in failed_checks.items()
        )
        super().__init__(
            f"The {total_rows} rows at {path} have these violations: {summary}"
        )
        self.failed_checks = failed_checks
        self.total_rows = total_rows
        self.examples = examples
