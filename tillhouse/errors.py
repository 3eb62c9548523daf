"""Exceptions raised by Tillhouse."""

from datetime import date


class TillhouseError(Exception):
    """Base class that lets callers distinguish expected job failures from unexpected errors."""


class ConfigError(TillhouseError, ValueError):
    """A setting, rule, suite or run date is invalid."""


class ConvergenceError(TillhouseError):
    """A job did not converge within its iteration limit; no partial result is returned."""


class QualityGateError(TillhouseError):
    """Data for a run date failed validation. The report has already been written."""

    def __init__(self, run_date: date, failed_checks: list[str], report_path: str):
        super().__init__(
            f"run date {run_date} failed {', '.join(failed_checks)}: {report_path}"
        )
        self.run_date = run_date
        self.failed_checks = failed_checks
        self.report_path = report_path
