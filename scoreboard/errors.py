"""User-facing exceptions raised by jobs."""

from collections.abc import Iterable, Mapping


class ScoreboardError(Exception):
    """Base class for errors caused by the data or the request rather than by a bug."""


class InvalidArgument(ScoreboardError, ValueError):
    """A parameter, such as a month or a leaderboard size, is malformed or out of range."""


class TableNotReadyError(ScoreboardError):
    """A stored table is missing or only partially written."""


class ConvergenceError(ScoreboardError):
    """An iterative method reached its iteration limit without converging."""


class MissingColumns(ScoreboardError):
    """A table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{table} lacks required columns: {', '.join(self.columns)}")


class ChecksFailed(ScoreboardError):
    """Rows failed data quality checks; the stored table was left unchanged."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{name} ({count})" for name, count in self.violations.items()
        )
        super().__init__(f"{table} failed its checks: {details}")


class RejectedFilesError(ScoreboardError):
    """Delivered files lack required columns, and the run was told not to go on without them."""

    def __init__(self, count: int, report_location: str):
        super().__init__(
            f"{count} files lack required columns; they are listed in {report_location}"
        )


class EmptyOverwriteError(ScoreboardError):
    """A run would have overwritten a non-empty table with an empty result."""

    def __init__(self, table: str):
        super().__init__(
            f"{table} has rows and would become empty; it was left as it was"
        )


class UnsupportedColumns(InvalidArgument):
    """Columns have data types that a job cannot convert unambiguously."""

    def __init__(self, table: str, column_types: Mapping[str, str]):
        details = ", ".join(
            f"{name} ({dtype})" for name, dtype in sorted(column_types.items())
        )
        super().__init__(f"{table} has columns of unsupported types: {details}")


class EmptyMonthError(ScoreboardError, ValueError):
    """A leaderboard was requested for a month with no rows in the gold table."""

    def __init__(self, month: str):
        super().__init__(f"gold has no rows for {month}")
