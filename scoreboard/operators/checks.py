"""Data quality checks that are evaluated together in a single pass over the data."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from scoreboard.errors import ChecksFailed, InvalidArgument, MissingColumns
from scoreboard.functions.dates import is_month_start

_TEMPORAL = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class Check:
    """A named data quality rule and the expressions that count its violations."""

    name: str
    # Aggregate count expression; None for schema-only checks.
    tally: Column | None
    # Converts the table-level `tally` into a violation count.
    violations: Callable[[Column], Column] = lambda tally: tally
    # If set, `tally` is computed per value of this grouping key and then summed.
    key: tuple[str, ...] = ()


def row_check(name: str, is_invalid: Column) -> Check:
    """Build a check that counts the rows where `is_invalid` is true."""
    return Check(name, F.count_if(is_invalid))


def unique_check(name: str, key_cols: Sequence[str]) -> Check:
    """Build a check that counts duplicated key values, treating null as a value."""
    return Check(name, (F.count("*") > 1).cast("bigint"), key=tuple(key_cols))


def month_start_check(month_col: str = "m") -> Check:
    """Build a check that counts rows where `month_col` is null or not the first day of a month."""
    return row_check("month_start", ~is_month_start(F.col(month_col)))


def non_empty() -> Check:
    """Build a check that reports one violation if the table is empty."""
    return Check("non_empty", F.count("*"), lambda n_rows: (n_rows == 0).cast("bigint"))


def row_count(expected: DataFrame | int) -> Check:
    """Build a check that counts extra or missing rows versus `expected`, a count or a DataFrame."""
    expected_count = (
        expected.agg(F.count("*")).scalar()
        if isinstance(expected, DataFrame)
        else expected
    )
    return Check(
        "row_count", F.count("*"), lambda n_rows: F.abs(n_rows - expected_count)
    )


def temporal_types(df: DataFrame, columns: Sequence[str] = ("race_date", "m")) -> Check:
    """Build a check that counts the `columns` present in `df` without a date or timestamp type."""
    n_invalid = sum(
        field.name in columns and not isinstance(field.dataType, _TEMPORAL)
        for field in df.schema
    )
    return Check("temporal_types", None, lambda _: F.lit(n_invalid))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with the columns `check_name`, `violations` and `passed`."""
    keys = {check.key for check in checks if check.key}
    if len(keys) > 1:
        raise InvalidArgument("checks on different keys cannot share a pass")
    aggregate_checks = [check for check in checks if check.tally is not None]
    if aggregate_checks:
        counts = (
            df.groupBy(*next(iter(keys), ()))
            .agg(*(check.tally.alias(check.name) for check in aggregate_checks))
            .agg(
                *(
                    F.zeroifnull(F.sum(check.name)).alias(check.name)
                    for check in aggregate_checks
                )
            )
        )
    else:
        counts = df.sparkSession.range(1, numPartitions=1)
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            check.violations(F.col(check.name)).cast("bigint").alias("violations"),
        )
        for check in checks
    ]
    return counts.select(F.inline(F.array(*results))).withColumn(
        "passed", F.col("violations") == 0
    )


def require(table_name: str, df: DataFrame, checks: Sequence[Check]) -> None:
    """Validate `df` before a write, raising a `ChecksFailed` that lists any failed checks."""
    failed = {
        row.check_name: row.violations
        for row in run_checks(df, checks).collect()
        if not row.passed
    }
    if failed:
        raise ChecksFailed(table_name, failed)


def require_and_measure(
    table_name: str,
    df: DataFrame,
    checks: Sequence[Check],
    metrics: Sequence[Column],
    action: Callable[[DataFrame], dict[str, object]] | None = None,
) -> dict[str, object]:
    """Enforce unkeyed checks like `require` and return aggregate `metrics` from the same pass.

    If given, `action` must read all rows; checks and metrics are observed while it runs, avoiding an
    extra pass. It returns its own counters, including `n_rows`, which override same-named `metrics`.
    """
    if any(check.key for check in checks):
        raise InvalidArgument("a check on a key needs a pass of its own")
    violations = F.array(*(check.violations(check.tally) for check in checks))
    aggregates = [violations.alias("violations"), *metrics]
    observation = Observation()
    counters = action(df.observe(observation, *aggregates)) if action else {}
    # Spark eliminates a stage that turns out to be empty, along with its observed metrics.
    if counters.get("n_rows"):
        results = observation.get
    else:
        results = df.agg(*aggregates).collect()[0].asDict()
    if failed := {
        check.name: n for check, n in zip(checks, results.pop("violations")) if n
    }:
        raise ChecksFailed(table_name, failed)
    return results | counters


def require_columns(
    table_name: str, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return `df` unchanged, or raise a `MissingColumns` that lists the missing columns."""
    missing = set(columns).difference(df.columns)
    if missing:
        raise MissingColumns(table_name, missing)
    return df
