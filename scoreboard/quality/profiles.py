"""Single-row profiles of a layer, with the data quality metrics that the jobs report."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scoreboard.sources.warehouse import MONTH_KEY

Report = dict[str, Any]


def collect_report(summary: DataFrame) -> Report:
    """Collect a single-row summary as a dict."""
    return summary.collect()[0].asDict()


def observe_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, Callable[[], Report]]:
    """Return `df` with an observation attached, and a callback to get its metrics after a write.

    The metrics are `n_rows` and a count per condition. The write collects them, avoiding a scan.
    """
    observation = Observation()
    counts = [
        row_count_agg(),
        *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
    ]
    return df.observe(observation, *counts), lambda: observation.get


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_count_agg() -> Column:
    return F.count("*").alias("n_rows")


def missing_value_aggs() -> list[Column]:
    """Return aggregates that count null points and null race dates."""
    return [
        F.expr("count_if(points IS NULL) AS missing_points"),
        F.expr("count_if(race_date IS NULL) AS missing_dates"),
    ]


def month_range_aggs() -> list[Column]:
    """Return aggregates for the distinct month count and the first and last month.

    Months have low cardinality, so `collect_set` is safe and avoids a distinct count's shuffle.
    """
    return [
        F.size(F.collect_set("m")).cast("bigint").alias("n_months"),
        F.min("m").alias("first_m"),
        F.max("m").alias("last_m"),
    ]


def issue_conditions() -> dict[str, Column]:
    """Return data quality predicates for deduplicated rows, before negative points are nulled."""
    return {
        "neg_points_found": F.expr("points < 0"),
        "missing_points": F.expr("points IS NULL OR points < 0"),
        "missing_constructor_name": F.expr("constructor_name IS NULL"),
    }


def value_issue_aggs(row_filter: Column | bool = True) -> list[Column]:
    """Return a count aggregate for each of the `issue_conditions`, restricted to `row_filter`."""
    return [
        F.count_if(issue & row_filter).alias(name)
        for name, issue in issue_conditions().items()
    ]


def profile_keys(
    df: DataFrame, key_columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count rows, distinct keys and duplicate keys, and compute `extra_aggs` on the key columns."""
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(
            sum_or_zero("count").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(F.col("count") > 1).alias("split_keys"),
            *extra_aggs,
        )
    )


def profile_gold(gold: DataFrame) -> DataFrame:
    """Profile gold rows, keys and months. A split key is a constructor with two names in a month."""
    return profile_keys(gold, MONTH_KEY, *month_range_aggs())
