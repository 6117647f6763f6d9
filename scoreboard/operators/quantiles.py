"""Exact quantiles that, unlike `percentile`, never collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.operators.ordered import scan, sum_before, total


def histogram(
    df: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with frequency and cumulative counts.

    `n_equal` counts rows with the value, `n_below` rows with a lower value, and `n_all` all of the
    group's non-null values. `extra_aggs` are additional aggregates over the rows with the value.
    """
    non_null = df.filter(F.col(value_col).isNotNull())
    counts = non_null.groupBy(*by, value_col).agg(
        F.count("*").alias("n_equal"), *extra_aggs
    )
    return scan(
        counts, by, [value_col], n_below=sum_before("n_equal"), n_all=total("n_equal")
    )


def quantile(value_col: str, q: float) -> Column:
    """Aggregate a group's `histogram` rows into quantile `q`, using linear interpolation."""
    position = (F.col("n_all") - 1) * q

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_below") <= index, F.col(value_col)))

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + F.max(position - F.floor(position)) * (high - low)


def quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, **levels: float
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of `value_col`."""
    aggregates = [quantile(value_col, q).alias(name) for name, q in levels.items()]
    return histogram(df, by, value_col).groupBy(*by).agg(*aggregates)
