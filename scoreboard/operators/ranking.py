"""Top-k selection and deduplication within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.operators.ordered import row_number, scan

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "pos",
) -> DataFrame:
    """Return the first `k` rows of each group in `order`, numbered from 1 in `rank_col`.

    Up to the window group limit threshold, Spark limits each group to `k` rows per task before the
    shuffle, so a skewed group costs no more than any other. A larger `k` falls back to `scan`.
    """
    if k < 1:
        raise InvalidArgument(f"a leaderboard has at least 1 place, not {k}")
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        ranked = df.withColumn(rank_col, rank)
    else:
        ranked = scan(df, by, order, **{rank_col: row_number()})
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def keep_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the first row in `order`."""
    return top_k(df, key_cols, order, 1, "_place").drop("_place")


def most_common(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the lowest value.

    Unlike the `mode` aggregate, this never holds a group's distinct values in memory.
    """
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    return keep_first_per_key(counts, by, [F.desc("count"), value_col]).drop("count")
