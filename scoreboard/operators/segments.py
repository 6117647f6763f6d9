"""Change point detection that splits short time series into constant-mean segments."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_segments(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    value_col: str,
    weight_col: str,
    price: float = 2.0,
) -> DataFrame:
    """Add `segment_no` from the minimum-cost segmentation of each group, ordered by `period_col`.

    The cost is the weighted sum of squared deviations from the segment means, plus a penalty of
    `price` times the log of the series length per segment. Each group has one row per calendar
    period, so it is small enough to fit in a single task.
    """

    # Nested so that they are serialized with the UDF and executors do not need this package.
    def find_segment_starts(
        values: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the optimal last segment's start for each series (a padded row) and end index."""
        centred = values - values[:, :1]
        cum_weight, cum_sum, cum_squares = (
            np.pad(np.cumsum(weights * centred**power, axis=1), [(0, 0), (1, 0)])
            for power in range(3)
        )
        cost = np.zeros_like(cum_weight)
        starts = np.zeros(cum_weight.shape, dtype=int)
        for end in range(1, cum_weight.shape[1]):
            explained = (cum_sum[:, [end]] - cum_sum[:, :end]) ** 2 / (
                cum_weight[:, [end]] - cum_weight[:, :end]
            )
            candidate_costs = (
                cost[:, :end] + cum_squares[:, [end]] - cum_squares[:, :end] - explained
            )
            starts[:, end] = candidate_costs.argmin(axis=1)
            cost[:, end] = candidate_costs.min(axis=1) + price * np.log(sizes)
        return starts

    def backtrack_segments(starts: np.ndarray, size: int) -> np.ndarray:
        is_start = np.zeros(size, dtype=np.int64)
        end = size
        while end:
            end = starts[end]
            is_start[end] = 1
        return is_start.cumsum()

    @F.pandas_udf("array<bigint>")
    def segment_numbers_udf(values: pd.Series, weights: pd.Series) -> pd.Series:
        segment_numbers = {}
        lengths = values.map(len)
        # Batch series of similar length and solve them together as the rows of one matrix.
        for _, sizes in lengths.groupby(lengths // 16):
            padded = (
                np.array([np.resize(row, sizes.max()) for row in column[sizes.index]])
                for column in (values, weights)
            )
            starts = find_segment_starts(*padded, sizes.to_numpy())
            segment_numbers.update(
                zip(sizes.index, map(backtrack_segments, starts, sizes))
            )
        return pd.Series(
            [segment_numbers[index] for index in values.index], dtype=object
        )

    other_cols = [name for name in df.columns if name not in (*by, period_col)]
    time_steps = F.col("step")
    return (
        df.groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct(period_col, *other_cols))).alias(
                "step"
            )
        )
        .where("size(step) > 0")
        .withColumn(
            "segment_no",
            segment_numbers_udf(time_steps[value_col], time_steps[weight_col]),
        )
        .select(*by, F.inline(F.arrays_zip("step", "segment_no")))
        .select(*by, "step.*", "segment_no")
    )
