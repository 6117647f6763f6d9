"""Rank-2 sparse matrix factorization using alternating least squares (ALS).

Each half-step is a grouped sum followed by a 2 x 2 solve. Sums are partially aggregated before the
shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.operators.joins import broadcast_if_small, lookup
from scoreboard.session import materialize, materialize_iteration


def factorize(
    df: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    reg_param: float,
    n_iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Fit factors (`x`, `y`) per left key and per right key whose dot products approximate `value`.

    `reg_param` is the L2 regularization strength, scaled by each key's number of observations.
    """
    df = materialize(df)
    initial_factors = [
        (F.hash(*right_keys, F.lit(axis)) / 2**32).alias(axis) for axis in "xy"
    ]
    right_factors = materialize(
        df.select(*right_keys).distinct().select("*", *initial_factors)
    )
    n_left = df.select(*left_keys).distinct().count()
    n_right = right_factors.count()
    for _ in range(n_iterations):
        joined = lookup(df, broadcast_if_small(right_factors, n_right), right_keys)
        left_factors = _solve_factors(joined, left_keys, reg_param)
        joined = lookup(df, broadcast_if_small(left_factors, n_left), left_keys)
        right_factors = _solve_factors(joined, right_keys, reg_param)
    return left_factors, right_factors


def _solve_factors(
    df: DataFrame, key_cols: Sequence[str], reg_param: float
) -> DataFrame:
    sum_terms = {
        "xx": f"x * x + {reg_param}D",
        "yy": f"y * y + {reg_param}D",
        "xy": "x * y",
        "xv": "x * value",
        "yv": "y * value",
    }
    return materialize_iteration(
        df.groupBy(*key_cols)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in sum_terms.items()))
        .selectExpr(
            *key_cols,
            "(yy * xv - xy * yv) / (xx * yy - xy * xy) AS x",
            "(xx * yv - xy * xv) / (xx * yy - xy * xy) AS y",
        )
    )
