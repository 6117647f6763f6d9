"""Fixed-point solver for systems where each key's value depends on a sum over other keys' values.

Plain iteration can take hundreds of passes over the data. Anderson mixing needs far fewer, by
continuing from the combination of recent updates that minimizes the residual. It only requires
the inner products of the residuals, so the values themselves stay distributed.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import ConvergenceError
from scoreboard.session import materialize_parquet
from scoreboard.sources.files import rolling_store

log = logging.getLogger(__name__)

_HISTORY_SIZE = 8
_IMAGE_COLUMNS = [f"image_{lag}" for lag in range(_HISTORY_SIZE)]
_STEP_COLUMNS = [f"step_{lag}" for lag in range(_HISTORY_SIZE)]


def solve_fixed_point(
    initial_state: DataFrame,
    key_col: str,
    compute_contributions: Callable[[DataFrame], DataFrame],
    *,
    update: str,
    error: str,
    tolerance: float,
    max_passes: int,
    max_leap: float | None = None,
) -> DataFrame:
    """Iteratively update `value` in `initial_state` until no row's `error` exceeds `tolerance`.

    `compute_contributions` maps the current state to rows of `key_col` and `amount`. `update` and
    `error` are SQL expressions over a row's columns and its summed `amount`. For nonlinear systems,
    `max_leap` limits how far the mixed value may deviate from the plain update.

    Each pass is checkpointed, replacing the previous one, so executor loss costs at most one pass.
    """
    state_cols = [
        *(name for name in initial_state.columns if name != key_col),
        *_IMAGE_COLUMNS[1:],
        *_STEP_COLUMNS[1:],
    ]
    aggregates = [F.expr(f"max({name}) AS {name}") for name in state_cols]
    aggregates.append(F.expr("coalesce(sum(amount), 0) AS amount"))
    shifted_history = [
        f"{new} AS {old}"
        for names in (_IMAGE_COLUMNS, _STEP_COLUMNS)
        for new, old in zip(names, names[1:])
    ]
    constant_cols = [name for name in initial_state.columns if name != "value"]

    state = initial_state.selectExpr(
        "*",
        *(f"double(NULL) AS {name}" for name in _IMAGE_COLUMNS[1:] + _STEP_COLUMNS[1:]),
    )
    gram_matrix = np.zeros((0, 0))
    with rolling_store(initial_state.sparkSession) as checkpoint:
        for n_passes in range(1, max_passes + 1):
            # Union instead of join, so that one shuffle both sums the amounts and keeps the state.
            combined = state.unionByName(
                compute_contributions(state), allowMissingColumns=True
            )
            state = checkpoint(combined.groupBy(key_col).agg(*aggregates)).selectExpr(
                "*", f"{update} AS image_0", "image_0 - value AS step_0"
            )
            ((max_error, latest_products),) = state.selectExpr(
                f"coalesce(max({error}), 0)",
                f"array_compact(array({', '.join(f'sum(step_0 * {step})' for step in _STEP_COLUMNS)}))",
            ).collect()
            if max_error <= tolerance:
                log.info("settled after %d passes", n_passes)
                return materialize_parquet(state.select(*initial_state.columns))
            gram_matrix = _update_gram_matrix(gram_matrix, latest_products)
            state = state.selectExpr(
                *constant_cols,
                f"{_anderson_mixing_sql(gram_matrix, max_leap)} AS value",
                *shifted_history,
            )
    raise ConvergenceError(f"values were still moving after {max_passes} passes")


def _update_gram_matrix(
    gram_matrix: np.ndarray, latest_products: list[float]
) -> np.ndarray:
    """Add the latest residual's inner products to the Gram matrix, ordered newest first."""
    size = len(latest_products)
    updated = np.zeros((size, size))
    updated[1:, 1:] = gram_matrix[: size - 1, : size - 1]
    updated[0, :] = updated[:, 0] = latest_products
    return updated


def _anderson_mixing_sql(gram_matrix: np.ndarray, max_leap: float | None) -> str:
    """Build SQL that mixes recent updates with weights that sum to 1 and minimize the residual."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    weights = (weights / weights.sum()).tolist()
    mixed_sql = " + ".join(
        f"{weight!r}D * {image_col}"
        for weight, image_col in zip(weights, _IMAGE_COLUMNS)
    )
    if max_leap is None:
        return mixed_sql
    return f"least(greatest({mixed_sql}, image_0 - {max_leap}D), image_0 + {max_leap}D)"
