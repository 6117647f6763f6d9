"""Window functions for groups that are too large for one task.

A standard window sends each group to a single task. `scan` instead sorts the whole table into
evenly sized ranges, called slices, so that a large group spans many of them. Each slice is processed
independently, with a carry-in value derived from a summary of one row per slice and group.

    scan(results, ["team"], ["day"], n=row_number(), earlier=sum_before("points"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreboard.session import materialize

_SLICE_COLUMN = "_slice"
_PARTIAL_COLUMN = "_piece"
_ROW_ID_COLUMN = "_row"
# Maximum rows per slice and target rows per task.
_SLICE_ROWS = 2**14
_TASK_ROWS = 2**18
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A distributed window function, evaluated in three phases."""

    # Partial aggregate over a group's rows in one slice.
    summary: Column
    # Computes a slice's carry-in from the partial aggregates and a window over the group's slices.
    inherit: Callable[[Column, WindowSpec], Column]
    # Computes a row's result from the carry-in and a window over the group's rows in the slice.
    finish: Callable[[Column, WindowSpec], Column]


def scan(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add a column per scan, computed in `order` within each group. `order` must have no ties."""
    sort_keys = [*by, *order]
    # Range boundaries are sampled, so materialize the slices before deriving anything from them.
    sliced = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
        .withColumn(_SLICE_COLUMN, F.expr(f"{_ROW_ID_COLUMN} DIV {_SLICE_ROWS}"))
    )
    # Rows per (slice, group) key are bounded. The join and windows share one shuffle on this key.
    keyed = sliced.withColumn(_PARTIAL_COLUMN, F.struct(_SLICE_COLUMN, *by))
    if (n_tasks := sliced.count() // _TASK_ROWS) > 1:
        # Sorted data compresses so well that byte-based sizing would give a task millions of rows.
        keyed = keyed.repartition(n_tasks, _PARTIAL_COLUMN)
    group_window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    slice_window = Window.partitionBy(_PARTIAL_COLUMN).orderBy(_ROW_ID_COLUMN)
    carry_ins = (
        sliced.groupBy(_SLICE_COLUMN, *by)
        .agg(*(spec.summary.alias(name) for name, spec in scans.items()))
        .select(
            F.struct(_SLICE_COLUMN, *by).alias(_PARTIAL_COLUMN),
            *(
                spec.inherit(F.col(name), group_window).alias(name)
                for name, spec in scans.items()
            ),
        )
    )
    return (
        keyed.join(carry_ins, _PARTIAL_COLUMN, "left")
        .withColumns(
            {
                name: spec.finish(F.col(name), slice_window)
                for name, spec in scans.items()
            }
        )
        .drop(_PARTIAL_COLUMN, _SLICE_COLUMN, _ROW_ID_COLUMN)
    )


def row_number() -> Scan:
    """Number each group's rows from 1. Relies on row ids being consecutive within a slice."""
    return Scan(
        F.struct(F.count("*").alias("size"), F.max(_ROW_ID_COLUMN).alias("last_row")),
        lambda summary, group_window: F.sum(summary["size"]).over(group_window)
        - summary["last_row"],
        lambda offset, slice_window: F.col(_ROW_ID_COLUMN) + offset,
    )


def total(value: Column | str) -> Scan:
    """Compute the sum over the whole group."""
    return _group_aggregate_scan(value, F.sum)


def highest(value: Column | str) -> Scan:
    """Compute the maximum over the whole group."""
    return _group_aggregate_scan(value, F.max)


def sum_before(value: Column | str) -> Scan:
    """Compute the sum over the group's preceding rows, or 0 if there are none."""

    def sum_preceding(column: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(*_PRECEDING_FRAME)), F.lit(0)
        )

    return Scan(
        F.sum(value),
        sum_preceding,
        lambda carry_in, slice_window: carry_in + sum_preceding(value, slice_window),
    )


def max_before(value: Column | str) -> Scan:
    """Compute the maximum over the group's preceding rows, or null if there are none."""

    def max_preceding(column: Column | str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(*_PRECEDING_FRAME))

    return Scan(
        F.max(value),
        max_preceding,
        lambda carry_in, slice_window: F.greatest(
            carry_in, max_preceding(value, slice_window)
        ),
    )


def previous(value: Column | str) -> Scan:
    """Get the value from the group's previous row, like `lag`."""
    return _offset_scan(value, F.max_by(value, _ROW_ID_COLUMN), F.lag)


def following(value: Column | str) -> Scan:
    """Get the value from the group's next row, like `lead`."""
    return _offset_scan(value, F.min_by(value, _ROW_ID_COLUMN), F.lead)


def _group_aggregate_scan(
    value: Column | str, aggregate: Callable[[Column | str], Column]
) -> Scan:
    return Scan(
        aggregate(value),
        lambda summary, group_window: aggregate(summary).over(
            group_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda result, slice_window: result,
    )


def _offset_scan(
    value: Column | str, edge: Column, offset_fn: Callable[[Column | str], Column]
) -> Scan:
    def finish(carry_in: Column, slice_window: WindowSpec) -> Column:
        is_boundary = offset_fn(_ROW_ID_COLUMN).over(slice_window).isNull()
        return F.when(is_boundary, carry_in).otherwise(
            offset_fn(value).over(slice_window)
        )

    return Scan(
        edge,
        lambda summary, group_window: offset_fn(summary).over(group_window),
        finish,
    )
