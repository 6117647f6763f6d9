"""Helpers for running NumPy code on size-limited Arrow batches within a partition."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
    *,
    sized_by: str | None = "text",
    max_bytes: int = 2**20,
    max_rows: int = 4096,
) -> DataFrame:
    """Apply `func`, which yields columns of `schema`, to consecutive slices of each partition.

    Slices are capped at `max_rows` and `max_bytes` of column `sized_by`, but have at least one row.
    """
    arrow_schema = _resolve_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch))
            if sized_by:
                sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
            for start, stop in split_by_size(sizes, max_bytes, max_rows):
                for columns in func(batch.slice(start, stop - start)):
                    yield from _build_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for limiting group size."""
    arrow_schema = _resolve_arrow_schema(schema)
    return df.groupBy(*group_keys).applyInArrow(
        lambda group: _build_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns | None],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroups two DataFrames. `func` may return None to emit no rows."""
    arrow_schema = _resolve_arrow_schema(schema)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        columns = func(left_table, right_table)
        return (
            arrow_schema.empty_table()
            if columns is None
            else _build_arrow_table(columns, arrow_schema)
        )

    # Assign fresh column IDs to avoid ambiguous references when both sides share a lineage.
    left, right = (df.toDF(*df.columns).groupBy(*group_keys) for df in (left, right))
    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, together with its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def split_by_size(
    sizes: Sequence[int], max_size: int, max_count: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges within both limits; oversized items get their own."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_count)
        yield start, stop
        start = stop


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into parallel arrays of range indices and values."""
    counts = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _build_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with `arrow_schema`, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    null_columns = {
        f.name: pa.nulls(n_rows, f.type) for f in arrow_schema if f.name not in columns
    }
    return pa.Table.from_pydict(null_columns | dict(columns), arrow_schema)
