"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreboard.catalog import with_layer_ctes

TABLES = (
    "races",
    "constructors",
    "constructor_results",
    "result_updates",
    "archive_results",
    "csv_files",
    "sprint_results",
    "circuits",
    "finish_statuses",
    "championship_races",
    "lineitem",
    "orders",
    "supplier",
)


def query_reference_layers(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement).arrow())


def from_layers(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement with the data layers defined as SQL CTEs."""
    return query_reference_layers(data_dir, with_layer_ctes(statement))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, comparing floats within `tolerance`."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance
            )
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        is_equal = is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy()
        mismatch_indices = np.flatnonzero(~is_equal)
        assert not mismatch_indices.size, (
            f"{field.name} differs in {mismatch_indices.size} rows, such as\n"
            f"{actual.take(mismatch_indices[:3]).to_pylist()}, expected\n"
            f"{expected.take(mismatch_indices[:3]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
