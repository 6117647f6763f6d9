"""Registry of named queries and the reference SQL that defines their expected results.

A query takes a Spark session and a directory of input tables. If its result can be expressed in
SQL, a DuckDB statement of the same name is stored in the `sql` directory next to its module. These
statements are naive reference implementations, used only to test the Spark plans.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE = Path(__file__).parent
_QUERY_PACKAGES = ("analytics", "jobs", "models", "plans", "quality", "streaming")
_SHARED_SQL = (
    _PACKAGE / "sources" / "sql" / "typed_inputs.sql",
    _PACKAGE / "plans" / "sql" / "layers.sql",
)
_queries: dict[str, Query] = {}


def query(query_fn: Query) -> Query:
    """Register a query under its function name so that the CLI can run it."""
    _queries[query_fn.__name__] = query_fn
    return query_fn


def get_all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def with_layer_ctes(statement: str) -> str:
    """Wrap a DuckDB statement with CTEs for the typed inputs and the layers."""
    shared_ctes = ",\n".join(
        path.read_text(encoding="utf-8").strip() for path in _SHARED_SQL
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{statement.strip()}\n)"


def get_expected_sql(query_fn: Query) -> str | None:
    """Return the query's self-contained DuckDB reference SQL, or None if it has none."""
    path = Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    return with_layer_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
