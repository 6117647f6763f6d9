"""Staging tables, written to shared storage so that they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoreboard.session import new_scratch_path, session_settings
from scoreboard.sources.files import temporary_folder, write_parquet

Stage = Callable[[DataFrame], DataFrame]

_WRITE_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows may hold entire documents, so keep the writer and Python worker buffers small.
    "parquet.block.size": 16 * 2**20,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * 2**20,
}


def write_staging_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared storage and return a DataFrame that reads it."""
    return _write(df, new_scratch_path(df.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `write_staging_table` whose tables are deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _write(df, f"{temp_dir}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        return write_parquet(df, path)
