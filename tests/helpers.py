"""Test helpers for building DataFrames, inspecting plans and files, and injecting failures."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreboard.session import get_checkpoint_dir
from scoreboard.sources import files
from scoreboard.sources.inputs import (
    InputFrames,
    parse_calendar,
    parse_constructors,
    parse_results,
)


class PowerCut(Exception):
    """Raised to simulate an unexpected job failure."""


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_inputs(
    spark: SparkSession, results: list, races: list, teams: list
) -> InputFrames:
    """Build typed inputs from rows whose points, dates and names are strings."""
    return InputFrames(
        parse_results(
            make_df(spark, "race_id long, constructor_id long, points string", results)
        ),
        parse_calendar(make_df(spark, "race_id long, race_date string", races)),
        parse_constructors(
            make_df(spark, "constructor_id long, constructor_name string", teams)
        ),
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples, sorted ascending with nulls last."""
    collected = (rows.selectExpr(*columns) if columns else rows).collect()
    return sorted(map(tuple, collected), key=lambda row: [(v is None, v) for v in row])


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def rows_shuffled(rows: DataFrame) -> float:
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    executed_df = rows.select("*")
    executed_df.toArrow()
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        executed_df._jdf.queryExecution(), "formatted"
    )
    return sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)))


@contextmanager
def steps_taken(
    spark: SparkSession, metric_fn: Callable[[DataFrame], object]
) -> Iterator[list]:
    """Record `metric_fn(df)` for each DataFrame written to Parquet or checkpointed in the block."""
    df_class, metrics = type(spark.range(0)), []
    parquet = DataFrameWriter.parquet
    checkpoint = df_class.checkpoint

    def parquet_spy(writer, *args, **kwargs):
        metrics.append(metric_fn(writer._df))
        return parquet(writer, *args, **kwargs)

    def checkpoint_spy(rows, *args, **kwargs):
        metrics.append(metric_fn(rows))
        return checkpoint(rows, *args, **kwargs)

    with (
        mock.patch.object(DataFrameWriter, "parquet", parquet_spy),
        mock.patch.object(df_class, "checkpoint", checkpoint_spy),
    ):
        yield metrics


@contextmanager
def folders_summarized(spark: SparkSession) -> Iterator[list[str]]:
    """Record the input directory names of each DataFrame collected in the block."""
    df_class, dir_names = type(spark.range(0)), []
    collect = df_class.collect

    def collect_spy(rows):
        dir_names.extend({Path(path).parent.name for path in rows.inputFiles()})
        return collect(rows)

    with mock.patch.object(df_class, "collect", collect_spy):
        yield dir_names


def measure_checkpoint_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total size of the files it adds to the checkpoint directory."""
    root = Path(get_checkpoint_dir(spark))
    existing = set(root.rglob("*"))
    job()
    return sum(
        path.stat().st_size
        for path in set(root.rglob("*")) - existing
        if path.is_file()
    )


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `directory` to its modification time."""
    paths = Path(directory).rglob("*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def run_concurrently(
    jobs: Mapping[object, Callable[[], object]],
) -> dict[object, Future]:
    """Run independent jobs in a thread pool, since jobs on tiny tables are mostly idle."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


@contextmanager
def power_cut_while_publishing(table_path: str) -> Iterator[None]:
    """Crash the next partitioned write to a table or its staging copy after writing one row."""
    write_partitioned = files.write_partitioned

    def failing_write(rows, path, *args, **kwargs):
        if Path(path).name != Path(table_path).name:
            return write_partitioned(rows, path, *args, **kwargs)
        write_partitioned(rows.limit(1), path, *args, **kwargs)
        raise PowerCut

    with mock.patch.object(files, "write_partitioned", failing_write), pytest.raises(
        PowerCut
    ):
        yield


@contextmanager
def paths_read() -> Iterator[list[str]]:
    """Record the paths passed to `files.read_parquet` in the block."""
    read_parquet, paths = files.read_parquet, []

    def read_parquet_spy(spark, *input_paths, **kwargs):
        paths.extend(input_paths)
        return read_parquet(spark, *input_paths, **kwargs)

    with mock.patch.object(files, "read_parquet", read_parquet_spy):
        yield paths


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance by dynamic programming, without pruning."""
    costs = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(right):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]
