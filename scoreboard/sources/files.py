"""I/O helpers for Parquet and small JSON metadata files on any file system that Spark supports."""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreboard.session import new_scratch_path, session_settings, materialize_parquet

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Some clusters disable the `_SUCCESS` marker, which is needed to detect partial writes.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet paths, running partition discovery with a task per core, not per directory."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        return reader.parquet(*paths)


def write_parquet(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Overwrite a Parquet directory, creating its parents, and read the rows back."""
    rows.write.mode("overwrite").options(**_write_options(rows), **options).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame,
    path: str,
    by: str,
    order: Sequence[Column | str] = (),
    *,
    keep_others: bool = False,
    rebalance: bool = True,
) -> None:
    """Overwrite a table partitioned on `by`; `keep_others` enables dynamic partition overwrite.

    Rebalancing writes a small partition as one file and splits a large one across tasks. It can be
    skipped if the rows are already clustered on `by`.
    """
    (
        (rows.hint("rebalance", by) if rebalance else rows)
        .sortWithinPartitions(by, *order)
        .write.mode("overwrite")
        .options(**_write_options(rows))
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(by)
        .parquet(path)
    )


def append_partitioned(rows: DataFrame, path: str, by: str) -> None:
    """Append rows to a Parquet table partitioned on `by`."""
    writer = (
        rows.hint("rebalance", by).write.mode("append").options(**_write_options(rows))
    )
    writer.partitionBy(by).parquet(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's `path`, `length` and partition values without reading its content."""
    with session_settings(
        spark, {_LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.format("binaryFile").load(path).drop("content")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*nulls).limit(0)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent_dir: str | None = None
) -> Iterator[str]:
    """Create a directory, by default under the checkpoint directory, and delete it on exit."""
    temp_dir = (
        f"{parent_dir}/{uuid.uuid4().hex}" if parent_dir else new_scratch_path(spark)
    )
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def rolling_store(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize_parquet` wrapper for loop state; each write deletes the previous one."""
    with temporary_folder(spark) as parent_dir, ExitStack() as previous_stack:

        def materialize_state(rows: DataFrame) -> DataFrame:
            with ExitStack() as current_stack:
                temp_dir = current_stack.enter_context(
                    temporary_folder(spark, parent_dir)
                )
                materialized = materialize_parquet(rows, f"{temp_dir}/rows")
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            return materialized

        yield materialize_state


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file or a directory with a `_SUCCESS` marker."""
    return is_file(spark, path) or exists(spark, f"{path}/_SUCCESS")


def first_entry(spark: SparkSession, path: str) -> str | None:
    """Return the name of any data file or partition directory at `path`, or None if it has none."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories. `target` must not already exist."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the paths, sizes and modification times of data files without reading their content."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, returning None if it is missing or only partially written."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _write_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet write options, using Zstandard unless the session sets a codec explicitly."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return _SUCCESS_MARKER_OPTIONS | {"compression": codec or "zstd"}


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
