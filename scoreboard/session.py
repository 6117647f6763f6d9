"""SparkSession setup and the shared directory for checkpoints and scratch tables."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from scoreboard.errors import ScoreboardError

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Streams never drop late messages, so their state is unbounded and must be kept off-heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Kryo writes checkpoints about twice as fast; the cleaner deletes them once unreferenced.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STREAM_SETTINGS,
    # Allow reading Parquet files with nanosecond timestamps, such as those written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # A refresh generates more than the 100 classes that Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# A step's shuffle files are no longer needed once its output is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Narrow rows compress very well, so cap the records per file to keep scan tasks small.
SMALL_FILE_OPTIONS = {"maxRecordsPerFile": 2**18}
# Spark coalesces shuffle partitions by compressed size, but sorting key-only rows takes 10x that.
_KEY_PARTITION_BYTES = 4 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName("scoreboard").config(
        map=SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_mode(spark):
        # Spark's defaults target clusters: too many shuffle tasks, too few tasks for small files.
        local_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.files.openCostInBytes": "512k",
        }
        for name, value in local_defaults.items():
            set_default(spark, name, value)
    return spark


def set_default(spark: SparkSession, name: str, value: object) -> None:
    """Set a SQL config value unless it has already been set explicitly."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="scoreboard-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if checkpoint_dir is None:
        if not _is_local_mode(spark):
            raise ScoreboardError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder on shared storage"
            )
        checkpoint_dir = _local_temp_dir().name
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/scoreboard/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(state: DataFrame) -> DataFrame:
    """Checkpoint a loop's state for the next iteration and discard its plan statistics.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. After a few dozen
    iterations the estimate would have so many digits that query planning stalls.
    """
    spark = state.sparkSession
    jdf = materialize(state)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def materialize_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet and clean up its shuffle files.

    Spark estimates table size from the compressed files, so hint joins that must not broadcast it.
    If given, `path` must not already exist.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**SMALL_FILE_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def key_shuffle_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that cap the coalesced partition size for key-only shuffles."""
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return {
        name: min(
            java_utils.byteStringAsBytes(spark.conf.get(name)), _KEY_PARTITION_BYTES
        )
    }


def small_file_scan_settings(n_rows: int) -> dict[str, int]:
    """Return settings to scan `n_rows` from small files with about one full file per task."""
    n_tasks = math.ceil(n_rows / SMALL_FILE_OPTIONS["maxRecordsPerFile"])
    return {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.files.openCostInBytes": 0,
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
