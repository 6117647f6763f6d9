"""Shared streaming utilities: the result feed source, checkpoints and micro-batch handling.

No job sets a watermark, because reviews arrive months late and must still be counted. A
micro-batch may be replayed after a restart, so batch handlers must be idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from scoreboard.session import STREAM_SETTINGS, session_settings
from scoreboard.sources import files
from scoreboard.sources.inputs import MESSAGE_COLUMNS, InputTables, parse_messages
from scoreboard.sources.keyed_log import KeyedLog
from scoreboard.sources.warehouse import Warehouse

FEED_TABLE = "result_updates"
FEED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in MESSAGE_COLUMNS.items())

BatchHandler = Callable[[DataFrame, int], None]


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader, optionally limiting the files per micro-batch (oldest first)."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    # The file source rejects a single file unless its path is a glob pattern.
    pattern = f"{parent_dir}/{{{name}}}" if files.is_file(spark, path) else path
    return stream_reader(spark, files_per_batch).schema(schema).parquet(pattern)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the result feed as a stream of typed messages, including redeliveries."""
    return parse_messages(stream_parquet(spark, path, FEED_SCHEMA, files_per_batch))


def open_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Warehouse]:
    """Return the result feed in `data_dir` as a stream, and an empty scratch warehouse."""
    path = InputTables(spark, data_dir).path(FEED_TABLE)
    return read_feed(spark, path), Warehouse.scratch(spark)


def deduplicate_messages(feed_df: DataFrame) -> DataFrame:
    """Deduplicate messages by `update_id`, no matter how late a duplicate arrives."""
    return feed_df.dropDuplicates(["update_id"])


@dataclass(frozen=True)
class Stream:
    """A named stream in a warehouse. Restarting with the same name resumes from its checkpoint.

    By default it processes the available data and stops. If `every` is set (e.g. "1 minute"), it
    keeps running with that trigger interval.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        spark = self.warehouse.spark
        defaults = {
            k: v for k, v in STREAM_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        with session_settings(spark, defaults):
            return writer.trigger(**trigger).start(
                checkpointLocation=self._path("checkpoint")
            )

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start the stream and call `handler` with each micro-batch and its batch ID.

        Each batch is materialized first, so stateful operators run once even if it is read several
        times, and the handler uses the caller's session, where adaptive execution is available.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(self.hold(batch_df), batch_id)

        return self.start(df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def hold(self, batch_df: DataFrame, name: str = "batch") -> DataFrame:
        """Materialize the batch as Parquet, overwriting the previous one, and read it back."""
        path = self._path(f"current_{name}")
        batch_df.write.mode("overwrite").parquet(path)
        return self.warehouse.spark.read.schema(batch_df.schema).parquet(path)

    def remember(
        self, name: str, df: DataFrame, key: str
    ) -> tuple[DataFrame, KeyedLog]:
        """Append a batch to a log keyed by `key`, and return the appended rows and the log."""
        batch_df = self.hold(df, name)
        log = self.warehouse.log(f"streams/{self.name}/{name}", batch_df.schema, key)
        log.append(batch_df)
        return batch_df, log

    def _path(self, *parts: str) -> str:
        return self.warehouse.path("streams", self.name, *parts)


@dataclass(frozen=True)
class AppendFolder:
    """An append-only directory partitioned by batch ID, so replaying a batch is idempotent."""

    name: str
    schema: str

    def append(self, warehouse: Warehouse, df: DataFrame, batch_id: int) -> None:
        files.write_parquet(df, warehouse.path(self.name, f"batch={batch_id}"))

    def read(self, warehouse: Warehouse) -> DataFrame:
        spark = warehouse.spark
        path = warehouse.path(self.name)
        if not files.exists(spark, path):
            return files.empty_dataframe(spark, self.schema)
        return files.read_parquet(spark, path, schema=self.schema).drop("batch")
