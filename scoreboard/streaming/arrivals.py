"""Incrementally update gold from CSV files that may arrive out of order.

Results may arrive before their calendar, and a later file may reschedule a race or rename a
constructor, so the stream logs the records from every micro-batch. It recomputes scores from the
logs for the races in each batch, then updates the gold rows affected by those scores or new names.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreboard.catalog import query
from scoreboard.jobs.updates import get_gold_month_index, merge_gold_totals
from scoreboard.operators.joins import lookup
from scoreboard.plans.history import constructor_names, max_points_per_pair, race_dates
from scoreboard.plans.layers import sum_by_month
from scoreboard.session import materialize
from scoreboard.sources.csv import Delivery, number_lines, read_lines
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.table import DELETED, TableSpec
from scoreboard.sources.warehouse import MONTH_KEY, PAIR_KEY, Warehouse
from scoreboard.streaming.runner import (
    AppendFolder,
    Stream,
    stream_parquet,
    stream_reader,
)

REJECTED_ARRIVALS = AppendFolder(
    "quarantine/rejected_arrivals",
    "file_id string, dataset string, missing_columns string, n_records bigint",
)
ARRIVED_SCORES = TableSpec(
    "arrived_scores",
    {"race_id": "bigint", "constructor_id": "bigint", "m": "date", "points": "double"},
    key=PAIR_KEY,
)


def watch_folders(
    spark: SparkSession,
    input_dirs: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a single stream of lines from the files arriving in each dataset's directory."""
    streams = [
        read_lines(stream_reader(spark, files_per_batch), dataset, input_dir)
        for dataset, input_dir in input_dirs.items()
    ]
    return reduce(DataFrame.unionByName, streams)


def watch_table(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table that has one row per file, with the file's contents in `body`."""
    schema = "file_id bigint, dataset string, body string"
    return stream_parquet(spark, path, schema, files_per_batch)


def start_arrivals(
    file_stream: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update gold after each micro-batch of a stream from `watch_folders` or `watch_table`."""
    stream = Stream(warehouse, "arrivals", every)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "body" in batch_df.columns:
            delivery = Delivery.from_bodies(stream.hold(batch_df))
        else:
            delivery = Delivery.from_lines(stream.hold(number_lines(batch_df)))
        rejected = delivery.rejected_files()
        rejected = rejected.withColumn("file_id", rejected["file_id"].cast("string"))
        REJECTED_ARRIVALS.append(warehouse, rejected, batch_id)
        _update_gold(stream, delivery)

    return stream.start(file_stream.writeStream.foreachBatch(ingest_batch))


def _update_gold(stream: Stream, delivery: Delivery) -> None:
    warehouse = stream.warehouse
    id_col = "constructor_id"
    results = delivery.results.filter("race_id IS NOT NULL")
    new_results, result_log = stream.remember(
        "results", max_points_per_pair(results), "race_id"
    )
    new_dates, date_log = stream.remember(
        "dates", race_dates(delivery.calendar), "race_id"
    )
    new_names, name_log = stream.remember(
        "names", constructor_names(delivery.constructors), id_col
    )

    races = new_results.select("race_id").union(new_dates.select("race_id"))
    # Include every month logged for a race so a rescheduled race is deleted from its old month.
    is_outdated = F.col("m") > F.min("m").over(Window.partitionBy("race_id"))
    months = (
        date_log.find(races)
        .select("race_id", "m")
        .distinct()
        .withColumn(DELETED, is_outdated)
    )
    scores = warehouse.table(ARRIVED_SCORES)
    changes = scores.upsert(
        lookup(max_points_per_pair(result_log.find(races)), months, "race_id", "inner")
    )

    renamed_keys = get_gold_month_index(warehouse).find(new_names)
    affected_keys = materialize(
        changes.select(*MONTH_KEY).union(renamed_keys).distinct()
    )
    totals = sum_by_month(scores.find(affected_keys, MONTH_KEY), id_col)
    merge_gold_totals(
        warehouse, affected_keys, lookup(totals, name_log.find(affected_keys), id_col)
    )


@query
def stream_csv_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals and growth incrementally from a stream of CSV files."""
    path = InputTables(spark, data_dir).path("csv_files")
    warehouse = Warehouse.scratch(spark)
    start_arrivals(watch_table(spark, path), warehouse).awaitTermination()
    return warehouse.gold.read_or_empty()
