"""Store the result feed as a log partitioned by month, and compact its small files."""

import logging
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.errors import ChecksFailed, InvalidArgument, TableNotReadyError
from scoreboard.functions.dates import month_start
from scoreboard.quality.profiles import Report
from scoreboard.session import materialize, new_scratch_path
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.publishing import Publication

log = logging.getLogger(__name__)

PARTITION_COLUMN = "received_m"
TARGET_FILE_BYTES = 256 * 2**20


def append_daily_files(messages: DataFrame, log_dir: str) -> None:
    """Append raw messages to the log, including redeliveries, in one file per received day."""
    day = F.unix_date(F.col("received_at").cast("date"))
    days = sorted(
        epoch_day for (epoch_day,) in messages.select(day).distinct().collect()
    )
    partition_id = F.array_position(
        F.expr(f"array({', '.join(map(str, days or [0]))})"), day
    ).cast("int")
    df = messages.withColumn(PARTITION_COLUMN, month_start(F.col("received_at")))
    daily_df = df.repartitionById(max(len(days), 1), partition_id)
    daily_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(log_dir)


def run_compaction(
    spark: SparkSession, log_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> Report:
    """Deduplicate messages and compact each month into as few files as `target_bytes` allows.

    Months that are already compacted are skipped. New files are verified before they replace the
    old ones, and an interrupted run is completed by the next. Concurrent appends are not allowed.
    """
    if target_bytes < 1:
        raise InvalidArgument(f"a file holds at least 1 byte, not {target_bytes}")
    if not files.exists(spark, log_dir):
        raise TableNotReadyError(f"there is no log at {log_dir}")
    publication = Publication(spark, log_dir, "compaction")
    publication.finish()
    initial_sizes = sizes = _get_partition_sizes(spark, log_dir)
    months_with_duplicates = (
        _find_months_with_duplicates(files.read_parquet(spark, log_dir))
        if sizes
        else set()
    )
    rewritten_months = set()
    # Compaction reduces the total size, so a month may fit in even fewer files on the next pass.
    while target_file_counts := {
        month: target_count
        for month, (n_files, n_bytes) in sizes.items()
        if (target_count := -(-n_bytes // target_bytes)) < n_files
        or month in months_with_duplicates - rewritten_months
    }:
        _rewrite(publication, target_file_counts)
        rewritten_months.update(target_file_counts)
        sizes = _get_partition_sizes(spark, log_dir)
    counters = {"months_rewritten": len(rewritten_months)}
    for phase, partition_sizes in (("before", initial_sizes), ("after", sizes)):
        counters[f"files_{phase}"] = sum(
            n_files for n_files, _ in partition_sizes.values()
        )
        counters[f"bytes_{phase}"] = sum(
            n_bytes for _, n_bytes in partition_sizes.values()
        )
    log.info("compaction: %s", counters)
    return counters


def _get_partition_sizes(
    spark: SparkSession, log_dir: str
) -> dict[str, tuple[int, int]]:
    """Return each month's file count and total bytes. Collects only one row per calendar month."""
    if not files.first_entry(spark, log_dir):
        return {}
    files_by_month = files.list_files(spark, log_dir).groupBy(
        F.col(PARTITION_COLUMN).cast("string")
    )
    month_stats = files_by_month.agg(F.count("*"), F.sum("length")).collect()
    return {month: (n_files, n_bytes) for month, n_files, n_bytes in month_stats}


def _find_months_with_duplicates(messages: DataFrame) -> set[str]:
    duplicates = (
        messages.groupBy(PARTITION_COLUMN, "update_id").count().filter("count > 1")
    )
    return {
        month
        for (month,) in duplicates.select(F.col(PARTITION_COLUMN).cast("string"))
        .distinct()
        .collect()
    }


def _rewrite(publication: Publication, file_counts: Mapping[str, int]) -> None:
    """Deduplicate and rewrite each month in `file_counts` into the given number of files."""
    spark = publication.spark
    month = F.col(PARTITION_COLUMN).cast("string")
    source_df = files.read_parquet(spark, publication.root).filter(
        month.isin(*file_counts)
    )
    *offsets, n_partitions = accumulate(file_counts.values(), initial=0)
    offset, file_count = (
        F.map_from_arrays(F.lit(list(file_counts)), F.lit(values))[month]
        for values in (offsets, list(file_counts.values()))
    )
    compacted_df = source_df.dropDuplicates([PARTITION_COLUMN, "update_id"])
    compacted_df = compacted_df.repartitionById(
        n_partitions, offset + F.pmod(F.hash("update_id"), file_count)
    )
    with publication.draft(
        [f"{PARTITION_COLUMN}={partition_value}" for partition_value in file_counts]
    ) as staging_dir:
        sorted_df = compacted_df.sortWithinPartitions(
            PARTITION_COLUMN, "received_at", "update_id"
        )
        sorted_df.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(
            staging_dir
        )
        _verify(
            source_df, files.read_parquet(spark, staging_dir, schema=source_df.schema)
        )


def _verify(source_df: DataFrame, compacted_df: DataFrame) -> None:
    """Check that `compacted_df` has each distinct source row exactly once, and no other rows."""
    combined_df = source_df.withColumn("_new", F.lit(False)).unionByName(
        compacted_df.withColumn("_new", F.lit(True))
    )
    is_intact = F.expr("count_if(_new) = 1 AND count_if(NOT _new) > 0 AS _intact")
    if (
        n_mismatches := combined_df.groupBy(*source_df.columns)
        .agg(is_intact)
        .filter("NOT _intact")
        .count()
    ):
        raise ChecksFailed("the compacted log", {"same_messages": n_mismatches})


@query
def compact_feed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as daily files, compact them and return a manifest with one row per month."""
    messages = InputTables(spark, data_dir).raw("result_updates")
    log_dir = new_scratch_path(spark)
    schema = f"{messages.schema.toDDL()}, {PARTITION_COLUMN} date"
    append_daily_files(messages, log_dir)
    log_df = files.read_parquet(spark, log_dir, schema=schema)
    stats_before = materialize(
        log_df.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("rows_before"))
    )
    run_compaction(spark, log_dir)
    stats_after = (
        files.read_parquet(spark, log_dir, schema=schema)
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("race_id").alias("n_races"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return stats_before.join(stats_after, PARTITION_COLUMN)
