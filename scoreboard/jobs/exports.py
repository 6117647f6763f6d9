"""Export the layers in file layouts suited to consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import month_literal
from scoreboard.operators.ordered import row_number, scan
from scoreboard.plans.history import History
from scoreboard.plans.layers import with_month, to_bronze
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.warehouse import BRONZE, GOLD, MONTH_LAYER, Warehouse

HISTORY_EXPORT = "history_export"
MONTH_STORE = "by_month"
MONTH_MANIFEST = "by_month_manifest"

# Spark pads part file numbers to five digits; beyond that, file name order differs from row order.
_MAX_ORDERED_FILES = 100_000


def export_history(gold: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export gold numbered in constructor and month order, with file names in the same order."""
    sort_order = [F.asc_nulls_last(name) for name in GOLD.order]
    numbered_df = scan(gold, [], sort_order, pos=row_number()).select(
        "pos", *GOLD.columns
    )
    if (
        int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        partitioned_df = numbered_df.repartitionByRange(_MAX_ORDERED_FILES, "pos")
    else:
        partitioned_df = numbered_df.repartitionByRange("pos")
    return files.write_parquet(
        partitioned_df.sortWithinPartitions("pos"), warehouse.path(HISTORY_EXPORT)
    )


def write_month_store(month_layer: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the month-partitioned store, then write and return its manifest."""
    df = month_layer.select(*MONTH_LAYER.columns)
    files.write_partitioned(df, warehouse.path(MONTH_STORE), "m")
    manifest = (
        read_month_store(warehouse)
        .groupBy("m")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("race_id").alias("n_races"),
            F.count_distinct("constructor_id").alias("n_constructors"),
            F.min("race_date").alias("first_date"),
            F.max("race_date").alias("last_date"),
            F.sum("points").alias("total_points"),
        )
    )
    return files.write_parquet(manifest, warehouse.path(MONTH_MANIFEST))


def read_month_store(warehouse: Warehouse, month: str | None = None) -> DataFrame:
    """Read the whole store, or one `YYYY-MM` partition without listing the other partitions."""
    spark = warehouse.spark
    store_dir = warehouse.path(MONTH_STORE)
    if month is None:
        return files.read_parquet(spark, store_dir, schema=MONTH_LAYER.schema)
    first_day = month_literal(month)
    partition_dir = f"{store_dir}/m={month}-01"
    if files.is_write_complete(spark, store_dir) and not files.exists(
        spark, partition_dir
    ):
        return files.empty_dataframe(spark, MONTH_LAYER.schema)
    return files.read_parquet(spark, partition_dir, schema=BRONZE.schema).withColumn(
        "m", first_day
    )


@query
def sorted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all of gold, with rows numbered in constructor and month order."""
    return export_history(History.load(spark, data_dir).gold, Warehouse.scratch(spark))


@query
def month_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month layer partitioned by month and return its manifest."""
    bronze_with_month = with_month(to_bronze(InputTables(spark, data_dir)))
    return write_month_store(
        bronze_with_month.filter("m IS NOT NULL"), Warehouse.scratch(spark)
    )
