"""Publish leaderboards from the gold table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.errors import EmptyMonthError, EmptyOverwriteError
from scoreboard.functions.dates import format_month, parse_month, validate_month
from scoreboard.functions.scores import report_key_prefix
from scoreboard.operators import checks
from scoreboard.plans.history import History
from scoreboard.plans.layers import normalize_gold
from scoreboard.plans.leaderboards import (
    EXAMPLE_MONTH,
    DEFAULT_TOP_K,
    build_month_index,
    get_leaderboard,
    leaderboards,
)
from scoreboard.quality.profiles import Report
from scoreboard.session import materialize
from scoreboard.sources import files
from scoreboard.sources.table import DELETED
from scoreboard.sources.warehouse import LEADERBOARDS, Warehouse

log = logging.getLogger(__name__)

MONTH_INDEX = "month_index"


def read_gold(warehouse: Warehouse) -> DataFrame:
    """Read the gold table, normalizing the month to a date regardless of which tool wrote it."""
    return normalize_gold(warehouse.gold.read())


def run_month_report(
    warehouse: Warehouse, month: str, k: int = DEFAULT_TOP_K
) -> Report:
    """Write one month's top `k` to `reports/top<k>_<month>`. Raise `EmptyMonthError` if empty."""
    leaderboard_df = materialize(get_leaderboard(read_gold(warehouse), month, k))
    n_rows = leaderboard_df.count()
    if not n_rows:
        raise EmptyMonthError(month)
    path = warehouse.path("reports", report_key_prefix(k) + month)
    files.write_parquet(leaderboard_df, path)
    return {"month": month, "n_rows": n_rows, "path": path}


def run_all_reports(warehouse: Warehouse, k: int = DEFAULT_TOP_K) -> Report:
    """Write every month's top `k`. The month index is written last, as it points readers to them."""
    leaderboards_df = materialize(leaderboards(read_gold(warehouse), k))
    month_not_null_check = checks.row_check("known_month", F.col("ym").isNull())
    unique_rank_check = checks.unique_check("unique_place", LEADERBOARDS.key)
    checks.require(
        "leaderboards", leaderboards_df, [month_not_null_check, unique_rank_check]
    )
    if warehouse.leaderboards.has_rows() and leaderboards_df.isEmpty():
        raise EmptyOverwriteError(LEADERBOARDS.name)
    warehouse.leaderboards.replace(leaderboards_df)
    metrics = {"n_months": write_month_index(warehouse, leaderboards_df, k).count()}
    log.info("reports: %s", metrics)
    return metrics


def republish_months(
    warehouse: Warehouse, revised_df: DataFrame, k: int = DEFAULT_TOP_K
) -> None:
    """Replace the leaderboard of each month `m` in `revised_df`, deleting any that are now empty."""
    leaderboards_df = leaderboards(
        warehouse.gold.find(revised_df, ["m"]), k
    ).withColumn(DELETED, F.lit(False))
    tombstones_df = revised_df.select(
        format_month(F.col("m")).alias("ym"), F.lit(True).alias(DELETED)
    )
    changes_df = leaderboards_df.unionByName(
        tombstones_df.distinct(), allowMissingColumns=True
    )
    warehouse.leaderboards.upsert(changes_df, on=["ym"])
    write_month_index(warehouse, warehouse.leaderboards.read(), k)


def write_month_index(
    warehouse: Warehouse, leaderboards_df: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write the index of the months in `leaderboards_df`."""
    months_df = leaderboards_df.select(parse_month(F.col("ym")).alias("m"))
    return files.write_parquet(
        build_month_index(months_df, k), warehouse.path(MONTH_INDEX)
    )


def read_published_leaderboard(warehouse: Warehouse, month: str) -> DataFrame:
    """Read one month's published leaderboard, scanning only the partition that contains it."""
    month_df = warehouse.spark.range(1).select(F.lit(validate_month(month)).alias("ym"))
    return warehouse.leaderboards.read(around=month_df).filter(F.col("ym") == month)


def _build_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    files.write_parquet(History.load(spark, data_dir).gold, warehouse.gold.path)
    return warehouse


@query
def month_report(
    spark: SparkSession,
    data_dir: str,
    month: str = EXAMPLE_MONTH,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish and return one month's leaderboard from gold; empty if the month has no results."""
    try:
        report = run_month_report(_build_gold_warehouse(spark, data_dir), month, k)
    except EmptyMonthError:
        return files.empty_dataframe(spark, LEADERBOARDS.schema)
    return files.read_parquet(spark, report["path"], schema=LEADERBOARDS.schema)


@query
def all_month_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every month's top ten from the gold table."""
    warehouse = _build_gold_warehouse(spark, data_dir)
    run_all_reports(warehouse)
    return warehouse.leaderboards.read()
