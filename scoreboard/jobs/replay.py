"""Reprocess quarantined results once their race dates can be parsed."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import parse_date, parse_timestamp
from scoreboard.jobs.layers import run_bronze, run_gold, run_silver
from scoreboard.jobs.updates import recompute_gold_totals
from scoreboard.operators.joins import broadcast_if_small, lookup, anti_join
from scoreboard.plans.layers import to_silver
from scoreboard.quality.profiles import Report
from scoreboard.session import materialize
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.publishing import Publication
from scoreboard.sources.table import DEFAULT_PERIOD
from scoreboard.sources.warehouse import BRONZE, MONTH_KEY, PAIR_KEY, Warehouse

log = logging.getLogger(__name__)

RECOVERED = "recovered"
# Undated rows are quarantined by whichever of these two jobs processes them first.
_QUARANTINE_TABLES = ("quarantine/month_layer", "quarantine/silver")


def repair_race_dates(races: DataFrame, date_format: str) -> DataFrame:
    """Return the earliest `race_date` parsed with `date_format` for each race with no ISO date."""
    raw_date = F.col("race_date")
    return (
        races.groupBy("race_id")
        .agg(
            F.count(parse_timestamp(raw_date)).alias("n_readable"),
            F.min(parse_date(raw_date, date_format)).alias("race_date"),
        )
        .filter("race_id IS NOT NULL AND n_readable = 0 AND race_date IS NOT NULL")
        .drop("n_readable")
    )


def run_replay(races: DataFrame, warehouse: Warehouse, date_format: str) -> Report:
    """Move quarantined results with repaired race dates into silver, and update gold.

    `races` is the calendar with dates as strings. Rows are removed from quarantine last, so an
    interrupted run is safe to retry. The job is idempotent: rerunning after success is a no-op.
    """
    spark = warehouse.spark
    silver = warehouse.revised_silver
    repaired_dates = materialize(repair_race_dates(races, date_format))
    publication = Publication(spark, warehouse.root, "replay")
    publication.finish()
    silver.require()
    warehouse.gold.require()
    quarantine_by_table = {
        table_name: files.read_parquet(spark, warehouse.path(table_name))
        for table_name in _QUARANTINE_TABLES
        if files.exists(spark, warehouse.path(table_name))
    }
    projected_dfs = (df.select(*BRONZE.columns) for df in quarantine_by_table.values())
    quarantined_df = reduce(
        DataFrame.union, projected_dfs, files.empty_dataframe(spark, BRONZE.schema)
    )
    released_df = materialize(
        lookup(quarantined_df.drop("race_date"), repaired_dates, "race_id", "inner")
    )
    n_released = released_df.count()
    counters = {
        "races_repaired": repaired_dates.count(),
        "rows_released": n_released,
        "rows_left": quarantined_df.count() - n_released,
    }
    if n_released:
        recovered_df = materialize(to_silver(released_df))
        audit_columns = {
            "outcome": F.lit(RECOVERED),
            "update_id": F.lit(None).cast("bigint"),
        }
        silver.upsert(
            anti_join(recovered_df, silver.find(recovered_df), PAIR_KEY).withColumns(
                audit_columns
            )
        )
        recompute_gold_totals(warehouse, recovered_df)
        with publication.draft(list(quarantine_by_table)) as staging_dir:
            for table_name, table_df in quarantine_by_table.items():
                files.write_parquet(
                    anti_join(table_df, repaired_dates, "race_id"),
                    f"{staging_dir}/{table_name}",
                )
    log.info("replay: %s", counters)
    return counters


@query
def replay_quarantine(
    spark: SparkSession, data_dir: str, date_format: str = "DD/MM/YYYY"
) -> DataFrame:
    """Recover results with day-first dates and return gold with a recovered count per total."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, DEFAULT_PERIOD)
    run_bronze(tables, warehouse)
    run_silver(warehouse)
    run_gold(warehouse)
    run_replay(tables.raw("races", "race_id", "race_date"), warehouse, date_format)
    recovered_df = warehouse.revised_silver.read().filter(F.col("outcome") == RECOVERED)
    recovered_counts = recovered_df.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("n_recovered")
    )
    recovered_counts = broadcast_if_small(materialize(recovered_counts))
    return lookup(warehouse.gold.read(), recovered_counts, MONTH_KEY).fillna(
        {"n_recovered": 0}
    )
