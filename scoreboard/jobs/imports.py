"""Import results from external sources: bronze written by another tool, and archives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from scoreboard.analytics.identity import fuzzy_match_constructors
from scoreboard.catalog import query
from scoreboard.errors import UnsupportedColumns
from scoreboard.functions.dates import require_zone
from scoreboard.jobs.layers import run_gold, run_month_layer, run_silver
from scoreboard.operators.checks import require_columns
from scoreboard.operators.joins import lookup
from scoreboard.plans.corrections import compute_corrected_scores
from scoreboard.plans.history import History, constructor_names
from scoreboard.plans.layers import to_silver, with_growth
from scoreboard.quality.profiles import Report
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.table import TableSpec
from scoreboard.sources.warehouse import BRONZE, GOLD, MONTH_KEY, Warehouse

CONSOLIDATED_RESULTS = TableSpec(
    "consolidated_results",
    {
        "source": "string",
        "race_id": "bigint",
        "constructor_id": "bigint",
        "m": "date",
        "points": "double",
    },
)
CONSOLIDATED_GOLD = replace(
    GOLD,
    name="consolidated_gold",
    columns={
        "constructor_id": "bigint",
        "constructor_name": "string",
        "m": "date",
        "official_points": "double",
        "archive_points": "double",
        "points_m": "double",
        "mom_growth": "double",
    },
)

# Numeric dates are rejected because their unit is ambiguous (e.g. seconds or nanoseconds).
_IMPORTED_TYPES = {
    "race_id": (StringType, IntegralType),
    "race_date": (StringType, DateType, TimestampType, TimestampNTZType),
    "constructor_id": (StringType, IntegralType),
    "constructor_name": (StringType,),
    "points": (StringType, NumericType),
}


def run_import(bronze_path: str, zone: str, warehouse: Warehouse) -> Report:
    """Build the month layer, silver and gold from another tool's bronze directory.

    String IDs keep their type, and timezone-aware timestamps are converted to `zone`.
    """
    require_zone(zone)
    source_df = files.read_parquet(warehouse.spark, bronze_path)
    bronze = require_columns(bronze_path, source_df, BRONZE.columns).select(
        *BRONZE.columns
    )
    unsupported_types = {
        field.name: field.dataType.simpleString()
        for field in bronze.schema
        if not isinstance(field.dataType, _IMPORTED_TYPES[field.name])
    }
    if unsupported_types:
        raise UnsupportedColumns(bronze_path, unsupported_types)
    return {
        "month_layer": run_month_layer(warehouse, zone=zone, bronze=bronze),
        "silver": run_silver(warehouse),
        "gold": run_gold(warehouse),
    }


def fill_missing_constructor_ids(
    archive: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Fill null constructor IDs in `archive` where the name matches exactly one constructor."""
    matches = fuzzy_match_constructors(
        archive.filter("constructor_id IS NULL"), constructors
    )
    unique_matches = matches.filter("n_candidates = 1").selectExpr(
        "constructor_name", "constructor_id found"
    )
    resolved_id = F.coalesce("constructor_id", "found")
    return lookup(archive, unique_matches, "constructor_name").withColumn(
        "constructor_id", resolved_id
    )


def run_consolidation(
    official: DataFrame,
    archive: DataFrame,
    constructors: DataFrame,
    warehouse: Warehouse,
) -> Report:
    """Write the union of the clean `official` and archive results, and aggregate it by month.

    Races from the two sources are always distinct. Results with no constructor ID are dropped.
    """
    archive_silver = to_silver(
        fill_missing_constructor_ids(archive, constructors), keep_undated=True
    )
    official, archive_silver = (
        df.withColumn("source", F.lit(source)).select(*CONSOLIDATED_RESULTS.columns)
        for source, df in (("official", official), ("archive", archive_silver))
    )
    combined_df = official.union(archive_silver).filter("constructor_id IS NOT NULL")
    results = warehouse.table(CONSOLIDATED_RESULTS).replace(combined_df)
    totals = results.groupBy(*MONTH_KEY).agg(
        F.expr("sum(IF(source = 'official', points, NULL)) AS official_points"),
        F.expr("sum(IF(source = 'archive', points, NULL)) AS archive_points"),
        F.expr("sum(points) AS points_m"),
    )
    enriched_totals = lookup(
        with_growth(totals), constructor_names(constructors), "constructor_id"
    )
    gold = warehouse.table(CONSOLIDATED_GOLD).replace(enriched_totals)
    return {"n_results": results.count(), "n_rows": gold.count()}


@query
def consolidated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined monthly history of corrected official results and external archives."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history = History(tables)
    official = compute_corrected_scores(history.scores, tables.messages, history.dates)
    run_consolidation(official, tables.archive, tables.constructors, warehouse)
    return warehouse.table(CONSOLIDATED_GOLD).read()
