"""Audits of the rows duplicated, dropped and retained at each stage from bronze to gold.

Bronze repeats each result for every combination of matching calendar and constructor rows. Most
audits multiply per-key counts instead of building those rows, to avoid join fan-out on heavily
duplicated inputs.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import month_start
from scoreboard.operators import checks
from scoreboard.operators.joins import lookup
from scoreboard.plans.history import History
from scoreboard.plans.layers import (
    with_month,
    sum_by_month,
    to_bronze,
    to_gold,
    to_silver,
    unique_pair,
)
from scoreboard.quality.profiles import (
    profile_gold,
    month_range_aggs,
    sum_or_zero,
    value_issue_aggs,
)
from scoreboard.session import materialize, materialize_parquet
from scoreboard.sources.inputs import Inputs, InputTables
from scoreboard.sources.warehouse import PAIR_KEY


def _results_per_pair(results: DataFrame) -> DataFrame:
    return results.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("result_rows"),
        F.count("points").alias("readable_rows"),
        F.min("points").alias("min_points"),
        F.max("points").alias("max_points"),
        F.sum("points").alias("sum_points"),
    )


def _listings_per_constructor(constructors: DataFrame) -> DataFrame:
    return constructors.groupBy("constructor_id").agg(
        F.count("*").alias("constructor_rows"),
        F.min("constructor_name").alias("constructor_name"),
    )


def build_pair_counts(inputs: Inputs) -> DataFrame:
    """Count each (race, constructor) pair's rows in every input and derive its `bronze_rows`."""
    race_counts = inputs.calendar.groupBy("race_id").agg(
        F.count("*").alias("race_rows"),
        F.count("race_date").alias("dated_race_rows"),
        month_start(F.min("race_date")).alias("m"),
    )
    pair_stats = lookup(_results_per_pair(inputs.results), race_counts, "race_id")
    return (
        lookup(
            pair_stats, _listings_per_constructor(inputs.constructors), "constructor_id"
        )
        .fillna(0, ["race_rows", "dated_race_rows", "constructor_rows"])
        .selectExpr(
            "*",
            "greatest(race_rows, 1) * greatest(constructor_rows, 1) AS copies",
            "result_rows * copies AS bronze_rows",
            "result_rows * dated_race_rows * greatest(constructor_rows, 1) AS dated_rows",
        )
    )


def find_duplicate_pairs(inputs: Inputs) -> DataFrame:
    """Find pairs that are duplicated in bronze, with their row counts in each input."""
    count_cols = ["bronze_rows", "result_rows", "race_rows", "constructor_rows"]
    return (
        build_pair_counts(inputs)
        .filter("bronze_rows > 1")
        .select(*PAIR_KEY, *count_cols, "min_points", "max_points")
    )


def profile_bronze(inputs: Inputs) -> DataFrame:
    """Count the rows, distinct pairs, missing points and missing dates in bronze."""
    return build_pair_counts(inputs).agg(
        sum_or_zero("bronze_rows").alias("n_rows"),
        F.count("*").alias("n_pairs"),
        sum_or_zero(F.expr("(result_rows - readable_rows) * copies")).alias(
            "missing_points"
        ),
        sum_or_zero(F.expr("bronze_rows - dated_rows")).alias("missing_dates"),
    )


def profile_cleaning(inputs: Inputs) -> DataFrame:
    """Count quarantined, dropped and retained bronze rows, and the remaining issues in silver."""
    is_retained = F.col("m").isNotNull()
    return (
        build_pair_counts(inputs)
        .withColumnRenamed("max_points", "points")
        .agg(
            sum_or_zero("bronze_rows").alias("bronze_rows"),
            sum_or_zero(F.expr("bronze_rows - dated_rows")).alias("quarantined"),
            sum_or_zero(F.when(is_retained, F.col("dated_rows") - 1)).alias("dropped"),
            F.count_if(is_retained).alias("n_rows"),
            *value_issue_aggs(is_retained),
            *month_range_aggs(),
        )
    )


def reconcile(inputs: Inputs, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and points across bronze, silver and gold.

    Dropped and negative points are derived from `inputs` alone, while `silver` and `gold` are
    measured directly, so an error in either layer shows up as a mismatch in the totals.

    A rescheduled race has calendar rows in several months. Its bronze rows count in each, but its
    pairs are retained only in the earliest.
    """
    race_months = (
        inputs.calendar.groupBy("race_id", month_start(F.col("race_date")).alias("m"))
        .agg(F.count("race_date").alias("race_rows"))
        .filter("race_rows > 0")
        .withColumn(
            "kept", F.col("m") == F.min("m").over(Window.partitionBy("race_id"))
        )
    )
    pair_stats = lookup(
        _results_per_pair(inputs.results), race_months, "race_id", "inner"
    )
    fan_out = F.expr("race_rows * coalesce(constructor_rows, 1)")
    retained_points = F.when(F.col("kept"), F.col("max_points"))
    bronze_points = F.col("sum_points") * fan_out
    pair_stats = lookup(
        pair_stats, _listings_per_constructor(inputs.constructors), "constructor_id"
    )
    expected_df = pair_stats.select(
        "m",
        (F.col("result_rows") * fan_out).alias("bronze_rows"),
        bronze_points.alias("bronze_points"),
        (bronze_points - F.zeroifnull(retained_points)).alias("dropped_points"),
        F.least(retained_points, F.lit(0)).alias("negative_points"),
    )
    actual_df = silver.selectExpr("m", "1 AS silver_rows").unionByName(
        gold.selectExpr("m", "1 AS gold_rows", "points_m AS gold_points"),
        allowMissingColumns=True,
    )
    metric_cols = [f"{layer}_rows" for layer in ("bronze", "silver", "gold")]
    metric_cols += [
        f"{category}_points" for category in ("bronze", "dropped", "negative", "gold")
    ]
    combined_df = expected_df.unionByName(actual_df, allowMissingColumns=True)
    return combined_df.groupBy("m").agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )


def run_stage_checks(
    stage: str, input_df: DataFrame, output_df: DataFrame
) -> DataFrame:
    """Run the standard checks on a stage's output, deriving `m` from `race_date` if absent."""
    standard_checks = [
        checks.row_count(input_df),
        unique_pair(),
        checks.month_start_check(),
        checks.temporal_types(output_df),
        checks.non_empty(),
    ]
    output_with_month = output_df if "m" in output_df.columns else with_month(output_df)
    return checks.run_checks(output_with_month, standard_checks).select(
        F.lit(stage).alias("stage"), "*"
    )


def run_refresh_checks(inputs: Inputs) -> DataFrame:
    """Run the standard checks on each stage of a lenient refresh, up to silver."""
    bronze = materialize(to_bronze(inputs))
    month_layer = with_month(bronze).filter("m IS NOT NULL")
    stage_reports = [
        run_stage_checks("bronze", inputs.results, bronze),
        run_stage_checks("month_layer", bronze, month_layer),
        run_stage_checks("silver", month_layer, to_silver(month_layer)),
    ]
    return reduce(DataFrame.unionByName, stage_reports)


@query
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs that violate bronze's uniqueness constraint and which input duplicates them."""
    return find_duplicate_pairs(InputTables(spark, data_dir))


@query
def check_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each check on the bronze, month and silver stages."""
    return run_refresh_checks(InputTables(spark, data_dir))


@query
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct pairs, missing points and missing dates in bronze."""
    return profile_bronze(InputTables(spark, data_dir))


@query
def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning quarantines, drops and retains, and silver's missing values."""
    return profile_cleaning(InputTables(spark, data_dir))


@query
def gold_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rows, keys and months of main and archive gold, showing ids split by name."""
    tables = InputTables(spark, data_dir)
    archive_silver = to_silver(tables.archive, keep_undated=True)
    gold_tables = {
        "main": History(tables).totals,
        "archive": sum_by_month(archive_silver, "constructor_id", "constructor_name"),
    }
    profiles = [
        profile_gold(gold).select(F.lit(name).alias("gold_table"), "*")
        for name, gold in gold_tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


@query
def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly points from bronze to gold as dropped, negative or counted."""
    tables = InputTables(spark, data_dir)
    silver = materialize_parquet(to_silver(to_bronze(tables)))
    return reconcile(tables, silver, to_gold(silver))
