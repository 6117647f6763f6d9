"""Jobs that build each warehouse layer from the previous one.

Each job writes to a staging location and validates the data there, so any failure leaves the
published layer unchanged. A non-empty layer is never overwritten with an empty one. Lenient mode
quarantines invalid rows; strict mode fails on them before writing anything.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.errors import EmptyOverwriteError
from scoreboard.operators import checks
from scoreboard.operators.balanced import key_bucket
from scoreboard.plans import layers
from scoreboard.plans.history import History
from scoreboard.quality.profiles import (
    Report,
    observe_counts,
    profile_gold,
    issue_conditions,
    missing_value_aggs,
    month_range_aggs,
    collect_report,
    row_count_agg,
)
from scoreboard.sources.inputs import Inputs, InputTables
from scoreboard.sources.table import Table
from scoreboard.sources.warehouse import BRONZE, PAIR_KEY, Warehouse

log = logging.getLogger(__name__)


def run_bronze(inputs: Inputs, warehouse: Warehouse, *, strict: bool = False) -> Report:
    """Join the inputs into bronze. Strict mode fails on unparseable dates or duplicate keys."""
    bronze = layers.to_bronze(inputs)
    if strict:
        checks.require("calendar", inputs.calendar, [layers.parseable_dates_check()])
        checks.require("bronze", bronze, [layers.unique_pair()])
    with warehouse.bronze.replacing(bronze) as staged_df:
        counters = _validate_and_profile(
            warehouse.bronze, staged_df, [], missing_value_aggs()
        )
    return _log_counters("bronze", counters)


def run_month_layer(
    warehouse: Warehouse,
    *,
    strict: bool = False,
    zone: str | None = None,
    bronze: DataFrame | None = None,
) -> Report:
    """Build the month layer by adding a month column to `bronze` (default: the stored table).

    Timezone-aware timestamps are converted to `zone`. Strict mode fails on undated rows or
    duplicate (race, constructor) keys.
    """
    bronze_with_month = layers.with_month(
        warehouse.bronze.read() if bronze is None else bronze, zone
    )
    if strict:
        checks.require(
            "month_layer",
            bronze_with_month,
            [checks.month_start_check(), layers.unique_pair()],
        )
    is_undated = F.col("race_date").isNull()
    observed_df, get_counts = observe_counts(bronze_with_month, undated=is_undated)
    with warehouse.month_layer.replacing(observed_df.filter(~is_undated)) as staged_df:
        n_read, n_undated = get_counts().values()
        quality_checks = [
            checks.row_count(n_read - n_undated),
            checks.month_start_check(),
        ]
        counters = _validate_and_profile(
            warehouse.month_layer, staged_df, quality_checks, month_range_aggs()
        )
        warehouse.quarantine(
            "month_layer",
            bronze_with_month.filter(is_undated & (n_undated > 0)).drop("m"),
        )
    return _log_counters("month_layer", {**counters, "quarantined": n_undated})


def get_silver_source(warehouse: Warehouse) -> Table:
    """Return the month layer if it exists, otherwise bronze."""
    return warehouse.month_layer if warehouse.month_layer.exists() else warehouse.bronze


def run_silver(
    warehouse: Warehouse, *, strict: bool = False, zone: str | None = None
) -> Report:
    """Validate the stored results and deduplicate them to one row per race and constructor."""
    source = get_silver_source(warehouse)
    counters = _write_silver(
        layers.validate_results(source.read(), zone=zone), warehouse, strict
    )
    return _log_counters("silver", {"source": source.spec.name, **counters})


def run_gold(warehouse: Warehouse, *, view: str = "silver") -> Report:
    """Aggregate stored silver by month, and register silver as a temp view named `view`."""
    silver = warehouse.silver.read()
    silver.createOrReplaceTempView(view)
    return _log_counters("gold", _write_gold(layers.to_gold(silver), warehouse))


def run_archive_silver(
    archive: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> Report:
    """Clean pre-joined archive results, trusting the month assigned by the source."""
    checks.require_columns("archive", archive, BRONZE.columns)
    counters = _write_silver(
        layers.validate_results(archive, keep_undated=True), warehouse.archive, strict
    )
    return _log_counters("archive silver", counters)


def run_archive_gold(warehouse: Warehouse) -> Report:
    """Aggregate archive silver by month. IDs with multiple names are reported, not rejected."""
    gold = layers.to_gold(warehouse.archive.silver.read(), many_names=True)
    return _log_counters("archive gold", _write_gold(gold, warehouse.archive))


def _write_silver(
    validated_df: DataFrame, warehouse: Warehouse, strict: bool
) -> Report:
    is_invalid = F.col("reason").isNotNull()
    if strict:
        checks.require(
            "silver", validated_df, [checks.row_check("usable_row", is_invalid)]
        )
    # In one pass, count the invalid rows (null bucket) and get the bucket counts used to size tasks.
    bucket_counts = dict(
        validated_df.groupBy(F.when(~is_invalid, key_bucket(PAIR_KEY)))
        .count()
        .collect()
    )
    n_invalid = bucket_counts.pop(None, 0)
    n_valid = sum(bucket_counts.values())
    deduped_df = layers.deduplicate_results(
        layers.filter_valid_rows(validated_df), stored=True, counts=bucket_counts
    )
    deduped_df, get_issue_counts = observe_counts(deduped_df, **issue_conditions())

    def check_unique_keys(df: DataFrame) -> Report:
        checks.require("silver", df, [layers.unique_pair()])
        # Spark prunes a stage that turns out to be empty, along with its observed metrics.
        return (
            get_issue_counts()
            if n_valid
            else dict.fromkeys(["n_rows", *issue_conditions()], 0)
        )

    with warehouse.silver.replacing(
        layers.nullify_negative_points(deduped_df)
    ) as staged_df:
        quality_checks = [checks.month_start_check()]
        counters = _validate_and_profile(
            warehouse.silver,
            staged_df,
            quality_checks,
            month_range_aggs(),
            during=check_unique_keys,
        )
        warehouse.quarantine(
            "silver", validated_df.filter(is_invalid & (n_invalid > 0))
        )
    return {
        **counters,
        "quarantined": n_invalid,
        "dropped": n_valid - counters["n_rows"],
    }


def _write_gold(gold: DataFrame, warehouse: Warehouse) -> Report:
    def collect_profile(df: DataFrame) -> Report:
        return collect_report(profile_gold(df))

    with warehouse.gold.replacing(gold) as staged_df:
        return _validate_and_profile(
            warehouse.gold,
            staged_df,
            [checks.month_start_check()],
            [],
            during=collect_profile,
        )


def _validate_and_profile(
    table: Table,
    staged_df: DataFrame,
    quality_checks: Sequence[checks.Check],
    metrics: Sequence[Column],
    during: Callable[[DataFrame], Report] | None = None,
) -> Report:
    """Run quality checks and compute metrics in one pass over the staged data for `table`."""
    quality_checks = [checks.temporal_types(staged_df), *quality_checks]
    metrics = [row_count_agg(), *metrics]
    counters = checks.require_and_measure(
        table.spec.name, staged_df, quality_checks, metrics, during
    )
    if not counters["n_rows"] and table.has_rows():
        raise EmptyOverwriteError(table.spec.name)
    return counters


def _log_counters(layer: str, counters: Report) -> Report:
    log.info("%s: %s", layer, counters)
    return counters


def _build_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze.replace(layers.to_bronze(InputTables(spark, data_dir)))
    return warehouse


@query
def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return bronze: every result with its race date and constructor name."""
    warehouse = Warehouse.scratch(spark)
    run_bronze(InputTables(spark, data_dir), warehouse)
    return warehouse.bronze.read()


@query
def build_month_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the month layer: the dated bronze rows, each with its month."""
    warehouse = _build_bronze_warehouse(spark, data_dir)
    run_month_layer(warehouse)
    return warehouse.month_layer.read()


@query
def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver: the best result for each constructor in each dated race."""
    warehouse = _build_bronze_warehouse(spark, data_dir)
    run_silver(warehouse)
    return warehouse.silver.read()


@query
def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return gold: each constructor's monthly points and month-over-month growth."""
    warehouse = Warehouse.scratch(spark)
    warehouse.silver.replace(History.load(spark, data_dir).silver)
    run_gold(warehouse)
    return warehouse.gold.read()


@query
def archive_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external archive results, cleaned and deduplicated by race and constructor."""
    warehouse = Warehouse.scratch(spark)
    run_archive_silver(InputTables(spark, data_dir).archive, warehouse)
    return warehouse.archive.silver.read()


@query
def archive_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external archives' monthly totals and growth, with one row per name variant."""
    warehouse = Warehouse.scratch(spark)
    archive = InputTables(spark, data_dir).archive
    warehouse.archive.silver.replace(layers.to_silver(archive, keep_undated=True))
    run_archive_gold(warehouse)
    return warehouse.archive.gold.read()
