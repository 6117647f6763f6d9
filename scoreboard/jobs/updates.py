"""Incrementally update the silver and gold tables from the result feed.

There are two merge rules. A late result is an additional history row, so the highest score wins
regardless of arrival order. A correction is an official decision, so the last one issued wins, even
if it lowers or withdraws the result, and late results never override it. Both merges are
idempotent: rerun them to recover from an interruption.

Only the partitions affected by a message are read from silver. Gold reads also include the
partitions of adjacent rows. Results are located by race date, so changing a date in the calendar
requires a full refresh instead.
"""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.errors import InvalidArgument
from scoreboard.functions.dates import month_literal
from scoreboard.functions.scores import growth
from scoreboard.operators.joins import lookup, anti_join
from scoreboard.plans import corrections
from scoreboard.plans.history import Dimensions, History, max_points_per_pair
from scoreboard.plans.layers import constructor_month_window, sum_by_month, to_gold
from scoreboard.quality.profiles import Report, collect_report
from scoreboard.session import materialize, session_settings, key_shuffle_settings
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables, late_results
from scoreboard.sources.keyed_log import KeyedLog
from scoreboard.sources.table import DEFAULT_PERIOD, DELETED, TableSpec
from scoreboard.sources.warehouse import GOLD, MONTH_KEY, PAIR_KEY, Warehouse

log = logging.getLogger(__name__)

SCORE_HISTORY = "score_history"
# Index of every month in which a constructor has had a gold row. It is stored under the gold
# directory so that overwriting gold also drops the index.
_GOLD_MONTH_INDEX = f"{GOLD.name}/_months"

# The current decision for each result. It is retained after a row is withdrawn so that an older,
# late-arriving score cannot reinsert the row.
DECISIONS = TableSpec(
    "decisions",
    {
        "race_id": "bigint",
        "constructor_id": "bigint",
        "update_id": "bigint",
        "issued_at": "timestamp_ntz",
        "points": "double",
        "withdrawn": "boolean",
        "race_date": "timestamp_ntz",
        "m": "date",
        "constructor_name": "string",
    },
    key=PAIR_KEY,
)


def merge_results(
    late_df: DataFrame, dimensions: Dimensions, warehouse: Warehouse, delivery_id: str
) -> DataFrame:
    """Upsert late results into silver if they are new or exceed the stored points.

    Results with an official decision are skipped, and results of undated races are quarantined
    under `delivery_id`. Returns all dated results, even those that changed nothing, because an
    earlier attempt may have stopped before updating gold.
    """
    enriched_df = materialize(dimensions.describe(max_points_per_pair(late_df)))
    quarantine_dir = f"late_results/delivery={_encode_file_name(delivery_id)}"
    warehouse.quarantine(quarantine_dir, enriched_df.filter("m IS NULL"))
    dated_df = enriched_df.filter("m IS NOT NULL")

    silver = warehouse.revised_silver
    existing_df = silver.find(dated_df).select(
        *PAIR_KEY, F.struct("points", "outcome").alias("was")
    )
    uncorrected_df = anti_join(
        dated_df, warehouse.table(DECISIONS).find(dated_df), PAIR_KEY
    )
    changes_df = lookup(uncorrected_df, existing_df, PAIR_KEY).filter(
        "was IS NULL OR greatest(points, was.points) IS DISTINCT FROM was.points"
    )
    # The outcome is relative to the last full build, however the results are split into deliveries.
    outcome = F.expr(
        "IF(was IS NULL OR was.outcome = 'inserted', 'inserted', 'updated')"
    )
    silver.upsert(
        changes_df.withColumns(
            {"outcome": outcome, "update_id": F.lit(None).cast("long")}
        )
    )
    return dated_df


def correct_results(
    messages_df: DataFrame, dimensions: Dimensions, warehouse: Warehouse
) -> DataFrame:
    """Update silver with the latest decision for each result referenced in `messages_df`.

    Returns those decisions, including any that were already applied.
    """
    incoming_df = corrections.get_latest_decisions(corrections.decisions(messages_df))
    incoming_df = materialize(dimensions.describe(incoming_df).filter("m IS NOT NULL"))
    decisions_table = warehouse.table(DECISIONS)
    silver = warehouse.revised_silver

    previous_df = materialize(decisions_table.find(incoming_df))
    latest_df = decisions_table.upsert(
        corrections.get_latest_decisions(previous_df.unionByName(incoming_df))
    )

    # The decisions table is written first, so a result new to it cannot be corrected in silver yet.
    existing_df = silver.find(previous_df).select(
        *PAIR_KEY, F.struct("update_id").alias("was")
    )
    previous_state_df = lookup(
        previous_df.select(*PAIR_KEY, F.lit(True).alias("known")), existing_df, PAIR_KEY
    )
    pending_df = lookup(latest_df, previous_state_df, PAIR_KEY).filter(
        "IF(withdrawn, known IS NULL OR was IS NOT NULL, update_id IS DISTINCT FROM was.update_id)"
    )
    metadata_columns = {
        DELETED: F.col("withdrawn"),
        "outcome": F.lit(None).cast("string"),
    }
    silver.upsert(pending_df.withColumns(metadata_columns))
    return latest_df


def merge_gold_totals(
    warehouse: Warehouse, keys_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Upsert constructor-month totals into gold, recomputing growth for each row and the next.

    Keys in `keys_df` with no match in `totals_df` are deleted. Returns all rewritten rows.
    """
    upserts_df = totals_df.withColumn(DELETED, F.lit(False))
    revised_df = lookup(keys_df.select(*MONTH_KEY).distinct(), upserts_df, MONTH_KEY)
    revised_df = materialize(
        revised_df.fillna({DELETED: True}).withColumn("revised", F.lit(True))
    )

    adjacent_df = _read_adjacent_gold_rows(
        warehouse, revised_df.select(*MONTH_KEY)
    ).withColumns({DELETED: F.lit(False), "revised": F.lit(False)})

    # Wrap the total in a struct so that `ignorenulls` skips deleted rows but not null totals.
    previous_total = F.last(
        F.when(~F.col(DELETED), F.struct("points_m")), ignorenulls=True
    ).over(constructor_month_window().rowsBetween(Window.unboundedPreceding, -1))
    changes_df = (
        adjacent_df.unionByName(revised_df)
        .withColumns(
            {
                "mom_growth": growth(F.col("points_m"), previous_total["points_m"]),
                "follows_revised": F.lag("revised", default=False).over(
                    constructor_month_window()
                ),
            }
        )
        .filter("revised OR follows_revised")
    )
    return warehouse.gold.upsert(changes_df.select(*GOLD.columns, DELETED))


def get_gold_month_index(warehouse: Warehouse) -> KeyedLog:
    """Return the index of each constructor's months in gold, building it on first use.

    The index may contain stale entries for deleted months.
    """
    index = warehouse.log(
        _GOLD_MONTH_INDEX, "constructor_id bigint, m date", "constructor_id"
    )
    warehouse.gold.recover()
    if warehouse.gold.exists() and not index.exists():
        months_df = warehouse.gold.read_for_update().select(*MONTH_KEY)
        with session_settings(warehouse.spark, key_shuffle_settings(warehouse.spark)):
            index.append(months_df)
    return index


def _read_adjacent_gold_rows(warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
    """Read each key's previous and next gold rows, across any gap, excluding rows in `keys_df`."""
    index = get_gold_month_index(warehouse)
    if not index.exists():
        return files.empty_dataframe(warehouse.spark, GOLD.schema).drop("mom_growth")
    indexed_df = index.find(keys_df, repeats=True).withColumn("given", F.lit(False))
    # Deduplicate months, preferring the row from `keys_df`. The adjacency check reuses this sort.
    months_df = (
        indexed_df.unionByName(keys_df.withColumn("given", F.lit(True)))
        .withColumn(
            "next_m", F.lead("m").over(constructor_month_window().orderBy("m", "given"))
        )
        .filter("next_m IS DISTINCT FROM m")
        .drop("next_m")
    )
    is_adjacent = F.lag("given").over(constructor_month_window()) | F.lead(
        "given"
    ).over(constructor_month_window())
    while True:
        adjacent_keys_df = months_df.withColumn("adjacent", is_adjacent).filter(
            "adjacent AND NOT given"
        )
        adjacent_keys_df = _materialize_keys(adjacent_keys_df.select(*MONTH_KEY))
        adjacent_df = materialize(
            warehouse.gold.find(adjacent_keys_df).drop("mom_growth")
        )
        stale_keys_df = anti_join(adjacent_keys_df, adjacent_df, MONTH_KEY)
        if stale_keys_df.isEmpty():
            # Append last, because appending may compact the files that `months_df` reads.
            index.append(keys_df)
            return adjacent_df
        months_df = _materialize_keys(anti_join(months_df, stale_keys_df, MONTH_KEY))


def _materialize_keys(keys_df: DataFrame) -> DataFrame:
    with session_settings(
        keys_df.sparkSession, key_shuffle_settings(keys_df.sparkSession)
    ):
        return materialize(keys_df)


def recompute_gold_totals(warehouse: Warehouse, affected_df: DataFrame) -> DataFrame:
    """Recompute gold rows from silver for the constructor months in `affected_df`."""
    totals_df = (
        warehouse.silver.find(affected_df, MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            F.min("constructor_name").alias("constructor_name"),
            F.sum("points").alias("points_m"),
        )
    )
    return merge_gold_totals(warehouse, affected_df, totals_df)


def run_merge(
    late_df: DataFrame, dimensions: Dimensions, warehouse: Warehouse, delivery_id: str
) -> Report:
    """Merge a delivery of late results into the silver table built by an earlier refresh."""
    warehouse.silver.require()
    return {
        "dated_pairs": merge_results(
            late_df, dimensions, warehouse, delivery_id
        ).count()
    }


def run_corrections(
    messages_df: DataFrame, dimensions: Dimensions, warehouse: Warehouse
) -> Report:
    """Apply official corrections to the silver table built by an earlier refresh."""
    warehouse.silver.require()
    decisions_df = correct_results(messages_df, dimensions, warehouse)
    return collect_report(
        decisions_df.selectExpr(
            "count_if(NOT withdrawn) AS scores", "count_if(withdrawn) AS voids"
        )
    )


def run_delivery(
    late_df: DataFrame, dimensions: Dimensions, warehouse: Warehouse, delivery_id: str
) -> Report:
    """Apply a delivery of late results to silver and gold, skipping it if already applied."""
    warehouse.silver.require()
    warehouse.gold.require()
    # Store markers under the silver directory so that a rebuild clears them along with their data.
    marker_path = (
        f"{warehouse.silver.path}/_deliveries/{_encode_file_name(delivery_id)}.json"
    )
    if previous_metrics := files.read_json(warehouse.spark, marker_path):
        return {**previous_metrics, "replayed": True}
    affected_df = merge_results(late_df, dimensions, warehouse, delivery_id)
    metrics = {
        "delivery": delivery_id,
        **_count_changes(recompute_gold_totals(warehouse, affected_df)),
    }
    files.write_json(warehouse.spark, marker_path, metrics)
    log.info("delivery: %s", metrics)
    return {**metrics, "replayed": False}


def run_backfill(
    results_df: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    first: str,
    last: str,
) -> Report:
    """Rebuild the gold months `first` through `last` (inclusive) from `results_df`."""
    start = month_literal(first)
    end = month_literal(last)
    in_range = F.col("m").between(start, end)
    if first > last:
        raise InvalidArgument(f"the first month, {first}, lies after the last, {last}")
    warehouse.gold.require()
    dates_df = dimensions.dates.filter(in_range)
    # Filter out results from other months before deduplicating.
    deduplicated_df = max_points_per_pair(
        lookup(results_df, dates_df, "race_id", "inner"), "m"
    )
    totals_df = materialize(
        lookup(
            sum_by_month(deduplicated_df, "constructor_id"),
            dimensions.names,
            "constructor_id",
        )
    )
    months = F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    existing_df = warehouse.gold.read_for_update(
        warehouse.spark.range(1).select(months.alias("m"))
    )
    keys_df = (
        existing_df.filter(in_range)
        .select(*MONTH_KEY)
        .union(totals_df.select(*MONTH_KEY))
    )
    return _count_changes(merge_gold_totals(warehouse, keys_df, totals_df))


def write_score_history(messages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the score history table with every version of each result in the feed."""
    history_df = corrections.build_version_history(corrections.decisions(messages_df))
    return files.write_parquet(history_df, warehouse.path(SCORE_HISTORY))


def _encode_file_name(delivery_id: str) -> str:
    return quote(delivery_id, safe="")


def _count_changes(changes_df: DataFrame) -> Report:
    is_deleted = F.col(DELETED)
    return collect_report(
        changes_df.agg(
            F.count_if(~is_deleted).alias("gold_rows_written"),
            F.count_if(is_deleted).alias("gold_rows_removed"),
        )
    )


def _split_into_deliveries(messages_df: DataFrame) -> dict[str, DataFrame]:
    """Split the feed into two deliveries at the midpoint of its `received_at` range."""
    midpoint_df = messages_df.selectExpr(
        "min(received_at) + (max(received_at) - min(received_at)) / 2"
    )
    in_first_half = F.col("received_at") <= midpoint_df.scalar()
    return {
        "first_half": messages_df.filter(in_first_half),
        "second_half": messages_df.filter(~in_first_half),
    }


def open_for_updates(
    spark: SparkSession, data_dir: str
) -> tuple[InputTables, History, Warehouse]:
    """Return the input tables, their history, and an empty warehouse partitioned for updates."""
    tables = InputTables(spark, data_dir)
    return tables, History(tables), Warehouse.scratch(spark, DEFAULT_PERIOD)


@query
def merge_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after merging late results, with each row's merge outcome."""
    tables, history, warehouse = open_for_updates(spark, data_dir)
    warehouse.silver.replace(history.silver)
    run_merge(late_results(tables.messages), history.dimensions, warehouse, "feed")
    return (
        warehouse.revised_silver.read()
        .drop("update_id")
        .fillna({"outcome": "unchanged"})
    )


@query
def refresh_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after applying late results in two successive deliveries."""
    tables, history, warehouse = open_for_updates(spark, data_dir)
    warehouse.gold.replace(to_gold(warehouse.silver.replace(history.balanced().silver)))
    for delivery_id, messages_df in _split_into_deliveries(tables.messages).items():
        run_delivery(
            late_results(messages_df), history.dimensions, warehouse, delivery_id
        )
    return warehouse.gold.read()


@query
def backfill_months(
    spark: SparkSession, data_dir: str, first: str = "2024-01", last: str = "2024-12"
) -> DataFrame:
    """Return the gold table after backfilling a range of months to include late results."""
    tables, history, warehouse = open_for_updates(spark, data_dir)
    warehouse.gold.replace(history.gold)
    results_df = tables.results.unionByName(late_results(tables.messages))
    run_backfill(results_df, history.dimensions, warehouse, first, last)
    return warehouse.gold.read()


@query
def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table after official corrections, with each corrected row's `update_id`."""
    tables, history, warehouse = open_for_updates(spark, data_dir)
    warehouse.silver.replace(history.silver)
    run_corrections(tables.messages, history.dimensions, warehouse)
    return warehouse.revised_silver.read().drop("outcome")


@query
def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reported result, with its validity period."""
    return write_score_history(
        InputTables(spark, data_dir).messages, Warehouse.scratch(spark)
    )
