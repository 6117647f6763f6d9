"""Daily change data feed of the monthly totals and growth values affected by official corrections.

Instead of replaying the history one day at a time, results and constructor-month totals are
modeled as versions, each valid from its start day until the next version. Versions are evaluated
only on days when the month changed, or when a month its growth may depend on changed. The size of
every array and window here is bounded by the calendar.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.scores import growth
from scoreboard.operators.joins import (
    lookup,
    semi_join,
    split_by_bloom_filter,
    anti_join,
)
from scoreboard.plans import corrections
from scoreboard.plans.history import History
from scoreboard.plans.layers import constructor_month_window
from scoreboard.session import materialize, materialize_parquet
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.table import Table, TableSpec
from scoreboard.sources.warehouse import MONTH_KEY, PAIR_KEY, Warehouse

GOLD_CHANGES = TableSpec(
    "gold_changes",
    {
        "received_day": "date",
        "constructor_id": "bigint",
        "m": "date",
        "change_kind": "string",
        "old_points_m": "double",
        "new_points_m": "double",
        "old_growth": "double",
        "new_growth": "double",
    },
    order=("received_day", *MONTH_KEY),
    day="received_day",
)

_SEGMENT_KEY = ["constructor_id", "stretch"]
_TOLERANCE = 1e-9
# Sentinel that precedes every message, in days since the Unix epoch.
_BASELINE_DAY = -(10**8)


def gold_changes(scores: DataFrame, messages: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the day-over-day changes to gold from applying `messages` to the clean `scores`."""
    month_versions = _build_month_versions(
        scores, _get_daily_result_states(messages, dates)
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEY, "day").orderBy("m")
    previous_month = F.last(
        F.when(F.col("present"), F.struct("points")), ignorenulls=True
    ).over(segment_window.rowsBetween(Window.unboundedPreceding, -1))
    new_values = F.struct(
        "points", growth(F.col("points"), previous_month["points"]).alias("growth")
    )
    change_kind = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "insert")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "delete")
        .when(_has_changed("points") | _has_changed("growth"), "update")
    )
    return (
        _forward_fill_versions(
            _find_changed_segments(month_versions), [*_SEGMENT_KEY, "m"], _SEGMENT_KEY
        )
        .withColumn("new", F.when(F.col("present"), new_values))
        .filter("NOT leads_in")
        .withColumn(
            "old", F.lag("new").over(Window.partitionBy(*MONTH_KEY).orderBy("day"))
        )
        .withColumn("change_kind", change_kind)
        .filter(f"change_kind IS NOT NULL AND day > {_BASELINE_DAY}")
        .selectExpr(
            "date_from_unix_date(day) AS received_day",
            *MONTH_KEY,
            "change_kind",
            "old.points AS old_points_m",
            "new.points AS new_points_m",
            "old.growth AS old_growth",
            "new.growth AS new_growth",
        )
    )


def get_change_table(warehouse: Warehouse) -> Table:
    """Return the change feed table, which is sorted by received day."""
    return warehouse.table(GOLD_CHANGES)


def read_changes_after(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the changes needed to update a copy of gold as of `day`, skipping earlier files."""
    return get_change_table(warehouse).read().filter(F.col("received_day") > day)


def _get_daily_result_states(messages: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each result's end-of-day state for every `day` on which it received a decision."""
    decision = F.struct("issued_at", "update_id", "withdrawn", "points")
    day = F.unix_date(F.col("received_at").cast("date")).alias("day")
    latest_decision = F.max("last").over(Window.partitionBy(*PAIR_KEY).orderBy("day"))
    states = (
        corrections.decisions(messages, "received_at")
        .groupBy(*PAIR_KEY, day)
        .agg(F.max(decision).alias("last"))
        .select(*PAIR_KEY, "day", latest_decision.alias("state"))
        .selectExpr(*PAIR_KEY, "day", "NOT state.withdrawn AS present", "state.points")
    )
    return materialize(lookup(states, dates.select("race_id", "m"), "race_id", "inner"))


def _build_month_versions(scores: DataFrame, daily_states: DataFrame) -> DataFrame:
    """Build the corrected constructors' monthly totals: a baseline plus a version per update day."""
    constructor_scores = materialize_parquet(
        split_by_bloom_filter(scores, daily_states, ["constructor_id"])[0].select(
            *PAIR_KEY, "m", "points"
        )
    )
    candidates, unmatched = split_by_bloom_filter(
        constructor_scores, daily_states, PAIR_KEY
    )
    # Pre-aggregate uncorrected results into one row per constructor and month, with a null race_id.
    uncorrected = unmatched.union(anti_join(candidates, daily_states, PAIR_KEY))
    uncorrected_totals = uncorrected.groupBy(*MONTH_KEY).agg(
        F.sum("points").alias("points")
    )
    result_versions = (
        semi_join(candidates, daily_states, PAIR_KEY)
        .unionByName(uncorrected_totals, allowMissingColumns=True)
        .withColumns({"day": F.lit(_BASELINE_DAY), "present": F.lit(True)})
        .unionByName(daily_states)
    )
    return (
        _forward_fill_versions(result_versions, [*PAIR_KEY, "m"], MONTH_KEY)
        .groupBy(*MONTH_KEY, "day")
        .agg(F.bool_or("present").alias("present"), F.sum("points").alias("points"))
    )


def _find_changed_segments(month_versions: DataFrame) -> DataFrame:
    """Assign month versions to segments (`stretch`) and drop the segments with no changes.

    The growth calculation never looks back past a month that is present on every day. Such a month
    therefore ends a segment and is duplicated at the start of the next, flagged as `leads_in`.
    """
    running_window = constructor_month_window()
    month_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_baseline = F.col("day") == _BASELINE_DAY
    always_present = F.bool_and("present").over(month_window) & F.bool_or(
        is_baseline
    ).over(month_window)
    return (
        month_versions.withColumn("lasting", always_present)
        .withColumn(
            "n_lasting", F.count_if(F.col("lasting") & is_baseline).over(running_window)
        )
        .withColumn(
            "leads_in", F.expr("explode(IF(lasting, array(false, true), array(false)))")
        )
        .withColumn("stretch", F.expr("n_lasting - int(lasting AND NOT leads_in)"))
        .withColumn(
            "changes", F.bool_or(~is_baseline).over(Window.partitionBy(*_SEGMENT_KEY))
        )
        .filter("changes")
        .select(*month_versions.columns, "stretch", "leads_in")
    )


def _forward_fill_versions(
    versions: DataFrame, entity_key: Sequence[str], group_key: Sequence[str]
) -> DataFrame:
    """Forward-fill each entity's versions to every `day` on which its group has a new version."""
    versions = materialize(versions)
    change_days = versions.groupBy(*group_key).agg(F.collect_set("day").alias("days"))
    valid_until = F.lead("day").over(Window.partitionBy(*entity_key).orderBy("day"))
    valid_days_expr = (
        "explode(filter(days, d -> d >= day AND (until IS NULL OR d < until)))"
    )
    intervals = lookup(
        versions.withColumn("until", valid_until), change_days, group_key
    )
    return intervals.withColumn("day", F.expr(valid_days_expr)).drop("days", "until")


def _has_changed(field: str) -> Column:
    old = F.col("old")[field]
    new = F.col("new")[field]
    return (old.isNull() != new.isNull()) | (F.abs(new - old) > _TOLERANCE)


@query
def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert, update and delete that corrections made to gold, by received day."""
    tables = InputTables(spark, data_dir)
    history = History(tables)
    changes = gold_changes(history.scores, tables.messages, history.dates)
    return get_change_table(Warehouse.scratch(spark)).replace(changes)
