"""Sprint race analyses: points, retirements and lap times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.scores import null_safe_add, null_if_negative
from scoreboard.functions.text import as_number, parse_lap_time
from scoreboard.operators.joins import lookup
from scoreboard.operators.quantiles import histogram, quantile
from scoreboard.operators.ranking import keep_first_per_key
from scoreboard.plans.history import History
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.warehouse import MONTH_KEY, PAIR_KEY

_CONSTRUCTOR_SEASON_KEY = ("constructor_id", "season")


def build_sprint_entries(sprints: DataFrame, dates: DataFrame) -> DataFrame:
    """Deduplicate sprint results to the highest-scoring row per race and driver, and join dates.

    Rows without a constructor or a race date are dropped after deduplication.
    """
    valid_results = sprints.filter(
        "race_id IS NOT NULL AND driver_id IS NOT NULL"
    ).withColumn("points", as_number(sprints, "points"))
    deduplicated = keep_first_per_key(
        valid_results,
        ["race_id", "driver_id"],
        [F.desc_nulls_last("points"), "sprint_result_id"],
    )
    return lookup(
        deduplicated.filter("constructor_id IS NOT NULL"), dates, "race_id", "inner"
    )


def combine_race_and_sprint_totals(
    race_entries: DataFrame, sprint_entries: DataFrame
) -> DataFrame:
    """Combine each constructor's monthly race and sprint points and compute the sprint share."""
    races = race_entries.select(*MONTH_KEY, F.col("points").alias("race_points"))
    sprints = sprint_entries.select(
        *MONTH_KEY, null_if_negative(F.col("points")).alias("sprint_points")
    )
    return (
        races.unionByName(sprints, allowMissingColumns=True)
        .groupBy(*MONTH_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("race_points", "sprint_points")))
        .withColumn(
            "combined_points",
            null_safe_add(F.col("race_points"), F.col("sprint_points")),
        )
        .withColumn("sprint_share", F.try_divide("sprint_points", "combined_points"))
    )


def compute_reliability(sprint_entries: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute retirements, their top cause and mean places gained per constructor and season."""
    # Grid position 0 means a pit lane start, for which places gained is undefined.
    places_gained = F.expr("IF(grid > 0, CAST(grid AS bigint) - finish_position, NULL)")
    with_season = sprint_entries.withColumn("season", F.year("m"))
    status_stats = with_season.groupBy(*_CONSTRUCTOR_SEASON_KEY, "status_id").agg(
        F.count("*").alias("starts"),
        F.expr("count_if(finish_position IS NULL) AS retired"),
        F.sum(places_gained).alias("gained"),
        F.count(places_gained).alias("finishes"),
    )
    cause_sort_key = F.when(
        F.expr("retired > 0 AND status_id IS NOT NULL"),
        F.struct(-F.col("retired"), "status_id"),
    )
    season_stats = status_stats.groupBy(*_CONSTRUCTOR_SEASON_KEY).agg(
        F.sum("starts").alias("n_starts"),
        F.sum("retired").alias("n_retired"),
        F.min(cause_sort_key)["status_id"].alias("status_id"),
        F.try_divide(F.sum("gained"), F.sum("finishes")).alias("mean_places_gained"),
    )
    return lookup(
        season_stats, statuses.filter("status_id IS NOT NULL"), "status_id"
    ).selectExpr(
        *_CONSTRUCTOR_SEASON_KEY,
        "n_starts",
        "n_retired",
        "n_retired / n_starts AS retirement_rate",
        "status_text AS top_cause",
        "mean_places_gained",
    )


def compute_relative_pace(sprints: DataFrame, dates: DataFrame) -> DataFrame:
    """Summarize each constructor's best laps relative to each sprint's fastest lap, per season."""
    constructor_laps = (
        sprints.filter("constructor_id IS NOT NULL")
        .withColumn(
            "lap_ms", F.nullif(parse_lap_time(F.col("fastest_lap_time")), F.lit(0))
        )
        .groupBy(*PAIR_KEY)
        .agg(F.min("lap_ms").alias("lap_ms"))
        .filter("lap_ms IS NOT NULL")
    )
    fastest_laps = constructor_laps.groupBy("race_id").agg(
        F.min("lap_ms").alias("fastest_ms")
    )
    races = fastest_laps.join(
        dates.select("race_id", F.year("m").alias("season")), "race_id"
    )
    ratios = lookup(constructor_laps, races, "race_id", "inner").selectExpr(
        "*", "lap_ms / fastest_ms AS ratio"
    )
    return (
        histogram(
            ratios, _CONSTRUCTOR_SEASON_KEY, "ratio", F.min("lap_ms").alias("lap_ms")
        )
        .groupBy(*_CONSTRUCTOR_SEASON_KEY)
        .agg(
            F.sum("n_equal").alias("n_races"),
            F.expr("sum(IF(ratio = 1, n_equal, 0)) AS n_fastest"),
            quantile("ratio", 0.5).alias("median_ratio"),
            F.min("lap_ms").alias("best_lap_ms"),
        )
    )


@query
def sprint_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sprint points by constructor and combine them with monthly race totals."""
    tables = InputTables(spark, data_dir)
    history = History(tables)
    sprint_entries = build_sprint_entries(tables.raw("sprint_results"), history.dates)
    return combine_race_and_sprint_totals(history.entries, sprint_entries)


@query
def sprint_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sprint retirements, their top cause and places gained per constructor and season."""
    tables = InputTables(spark, data_dir)
    sprint_entries = build_sprint_entries(
        tables.raw("sprint_results"), History(tables).dates
    )
    return compute_reliability(
        sprint_entries, tables.raw("finish_statuses", "status_id", "status_text")
    )


@query
def sprint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each constructor's best sprint laps with the fastest lap of each race, per season."""
    tables = InputTables(spark, data_dir)
    return compute_relative_pace(tables.raw("sprint_results"), History(tables).dates)
