"""Population statistics: points distribution, nationality rollups and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.text import normalize_text, null_if_missing
from scoreboard.operators.joins import lookup
from scoreboard.operators.quantiles import histogram, quantile
from scoreboard.plans.history import History
from scoreboard.plans.leaderboards import DEFAULT_TOP_K
from scoreboard.sources.inputs import InputTables


def compute_points_distribution(scored_totals: DataFrame) -> DataFrame:
    """Compute each month's median, 90th percentile, top-ten share and Gini coefficient.

    In the Gini sum of pairwise differences, each total is added once per lower total and
    subtracted once per higher total, so the sum can be computed from ranks without a self-join.
    """
    n_above = F.expr("n_all - n_below - n_equal")
    weighted_points = F.expr("points_m * n_equal")
    n_in_top_ten = F.greatest(F.least("n_equal", DEFAULT_TOP_K - n_above), F.lit(0))
    n = F.sum("n_equal")
    total = F.sum(weighted_points)
    return (
        histogram(scored_totals, ["m"], "points_m")
        .groupBy("m")
        .agg(
            n.alias("n_constructors"),
            total.alias("total_points"),
            quantile("points_m", 0.5).alias("median_points"),
            quantile("points_m", 0.9).alias("p90_points"),
            F.try_divide(F.sum(F.col("points_m") * n_in_top_ten), total).alias(
                "top_ten_share"
            ),
            F.try_divide(
                F.sum(weighted_points * (F.col("n_below") - n_above)), n * total
            ).alias("gini"),
        )
    )


def aggregate_by_nationality_and_decade(
    entries: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Aggregate results, constructors and points by nationality and decade, with all subtotals."""
    nationalities = constructors.groupBy("constructor_id").agg(
        F.min(normalize_text(null_if_missing(F.col("nationality")))).alias(
            "nationality"
        )
    )
    # Pre-aggregate so the cube expands a few rows per constructor instead of every result.
    decade_totals = entries.groupBy(
        "constructor_id", F.expr("year(m) - year(m) % 10 AS decade")
    ).agg(F.count("*").alias("n_results"), F.sum("points").alias("points"))
    grain = F.lit(["detail", "nationality", "decade", "total"])[F.grouping_id()]
    return (
        lookup(decade_totals, nationalities, "constructor_id")
        .cube("nationality", "decade")
        .agg(
            grain.alias("grain"),
            F.sum("n_results").alias("n_results"),
            F.count_distinct("constructor_id").alias("n_constructors"),
            F.sum("points").alias("total_points"),
        )
        .select(
            "grain",
            "nationality",
            "decade",
            "n_results",
            "n_constructors",
            "total_points",
        )
    )


def compute_cohort_retention(totals: DataFrame) -> DataFrame:
    """Compute retention and points for each debut cohort by seasons since debut."""
    debut_season = F.min("season").over(Window.partitionBy("constructor_id"))
    # Every constructor is active in its debut season, so the maximum count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("debut_season"))
    return (
        totals.groupBy("constructor_id", F.year("m").alias("season"))
        .agg(F.sum("points_m").alias("points"))
        .withColumn("debut_season", debut_season)
        .groupBy("debut_season", F.expr("season - debut_season AS seasons_since"))
        .agg(F.count("*").alias("n_active"), F.sum("points").alias("total_points"))
        .select(
            "debut_season",
            "seasons_since",
            cohort_size.alias("cohort_size"),
            "n_active",
            (F.col("n_active") / cohort_size).alias("retention"),
            "total_points",
        )
    )


@query
def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of points across constructors for each month."""
    return compute_points_distribution(History.load(spark, data_dir).scored_totals)


@query
def nationality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points by constructor nationality and decade, with all subtotals."""
    tables = InputTables(spark, data_dir)
    constructors = tables.raw("constructors", "constructor_id", "nationality")
    return aggregate_by_nationality_and_decade(History(tables).entries, constructors)


@query
def debut_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and points per season for each debut cohort."""
    return compute_cohort_retention(History.load(spark, data_dir).team_totals)
