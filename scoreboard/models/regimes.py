"""Change-point detection for constructor form and for the points scale."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.operators.joins import lookup
from scoreboard.operators.ordered import row_number, scan
from scoreboard.operators.quantiles import histogram, quantile, quantiles
from scoreboard.operators.segments import with_segments
from scoreboard.plans.history import History
from scoreboard.plans.layers import sum_by_month
from scoreboard.plans.leaderboards import leaderboard_order
from scoreboard.session import materialize
from scoreboard.sources.warehouse import MONTH_KEY

# Standard deviations of a season's log median race total under a constant scale: a per-season term
# for varying line-ups, and a sampling term that matters more when there are few races.
_SEASON_NOISE = 0.03
_RACE_NOISE = 0.3
# Fraction of races with a digit error or missing results, and the resulting shift in log total.
_OUTLIER_RATE = 0.02
_OUTLIER_SIZE = 3.0


def detect_stable_periods(scored_totals: DataFrame) -> DataFrame:
    """Segment each constructor's monthly totals where the mean shifts beyond its noise level."""
    variance = F.var_pop("points_m").over(Window.partitionBy("constructor_id"))
    weighted = scored_totals.withColumn(
        "weight", F.coalesce(F.try_divide(F.lit(1), variance), F.lit(1))
    )
    return (
        with_segments(weighted, ["constructor_id"], "m", "points_m", "weight")
        .groupBy("constructor_id", "segment_no")
        .agg(
            F.min("m").alias("first_m"),
            F.max("m").alias("last_m"),
            F.count("*").alias("n_months"),
            F.avg("points_m").alias("mean_points"),
        )
    )


def detect_season_eras(scores: DataFrame) -> DataFrame:
    """Return one row per season with its scoring era and that era's scale.

    The scale is the total points awarded in a typical race, using medians for robustness to digit
    errors and missing results. `scale_factor` converts an era's points to the latest era's scale.
    """
    races = scores.groupBy(F.year("m").alias("season"), "race_id").agg(
        F.sum("points").alias("awarded")
    )
    # Outliers determine the median only if they make up half the races, so this decays quickly.
    outlier_variance = _OUTLIER_SIZE**2 * _OUTLIER_RATE ** ((F.col("n_races") - 1) / 2)
    weight = 1 / (
        _SEASON_NOISE**2 + _RACE_NOISE**2 / F.col("n_races") + outlier_variance
    )
    seasons = (
        histogram(races.filter("awarded > 0"), ["season"], "awarded")
        .groupBy("season")
        .agg(
            quantile("awarded", 0.5).alias("typical"), F.sum("n_equal").alias("n_races")
        )
        .withColumns({"level": F.log("typical"), "weight": weight})
    )
    # From here on there is one row per season, so the windows are small.
    era_window = Window.partitionBy("segment_no")
    latest_scale = F.first("era_race_points").over(Window.orderBy(F.desc("season")))
    return (
        with_segments(seasons, [], "season", "level", "weight", price=3.0)
        .select(
            "season",
            F.col("segment_no").alias("era_no"),
            F.min("season").over(era_window).alias("era_first_season"),
            F.max("season").over(era_window).alias("era_last_season"),
            F.median("typical").over(era_window).alias("era_race_points"),
        )
        .withColumn("scale_factor", latest_scale / F.col("era_race_points"))
    )


def rescale_totals(scores: DataFrame) -> DataFrame:
    """Return each monthly total with its era and its value on the latest era's scale."""
    eras = detect_season_eras(scores)
    totals = sum_by_month(scores, "constructor_id").withColumn("season", F.year("m"))
    # A season without an era awarded no points, so its totals need no rescaling.
    rescaled_sql = "points_m * coalesce(scale_factor, 1) AS restated_points_m"
    return lookup(totals, eras, "season").selectExpr(
        *MONTH_KEY, "points_m", *eras.columns[1:], rescaled_sql
    )


def infer_points_tables(scores: DataFrame) -> DataFrame:
    """Compute the median points for each finishing position in each era."""
    eras = materialize(detect_season_eras(scores))
    scored = scores.filter("points IS NOT NULL")
    ranked = scan(scored, ["race_id"], leaderboard_order("points"), place=row_number())
    with_era = lookup(ranked.withColumn("season", F.year("m")), eras, "season", "inner")
    group_cols = ["era_no", "era_first_season", "era_last_season", "place"]
    return quantiles(with_era, group_cols, "points", typical_points=0.5)


@query
def form_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each constructor's history into periods of stable form."""
    return detect_stable_periods(History.load(spark, data_dir).scored_totals)


@query
def scoring_era_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with their detected scoring era, rescaled to the latest era."""
    return rescale_totals(History.load(spark, data_dir).scores)


@query
def era_points_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each scoring era's points table from the results."""
    return infer_points_tables(materialize(History.load(spark, data_dir).scores))
