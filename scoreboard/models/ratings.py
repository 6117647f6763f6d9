"""Constructor ratings from head-to-head results: Bradley-Terry, PageRank and Elo."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.models.encounters import compute_head_to_head_stats
from scoreboard.models.fields import Fields
from scoreboard.operators.fixed_point import solve_fixed_point
from scoreboard.plans.history import History
from scoreboard.session import new_scratch_path, materialize_parquet
from scoreboard.sources import files

ELO_START = 1500.0
# A 400-point rating difference corresponds to 10:1 odds.
_ELO_PER_LOG_ODDS = 400 / math.log(10)
_SEASON_RATINGS_SCHEMA = (
    "constructor_id bigint, season int, n_meetings bigint, "
    "rating_before double, rating_after double, last_season int"
)

# Damp the update: a full step would oscillate for two teams that mostly race each other.
_STRENGTH_STEP = 0.85
_STRENGTH_MAX_EXTRAPOLATION = 4.0


def fit_strengths(
    scored_entries: DataFrame, tolerance: float = 0.008, max_passes: int = 300
) -> DataFrame:
    """Fit Bradley-Terry strengths until expected wins are within `tolerance` of observed wins.

    Each constructor gets a prior of one win and one loss against an opponent of strength 1, which
    fixes the scale and keeps undefeated teams' strengths finite. Each iteration updates the
    log-strength by the damped log-odds difference between the observed and expected win rates.
    """
    entry_stats = materialize_parquet(
        compute_head_to_head_stats(scored_entries)
        .filter("n_meetings > 0")
        .drop("n_defeats")
    )
    initial_state = materialize_parquet(
        entry_stats.groupBy("constructor_id")
        .agg(F.sum("n_meetings").alias("n_meetings"), F.sum("wins").alias("wins"))
        .selectExpr(
            "*", "ln((wins + 1) / (n_meetings - wins + 1)) AS odds", "odds AS value"
        )
    )

    def compute_expected_wins(state: DataFrame) -> DataFrame:
        partial_sums = race_blocks.expected_wins(
            state.selectExpr("constructor_id", "value AS rating")
        )
        return partial_sums.selectExpr("constructor_id", "expected AS amount")

    expected_sql = "(amount + 2 / (1 + exp(-value)))"
    # Clamp because floating-point error can push expected wins slightly out of range.
    expected_log_odds_sql = f"ln(greatest({expected_sql}, 1e-9) / greatest(n_meetings + 2 - {expected_sql}, 1e-9))"
    with Fields.of(entry_stats).pinned() as race_blocks:
        return solve_fixed_point(
            initial_state,
            "constructor_id",
            compute_expected_wins,
            update=f"value + {_STRENGTH_STEP}D * (odds - {expected_log_odds_sql})",
            error=f"abs({expected_sql} / (wins + 1) - 1)",
            tolerance=tolerance,
            max_passes=max_passes,
            max_leap=_STRENGTH_MAX_EXTRAPOLATION,
        ).selectExpr("constructor_id", "n_meetings", "wins", "exp(value) AS strength")


def fit_dominance(
    scored_entries: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.0009,
    max_passes: int = 300,
) -> DataFrame:
    """Compute PageRank on the loser-to-winner graph, to a relative `tolerance` on every value.

    Solves value = 1 + damping * incoming credit, where undefeated teams (dangling nodes) contribute
    nothing. Normalized to sum to 1, this equals PageRank with dangling mass spread uniformly. If
    no residual exceeds e, the relative error of each value and of their sum is at most e, which
    gives the stopping criterion.
    """
    entry_stats = materialize_parquet(
        compute_head_to_head_stats(scored_entries).drop("wins")
    )
    defeats = entry_stats.groupBy("constructor_id").agg(
        F.sum("n_defeats").alias("n_defeats")
    )
    initial_state = materialize_parquet(defeats.withColumn("value", F.lit(1.0)))

    def compute_contributions(state: DataFrame) -> DataFrame:
        credits = state.selectExpr(
            "constructor_id", "try_divide(value, n_defeats) AS credit"
        )
        return race_blocks.credit_received(credits)

    update_sql = f"1 + {damping}D * amount"
    with Fields.of(entry_stats).pinned() as race_blocks:
        converged = solve_fixed_point(
            initial_state,
            "constructor_id",
            compute_contributions,
            update=update_sql,
            error=f"abs({update_sql} - value)",
            tolerance=tolerance / 2,
            max_passes=max_passes,
        )
    normalized_rank = F.col("value") / converged.agg(F.sum("value")).scalar()
    return converged.select(
        "constructor_id", "n_defeats", normalized_rank.alias("dominance")
    )


def rate_seasons(scored_entries: DataFrame, k_factor: float = 200.0) -> DataFrame:
    """Compute Elo ratings, updated each season by `k_factor` * (actual - expected win rate).

    Each season reads only its own entries and writes one partition. That partition holds the teams
    that raced, and carries forward inactive teams' ratings only if they race in a later season.
    """
    spark = scored_entries.sparkSession
    scratch_dir = new_scratch_path(scored_entries.sparkSession)
    entry_stats = compute_head_to_head_stats(
        scored_entries.withColumn("season", F.year("m")), "season"
    )
    entry_stats = materialize_parquet(
        entry_stats.filter("n_meetings > 0").drop("n_defeats")
    )
    race_blocks = Fields.of(entry_stats)
    season_stats = (
        entry_stats.groupBy("constructor_id", "season")
        .agg(F.sum("n_meetings").alias("n_meetings"), F.sum("wins").alias("wins"))
        .withColumn(
            "last_season", F.max("season").over(Window.partitionBy("constructor_id"))
        )
    )
    files.write_partitioned(season_stats, f"{scratch_dir}/records", "season")
    season_stats = files.read_parquet(
        spark, f"{scratch_dir}/records", schema=season_stats.schema
    )
    log_odds_sql = f"(rating_after - {ELO_START}D) / {_ELO_PER_LOG_ODDS!r}D AS rating"
    prior_rating_sql = f"coalesce(max(rating_after), {ELO_START}D)"
    residual_sql = "coalesce((sum(wins) - sum(expected)) / sum(n_meetings), 0)"
    agg_exprs = [
        F.expr("sum(n_meetings) AS n_meetings"),
        F.expr(f"{prior_rating_sql} AS rating_before"),
        F.expr(f"{prior_rating_sql} + {k_factor}D * {residual_sql} AS rating_after"),
        F.expr("max(last_season) AS last_season"),
    ]

    elo_ratings = files.empty_dataframe(spark, _SEASON_RATINGS_SCHEMA)
    seasons = sorted(
        season for (season,) in season_stats.select("season").distinct().collect()
    )
    for season in seasons:
        carried_forward = elo_ratings.filter(f"last_season >= {season}")
        log_odds_ratings = carried_forward.selectExpr("constructor_id", log_odds_sql)
        combined = (
            race_blocks.in_season(season)
            .expected_wins(log_odds_ratings)
            .unionByName(
                season_stats.filter(f"season = {season}"), allowMissingColumns=True
            )
            .unionByName(carried_forward.drop("n_meetings"), allowMissingColumns=True)
        )
        updated = combined.groupBy("constructor_id").agg(*agg_exprs)
        elo_ratings = files.write_parquet(
            updated, f"{scratch_dir}/ratings/season={season}"
        )
    if seasons:
        elo_ratings = files.read_parquet(
            spark, f"{scratch_dir}/ratings", schema=_SEASON_RATINGS_SCHEMA
        )
    return elo_ratings.filter("n_meetings > 0").select(
        "constructor_id", "season", "n_meetings", "rating_before", "rating_after"
    )


@query
def strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all constructors on a common strength scale, adjusted for opponent strength."""
    return fit_strengths(History.load(spark, data_dir).scored_entries)


@query
def dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score constructors by PageRank, so that wins over strong opponents count for more."""
    return fit_dominance(History.load(spark, data_dir).scored_entries)


@query
def season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's Elo rating before and after every season it faced opponents."""
    return rate_seasons(History.load(spark, data_dir).scored_entries)
