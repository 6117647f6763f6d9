"""Race-level analyses: points shares, wins, streaks, head-to-head records and outliers.

Results may be heavily skewed by race or constructor, so per-race metrics are aggregated and
joined back instead of computed with window functions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.text import null_if_missing
from scoreboard.operators.joins import lookup
from scoreboard.operators.meetings import pair_race_entries, with_field_size
from scoreboard.operators.ordered import row_number, scan, sum_before
from scoreboard.operators.quantiles import quantiles
from scoreboard.operators.ranking import top_k
from scoreboard.plans.history import History
from scoreboard.session import materialize, materialize_parquet
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.warehouse import MONTH_KEY, PAIR_KEY


def with_win_flag(entries: DataFrame) -> DataFrame:
    """Add `won`, which is true when the entry's points are positive and equal the race maximum."""
    max_points = entries.groupBy("race_id").agg(F.max("points").alias("race_best"))
    is_winner = F.expr("coalesce(points > 0 AND points = race_best, false)")
    return (
        lookup(entries, max_points, "race_id")
        .withColumn("won", is_winner)
        .drop("race_best")
    )


def with_points_share(scored_entries: DataFrame) -> DataFrame:
    """Add each entry's `share` of its race's points, excluding races that awarded no points."""
    race_totals = scored_entries.groupBy("race_id").agg(
        F.sum("points").alias("race_points")
    )
    return (
        lookup(
            scored_entries, race_totals.filter("race_points > 0"), "race_id", "inner"
        )
        .withColumn("share", F.expr("points / race_points"))
        .drop("race_points")
    )


def get_race_circuits(races: DataFrame) -> DataFrame:
    """Return the lowest circuit id for each race, ignoring rows with a null race or circuit id."""
    valid_races = races.filter("race_id IS NOT NULL AND circuit_id IS NOT NULL")
    return valid_races.groupBy("race_id").agg(F.min("circuit_id").alias("circuit_id"))


def compute_monthly_shares(scored_entries: DataFrame) -> DataFrame:
    """Compute each constructor's monthly points shares, independent of the points scale."""
    return (
        with_points_share(scored_entries)
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("n_races"),
            F.sum("share").alias("share_m"),
            F.avg("share").alias("mean_share"),
        )
    )


def find_high_outliers(scores: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return scores above Q3 + `iqr_multiplier` * IQR of their season's positive scores."""
    positive_scores = scores.filter("points > 0").select(
        *PAIR_KEY, F.year("m").alias("season"), "points"
    )
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    season_fences = quantiles(
        positive_scores, ["season"], "points", q1=0.25, q3=0.75
    ).select("season", upper_fence.alias("upper_fence"))
    return lookup(positive_scores, season_fences, "season").filter(
        "points > upper_fence"
    )


def find_longest_streaks(entries: DataFrame) -> DataFrame:
    """Count each constructor's streaks of consecutive scoring races and return the longest."""
    has_points = F.expr("coalesce(points > 0, false)")
    # Gaps and islands: races in a streak have the same number of preceding non-scoring races.
    numbered = scan(
        entries.select(*PAIR_KEY, "race_date", "points"),
        ["constructor_id"],
        ["race_date", "race_id"],
        race_no=row_number(),
        blanks=sum_before((~has_points).cast("int")),
    )
    streaks = (
        numbered.filter(has_points)
        .groupBy("constructor_id", "blanks")
        .agg(
            F.count("*").alias("n_races"),
            F.sum("points").alias("streak_points"),
            F.min_by("race_id", "race_no").alias("first_race_id"),
            F.max_by("race_id", "race_no").alias("last_race_id"),
        )
    )
    longest_streak = F.max_by(
        F.struct("n_races", "streak_points", "first_race_id", "last_race_id"),
        F.struct("n_races", -F.col("blanks")),
    )
    return (
        streaks.groupBy("constructor_id")
        .agg(F.count("*").alias("n_streaks"), longest_streak.alias("longest"))
        .select("constructor_id", "n_streaks", "longest.*")
    )


def compute_head_to_head(scored_entries: DataFrame) -> DataFrame:
    """Compute the head-to-head record for every pair of constructors that share a race."""
    return _aggregate_matchups(
        pair_race_entries(materialize_parquet(with_field_size(scored_entries)))
    )


def compute_head_to_head_for_constructor(
    scored_entries: DataFrame, constructor_id: int | None
) -> DataFrame:
    """Compute one constructor's record against each opponent. Scales linearly with the input."""
    is_target = F.col("constructor_id") == constructor_id
    opponents = scored_entries.filter(~is_target).selectExpr(
        "race_id", "constructor_id AS opponent_id", "points AS opponent_points"
    )
    return _aggregate_matchups(
        lookup(opponents, scored_entries.filter(is_target), "race_id", "inner")
    )


def _aggregate_matchups(matchups: DataFrame) -> DataFrame:
    return matchups.groupBy(
        F.col("constructor_id").alias("constructor_a"),
        F.col("opponent_id").alias("constructor_b"),
    ).agg(
        F.count("*").alias("n_meetings"),
        F.expr("count_if(points > opponent_points) AS a_wins"),
        F.expr("count_if(points < opponent_points) AS b_wins"),
        F.expr("count_if(points = opponent_points) AS draws"),
        F.sum("points").alias("a_points"),
        F.sum("opponent_points").alias("b_points"),
        F.max("race_date").alias("last_date"),
    )


def rank_constructors_by_circuit(
    scored_entries: DataFrame, races: DataFrame, k: int = 3, min_races: int = 3
) -> DataFrame:
    """Return the top `k` constructors by mean points at each circuit.

    Constructors need at least `min_races` races at a circuit to be ranked there.
    """
    circuit_stats = (
        lookup(scored_entries, get_race_circuits(races), "race_id", "inner")
        .groupBy("circuit_id", "constructor_id")
        .agg(F.count("*").alias("n_races"), F.avg("points").alias("mean_points"))
        .filter(F.col("n_races") >= min_races)
    )
    return top_k(
        circuit_stats, ["circuit_id"], [F.desc("mean_points"), "constructor_id"], k
    )


@query
def era_adjusted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly performance as shares of race points, comparable across points scales."""
    return compute_monthly_shares(History.load(spark, data_dir).scored_entries)


@query
def points_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores that are unusually high for their season, such as data entry errors."""
    return find_high_outliers(History.load(spark, data_dir).scores)


@query
def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each constructor's longest streak of consecutive scoring races."""
    return find_longest_streaks(History.load(spark, data_dir).entries)


@query
def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, draws and points for every pair of constructors that have raced each other."""
    return compute_head_to_head(History.load(spark, data_dir).scored_entries)


@query
def record_against_rivals(
    spark: SparkSession, data_dir: str, constructor_id: int | None = None
) -> DataFrame:
    """Compute head-to-head records for one constructor (default: the one with the most entries)."""
    entries = materialize(History.load(spark, data_dir).scored_entries)
    if constructor_id is None:
        entry_counts = entries.groupBy("constructor_id").count()
        most_active = entry_counts.orderBy(F.desc("count"), "constructor_id").first()
        constructor_id = most_active and most_active.constructor_id
    return compute_head_to_head_for_constructor(entries, constructor_id)


@query
def circuit_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three constructors by mean points at each circuit."""
    tables = InputTables(spark, data_dir)
    history = History(tables)
    ranked = rank_constructors_by_circuit(
        history.scored_entries, tables.raw("races", "race_id", "circuit_id")
    )
    label_cols = ["circuit_name", "country"]
    circuits = tables.raw("circuits", "circuit_id", *label_cols).withColumns(
        {name: null_if_missing(F.col(name)) for name in label_cols}
    )
    return lookup(history.named(ranked), circuits, "circuit_id").select(
        "circuit_id",
        "pos",
        *label_cols,
        "constructor_id",
        "constructor_name",
        "n_races",
        "mean_points"
    )
