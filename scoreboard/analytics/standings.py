"""Rankings over time: full standings, rank changes, top-k streaks and restatements.

A month or season can have arbitrarily many constructors, so full rankings use a partitioned scan.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.analytics.races import with_win_flag
from scoreboard.catalog import query
from scoreboard.functions.dates import format_month
from scoreboard.functions.scores import null_if_negative
from scoreboard.operators.joins import lookup
from scoreboard.operators.ordered import highest, row_number, scan
from scoreboard.operators.ranking import top_k
from scoreboard.plans.history import History
from scoreboard.plans.layers import constructor_month_window
from scoreboard.plans.leaderboards import (
    DEFAULT_TOP_K,
    number_months,
    leaderboard_order,
    top_k_per_month,
)
from scoreboard.sources.inputs import InputTables, late_results
from scoreboard.sources.warehouse import MONTH_KEY, PAIR_KEY


def with_positions(
    df: DataFrame, group_col: str, points_col: str, *tie_break_cols: str
) -> DataFrame:
    """Add `pos` and `gap_to_leader` per group, ranking by points and tie-breakers descending."""
    points_order, id_order = leaderboard_order(points_col)
    order = [points_order, *(F.desc(name) for name in tie_break_cols), id_order]
    return (
        scan(df, [group_col], order, pos=row_number(), leader=highest(points_col))
        .withColumn("gap_to_leader", F.col("leader") - F.col(points_col))
        .drop("leader")
    )


def compute_rank_changes(totals: DataFrame) -> DataFrame:
    """Compute each constructor's monthly rank and its change since the last month with any race."""
    ranked = scan(totals, ["m"], leaderboard_order(), pos=row_number())
    is_consecutive = (
        F.lag("month_no").over(constructor_month_window()) == F.col("month_no") - 1
    )
    return (
        lookup(ranked, number_months(ranked), "m")
        .withColumn(
            "prev_pos",
            F.when(is_consecutive, F.lag("pos").over(constructor_month_window())),
        )
        .selectExpr(
            "m",
            "constructor_id",
            "points_m",
            "pos",
            "prev_pos",
            "prev_pos - pos AS places_gained",
        )
    )


def find_top_k_streaks(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Find each constructor's streaks of consecutive racing months in the top `k`."""
    leaders = top_k_per_month(totals, k)
    # Gaps and islands: the month number minus the row number is constant within a streak.
    streak_id = F.col("month_no") - F.row_number().over(constructor_month_window())
    return (
        lookup(leaders, number_months(leaders), "m")
        .filter("constructor_id IS NOT NULL")
        .withColumn("spell", streak_id)
        .groupBy("constructor_id", "spell")
        .agg(
            F.min("m").alias("first_m"),
            F.max("m").alias("last_m"),
            F.count("*").alias("n_months"),
            F.min("pos").alias("best_pos"),
            F.expr("count_if(pos = 1) AS months_led"),
        )
        .drop("spell")
    )


def compute_final_standings(entries: DataFrame) -> DataFrame:
    """Compute the final standings for each calendar year, breaking ties by number of wins."""
    season_totals = (
        with_win_flag(entries)
        .groupBy(F.year("m").alias("season"), "constructor_id")
        .agg(
            F.sum("points").alias("season_points"),
            F.count("*").alias("n_races"),
            F.count_if("won").alias("n_wins"),
        )
    )
    return with_positions(season_totals, "season", "season_points", "n_wins")


def compute_running_standings(totals: DataFrame) -> DataFrame:
    """Compute year-to-date standings per racing month, forward-filling points for missed months."""
    with_season = totals.withColumn("season", F.year("m"))
    racing_months = with_season.groupBy("season").agg(
        F.collect_set("m").alias("racing_months")
    )
    season_window = Window.partitionBy("constructor_id", "season").orderBy("m")
    running_totals = with_season.withColumns(
        {
            "points_to_date": F.sum("points_m").over(season_window),
            "next_m": F.lead("m").over(season_window),
        }
    )
    forward_filled = lookup(running_totals, racing_months, "season").selectExpr(
        "explode(filter(racing_months, x -> x >= m AND (next_m IS NULL OR x < next_m))) AS m",
        "constructor_id",
        "points_to_date",
    )
    return with_positions(forward_filled, "m", "points_to_date")


def pivot_monthly_totals(totals: DataFrame) -> DataFrame:
    """Pivot monthly totals into columns `m01` to `m12`, with one row per constructor and year."""
    month_cols = [
        F.expr(f"sum(points_m) FILTER (WHERE month(m) = {month}) AS m{month:02}")
        for month in range(1, 13)
    ]
    return totals.groupBy("constructor_id", F.year("m").alias("season")).agg(
        *month_cols, F.sum("points_m").alias("season_points")
    )


def summarize_careers(totals: DataFrame) -> DataFrame:
    """Summarize each constructor's career.

    Includes date range, points, best month, months led, months in the top ten and all-time rank.
    """
    best_month = F.max(
        F.struct("points_m", (-F.unix_date("m")).alias("earliness"), "m")
    )
    career_stats = totals.groupBy("constructor_id").agg(
        F.min("m").alias("first_m"),
        F.max("m").alias("last_m"),
        F.count("*").alias("n_months"),
        F.sum("points_m").alias("career_points"),
        F.when(best_month["points_m"].isNotNull(), best_month["m"]).alias("best_m"),
        best_month["points_m"].alias("best_points_m"),
    )
    top_ten_stats = (
        top_k_per_month(totals)
        .groupBy("constructor_id")
        .agg(
            F.expr("count_if(pos = 1) AS months_led"),
            F.count("*").alias("months_top_ten"),
        )
    )
    summary = lookup(career_stats, top_ten_stats, "constructor_id").fillna(
        0, ["months_led", "months_top_ten"]
    )
    return scan(summary, [], leaderboard_order("career_points"), pos=row_number())


def find_leaderboard_restatements(
    results: DataFrame,
    late_arrivals: DataFrame,
    dates: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find the top-`k` entries that change when late-arriving results are included.

    Old and new totals are computed in the same aggregation, so the results are shuffled only once.
    """
    is_published = F.col("published")
    pair_scores = (
        results.withColumn("published", F.lit(True))
        .unionByName(late_arrivals.withColumn("published", F.lit(False)))
        .groupBy(*PAIR_KEY)
        .agg(
            null_if_negative(F.max(F.when(is_published, F.col("points")))).alias("old"),
            null_if_negative(F.max("points")).alias("new"),
            F.bool_or(is_published).alias("published"),
        )
    )
    totals = (
        lookup(pair_scores, dates, "race_id", "inner")
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            F.bool_or(is_published).alias("published"),
        )
        .unpivot([*MONTH_KEY, "published"], ["old", "new"], "side", "points_m")
        .filter("published OR side = 'new'")
    )
    pivot_cols = [
        F.expr(f"max({column}) FILTER (WHERE side = '{side}') AS {side}_{column}")
        for column in ("pos", "points_m")
        for side in ("old", "new")
    ]
    outcome_sql = """
        CASE WHEN old_pos IS NULL THEN 'entered'
             WHEN new_pos IS NULL THEN 'left'
             WHEN old_pos <> new_pos THEN 'moved'
             WHEN old_points_m IS DISTINCT FROM new_points_m THEN 'rescored' END"""
    return (
        top_k(totals, ["m", "side"], leaderboard_order(), k)
        .groupBy(format_month(F.col("m")).alias("ym"), "constructor_id")
        .agg(*pivot_cols)
        .withColumn("outcome", F.expr(outcome_sql))
        .filter("outcome IS NOT NULL")
    )


@query
def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each constructor's monthly rank and places gained since the previous racing month."""
    return compute_rank_changes(History.load(spark, data_dir).totals)


@query
def top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each constructor's streaks in the monthly top ten."""
    return find_top_k_streaks(History.load(spark, data_dir).totals)


@query
def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's full standings, with wins and the gap to the leader."""
    history = History.load(spark, data_dir)
    metric_cols = ["pos", "season_points", "n_races", "n_wins", "gap_to_leader"]
    return history.named(compute_final_standings(history.entries)).select(
        "season", "constructor_id", "constructor_name", *metric_cols
    )


@query
def season_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-to-date standings after each racing month."""
    return compute_running_standings(History.load(spark, data_dir).team_totals)


@query
def season_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot totals to one row per constructor and season, with a column per month."""
    history = History.load(spark, data_dir)
    pivoted = pivot_monthly_totals(history.totals)
    key_cols = pivoted.columns[:2]
    total_cols = pivoted.columns[2:]
    return history.named(pivoted).select(*key_cols, "constructor_name", *total_cols)


@query
def constructor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each constructor's career in one row, including its all-time rank."""
    history = History.load(spark, data_dir)
    summary = summarize_careers(history.totals)
    return history.named(summary).select(
        "constructor_id", "constructor_name", *summary.columns[1:]
    )


@query
def leaderboard_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to the published top ten caused by the feed's late-arriving results."""
    tables = InputTables(spark, data_dir)
    return find_leaderboard_restatements(
        tables.results, late_results(tables.messages), History(tables).dates
    )
