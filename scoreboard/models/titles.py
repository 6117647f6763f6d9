"""Mid-season championship title probabilities for each constructor.

A team's points in each remaining race are modelled as a random draw from its past races. No
simulation is needed: the distribution of a team's final total is a convolution, and its probability
of leading with a given total follows from cumulative sums over the championship's totals. The cost
is linear in the number of teams.

A team has hundreds of possible totals, so they are aggregated in the task that computes them. Totals
are exploded into rows and distributed only for championships with too many teams for one task.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.operators.joins import lookup
from scoreboard.operators.ordered import scan, sum_before
from scoreboard.plans.history import History
from scoreboard.session import materialize_parquet
from scoreboard.sources.inputs import InputTables

_CHAMPIONSHIP_SEASON_KEY = ["championship_id", "season"]
_TEAM_KEY = [*_CHAMPIONSHIP_SEASON_KEY, "constructor_id"]
# Above this many possible totals per team, adjacent totals are binned and replaced by the bin mean.
_RESOLUTION = 4096
_QUADRATURE_NODES = 8
# Maximum number of teams whose totals a single task holds in memory at once.
_TEAMS_AT_ONCE = 128


def get_championship_races(
    race_dates: DataFrame, championship_races: DataFrame
) -> DataFrame:
    """Return dated championship races, taking the lowest championship id if a race has several."""
    by_race = championship_races.where("championship_id IS NOT NULL").groupBy("race_id")
    assignments = by_race.agg(F.min("championship_id").alias("championship_id"))
    return race_dates.join(assignments, "race_id").withColumn("season", F.year("m"))


def compute_title_probabilities(
    entries: DataFrame, races: DataFrame, cutoff_month: int = 8
) -> DataFrame:
    """Return points, remaining races and title probability per team active before `cutoff_month`.

    `races` is the output of `get_championship_races`. Null points and missed races count as 0, and
    tied leaders share the title equally.
    """
    races = races.select(
        "race_id",
        *_CHAMPIONSHIP_SEASON_KEY,
        (F.month("m") < cutoff_month).alias("is_past"),
    )
    past_entries = lookup(entries, races.where("is_past"), "race_id", "inner")
    past_entries = materialize_parquet(
        past_entries.select(*races.columns, "constructor_id", "points")
    )
    schedule = (
        past_entries.select(*races.columns)
        .distinct()
        .unionByName(races.where("NOT is_past"))
        .groupBy(*_CHAMPIONSHIP_SEASON_KEY)
        .agg(
            F.expr("count_if(is_past) AS n_past"),
            F.expr("count_if(NOT is_past) AS n_remaining"),
        )
    )
    team_stats = materialize_parquet(
        past_entries.groupBy(*_TEAM_KEY, F.zeroifnull("points").alias("points"))
        .count()
        .repartition(*_TEAM_KEY)
        .groupBy(*_TEAM_KEY)
        .agg(
            F.expr("sum(points * count) AS points_so_far"),
            F.expr("sort_array(collect_list(struct(points, count))) AS scores"),
        )
    )
    team_counts = team_stats.groupBy(*_CHAMPIONSHIP_SEASON_KEY).agg(
        F.count("*").alias("n_teams")
    )
    seasons = materialize_parquet(
        schedule.join(team_counts.hint("merge"), _CHAMPIONSHIP_SEASON_KEY)
    )
    teams = lookup(
        team_stats, seasons.hint("shuffle_hash"), _CHAMPIONSHIP_SEASON_KEY, "inner"
    )
    is_large = F.col("n_teams") > _TEAMS_AT_ONCE
    probabilities = _title_probabilities_per_group(teams.where(~is_large))
    if not seasons.where(is_large).isEmpty():
        probabilities = probabilities.union(
            _title_probabilities_distributed(teams.where(is_large))
        )
    return probabilities


def _title_probabilities_per_group(teams: DataFrame) -> DataFrame:
    """Apply the `_title_probabilities_from_hazards` formula in a UDF, per championship season."""
    convolve = _make_points_convolver()
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    nodes = (nodes[:, None] + 1) / 2

    def compute_season_probabilities(
        points_so_far: np.ndarray, points: np.ndarray, counts: np.ndarray, *races: int
    ) -> np.ndarray:
        distributions = [
            convolve(*histogram, *races) for histogram in zip(points, counts)
        ]
        team_idx = np.repeat(
            np.arange(len(distributions)), [len(sums) for sums, _ in distributions]
        )
        sums, hazard = map(np.concatenate, zip(*distributions))
        totals = np.rint((points_so_far[team_idx] + sums) * 1e6)
        # A total below any team's guaranteed minimum cannot win.
        can_win = totals >= totals[hazard == 1].max()
        team_idx = team_idx[can_win]
        hazard = hazard[can_win]
        _, total_idx = np.unique(-totals[can_win], return_inverse=True)
        log_unreached = np.bincount(total_idx, np.log(np.maximum(1 - hazard, 1e-300)))
        log_unbeaten = np.append(0, log_unreached[:-1].cumsum())
        factors = 1 - nodes * hazard
        log_products = np.array(
            [np.bincount(total_idx, row) for row in np.log(factors)]
        )
        shares = hazard * (
            (weights[:, None] * np.exp(log_products - log_products[0]))[:, total_idx]
            / factors
        ).sum(0)
        prob_per_share = (
            np.exp(log_unbeaten)
            * -np.expm1(log_unreached)
            / np.bincount(total_idx, shares)
        )
        return np.bincount(
            team_idx, shares * prob_per_share[total_idx], len(distributions)
        )

    @F.pandas_udf("array<double>")
    def probabilities_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(map(compute_season_probabilities, *columns), dtype=object)

    schedule_cols = ["n_past", "n_remaining"]
    team_struct = F.expr(
        "struct(constructor_id, points_so_far, scores.points AS points, scores.count AS count)"
    )
    probabilities = probabilities_udf(
        "teams.points_so_far", "teams.points", "teams.count", *schedule_cols
    )
    return (
        teams.groupBy(*_CHAMPIONSHIP_SEASON_KEY, *schedule_cols)
        .agg(F.sort_array(F.collect_list(team_struct)).alias("teams"))
        .withColumn("chance", probabilities)
        .selectExpr(
            *_CHAMPIONSHIP_SEASON_KEY,
            "n_remaining",
            "inline(arrays_zip(teams, chance))",
        )
        .selectExpr(
            *_CHAMPIONSHIP_SEASON_KEY,
            "teams.constructor_id",
            "teams.points_so_far",
            "n_remaining",
            "least(round(chance, 12), 1D) AS title_probability",
        )
    )


def _title_probabilities_distributed(teams: DataFrame) -> DataFrame:
    """Compute title probabilities from one row per team and total, for any championship size."""
    teams = materialize_parquet(teams)
    outcomes = teams.select(
        *_TEAM_KEY, "points_so_far", _future_points_distribution().alias("future")
    ).selectExpr(
        *_TEAM_KEY, "points_so_far", "inline(arrays_zip(future.points, future.hazard))"
    )
    # Round so that mathematically equal totals tie regardless of floating-point summation order.
    total_sql = "rint((points_so_far + points) * 1e6) AS total"
    totals = materialize_parquet(outcomes.selectExpr(*_TEAM_KEY, total_sql, "hazard"))
    return teams.join(_title_probabilities_from_hazards(totals), _TEAM_KEY).select(
        *_TEAM_KEY, "points_so_far", "n_remaining", "title_probability"
    )


def _make_points_convolver() -> Callable[[np.ndarray, np.ndarray, int, int], tuple]:
    """Build a function mapping past scores to possible future points (ascending) and hazards."""
    resolution = _RESOLUTION

    def convolve(
        points: np.ndarray, counts: np.ndarray, n_past: int, n_remaining: int
    ) -> tuple:
        if n_missed := n_past - counts.sum():
            points = np.append(points, 0.0)
            counts = np.append(counts, n_missed)
        probabilities = counts / n_past
        half_points = points * 2
        sums, pmf = np.zeros(1), np.ones(1)
        fits_grid = (
            0 <= half_points.min()
            and half_points.max() * max(n_remaining, 1) < resolution
        )
        if fits_grid and not (half_points % 1).any():
            # Sums of whole and half points lie on a regular grid, so no sorting is needed.
            race_pmf = np.bincount(half_points.astype(int), probabilities)
            for _ in range(n_remaining):
                pmf = np.convolve(pmf, race_pmf)
            (support,) = pmf.nonzero()
            return support / 2, pmf[support] / pmf[support].cumsum()
        for _ in range(n_remaining):
            sums, sum_idx = np.unique(
                np.add.outer(sums, points).ravel(), return_inverse=True
            )
            pmf = np.bincount(sum_idx, np.outer(pmf, probabilities).ravel())
            bin_ids = np.rint(sums * 1e6)
            if len(sums) > resolution:
                bin_ids = np.floor((pmf.cumsum() - pmf / 2) * resolution)
            bin_starts = np.flatnonzero(np.r_[True, bin_ids[1:] != bin_ids[:-1]])
            sums = np.add.reduceat(sums * pmf, bin_starts)
            pmf = np.add.reduceat(pmf, bin_starts)
            sums = sums[pmf > 0] / pmf[pmf > 0]
            pmf = pmf[pmf > 0]
        return sums, pmf / pmf.cumsum()

    return convolve


def _future_points_distribution() -> Column:
    """Return a team's possible future `points`, each with its reversed hazard P(X = x | X <= x)."""
    convolve = _make_points_convolver()

    @F.pandas_udf("points array<double>, hazard array<double>")
    def distribution_udf(
        points: pd.Series, counts: pd.Series, n_past: pd.Series, n_remaining: pd.Series
    ) -> pd.DataFrame:
        rows = map(convolve, points, counts, n_past, n_remaining)
        return pd.DataFrame(rows, columns=["points", "hazard"])

    return distribution_udf("scores.points", "scores.count", "n_past", "n_remaining")


def _title_probabilities_from_hazards(totals: DataFrame) -> DataFrame:
    """Compute each team's `title_probability` from the `hazard` of each `total` it can reach.

    The probability that a total is the maximum is exact. It is split among the teams that can reach
    that total in proportion to h times the integral over s in [0, 1] of the product of (1 - s * h')
    across the other teams. Gauss-Legendre quadrature is exact for up to 16 such teams.
    """
    total_key = [*_CHAMPIONSHIP_SEASON_KEY, "total"]
    nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
    factors = [f"(1 - {node}D * hazard)" for node in (nodes + 1) / 2]
    total_stats = totals.groupBy(*total_key).agg(
        F.expr("sum(ln(greatest(1 - hazard, 1e-300))) AS log_unreached"),
        F.expr(
            f"array({', '.join(f'sum(ln({factor}))' for factor in factors)}) AS logs"
        ),
        F.expr(
            f"array({', '.join(f'sum(hazard / {factor})' for factor in factors)}) AS claims"
        ),
    )
    total_stats = scan(
        total_stats,
        _CHAMPIONSHIP_SEASON_KEY,
        [F.desc("total")],
        log_unbeaten=sum_before("log_unreached"),
    )
    terms = [
        f"{weight}D * exp(logs[{i}] - logs[0])" for i, weight in enumerate(weights)
    ]
    share_sql = " + ".join(
        f"{term} * hazard / {factor}" for term, factor in zip(terms, factors)
    )
    share_sum_sql = " + ".join(f"{term} * claims[{i}]" for i, term in enumerate(terms))
    probability_sql = (
        f"exp(log_unbeaten) * -expm1(log_unreached) * ({share_sql}) / ({share_sum_sql})"
    )
    return (
        lookup(totals, total_stats, total_key)
        .groupBy(*_TEAM_KEY)
        .agg(
            F.expr(f"least(round(sum({probability_sql}), 12), 1D) AS title_probability")
        )
    )


@query
def title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's probability of winning its championship as of 1 August."""
    tables = InputTables(spark, data_dir)
    history = History(tables)
    championship_races = tables.raw("championship_races")
    return compute_title_probabilities(
        history.entries, get_championship_races(history.dates, championship_races)
    )
