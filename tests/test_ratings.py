"""Tests for rating models against brute-force pairwise results, with 1 to 300 entrants per race."""

import random
from collections import defaultdict
from datetime import date
from functools import partial

import numpy as np
import pytest

from scoreboard.errors import ConvergenceError
from scoreboard.models import encounters, ratings
from tests.helpers import make_df, run_concurrently, tuples

N_TEAMS = 30


def generate_entries() -> list[tuple]:
    """Generate race entries for teams of varying strength, with many ties.

    The second-to-last team is unbeaten and the last has no opponents.
    """
    rng, rows = random.Random(5), []
    seasons = [2001] * 12 + [2002] * 12 + [2005] * 12
    field_sizes = [rng.choice([2, 4, 6, 9, 20]) for _ in seasons]
    for race, (season, field_size) in enumerate(
        [*zip(seasons, field_sizes), (2003, 28)]
    ):
        for team in rng.sample(range(N_TEAMS - 2), field_size):
            points = max(0, round(rng.gauss(team / 6, 1.5)))
            rows.append((race, team, date(season, 6, 1), float(points)))
    rows.append((0, N_TEAMS - 2, date(2001, 6, 1), 99.0))
    rows.append((99, N_TEAMS - 1, date(2004, 6, 1), 1.0))
    return rows


ENTRIES = generate_entries()
PAIRWISE_OUTCOMES = [
    (m.year, team, opponent, (np.sign(points - opponent_points) + 1) / 2)
    for race, team, m, points in ENTRIES
    for opponent_race, opponent, _, opponent_points in ENTRIES
    if race == opponent_race and team != opponent
]


@pytest.fixture(scope="module")
def entries(spark):
    return make_df(
        spark, "race_id long, constructor_id long, m date, points double", ENTRIES
    )


@pytest.fixture(scope="module")
def fitted(spark, entries):
    def fit(method, df=entries):
        return method(df).collect()

    methods = [ratings.fit_dominance, ratings.fit_strengths, ratings.rate_seasons]
    jobs = {method: partial(fit, method) for method in methods}
    ranked_rows = [(1, team, team) for team in range(300)]
    ranked_df = make_df(
        spark, "race_id long, constructor_id long, points double", ranked_rows
    )
    return run_concurrently(
        {"pecking order": partial(fit, ratings.fit_strengths, ranked_df), **jobs}
    )


def test_fitted_strengths_reproduce_observed_wins(fitted):
    rows = fitted[ratings.fit_strengths].result()
    strengths = {row.constructor_id: row.strength for row in rows}
    assert sorted(strengths) == list(range(N_TEAMS - 1))
    for team, n_matchups, wins, strength in rows:
        matchups = [
            (opp, outcome)
            for _, team_id, opp, outcome in PAIRWISE_OUTCOMES
            if team_id == team
        ]
        assert (n_matchups, wins) == (
            len(matchups),
            sum(outcome for _, outcome in matchups),
        )
        expected = 2 * strength / (strength + 1) + sum(
            strength / (strength + strengths[opp]) for opp, _ in matchups
        )
        assert expected == pytest.approx(wins + 1, rel=0.01)


def test_dominance_matches_exact_pagerank(fitted):
    defeats = np.zeros((N_TEAMS, N_TEAMS))
    for _, team, opponent, outcome in PAIRWISE_OUTCOMES:
        defeats[team, opponent] += outcome == 0
    transitions = np.where(defeats.any(axis=1, keepdims=True), defeats, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(N_TEAMS) - 0.85 * transitions.T, np.full(N_TEAMS, 0.15 / N_TEAMS)
    )

    rows = sorted(fitted[ratings.fit_dominance].result())
    assert [row.n_defeats for row in rows] == defeats.sum(axis=1).tolist()
    assert [row.dominance for row in rows] == pytest.approx(expected, rel=0.001)


def test_season_ratings_follow_elo_update_rule(fitted):
    elo, expected = defaultdict(lambda: 1500.0), []
    for season in sorted({matchup[0] for matchup in PAIRWISE_OUTCOMES}):
        residuals = defaultdict(list)
        for _, team, opponent, outcome in (
            m for m in PAIRWISE_OUTCOMES if m[0] == season
        ):
            residuals[team].append(
                outcome - 1 / (1 + 10 ** ((elo[opponent] - elo[team]) / 400))
            )
        for team, values in residuals.items():
            previous_elo = elo[team]
            elo[team] += 200 * np.mean(values)
            expected.append((team, season, len(values), previous_elo, elo[team]))

    rows = fitted[ratings.rate_seasons].result()
    assert np.array(sorted(rows)) == pytest.approx(
        np.array(sorted(expected)), rel=1e-12
    )


def test_strengths_converge_for_strict_total_order(fitted):
    strengths = np.array(
        [row.strength for row in sorted(fitted["pecking order"].result())]
    )
    win_probability_sums = (strengths[:, None] / (strengths[:, None] + strengths)).sum(
        axis=1
    )
    expected = win_probability_sums - 0.5 + 2 * strengths / (strengths + 1)
    assert expected == pytest.approx(np.arange(300) + 1, rel=0.01)


def test_large_race_is_aggregated_without_materializing_pairs(spark):
    field_size = 10_000
    entries_df = spark.range(field_size).selectExpr(
        "1L race_id", "id constructor_id", "double(id) points"
    )
    stats_df = encounters.compute_head_to_head_stats(entries_df)
    credit_df = encounters.credit_received(
        stats_df, entries_df.selectExpr("constructor_id", "1D AS credit")
    )
    assert tuples(credit_df) == [(team, team) for team in range(field_size)]

    ratings_df = entries_df.selectExpr("constructor_id", "points / 1000 AS rating")
    expected_wins = dict(tuples(encounters.expected_wins(stats_df, ratings_df)))
    for team in (0, 4321, field_size - 1):
        win_probabilities = 1 / (1 + np.exp((np.arange(field_size) - team) / 1000))
        assert expected_wins[team] == pytest.approx(
            win_probabilities.sum() - 0.5, rel=1e-10
        )


def test_fit_strengths_raises_at_iteration_limit(entries):
    with pytest.raises(ConvergenceError):
        ratings.fit_strengths(entries, max_passes=1)
