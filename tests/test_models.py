"""Tests for fitted models and approximations, evaluated on held-out rows or exact results."""

import random
from collections import Counter
from datetime import date
from functools import cache, partial
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreboard.analytics import sketches
from scoreboard.catalog import get_all_queries
from scoreboard.errors import ConvergenceError
from scoreboard.models import (
    affinity,
    archetypes,
    forecasts,
    regimes,
    succession,
    titles,
)
from scoreboard.sources.warehouse import Warehouse
from tests.compare import from_layers
from tests.helpers import edit_distance, make_df, run_concurrently, tuples

ENTRIES_SCHEMA = "race_id long, constructor_id long, m date, points double"
MEDIUM_TABLE_QUERIES = [
    "successor_detection",
    "circuit_affinity",
    "forecast_monthly_points",
    "scoring_probability",
    "constructor_archetypes",
    "approx_coverage",
    "approx_total_quantiles",
]
EDGE_CASE_QUERIES = [
    "form_regimes",
    "match_archive_names",
    "approx_frequent_values",
    "approx_opponent_counts",
]


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, odd_dir):
    def run_query(name):
        data_dir = odd_dir if name in EDGE_CASE_QUERIES else medium_dir
        return get_all_queries()[name](spark, data_dir).toArrow()

    futures = run_concurrently(
        {n: partial(run_query, n) for n in MEDIUM_TABLE_QUERIES + EDGE_CASE_QUERIES}
    )
    return lambda name: futures[name].result().to_pandas(integer_object_nulls=True)


def run_reference_query(data_dir: str, sql: str) -> pd.DataFrame:
    return from_layers(data_dir, sql).to_pandas(integer_object_nulls=True)


def assert_matches_expected(
    actual: pd.DataFrame, expected: pd.DataFrame, *key_cols: str
) -> None:
    """Assert that `actual` equals `expected` on the expected columns, ignoring row order."""
    left = actual[expected.columns].sort_values([*key_cols], ignore_index=True)
    right = expected.sort_values([*key_cols], ignore_index=True)
    pd.testing.assert_frame_equal(left, right, rtol=1e-9)


def generate_season_entries(seed: int = 6) -> list[tuple]:
    rng = random.Random(seed)
    months = [date(year, month, 1) for year in range(2013, 2018) for month in (3, 6, 9)]
    return [
        (race, team, month, float(max(0, round(rng.gauss(team, 3)))))
        for race, month in enumerate(months * 2)
        for team in rng.sample(range(8), 6)
    ]


def test_forecast_outperforms_naive_baseline(result_of, medium_dir):
    actual = result_of("forecast_monthly_points")
    expected_sql = """
        SELECT constructor_id, m, points_m,
          coalesce(lag(points_m) OVER (PARTITION BY constructor_id ORDER BY m), 0) AS naive_points
        FROM team_gold WHERE points_m IS NOT NULL QUALIFY year(m) >= 2016"""
    assert_matches_expected(
        actual, run_reference_query(medium_dir, expected_sql), "constructor_id", "m"
    )
    assert actual.predicted_points.between(0, np.inf, "left").all()
    mae = (
        actual[["predicted_points", "naive_points"]]
        .sub(actual.points_m, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_points <= 0.75 * mae.naive_points


def test_scoring_probabilities_meet_auc_and_calibration_thresholds(
    spark, result_of, medium_dir
):
    actual = result_of("scoring_probability")
    expected_sql = """
        SELECT race_id, constructor_id, m, points > 0 AS scored
        FROM scored_entries WHERE year(m) >= 2016"""
    assert_matches_expected(
        actual,
        run_reference_query(medium_dir, expected_sql),
        "race_id",
        "constructor_id",
    )
    n_pos = actual.scored.sum()
    n_neg = (~actual.scored).sum()
    auc = (
        (actual.probability.rank()[actual.scored].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )
    assert auc >= 0.72
    assert actual.probability.between(0, 1).all()
    assert actual.probability.mean() == pytest.approx(actual.scored.mean(), abs=0.05)
    predictions_df = make_df(
        spark, "p double, scored boolean", list(zip(actual.probability, actual.scored))
    )
    assert forecasts.area_under_curve(predictions_df, "p", "scored").first()[
        0
    ] == pytest.approx(auc)


def test_features_do_not_leak_current_or_future_month_points(spark):
    entries_df = make_df(spark, ENTRIES_SCHEMA, generate_season_entries())
    cutoff = "DATE '2016-06-01'"
    perturbed_df = entries_df.withColumn(
        "points", F.expr(f"IF(m < {cutoff}, points, nullif(7.0 - constructor_id, 3))")
    )
    expected_df, actual_df = (
        forecasts.build_entry_features(df).where(f"m <= {cutoff}").drop("m", "points")
        for df in (entries_df, perturbed_df)
    )
    assert np.array(tuples(actual_df)) == pytest.approx(np.array(tuples(expected_df)))


def test_forecast_saves_model_and_falls_back_without_training_data(spark, warehouse):
    entries_df = make_df(spark, ENTRIES_SCHEMA, generate_season_entries())
    untrained = forecasts.run_forecast(entries_df, warehouse, first_month="2000-01")
    assert (
        untrained.rows.count()
        == entries_df.select("constructor_id", "m").distinct().count()
    )
    trained = forecasts.run_forecast(entries_df, warehouse)
    assert set(trained.accuracy) == {"mean_absolute_error", "naive_mean_absolute_error"}
    assert (
        spark.read.parquet(warehouse.path("models", "monthly_points", "data")).count()
        == 1
    )


def test_scoring_model_handles_constant_feature(spark, warehouse):
    result = forecasts.run_scoring_model(
        make_df(spark, ENTRIES_SCHEMA, generate_season_entries()), warehouse
    )
    assert result.accuracy["area_under_curve"] > 0.5
    assert spark.read.parquet(warehouse.path("models", "scoring", "data")).count() == 1


def test_circuit_affinity_outperforms_mean_baseline(result_of, medium_dir):
    actual = result_of("circuit_affinity")
    expected_sql = """
        WITH shares AS (
          SELECT *, points / nullif(sum(points) OVER (PARTITION BY race_id), 0) AS portion
          FROM scored_entries
          JOIN (SELECT race_id, min(circuit_id) AS circuit_id FROM races GROUP BY ALL)
            USING (race_id)
        ), divided AS (
          SELECT *, year(m) = max(year(m)) OVER (PARTITION BY constructor_id) AS held_out
          FROM shares WHERE portion IS NOT NULL AND circuit_id IS NOT NULL
        )
        SELECT constructor_id, circuit_id, avg(portion) AS actual_share, baseline_share
        FROM divided JOIN (
          SELECT constructor_id, avg(portion) AS baseline_share
          FROM divided WHERE NOT held_out GROUP BY ALL
        ) USING (constructor_id)
        WHERE held_out GROUP BY ALL"""
    assert_matches_expected(
        actual,
        run_reference_query(medium_dir, expected_sql),
        "constructor_id",
        "circuit_id",
    )
    assert actual.predicted_share.between(0, 1).all()
    residuals = actual[["predicted_share", "baseline_share"]].sub(
        actual.actual_share, axis=0
    )
    mse = (residuals**2).mean()
    assert mse.predicted_share < mse.baseline_share


def test_held_out_shares_do_not_leak_into_affinity_model(spark):
    entries_df = make_df(spark, ENTRIES_SCHEMA, generate_season_entries())
    perturbed_points = F.expr("IF(year(m) < 2017, points, 9 - constructor_id)")
    perturbed_df = entries_df.withColumn("points", perturbed_points)
    circuit_expr = "IF(race_id = 14, 99, race_id % 4) + 5000000000 AS circuit_id"
    races_df = entries_df.selectExpr("race_id", circuit_expr)

    def predict(df):
        predictions_df = affinity.run_affinity(
            df, races_df, Warehouse.scratch(spark)
        ).rows
        return np.array(
            tuples(predictions_df, "constructor_id", "circuit_id", "predicted_share")
        )

    futures = run_concurrently(
        {df: partial(predict, df) for df in (entries_df, perturbed_df)}
    )
    assert futures[perturbed_df].result() == pytest.approx(
        futures[entries_df].result(), abs=1e-5
    )


def test_affinity_learns_circuit_effect_from_one_training_season(spark, warehouse):
    # Circuit 0 hosts most races. Even team IDs win there and odd IDs elsewhere; team 8 joins in 2014.
    circuits = {
        10 * season + n: int(n > 6) for season in range(2010, 2016) for n in range(10)
    }
    rows = [
        (race, team, date(race // 10, 5, 1), 9.0 if team % 2 == circuit else 1.0)
        for race, circuit in circuits.items()
        for team in range(8 + (race // 10 >= 2014))
    ]
    races_df = make_df(spark, "race_id long, circuit_id long", list(circuits.items()))
    predictions_df = affinity.run_affinity(
        make_df(spark, ENTRIES_SCHEMA, rows), races_df, warehouse
    ).rows
    shares = dict(
        tuples(
            predictions_df.where("constructor_id = 8"), "circuit_id", "predicted_share"
        )
    )
    assert shares[0] > shares[1] + 0.05


def test_title_probabilities_match_exhaustive_enumeration(spark):
    rng, n_past, n_remaining = random.Random(3), 3, 2
    scores = {
        team: rng.choices([None, 0.0, 0.1, 0.2, 0.3], k=n_past) for team in range(4)
    }
    rows = [
        (race, t, date(2000, 5, 1), p)
        for t in scores
        for race, p in enumerate(scores[t])
    ]
    rows = [row for row in rows if row[3] != 0 or row[0] == 0] + [
        (3, 9, date(2000, 8, 1), 99.0)
    ]
    rows += [(5, team, date(2000, 7, 1), 0.0) for team in range(500)]
    race_months = [
        (race, date(2000, month, 1)) for race, month in enumerate([5, 5, 5, 8, 12, 7])
    ]
    race_championships = [
        *((race, 1) for race in range(5)),
        (5, 2),
        (5, 3),
        (4, None),
        (404, 1),
    ]
    races_df = titles.get_championship_races(
        make_df(spark, "race_id long, m date", race_months),
        make_df(spark, "race_id long, championship_id long", race_championships),
    )
    actual_df = titles.compute_title_probabilities(
        make_df(spark, ENTRIES_SCHEMA, rows), races_df
    )

    past_points = [[points or 0 for points in history] for history in scores.values()]
    final_totals = [
        [round(sum(p) + sum(d), 6) for d in product(p, repeat=n_remaining)]
        for p in past_points
    ]
    scenarios = np.array(list(product(*final_totals)))
    is_leader = scenarios == scenarios.max(axis=1, keepdims=True)
    probabilities = (is_leader / is_leader.sum(axis=1, keepdims=True)).mean(axis=0)
    expected = [
        (1, 2000, t, sum(past_points[t]), n_remaining, probabilities[t]) for t in scores
    ]
    expected += [(2, 2000, team, 0, 0, 1 / 500) for team in range(500)]
    assert np.array(tuples(actual_df)) == pytest.approx(np.array(expected), abs=1e-9)


def test_archetypes_form_compact_clusters(result_of, medium_dir):
    actual = result_of("constructor_archetypes")
    expected_sql = """
        SELECT constructor_id, count(*) AS n_races, avg((points > 0)::INT) AS scoring_rate,
          avg((points > 0 AND points = best)::INT) AS win_rate
        FROM (SELECT *, max(points) OVER (PARTITION BY race_id) AS best FROM scored_entries)
        GROUP BY ALL HAVING count(*) >= 10"""
    assert_matches_expected(
        actual, run_reference_query(medium_dir, expected_sql), "constructor_id"
    )
    features = np.column_stack(
        [np.log(actual.n_races), actual.scoring_rate, actual.win_rate]
    )
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(actual.archetype) == set(range(5))
    centroids = np.array(
        [z_scores[actual.archetype == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual.archetype).mean() >= 0.95
    assert ((z_scores - centroids[actual.archetype]) ** 2).sum() <= 0.4 * (
        z_scores**2
    ).sum()


def test_identical_careers_form_one_cluster_with_saved_centroid(spark, warehouse):
    rows = [
        (race, team, date(2000, 5, 1), 0.0) for race in range(10) for team in range(3)
    ]
    features_df = archetypes.build_career_features(make_df(spark, ENTRIES_SCHEMA, rows))
    assert (
        tuples(archetypes.run_archetypes(features_df, warehouse), "archetype")
        == [(0,)] * 3
    )
    centroids_df = spark.read.parquet(
        warehouse.path("models", archetypes.ARCHETYPE_CENTRES)
    )
    assert tuples(centroids_df, "n_constructors", "n_races", "z_log_races") == [
        (3, 10.0, 0.0)
    ]


def test_form_regimes_minimize_segmentation_cost(result_of, odd_dir):
    actual = result_of("form_regimes").sort_values("segment_no")
    segments_by_team = dict(list(actual.groupby("constructor_id")))
    totals = run_reference_query(
        odd_dir, "FROM team_gold WHERE points_m IS NOT NULL"
    ).sort_values("m")
    assert set(segments_by_team) == set(totals.constructor_id)
    for team, months in totals.groupby("constructor_id"):
        values = months.points_m.to_numpy()
        segments = segments_by_team[team]
        end_offsets = segments.n_months.cumsum().to_numpy()
        assert list(segments.segment_no) == list(range(1, len(segments) + 1))
        assert end_offsets[-1] == len(values)
        assert list(segments.last_m) == list(months.m.iloc[end_offsets - 1])
        parts, penalty = np.split(values, end_offsets[:-1]), 2 * values.var() * np.log(
            len(values)
        )
        assert list(segments.mean_points) == pytest.approx(
            [part.mean() for part in parts]
        )
        cost = sum(part.var() * len(part) + penalty for part in parts)
        assert cost == pytest.approx(min_segmentation_cost(values, penalty))
        assert penalty > 0 or len(parts) == 1


def min_segmentation_cost(values: np.ndarray, penalty: float) -> float:
    @cache
    def min_prefix_cost(end: int) -> float:
        costs = (
            min_prefix_cost(i) + values[i:end].var() * (end - i) + penalty
            for i in range(end)
        )
        return min(costs, default=0.0)

    return min_prefix_cost(len(values))


def test_era_detection_is_robust_to_outliers_and_sparse_seasons(spark):
    rows = []
    points_tables = {1990: [9, 6, 4, 1], 2000: [10, 8, 6, 6], 2011: [25, 18, 15, 2]}
    for season in range(1990, 2012):
        points_table = points_tables[
            max(start for start in points_tables if start <= season)
        ]
        for race in range(1 if season == 1995 else 15):
            awarded = (
                [points_table[0] * 10, *points_table[1:]] if race == 0 else points_table
            )
            if season == 1995:
                awarded = points_table[2:]
            rows += [
                (season * 100 + race, t, date(season, 5, 1), p)
                for t, p in enumerate(awarded)
            ]
    entries_df = make_df(spark, ENTRIES_SCHEMA, rows)

    rescaled_df = regimes.rescale_totals(entries_df)
    eras_df = rescaled_df.select(
        "era_first_season", "era_last_season", "era_race_points", "scale_factor"
    )
    expected = [(1990, 1999, 20, 3), (2000, 2010, 30, 2), (2011, 2011, 60, 1)]
    assert tuples(eras_df.distinct()) == expected
    assert rescaled_df.where("restated_points_m <> points_m * scale_factor").isEmpty()
    first_era_df = regimes.infer_points_tables(entries_df).where("era_no = 1")
    assert tuples(first_era_df, "place", "typical_points") == [
        (1, 9),
        (2, 6),
        (3, 4),
        (4, 1),
    ]


def test_infers_full_points_table_with_fifteen_scoring_places(spark):
    rows = [
        (race, t, date(2000, 5, 1), max(15.0 - t, 0))
        for race in range(5)
        for t in range(17)
    ]
    actual_df = regimes.infer_points_tables(make_df(spark, ENTRIES_SCHEMA, rows))
    assert tuples(actual_df, "place", "typical_points") == [
        (n, max(16 - n, 0)) for n in range(1, 18)
    ]


def test_successors_resolve_by_name_or_vacancy_but_not_by_performance(spark):
    shared_team, rows = 99, []
    teams_by_season = {
        2000: [[1, 2, 3, 4, 5], [11, 12, 13, 14, 15, 16]],
        2001: [[1, 2, 3, 6, 7], [11, 12, 13, 17, 18, 19]],
    }
    for season, championships in teams_by_season.items():
        for championship_idx, teams in enumerate(championships):
            for race in range(3):
                race_id, entrants = season * 100 + championship_idx * 10 + race, [
                    shared_team,
                    *teams,
                ]
                rows += [
                    (race_id, t, date(season, 3 + race, 1), float(t)) for t in entrants
                ]
    name_rows = [(4, "Elm Racing"), (7, " ELM RACNG")]
    names_df = make_df(spark, "constructor_id long, constructor_name string", name_rows)
    actual_df = succession.find_successors(
        make_df(spark, ENTRIES_SCHEMA, rows), names_df
    )
    columns = [
        "predecessor_id",
        "successor_id",
        "candidate_id",
        "evidence",
        "bridged_growth",
    ]
    assert tuples(actual_df, *columns) == [
        (4, 7, 7, "name", 3 / 4),
        (5, 6, 6, "vacancy", 1 / 5),
        *((team, None, team + 3, "unresolved", None) for team in (14, 15, 16)),
    ]


def test_shared_team_does_not_merge_championships(spark):
    shared_team, guest_team = 99, 1
    lineups = [[shared_team, *range(start, start + 5)] for start in (1, 11, 21)] * 4
    lineups[1] = [*lineups[1], guest_team]
    rows = [
        (race, t, date(2000, 5, 1), 1.0)
        for race, entrants in enumerate(lineups)
        for t in entrants
    ]
    entries_df = make_df(spark, ENTRIES_SCHEMA, rows)
    result = succession.championships(entries_df)
    grouped_teams = result.teams.where(f"constructor_id <> {shared_team}").groupBy(
        "championship"
    )
    members_df = grouped_teams.agg(
        F.sort_array(F.collect_list("constructor_id")).alias("teams")
    )
    assert tuples(members_df, "teams") == [
        ([*range(start, start + 5)],) for start in (1, 11, 21)
    ]

    standings_df = succession.compute_championship_standings(entries_df, result.races)
    multi_championship_df = standings_df.where(
        f"constructor_id IN ({guest_team}, {shared_team})"
    )
    assert tuples(multi_championship_df, "constructor_id", "season_points", "pos") == [
        (guest_team, 1, 7),
        (guest_team, 4, 1),
        *[(shared_team, 4, 6)] * 3,
    ]
    assert tuples(standings_df, "sum(season_points)") == [(len(rows),)]


def test_label_propagation_converges_on_chain_or_raises_at_iteration_limit(spark):
    rows = [
        (race, team, date(2000, 5, 1), 1.0)
        for race in range(6)
        for team in (race, race + 1)
    ]
    chain_df = make_df(spark, ENTRIES_SCHEMA, rows)
    assert (
        tuples(succession.championships(chain_df).races, "championship") == [(0,)] * 6
    )
    with pytest.raises(ConvergenceError):
        succession.championships(chain_df, max_sweeps=2)


def test_successors_match_ground_truth_from_held_out_urls(result_of, medium_dir):
    actual = result_of("successor_detection")
    assert actual.predecessor_id.is_unique and actual.candidate_id.is_unique
    expected_sql = """
        WITH spans AS (
          SELECT constructor_id, url, year(min(m)) AS first_year, year(max(m)) AS last_year
          FROM entries JOIN constructors USING (constructor_id) WHERE url LIKE 'http%' GROUP BY ALL
        )
        SELECT a.constructor_id AS predecessor_id, b.constructor_id AS heir
        FROM spans a JOIN spans b ON a.url = b.url AND b.first_year = a.last_year + 1"""
    expected = run_reference_query(medium_dir, expected_sql)
    joined = actual.merge(expected)
    assert (joined.candidate_id == joined.heir).sum() >= 0.5 * len(expected) > 50
    resolved = joined.dropna(subset="successor_id")
    assert (
        len(resolved) >= 0.3 * len(expected)
        and (resolved.successor_id == resolved.heir).mean() >= 0.95
    )


def test_archive_name_matches_equal_brute_force(result_of, odd_dir):
    known_teams = run_reference_query(
        odd_dir, "FROM teams WHERE constructor_name IS NOT NULL"
    )
    names_sql = (
        "SELECT DISTINCT constructor_name FROM archive WHERE constructor_id IS NULL"
    )
    expected = {}
    for name in run_reference_query(odd_dir, names_sql).constructor_name.dropna():
        distances = (
            (edit_distance(name.strip(" ").lower(), team_name.strip(" ").lower()), team)
            for team, team_name in known_teams.itertuples(index=False)
        )
        candidates = [match for match in distances if match[0] <= 2]
        distance, team = min(candidates, default=(None, None))
        expected[name] = (team, distance, len({team for _, team in candidates}))
    rows = result_of("match_archive_names").itertuples(index=False)
    assert sorted(map(tuple, rows)) == sorted(
        (name, *match) for name, match in expected.items()
    )


def assert_estimates_within_tolerance(estimated: pd.Series, exact: pd.Series) -> None:
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all()


def test_approx_coverage_is_within_five_percent(result_of, medium_dir):
    expected_sql = """
        SELECT period_label, count(*) AS n_rows, count(DISTINCT race_id) AS races,
          count(DISTINCT constructor_id) AS constructors,
          count(DISTINCT (race_id, constructor_id)) AS pairs
        FROM (
          SELECT *, unnest([strftime(m, '%Y-%m'), strftime(m, '%Y'), 'all']) AS period_label
          FROM results JOIN race_dates USING (race_id) WHERE constructor_id IS NOT NULL
        ) GROUP BY ALL"""
    actual = result_of("approx_coverage")
    expected = run_reference_query(medium_dir, expected_sql)
    assert_matches_expected(
        actual, expected[["period_label", "n_rows"]], "period_label"
    )
    joined = actual.merge(expected)
    for name in ("races", "constructors", "pairs"):
        assert_estimates_within_tolerance(joined[f"approx_{name}"], joined[name])


def test_approx_opponent_counts_are_within_five_percent(result_of, odd_dir):
    expected_sql = """
        SELECT a.constructor_id, count(DISTINCT race_id) AS n_races,
          count(DISTINCT b.constructor_id) - 1 AS opponents
        FROM results a JOIN results b USING (race_id)
        WHERE a.constructor_id IS NOT NULL GROUP BY ALL"""
    actual = result_of("approx_opponent_counts")
    expected = run_reference_query(odd_dir, expected_sql)
    assert_matches_expected(
        actual, expected[["constructor_id", "n_races"]], "constructor_id"
    )
    joined = actual.merge(expected)
    assert_estimates_within_tolerance(joined.approx_opponents, joined.opponents)


def test_estimates_ignore_duplicates_and_row_order_in_large_race(spark):
    results_df = spark.range(6000, numPartitions=1).selectExpr(
        "IF(id < 4000, 0, id) AS race_id", "id % 4000 AS constructor_id"
    )
    dates_df = spark.range(6000).selectExpr("id AS race_id", "DATE '2020-01-01' AS m")
    shuffled_duplicates_df = (
        results_df.union(results_df).repartition(5).sortWithinPartitions(F.rand(1))
    )

    def compute_estimates(df):
        coverage_df = sketches.estimate_coverage(
            sketches.coverage_summaries(df, dates_df)
        ).drop("n_rows")
        return tuples(coverage_df), tuples(sketches.estimate_opponent_counts(df))

    coverage, opponent_counts = compute_estimates(results_df)
    assert compute_estimates(shuffled_duplicates_df) == (coverage, opponent_counts)
    assert [n for _, _, n in opponent_counts] == pytest.approx([3999] * 4000, rel=0.05)


def test_approx_season_quantiles_are_within_rank_tolerance(result_of, medium_dir):
    totals = run_reference_query(
        medium_dir, "SELECT year(m) AS season, points_m FROM team_gold"
    ).dropna()
    actual = result_of("approx_total_quantiles")
    assert sorted(actual.season) == sorted(set(totals.season))
    for row in actual.itertuples():
        values = totals.points_m[totals.season == row.season]
        assert (row.n_totals, row.max_points_m) == (len(values), values.max())
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in set(values)
            assert (
                (values < estimate).mean() - 0.005
                <= q
                <= (values <= estimate).mean() + 0.005
            )


def test_all_frequent_values_are_reported_with_exact_counts(result_of, odd_dir):
    results = run_reference_query(odd_dir, "FROM constructor_results")
    expected = []
    for column in ("race_id", "constructor_id", "points"):
        counts = Counter(results[column].dropna().map(str))
        total = len(results)
        expected += [
            (column, value, n, total) for value, n in counts.items() if n >= total / 100
        ]
    rows = result_of("approx_frequent_values").itertuples(index=False)
    assert sorted(map(tuple, rows)) == sorted(expected)
