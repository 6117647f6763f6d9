"""Tests for analytics and audit queries on a synthetic dataset small enough to verify by hand.

       Jan 2020         Apr 2020   Jan 2021
       race 1, race 2   race 3     race 4
Alder     6       4        5         20
Birch     6       4        -          0
Cedar   null      -       15       negative
"""

from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scoreboard.catalog import get_all_queries
from scoreboard.plans.history import History
from scoreboard.plans.layers import to_gold
from scoreboard.quality.layers import reconcile
from scoreboard.sources.inputs import InputTables
from tests.helpers import run_concurrently, tuples

JAN = date(2020, 1, 1)
APR = date(2020, 4, 1)
NEXT_JAN = date(2021, 1, 1)
RESULTS = [
    (1, 1, "6"),
    (1, 2, "6"),
    (1, 3, "NA"),
    (2, 1, "4"),
    (2, 2, "4"),
    (2, 2, "1"),
]
RESULTS += [
    (3, 1, "5"),
    (3, 3, "15"),
    (4, 1, "20"),
    (4, 2, "0"),
    (4, 3, "-2"),
    (5, 9, "4,5"),
]
TABLES = {
    "races": (
        "race_id race_date",
        [
            *enumerate(
                [
                    "2020-01-05",
                    "2020-01-31T23:30-05:00",
                    "2020-04-09",
                    "2021-01-03",
                    "?",
                ],
                1,
            )
        ],
    ),
    "constructors": (
        "constructor_id constructor_name nationality",
        [(1, "Alder", "Elvish"), (2, "Birch", " ELVISH"), (3, "Cedar", "NA")],
    ),
    "constructor_results": (
        "result_id race_id constructor_id points",
        [(result_id, *result) for result_id, result in enumerate(RESULTS)],
    ),
    "sprint_results": (
        "sprint_result_id race_id driver_id constructor_id points grid finish_position status_id "
        "fastest_lap_time",
        [
            (1, 1, 10, 1, "2", 4, 1, 1, "1:00.000"),
            (2, 1, 10, 1, "1", 4, 2, 1, "0:10"),
            (3, 1, 20, 2, "2", 0, 2, 1, "1:30.000"),
            (4, 3, 10, 1, None, 1, None, 2, "1:40.000"),
            (5, 3, 20, 2, "3", 2, 1, 1, "1:20.000"),
        ],
    ),
    "finish_statuses": ("status_id status_text", [(1, "Finished"), (2, "Engine")]),
}

# Query name -> (filter condition, select expressions, expected rows).
EXPECTED = {
    "previous_total": (
        "m > '2020-01-01'",
        "constructor_id, months_back, growth_basis",
        [
            *(
                (constructor_id, gap, "across_gap")
                for constructor_id, gap in [(1, 3), (1, 9), (2, 12)]
            ),
            (3, 3, "previous_missing"),
            (3, 9, "total_missing"),
        ],
    ),
    "calendar_growth": (
        "constructor_id = 1 AND m <= '2020-05-01'",
        "month(m), points_m, calendar_growth",
        [(1, 10, None), (2, 0, -1), (3, 0, None), (4, 5, None), (5, 0, -1)],
    ),
    "year_over_year_growth": (
        "year(m) = 2021",
        "constructor_id, yoy_growth, ytd_points, prior_ytd_points",
        [(1, 1, 20, 10), (2, -1, 0, 10), (3, None, None, None)],
    ),
    "rolling_form": (
        "year(m) = 2021",
        "constructor_id, scored_months, points_12m, round(decayed_points,2)",
        [(1, 2, 25, 24.27), (2, 1, 0, 2.5), (3, 1, 15, 5.3)],
    ),
    "growth_leaders": (
        "true",
        "m, direction, constructor_id",
        [(APR, "down", 1), (NEXT_JAN, "down", 2), (NEXT_JAN, "up", 1)],
    ),
    "pre_race_form": (
        "race_id >= 3",
        "race_id, constructor_id, form_m, form_points_m",
        [
            (3, 1, JAN, 10),
            (3, 3, None, None),
            (4, 1, APR, 5),
            (4, 2, JAN, 10),
            (4, 3, APR, 15),
        ],
    ),
    "points_trend": ("true", "constructor_id, round(slope*78,9)", [(1, 80)]),
    "rank_movement": (
        "m > '2020-01-01'",
        "year(m), pos, constructor_id, places_gained",
        [
            (2020, 1, 3, 2),
            (2020, 2, 1, -1),
            (2021, 1, 1, 1),
            (2021, 2, 2, None),
            (2021, 3, 3, -2),
        ],
    ),
    "top_ten_spells": (
        "true",
        "constructor_id, first_m, n_months, months_led",
        [(1, JAN, 3, 2), (2, JAN, 1, 0), (2, NEXT_JAN, 1, 0), (3, JAN, 3, 1)],
    ),
    "season_standings": (
        "season = 2020",
        "pos, constructor_id, season_points, n_wins, gap_to_leader",
        [(1, 1, 15, 2, 0), (2, 3, 15, 1, 0), (3, 2, 10, 2, 5)],
    ),
    "season_progress": (
        "year(m) = 2020",
        "month(m), pos, constructor_id, points_to_date",
        [
            *[(1, 1, 1, 10), (1, 2, 2, 10), (1, 3, 3, None)],
            *[(4, 1, 1, 15), (4, 2, 3, 15), (4, 3, 2, 10)],
        ],
    ),
    "constructor_careers": (
        "true",
        "pos, constructor_id, career_points, best_m, months_led",
        [(1, 1, 35, NEXT_JAN, 2), (2, 3, 15, APR, 1), (3, 2, 10, JAN, 0)],
    ),
    "era_adjusted_totals": (
        "true",
        "constructor_id, m, share_m",
        [
            *[(1, JAN, 1), (1, APR, 0.25), (1, NEXT_JAN, 1)],
            *[(2, JAN, 1), (2, NEXT_JAN, 0), (3, APR, 0.75)],
        ],
    ),
    "scoring_streaks": (
        "true",
        "constructor_id, n_races, streak_points, first_race_id",
        [(1, 4, 35, 1), (2, 2, 10, 1), (3, 1, 15, 3)],
    ),
    "head_to_head": (
        "true",
        "constructor_a, constructor_b, a_wins, b_wins, draws",
        [(1, 2, 1, 0, 2), (1, 3, 0, 1, 0)],
    ),
    "record_against_rivals": (
        "true",
        "constructor_b, a_points, b_points",
        [(2, 30, 10), (3, 5, 15)],
    ),
    "monthly_distribution": (
        "true",
        "m, median_points, p90_points, gini",
        [(JAN, 10, 10, 0), (APR, 10, 14, 0.25), (NEXT_JAN, 10, 18, 0.5)],
    ),
    "debut_cohorts": (
        "true",
        "seasons_since, retention, total_points",
        [(0, 1, 40), (1, 1, 20)],
    ),
    "nationality_rollup": (
        "decade IS NULL",
        "grain, nationality, n_results, total_points",
        [
            ("nationality", "elvish", 7, 45),
            ("nationality", None, 3, 15),
            ("total", None, 10, 60),
        ],
    ),
    "sprint_monthly_totals": (
        "constructor_id < 3 AND year(m) = 2020",
        "constructor_id, m, combined_points, sprint_share",
        [(1, JAN, 12, 1 / 6), (1, APR, 5, None), (2, JAN, 12, 1 / 6), (2, APR, 3, 1)],
    ),
    "sprint_reliability": (
        "true",
        "constructor_id, retirement_rate, top_cause, mean_places_gained",
        [(1, 0.5, "Engine", 3), (2, 0, None, 1)],
    ),
    "sprint_pace": (
        "true",
        "constructor_id, n_fastest, median_ratio, best_lap_ms",
        [(1, 1, 1.125, 60_000), (2, 1, 1.25, 80_000)],
    ),
    "driver_leaderboard": (
        "true",
        "ym, pos, driver_id, mom_growth",
        [
            *[("2020-01", 1, 10, None), ("2020-01", 2, 20, None)],
            *[("2020-04", 1, 20, 0.5), ("2020-04", 2, 10, None)],
        ],
    ),
    "points_text_audit": (
        "verdict <> 'valid' OR n_rows > 1",
        "points_text, cleaned, verdict",
        [
            *[("-2", None, "negative"), ("4", 4, "valid"), ("4,5", None, "unreadable")],
            *[("6", 6, "valid"), ("NA", None, "missing")],
        ],
    ),
    "date_text_audit": (
        "verdict <> 'local'",
        "race_id, verdict, m, other_month_in_utc",
        [(2, "zoned", JAN, True), (5, "unreadable", None, None)],
    ),
    "orphan_references": (
        "true",
        "race_problem, constructor_problem",
        [("no_date", "unknown")],
    ),
    "check_unique": (
        "true",
        "race_id, constructor_id, min_points, max_points",
        [(2, 2, 1, 4)],
    ),
    "null_profile": (
        "true",
        "n_rows, n_pairs, missing_points, missing_dates",
        [(12, 11, 2, 1)],
    ),
}


@pytest.fixture(scope="module")
def folder(small_dir, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("worked")
    for name, (columns, rows) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def shown(spark, folder):
    def run_query(name: str) -> list[tuple]:
        condition, columns, _ = EXPECTED[name]
        return tuples(
            get_all_queries()[name](spark, folder).filter(condition),
            *columns.split(", "),
        )

    return run_concurrently({name: partial(run_query, name) for name in EXPECTED})


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(shown, name):
    assert shown[name].result() == EXPECTED[name][2]


def test_reconciliation_detects_row_missing_from_silver(spark, folder):
    tables = InputTables(spark, folder)
    incomplete_silver_df = History(tables).silver.filter(
        "NOT (race_id = 3 AND constructor_id = 1)"
    )
    discrepancy_expr = "bronze_points - dropped_points - negative_points - gold_points"
    reconciliation_df = reconcile(
        tables, incomplete_silver_df, to_gold(incomplete_silver_df)
    )
    assert tuples(reconciliation_df, "m", "dropped_points", discrepancy_expr) == [
        (JAN, 1, 0),
        (APR, 0, 5),
        (NEXT_JAN, 0, 0),
    ]
