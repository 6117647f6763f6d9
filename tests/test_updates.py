"""Tests that in-place updates are idempotent, order-independent and recoverable after a crash."""

from dataclasses import replace
from datetime import datetime

import pytest

from scoreboard.errors import InvalidArgument, TableNotReadyError
from scoreboard.jobs import updates
from scoreboard.plans.history import History
from scoreboard.sources import keyed_log
from scoreboard.sources.inputs import parse_messages
from scoreboard.sources.table import PERIODS
from scoreboard.streaming.runner import FEED_SCHEMA
from tests.helpers import (
    get_parquet_mtimes,
    folders_summarized,
    make_df,
    make_inputs,
    paths_read,
    power_cut_while_publishing,
    tuples,
)

RACES = list(
    enumerate(["2001-05-06", "2010-03-07", "2010-09-05", "2020-01-05", "2024-06-02"], 1)
)
TEAMS = [(1, "Alder"), (2, "Birch")]
RESULTS = [
    (1, 1, "4"),
    (2, 1, "8"),
    (4, 1, "6"),
    (5, 1, "3"),
    (2, 2, None),
    (2, None, "1"),
]
LATE_RESULTS = [(2, 1, "5"), (3, 1, "12"), (2, 2, "0"), (2, None, "2"), (404, 1, "9")]


@pytest.fixture(scope="module")
def history(spark):
    return History(make_inputs(spark, RESULTS, RACES, TEAMS))


@pytest.fixture
def built(request, history, warehouse):
    warehouse = replace(warehouse, split_by=getattr(request, "param", "season"))
    warehouse.silver.replace(history.silver)
    warehouse.gold.replace(history.gold)
    return warehouse


def make_results_df(spark, rows):
    return make_inputs(spark, rows, [], []).results


def rebuild_gold(spark, rows):
    return tuples(History(make_inputs(spark, rows, RACES, TEAMS)).gold)


def make_messages_df(spark, *rows):
    feed_rows = [
        (*row[:-1], datetime(2025, 1, row[-1]), datetime(2025, 2, 1)) for row in rows
    ]
    return parse_messages(make_df(spark, FEED_SCHEMA, feed_rows))


@pytest.mark.parametrize("built", PERIODS, indirect=True)
def test_merge_recovers_from_crash_and_is_idempotent(spark, history, built):
    def merge():
        updates.run_merge(
            make_results_df(spark, LATE_RESULTS), history.dimensions, built, "week 1/2"
        )

    with power_cut_while_publishing(built.silver.path):
        merge()
    merge()
    merged_df = built.revised_silver.read().filter("year(m) = 2010")
    assert tuples(merged_df, "race_id", "constructor_id", "points", "outcome") == [
        (2, 1, 8.0, None),
        (2, 2, 0.0, "updated"),
        (2, None, 2.0, "updated"),
        (3, 1, 12.0, "inserted"),
    ]
    mtimes_before = get_parquet_mtimes(built.silver.path)
    merge()
    assert get_parquet_mtimes(built.silver.path) == mtimes_before
    quarantined_df = spark.read.parquet(built.path("quarantine", "late_results"))
    assert tuples(quarantined_df, "race_id") == [(404,)]


def test_delivery_interrupted_between_silver_and_gold_is_applied_exactly_once(
    spark, history, built
):
    def apply_delivery():
        return updates.run_delivery(
            make_results_df(spark, LATE_RESULTS), history.dimensions, built, "first"
        )

    unaffected_mtimes = [
        get_parquet_mtimes(f"{built.gold.path}/season={year}") for year in (2001, 2024)
    ]
    with power_cut_while_publishing(built.gold.path):
        apply_delivery()
    assert not apply_delivery()["replayed"]
    assert tuples(built.gold.read()) == rebuild_gold(spark, RESULTS + LATE_RESULTS)
    assert [
        get_parquet_mtimes(f"{built.gold.path}/season={year}") for year in (2001, 2024)
    ] == unaffected_mtimes

    mtimes_before = get_parquet_mtimes(built.root)
    assert apply_delivery()["replayed"]
    assert get_parquet_mtimes(built.root) == mtimes_before


@pytest.mark.parametrize("built", PERIODS, indirect=True)
def test_backfill_overwrites_range_and_recomputes_subsequent_growth(
    spark, history, built
):
    retained_rows = [row for row in RESULTS if row[0] != 2]
    in_range = [(3, 1, "12")]
    out_of_range = [(5, 1, "99")]
    for _ in range(2):
        results_df = make_results_df(spark, retained_rows + in_range + out_of_range)
        updates.run_backfill(
            results_df, history.dimensions, built, "2010-01", "2010-12"
        )
        assert tuples(built.gold.read()) == rebuild_gold(
            spark, retained_rows + in_range
        )
    with pytest.raises(InvalidArgument):
        updates.run_backfill(
            results_df, history.dimensions, built, "2011-01", "2010-12"
        )


def test_stale_correction_does_not_overwrite_or_restore_rows(spark, history, built):
    newer_df = make_messages_df(
        spark, (10, 1, 1, "void", None, 20), (11, 2, 1, "score", "2", 20)
    )
    older_df = make_messages_df(
        spark,
        (12, 1, 1, "score", "9", 10),
        (9, 2, 1, "score", "9", 20),
        (13, 3, 2, "score", "-1", 10),
    )
    for messages_df in (newer_df, older_df):
        updates.run_corrections(messages_df, history.dimensions, built)
    corrected_df = built.revised_silver.read().filter(
        "race_id < 4 AND constructor_id IS NOT NULL"
    )
    assert tuples(corrected_df, "race_id", "constructor_id", "points", "update_id") == [
        (2, 1, 2.0, 11),
        (2, 2, None, None),
        (3, 2, None, 13),
    ]
    mtimes_before = get_parquet_mtimes(built.silver.path)
    updates.run_corrections(newer_df.union(older_df), history.dimensions, built)
    assert get_parquet_mtimes(built.silver.path) == mtimes_before


def test_initial_corrections_read_silver_and_staged_rows_once(spark, history, built):
    messages_df = make_messages_df(
        spark, (1, 2, 1, "score", "2", 1), (2, 2, 2, "void", None, 1)
    )
    with paths_read() as paths, folders_summarized(spark) as summarized_dirs:
        updates.run_corrections(messages_df, history.dimensions, built)
    # Files that lack the update audit columns are opened a second time to add those columns.
    assert paths.count(f"{built.silver.path}/season=2010") == 2
    assert summarized_dirs == []


def test_edge_case_corrections_recover_from_crash(spark, history, built):
    messages_df = make_messages_df(
        spark,
        *[(1, 1, 1, "void", None, 1)] * 2,
        (2, 3, 2, "void", None, 1),
        (3, 2, None, "void", None, 1),
        (4, None, 1, "score", "7", 1),
        (None, 4, 1, "score", "7", 1),
        (5, 5, 1, "score", None, 1),
    )
    with power_cut_while_publishing(built.silver.path):
        updates.run_corrections(messages_df, history.dimensions, built)
    for batch_df in (messages_df, messages_df.limit(0)):
        updates.run_corrections(batch_df, history.dimensions, built)
        assert tuples(built.silver.read(), "race_id", "constructor_id", "points") == [
            (2, 1, 8),
            (2, 2, None),
            (2, None, 1),
            (4, 1, 6),
            (5, 1, None),
        ]


def test_single_row_delivery_reads_only_affected_and_adjacent_partitions(
    spark, history, built
):
    updates.get_gold_month_index(built)
    late_rows = [(4, 1, "7")]
    with paths_read() as paths:
        updates.run_delivery(
            make_results_df(spark, late_rows), history.dimensions, built, "one row"
        )
    layer_prefixes = ("/silver", "/gold")
    relative_paths = {
        path.removeprefix(built.root) for path in paths if "_months" not in path
    }
    assert {path for path in relative_paths if path.startswith(layer_prefixes)} == {
        "/silver/season=2020",
        *(f"/gold/season={year}" for year in (2010, 2020, 2024)),
    }
    assert tuples(built.gold.read()) == rebuild_gold(spark, RESULTS + late_rows)


@pytest.mark.parametrize("built", ["month"], indirect=True)
def test_growth_is_recomputed_across_long_gap_and_deleted_months(spark, history, built):
    voids_df = make_messages_df(
        spark, (1, 2, 1, "void", None, 1), (2, 4, 1, "void", None, 1)
    )
    updates.recompute_gold_totals(
        built, updates.correct_results(voids_df, history.dimensions, built)
    )
    updates.run_delivery(
        make_results_df(spark, [(1, 1, "6")]), history.dimensions, built, "old"
    )
    alder_df = built.gold.read().filter("constructor_id = 1")
    assert tuples(alder_df, "year(m)", "points_m", "mom_growth") == [
        (2001, 6, None),
        (2024, 3, -0.5),
    ]


def test_growth_is_recomputed_when_index_has_duplicate_months(
    spark, history, built, monkeypatch
):
    monkeypatch.setattr(keyed_log, "COMPACT_EVERY", 3)
    updates.get_gold_month_index(built).append(
        built.gold.read().select("constructor_id", "m")
    )
    late_rows = [
        (1, None, "4"),
        (1, None, "4"),
        (2, 1, "9"),
        (3, 1, None),
        (None, 2, "1"),
    ]
    for name, rows in [("odd", late_rows), ("empty", [])]:
        updates.run_delivery(
            make_results_df(spark, rows), history.dimensions, built, name
        )
        assert tuples(built.gold.read()) == rebuild_gold(spark, RESULTS + late_rows)


@pytest.mark.parametrize("direction", [1, -1])
def test_corrections_override_late_results_in_either_order(
    spark, history, built, direction
):
    corrections_df = make_messages_df(
        spark, (1, 1, 1, "void", None, 1), (2, 2, 1, "score", "2", 1)
    )
    late_df = make_results_df(spark, [(1, 1, "9"), (2, 1, "9"), (4, 1, "9")])
    steps = [
        lambda: updates.run_corrections(corrections_df, history.dimensions, built),
        lambda: updates.run_merge(late_df, history.dimensions, built, "late"),
    ]
    for step in steps[::direction]:
        step()
    alder_df = built.silver.read().filter("constructor_id = 1")
    assert tuples(alder_df, "race_id", "points") == [(2, 2), (4, 9), (5, 3)]


def test_updates_require_initialized_warehouse(spark, history, warehouse):
    with pytest.raises(TableNotReadyError):
        updates.run_merge(
            make_results_df(spark, LATE_RESULTS), history.dimensions, warehouse, "first"
        )
