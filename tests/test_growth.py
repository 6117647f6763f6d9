"""Scalability tests: shuffle, broadcast and storage sizes must stay proportional to the workload."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreboard.jobs import change_feed, replay, updates
from scoreboard.jobs.layers import run_silver
from scoreboard.models import affinity, encounters, ratings, succession, titles
from scoreboard.operators import balanced, joins, meetings, ordered
from scoreboard.operators.spelling import find_fuzzy_matches
from scoreboard.plans import layers
from scoreboard.plans.history import History
from scoreboard.quality.layers import layer_reconciliation
from scoreboard.quality.steps import quality_issues
from scoreboard.session import SMALL_FILE_OPTIONS, session_settings
from scoreboard.sources import files
from scoreboard.sources.inputs import InputFrames
from scoreboard.sources.table import TableSpec
from scoreboard.sources.warehouse import Warehouse
from scoreboard.streaming.layers import stream_leaderboard
from tests.helpers import (
    measure_checkpoint_bytes,
    make_df,
    plan_of,
    rows_shuffled,
    steps_taken,
    tuples,
)

ENTRIES_SCHEMA = "race_id long, constructor_id long, m date, points double"


@pytest.fixture(autouse=True)
def planned_as_if_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_league_entries(spark, n_races: int, n_teams: int = 8):
    """Build two seasons of entries in which every team enters every race."""
    return spark.range(n_races * n_teams).selectExpr(
        f"id DIV {n_teams} AS race_id",
        f"id % {n_teams} AS constructor_id",
        "make_date(2000 + race_id % 2, 5, 1) AS m",
        "timestampadd(MINUTE, race_id, CAST(m AS timestamp_ntz)) AS race_date",
        "pmod(hash(id), 40) / 2 + constructor_id AS points",
    )


@pytest.mark.parametrize("scale", [1, 0.3])
def test_title_probabilities_do_not_explode_possible_totals(spark, monkeypatch, scale):
    entries = make_league_entries(spark, 10).withColumn(
        "points", F.col("points") * scale
    )
    calendar_rows = [
        (race, date(2000, 5 if race < 10 else 9, 1), 1, 2000) for race in range(16)
    ]
    calendar = make_df(
        spark, "race_id long, m date, championship_id long, season int", calendar_rows
    )
    with steps_taken(spark, lambda df: df.count()) as row_counts:
        probabilities = tuples(titles.compute_title_probabilities(entries, calendar))
    assert max(row_counts) <= 80

    monkeypatch.setattr(titles, "_TEAMS_AT_ONCE", 2)
    distributed = tuples(titles.compute_title_probabilities(entries, calendar))
    assert np.array(probabilities) == pytest.approx(np.array(distributed), abs=1e-11)


def test_strength_iteration_shuffle_scales_with_teams_not_entries(spark):
    entries = make_league_entries(spark, 500)
    with steps_taken(
        spark, lambda df: "amount" in df.columns and rows_shuffled(df)
    ) as shuffle_counts:
        assert ratings.fit_strengths(entries).count() == 8
    assert 0 < max(shuffle_counts) < 400


def test_strengths_are_independent_of_race_size_threshold(spark, monkeypatch):
    entries = make_league_entries(spark, 40).filter(
        "race_id % 3 = 0 OR constructor_id < 5"
    )
    expected = tuples(ratings.fit_strengths(entries))
    monkeypatch.setattr(encounters, "CROWDED", 6)
    assert np.array(tuples(ratings.fit_strengths(entries))) == pytest.approx(
        np.array(expected)
    )


def test_fuzzy_matches_are_limited_to_same_season(spark):
    schema = "season int, text string"
    new_names = make_df(
        spark, schema, [(1, "red racing"), (2, "red racing"), (None, "rod racing")]
    )
    old_names = make_df(
        spark, schema, [(1, "red rac1ng"), (3, "red racing"), (None, "red racing")]
    )
    assert tuples(find_fuzzy_matches(new_names, old_names, within=["season"])) == [
        (1, "red racing", "red rac1ng", 1),
        (None, "rod racing", "red racing", 1),
    ]


def test_season_ratings_do_not_broadcast(spark):
    with steps_taken(spark, plan_of) as plans:
        assert ratings.rate_seasons(make_league_entries(spark, 20)).count() == 16
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_dominance_iteration_shuffle_scales_with_teams_not_entries(spark):
    entries = make_league_entries(spark, 1000, n_teams=3)
    with steps_taken(
        spark, lambda df: "amount" in df.columns and rows_shuffled(df)
    ) as shuffle_counts:
        assert ratings.fit_dominance(entries).count() == 3
    assert 0 < max(shuffle_counts) < 300


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS a", "string(id % 7) AS b")
    keys_df = df.filter("a IS NULL OR a % 20 = 0")
    for n_keys, max_candidates in [(None, 1100), (1000, 2000), (1, 20_000)]:
        candidates, unmatched = joins.split_by_bloom_filter(
            df, keys_df, ["a", "b"], n_keys
        )
        assert keys_df.exceptAll(candidates).count() == 0
        assert 20_000 - unmatched.count() == candidates.count() <= max_candidates


@pytest.fixture
def table_and_many_changes(spark, tmp_path, monkeypatch):
    """Return a 20,000-row table and 1,000 changes that exceed the lowered broadcast threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500 * 64)
    spec = TableSpec(
        "scores", {"id": "bigint", "m": "date", "x": "bigint"}, key=("id",)
    )
    table = Warehouse(spark, str(tmp_path), "season").table(spec)
    df = spark.range(20_000).selectExpr(
        "id", "make_date(2000 + id % 3, 1, 1) AS m", "0L AS x"
    )
    table.replace(df)
    return table, df.filter("id % 20 = 0").withColumn("x", F.expr("1L"))


def test_large_key_lookup_avoids_full_table_shuffle(table_and_many_changes):
    table, changes = table_and_many_changes
    assert tuples(table.find(changes), "id") == tuples(changes, "id")
    assert 0 < rows_shuffled(table.find(changes)) < 5000


def test_upsert_rewrites_large_table_with_minimal_shuffle(
    spark, table_and_many_changes
):
    table, changes = table_and_many_changes
    with steps_taken(spark, rows_shuffled) as shuffle_counts:
        table.upsert(changes.filter("id < 100"))
    assert tuples(table.read(), "count(*)", "sum(x)") == [(20_000, 5)]
    assert sum(shuffle_counts) < 100


def test_large_upsert_sizes_sort_partitions_by_max_records_per_file(
    spark, table_and_many_changes, monkeypatch
):
    monkeypatch.setitem(SMALL_FILE_OPTIONS, "maxRecordsPerFile", 250)
    table, changes = table_and_many_changes
    with steps_taken(
        spark, lambda df: "season" in df.columns and count_rows_per_partition(df)
    ) as sizes:
        table.upsert(changes)
    assert tuples(table.read(), "count(*)", "sum(x)") == [(20_000, 1000)]
    assert sum(sizes[-1]) == 20_000 and max(sizes[-1]) <= 500


def test_gold_merge_finds_adjacent_months_with_single_index_sort(spark, warehouse):
    gold = layers.to_gold(
        make_league_entries(spark, 4).withColumn("constructor_name", F.lit("team"))
    )
    warehouse.gold.replace(gold)
    totals = gold.filter("year(m) = 2000").drop("mom_growth")
    with steps_taken(spark, plan_of) as plans:
        assert updates.merge_gold_totals(warehouse, totals, totals).count() == 16
    (lookup_plan,) = (plan for plan in plans if "given" in plan)
    assert (
        "LeftAnti" not in lookup_plan and lookup_plan.count("Sort [constructor_id") == 1
    )


def test_streaming_leaderboard_reads_inputs_once_without_range_partitioning(
    spark, small_dir
):
    with steps_taken(spark, lambda df: f"{df.inputFiles()} {plan_of(df)}") as steps:
        stream_leaderboard(spark, small_dir)
    for name in ("races", "constructors", "constructor_results"):
        assert sum(f"/{name}.parquet" in step for step in steps) == 1
    assert not any("rangepartitioning" in step for step in steps)


def test_label_propagation_shuffle_scales_with_teams_not_entries(spark):
    def measure_label_shuffle(df):
        return "championship" in df.columns and rows_shuffled(df)

    with steps_taken(spark, measure_label_shuffle) as shuffle_counts:
        championships = succession.championships(make_league_entries(spark, 500))
    assert tuples(championships.races.select("championship").distinct()) == [(0,), (1,)]
    assert 0 < max(shuffle_counts) < 400


def test_championships_are_independent_of_race_size_threshold(spark, monkeypatch):
    rng, results = random.Random(2), []
    entrants = [
        rng.sample(range(race // 2, race // 2 + 7), rng.randint(1, 6))
        for race in range(12)
    ]
    rows = [
        (r, t, date(2000 + r % 2, 5, 1), 1.0)
        for r, teams in enumerate(entrants)
        for t in teams
    ]
    for threshold in (100, 3):
        monkeypatch.setattr(encounters, "CROWDED", threshold)
        results.append(
            [
                *map(
                    tuples,
                    succession.championships(make_df(spark, ENTRIES_SCHEMA, rows)),
                )
            ]
        )
    assert results[0] == results[1]


def test_correction_recomputes_only_affected_and_adjacent_months(spark):
    monthly_rows = [
        (race, 1, date(1990 + race // 12, 1 + race % 12, 1), 1.0) for race in range(360)
    ]
    scores = make_df(spark, ENTRIES_SCHEMA, monthly_rows)
    days = [datetime(2025, 1, d) for d in range(1, 31)]
    messages = make_df(
        spark,
        "update_id long, race_id long, constructor_id long, kind string, points double, "
        "issued_at timestamp_ntz, received_at timestamp_ntz",
        [(day.day, 10 * day.day, 1, "score", 2.0, day, day) for day in days],
    )
    changes = change_feed.gold_changes(scores, messages, scores)
    assert (
        tuples(changes, "new_points_m", "new_growth")
        == [(1, -0.5)] * 30 + [(2, 1)] * 30
    )
    assert rows_shuffled(changes) < 1000


def test_counting_recovered_results_does_not_shuffle_gold(spark, small_dir):
    assert rows_shuffled(replay.replay_quarantine(spark, small_dir)) == 0


def test_ordered_scan_sizes_partitions_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_SLICE_ROWS", 50)
    monkeypatch.setattr(ordered, "_TASK_ROWS", 500)
    df = spark.range(10_000).withColumn("team", F.lit(1))
    numbered = ordered.scan(df, ["team"], ["id"], n=ordered.row_number())
    rows = tuples(numbered, "id", "n", "spark_partition_id()")
    assert [row[:2] for row in rows] == [(n, n + 1) for n in range(10_000)]
    assert np.bincount([partition_id for *_, partition_id in rows]).max() <= 1200


def test_large_upsert_avoids_full_table_shuffle(spark, table_and_many_changes):
    table, changes = table_and_many_changes
    with steps_taken(spark, rows_shuffled) as shuffle_counts:
        table.upsert(changes.withColumn("deleted", F.expr("id % 100 = 0")))
    assert tuples(table.read(), "count(*)", "count(DISTINCT id)", "sum(x)") == [
        (19800, 19800, 800)
    ]
    assert sum(shuffle_counts) < 10_000


def test_race_entry_pairing_sizes_partitions_by_pair_count(spark, monkeypatch):
    monkeypatch.setattr(meetings, "_TASK_MEETINGS", 500)
    pairs = meetings.pair_race_entries(
        meetings.with_field_size(make_league_entries(spark, 500))
    )
    partition_sizes = np.bincount(
        [partition_id for (partition_id,) in tuples(pairs, "spark_partition_id()")]
    )
    assert partition_sizes.sum() == 500 * 28 and partition_sizes.max() <= 1200


@pytest.mark.parametrize("chosen, suffix", [(None, "zstd"), ("gzip", "gz")])
def test_write_parquet_uses_zstd_unless_codec_is_configured(
    spark, tmp_path, chosen, suffix
):
    settings = {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    with session_settings(spark, settings):
        written = files.write_parquet(spark.range(9), str(tmp_path / "rows"))
    assert {name.split(".")[-2] for name in written.inputFiles()} == {suffix}


def make_bronze_with_one_update(spark):
    """Build 4,000 bronze results plus one row with a duplicate key and a higher score."""
    df = make_league_entries(spark, 500).withColumn("constructor_name", F.lit("team"))
    updated = df.filter("race_id = 7 AND constructor_id = 3").withColumn(
        "points", F.lit(99.0)
    )
    return df.union(updated)


def test_silver_finds_duplicate_keys_before_ranking(spark, warehouse):
    warehouse.bronze.replace(make_bronze_with_one_update(spark))
    with steps_taken(spark, plan_of) as plans:
        assert run_silver(warehouse)["dropped"] == 1
    assert tuples(warehouse.silver.read(), "count(*)", "max(points)") == [(4000, 99)]
    (ranking_plan,) = (plan for plan in plans if "row_number" in plan)
    assert "bit_or" in ranking_plan.partition("row_number")[2]


def test_deduplication_plan_excludes_upstream_join(spark):
    names = spark.range(8).selectExpr(
        "id AS constructor_id", "string(id) AS constructor_name"
    )
    joined = layers.attach_names(
        make_bronze_with_one_update(spark).drop("constructor_name"), names
    )
    deduplicated = layers.deduplicate_results(joined)
    assert tuples(deduplicated, "count(*)", "max(points)") == [(4000, 99)]
    assert "SortMergeJoin" not in plan_of(deduplicated)


def test_quality_issues_plan_has_no_sort_merge_join(spark, small_dir):
    assert "SortMergeJoin" not in plan_of(quality_issues(spark, small_dir))


def count_rows_per_partition(df) -> list[int]:
    return [n for _, n in tuples(df.groupBy(F.spark_partition_id()).count())]


def test_bronze_join_bounds_partition_size_with_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(balanced, "_TASK_ROWS", 500)
    results = spark.range(20_000).selectExpr(
        "id DIV 10 AS race_id",
        "if(id % 10 = 0, 0, id % 2000) AS constructor_id",
        "1D AS points",
    )
    races = spark.range(2000).selectExpr(
        "id AS race_id", "timestamp_ntz'2000-05-01' AS race_date"
    )
    teams = spark.range(2000).selectExpr(
        "id AS constructor_id", "string(id) AS constructor_name"
    )
    bronze = layers.to_bronze(InputFrames(results, races, teams))
    partition_sizes = count_rows_per_partition(bronze)
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 1000
    assert rows_shuffled(bronze) < 45_000


def test_silver_name_lookup_bounds_partition_size_with_skewed_and_null_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(balanced, "_TASK_ROWS", 500)
    key_expr = "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 2100 END AS constructor_id"
    results = spark.range(20_000).selectExpr(
        "id DIV 5 AS race_id", key_expr, "1D AS points"
    )
    races = spark.range(4000).selectExpr(
        "id AS race_id", "timestamp_ntz'2000-05-01' AS race_date"
    )
    teams = spark.range(2500).selectExpr(
        "id % 2000 AS constructor_id", "string(nullif(id, 702)) AS constructor_name"
    )
    history = History(InputFrames(results.union(results), races, teams))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        silver = history.balanced().silver
        assert tuples(silver) == tuples(history.silver)
        assert max(count_rows_per_partition(silver)) <= 2000


@pytest.mark.parametrize(
    "own, other", [("long", "long"), ("string", "string"), ("long", "int")]
)
def test_salted_lookup_preserves_null_unmatched_and_duplicate_keys(
    spark, monkeypatch, own, other
):
    monkeypatch.setattr(balanced, "_TASK_ROWS", 200)
    key_expr = (
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 0 WHEN 2 THEN -1 ELSE id % 300 END"
    )
    df = spark.range(0, 2000, 1, 6).selectExpr(
        f"CAST({key_expr} AS {own}) AS k", "id % 7 AS x"
    )
    lookup_df = spark.range(400).selectExpr(
        f"CAST(nullif(id % 250, 3) AS {other}) AS k", "id AS y"
    )
    expected = tuples(joins.lookup(df, lookup_df, "k"))
    assert tuples(balanced.salted_lookup(df, lookup_df, "k")) == expected


@pytest.mark.parametrize("limit, shuffles", [("1MB", False), ("4k", True)])
def test_salted_lookup_respects_broadcast_threshold(
    spark, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(balanced, "_TASK_ROWS", 200)
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS name")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined = balanced.salted_lookup(spark.range(1000), lookup_df, "id")
        assert (rows_shuffled(joined) > 0) == shuffles


def test_find_duplicate_keys_bounds_partition_size_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(balanced, "_TASK_ROWS", 500)
    monkeypatch.setattr(balanced, "_BUCKETS", 64)
    df = spark.range(30_000).selectExpr(
        "if(id < 10000, id % 6000, NULL) AS a", "a % 7 AS b"
    )
    duplicate_keys = balanced.find_duplicate_keys(df, ["a", "b"])
    assert tuples(duplicate_keys) == [*((a, a % 7) for a in range(4000)), (None, None)]
    assert max(count_rows_per_partition(duplicate_keys)) <= 250
    assert rows_shuffled(duplicate_keys) < 11_000


def test_affinity_computes_last_season_per_constructor_once(spark, warehouse):
    circuits = spark.range(40).selectExpr("id AS race_id", "id % 5 AS circuit_id")
    with steps_taken(spark, plan_of) as plans:
        predictions = affinity.run_affinity(
            make_league_entries(spark, 40), circuits, warehouse, sweeps=1
        )
    assert predictions.rows.count() == 40
    assert sum("last_season" in plan for plan in plans) == 1


def test_reconciliation_compresses_silver_checkpoint(spark, medium_dir):
    n_results = spark.read.parquet(f"{medium_dir}/constructor_results.parquet").count()
    assert (
        measure_checkpoint_bytes(spark, lambda: layer_reconciliation(spark, medium_dir))
        < 40 * n_results
    )
