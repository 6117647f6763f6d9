"""Tests for generic DataFrame operators against brute-force results on skewed data."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoreboard.errors import ChecksFailed, InvalidArgument, MissingColumns
from scoreboard.operators import checks, joins, ordered
from scoreboard.operators.components import connected_components
from scoreboard.operators.meetings import pair_race_entries, with_field_size
from scoreboard.operators.quantiles import quantiles
from scoreboard.operators.ranking import most_common, top_k
from scoreboard.operators.spelling import find_fuzzy_matches
from scoreboard.session import session_settings
from tests.helpers import edit_distance, make_df, plan_of, tuples


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 601 rows skewed towards team 1, with null keys and many null or duplicate values."""
    choice = random.Random(1).choice
    rows = [
        (choice([1] * 6 + [2, 3, None]), i, choice([None, None, *range(12)]))
        for i in range(600)
    ]
    return make_df(spark, "team long, id long, x long", [*rows, (4, 600, None)])


def test_scan_matches_window_functions(lopsided, many_partitions):
    order_by = [F.xxhash64("id").desc()]
    actual_df = ordered.scan(
        lopsided,
        ["team"],
        order_by,
        n=ordered.row_number(),
        before=ordered.sum_before("x"),
        best_before=ordered.max_before("x"),
        lag=ordered.previous("x"),
        lead=ordered.following("x"),
        total=ordered.total("x"),
        highest=ordered.highest("x"),
    )
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(*order_by)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = lopsided.select(
        "*",
        F.row_number().over(ordered_window),
        F.zeroifnull(F.sum("x").over(preceding_window)),
        F.max("x").over(preceding_window),
        F.lag("x").over(ordered_window),
        F.lead("x").over(ordered_window),
        F.sum("x").over(team_window),
        F.max("x").over(team_window),
    )
    assert tuples(actual_df) == tuples(expected_df)


def test_scan_distributes_single_group_across_partitions(spark, many_partitions):
    single_group_df = spark.range(4000).withColumn("team", F.col("id") * 0)
    scanned_df = ordered.scan(
        single_group_df, ["team"], ["id"], before=ordered.sum_before("id")
    )
    partition_counts = (
        scanned_df.groupBy(F.spark_partition_id())
        .agg(F.count("before").alias("n"))
        .collect()
    )
    assert max(row.n for row in partition_counts) < 2000


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_is_independent_of_window_group_limit_threshold(
    spark, lopsided, threshold
):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_df = top_k(lopsided, ["team"], [F.desc_nulls_last("x"), "id"], 3)
    rows = sorted(lopsided.collect(), key=lambda r: (r.x is None, -(r.x or 0), r.id))
    for team in (1, 4, None):
        expected = [
            (rank, r.id)
            for rank, r in enumerate((r for r in rows if r.team == team), 1)
        ]
        assert (
            tuples(top_df.filter(F.col("team").eqNullSafe(team)), "pos", "id")
            == expected[:3]
        )


def test_top_k_applies_partial_limit_before_shuffle(lopsided):
    assert "Partial" in plan_of(top_k(lopsided, ["team"], ["x", "id"], 3))
    with pytest.raises(InvalidArgument):
        top_k(lopsided, ["team"], ["x"], 0)


def test_quantiles_and_modes_are_exact(lopsided, many_partitions):
    rows = lopsided.dropna(subset="x").collect()
    modes = dict(most_common(lopsided, ["team"], "x").collect())
    quantile_rows = quantiles(
        lopsided, ["team"], "x", low=0.0, third=0.337, half=0.5, top=1.0
    ).collect()
    assert {row.team for row in quantile_rows} == {1, 2, 3, None}
    for team, *actual in quantile_rows:
        values = [row.x for row in rows if row.team == team]
        assert actual == pytest.approx(np.quantile(values, [0, 0.337, 0.5, 1]))
        assert modes[team] == min(statistics.multimode(values))


def test_joins_are_null_safe(spark):
    df = make_df(spark, "id long", [(0,), (1,), (None,)])
    lookup_df = make_df(
        spark, "id long, name string", [(1, "one"), (None, "none"), (None, "none")]
    )
    joined_df = joins.lookup(df, lookup_df.distinct(), "id")
    assert tuples(joined_df) == [(0, None), (1, "one"), (None, "none")]
    assert tuples(joins.semi_join(df, lookup_df, "id")) == [(1,), (None,)]
    assert tuples(joins.anti_join(df, lookup_df, "id")) == [(0,)]


LOW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize(
    ("n_lookups", "settings"),
    [(1, {"spark.sql.adaptive.forceOptimizeSkewedJoin": False}), (2, {})],
)
def test_lookups_before_aggregation_use_skew_join(spark, n_lookups, settings):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy(F.expr("id DIV 2 AS key")).count()
    with session_settings(spark, LOW_THRESHOLD_CONF | settings):
        for _ in range(n_lookups):
            df = joins.lookup(df, lookup_df, "key").selectExpr(
                "key", "payload ^ count AS payload"
            )
        summary_df = df.groupBy("key").max("payload").groupBy().min()
        summary_df.collect()
    assert plan_of(summary_df).count("skew=true") == n_lookups


def test_broadcast_hint_is_applied_only_within_size_threshold(spark):
    df = spark.range(3)
    assert joins.broadcast_if_small(df, joins.BROADCAST_BYTES + 1, row_bytes=1) is df
    assert joins.broadcast_if_small(df, joins.BROADCAST_BYTES, row_bytes=1) is not df


def test_blocked_pairing_emits_each_entrant_pair_once(spark):
    rows = [
        (race, team, 1.0)
        for race, size in [(1, 23), (2, 3), (3, 1)]
        for team in range(size)
    ]
    entries_df = make_df(
        spark, "race_id long, constructor_id long, points double", rows
    )
    entries_df = with_field_size(entries_df)
    expected = [(r, a, b) for r, a, _ in rows for s, b, _ in rows if r == s and a < b]
    assert (
        tuples(
            pair_race_entries(entries_df, 4), "race_id", "constructor_id", "opponent_id"
        )
        == expected
    )


def test_quality_checks_count_violations_in_one_pass(spark):
    sample_df = spark.sql(
        """SELECT * FROM VALUES (1, DATE '2020-01-01', 'x'), (NULL, DATE '2020-01-02', 'x'),
           (NULL, NULL, 'x'), (NULL, DATE '2020-02-01', 'x') AS t(id, m, race_date)"""
    )

    def build_checks(df):
        return [
            checks.unique_check("unique_id", ["id"]),
            checks.month_start_check(),
            checks.temporal_types(df),
            checks.row_count(sample_df.limit(1)),
            checks.non_empty(),
        ]

    with pytest.raises(ChecksFailed, match="sample failed.*unique_id") as exc_info:
        checks.require("sample", sample_df, build_checks(sample_df))
    expected = {"unique_id": 1, "month_start": 2, "temporal_types": 1, "row_count": 3}
    assert exc_info.value.violations == expected

    valid_df = sample_df.filter("id = 1").drop("race_date")
    checks.require("sample", valid_df, build_checks(valid_df))
    with pytest.raises(ChecksFailed, match="non_empty"):
        checks.require("sample", valid_df.limit(0), build_checks(valid_df))
    with pytest.raises(
        MissingColumns, match="sample lacks required columns: name, points"
    ):
        checks.require_columns("sample", sample_df, ["id", "points", "name"])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(2).sample(range(-100, 100), 200)
    star_edges = [(2000, leaf) for leaf in range(1000, 1300)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    roots_df = connected_components(make_df(spark, "node long, neighbour long", edges))
    expected = {node: -100 for node in chain_nodes if node != -100}
    expected |= {node: 1000 for node in [*range(1001, 1300), 2000]} | {5001: 5000}
    assert tuples(roots_df) == sorted(expected.items())


def test_fuzzy_matches_are_exactly_the_pairs_within_edit_distance_two(spark):
    rng = random.Random(3)
    alphabet = "ab \u00e9\u0436\U0001f3c1"

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *alphabet])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    lengths = [0, 1, 1, 2, 2, 3, 4, 5, 7, 8, 9, 15, 23, 24, 26, 27, 40, 95, 96, 130]
    words = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    references = {*words, *map(add_typos, words)}
    queries = {add_typos(word) for word in words for _ in range(12)}
    dfs = [
        make_df(spark, "text string", [(text,) for text in texts])
        for texts in (queries, references)
    ]
    matches_df = find_fuzzy_matches(*dfs)
    candidate_pairs = (
        (a, b) for a in queries for b in references if abs(len(a) - len(b)) <= 2
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in candidate_pairs)
    assert tuples(matches_df) == sorted(match for match in distances if match[2] <= 2)
