"""Head-to-head aggregates over each entrant's opponents, computed without a pairwise self-join.

Wins and defeats come from cumulative counts over a race's points, and expected wins from a
bounded-size summary of its ratings. Cost is linear in the number of results for any field size.
"""

import math
from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.operators.joins import lookup, semi_join, anti_join
from scoreboard.operators.quantiles import histogram
from scoreboard.session import materialize_parquet

# For ratings within 1 of a bucket centre, polynomial interpolation at these 16 Chebyshev nodes
# approximates the logistic function to about 1e-13.
_CHEBYSHEV_NODES = [math.cos(math.pi * (i + 0.5) / 16) for i in range(16)]
# Cumulative sums within a race are partitioned into tiers of this many positions.
_TIER_SIZE = 4096
# Skew threshold: a race with more entries than this is never collected into a single task.
CROWDED = 128


def split_skewed_races(entries: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized entries into regular races and races that are skewed or have a null id.

    The second result is None if all races are regular.
    """
    skew_sql = (
        f"count(*) > {CROWDED} OR count(race_id, constructor_id) < count(*) AS unusual"
    )
    skewed = materialize_parquet(
        entries.groupBy("race_id").agg(F.expr(skew_sql)).filter("unusual")
    )
    if skewed.isEmpty():
        return entries, None
    return anti_join(entries, skewed, "race_id"), semi_join(entries, skewed, "race_id")


def compute_head_to_head_stats(
    scored_entries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Compute `n_meetings`, `n_defeats`, `n_beaten` and `wins` per entry; a tie is half a win."""
    entries = materialize_parquet(
        scored_entries.select("race_id", "constructor_id", "points", *extra_cols)
    )
    regular, skewed = split_skewed_races(entries)
    with_counts = _with_histogram_counts(regular)
    if skewed is not None:
        counts = histogram(skewed, ["race_id"], "points")
        with_counts = with_counts.unionByName(
            lookup(skewed, counts, ["race_id", "points"])
        )
    return with_counts.selectExpr(
        *extra_cols,
        "race_id",
        "constructor_id",
        "n_all - 1 AS n_meetings",
        "n_all - n_below - n_equal AS n_defeats",
        "n_below AS n_beaten",
        "n_below + (n_equal - 1) / 2 AS wins",
    )


def credit_received(entry_stats: DataFrame, credits: DataFrame) -> DataFrame:
    """For each entry, sum the `credit` of the constructors it beat into `amount`."""
    rank_key = ["race_id", "n_beaten"]
    preceding_rows = (Window.unboundedPreceding, -1)
    credit_by_rank = (
        lookup(entry_stats, credits, "constructor_id")
        .groupBy(*rank_key)
        .agg(F.sum("credit").alias("paid"))
        .withColumn("tier", F.expr(f"n_beaten DIV {_TIER_SIZE}"))
    )
    lower_tiers = (
        Window.partitionBy("race_id").orderBy("tier").rowsBetween(*preceding_rows)
    )
    offset = F.sum(F.sum("paid")).over(lower_tiers)
    tier_offsets = credit_by_rank.groupBy("race_id", "tier").agg(offset.alias("base"))
    within_tier = (
        Window.partitionBy("race_id", "tier")
        .orderBy("n_beaten")
        .rowsBetween(*preceding_rows)
    )
    cumulative_credit = (
        credit_by_rank.withColumn("within", F.sum("paid").over(within_tier))
        .join(tier_offsets.filter("base IS NOT NULL"), ["race_id", "tier"], "left")
        .selectExpr(*rank_key, "zeroifnull(base) + zeroifnull(within) AS amount")
    )
    return lookup(entry_stats, cumulative_credit, rank_key).select(
        "constructor_id", "amount"
    )


def expected_wins(
    entry_stats: DataFrame, ratings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each entry's `constructor_id`, `extra_cols` and `expected` wins.

    A difference in `rating` is the log-odds of a win. Missing ratings default to 0.

    Lagrange interpolation weights each entrant across the fixed nodes of its rating bucket.
    Expected wins are computed between nodes, then interpolated back to the entrants. The number of
    nodes per race depends on its rating range, not its field size.
    """
    weight_cols = [f"share_{i}" for i in range(len(_CHEBYSHEV_NODES))]
    entrants = (
        lookup(entry_stats, ratings, "constructor_id")
        .selectExpr(
            "*",
            "2 * rint(nvl(rating, 0) / 2) AS centre",
            "nvl(rating, 0) - centre AS x",
        )
        .selectExpr(
            "*",
            " * ".join(f"(x - {node!r}D)" for node in _CHEBYSHEV_NODES) + " AS product",
        )
        .selectExpr(
            "*",
            *(
                f"{_lagrange_basis_sql(node)} AS {name}"
                for node, name in zip(_CHEBYSHEV_NODES, weight_cols)
            ),
        )
    )
    # Expected wins of the rating `centre + node` against all nodes of another bucket.
    bucket_wins_sql = " + ".join(
        f"other.{name} / (1 + lead * {math.exp(node)!r}D)"
        for node, name in zip(_CHEBYSHEV_NODES, weight_cols)
    )
    node_wins_sql = f"""transform(
        array({", ".join(f"{node!r}D" for node in _CHEBYSHEV_NODES)}),
        node -> aggregate(field, 0D, (total, other) ->
            total + transform(array(exp(other.centre - centre - node)), lead -> {bucket_wins_sql})[0]))"""
    buckets = (
        entrants.groupBy("race_id", "centre")
        .agg(
            F.expr(
                f"struct(centre, {', '.join(f'sum({c}) AS {c}' for c in weight_cols)}) AS band"
            )
        )
        .groupBy("race_id")
        .agg(F.collect_list("band").alias("field"))
        .selectExpr("race_id", "field", "explode(field.centre) AS centre")
        .selectExpr("race_id", "centre", f"{node_wins_sql} AS level_wins")
    )
    interpolation_sql = " + ".join(
        f"{name} * level_wins[{i}]" for i, name in enumerate(weight_cols)
    )
    # The sum includes the entrant's comparison with itself, so subtract that half win.
    return lookup(entrants, buckets, ["race_id", "centre"]).selectExpr(
        "constructor_id", *extra_cols, f"{interpolation_sql} - 0.5 AS expected"
    )


def _with_histogram_counts(entries: DataFrame) -> DataFrame:
    """Add the `histogram` count columns to entries of non-skewed races using window functions."""
    race_window = Window.partitionBy("race_id").orderBy(F.asc_nulls_last("points"))
    full_window = race_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_below = F.rank().over(race_window).cast("bigint") - 1
    counts = {
        "n_equal": F.count("points").over(race_window) - n_below,
        "n_below": n_below,
        "n_all": F.count("points").over(full_window),
    }
    has_points = F.col("points").isNotNull()
    return entries.withColumns(
        {name: F.when(has_points, count) for name, count in counts.items()}
    )


@cache
def _lagrange_basis_sql(node: float) -> str:
    """Build SQL for a node's Lagrange basis polynomial at `x`, given `product` over all nodes."""
    derivative = math.prod(node - other for other in _CHEBYSHEV_NODES if other != node)
    return f"IF(x = {node!r}D, 1, product / ((x - {node!r}D) * {derivative!r}D))"
