"""Record linkage between departed constructors and their successors.

A team that is sold or renamed reappears under a new id: in the next season, against the same
opponents, often with similar form and sometimes under the same name. Team pages are deliberately
not used, so that they remain an independent check on the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.analytics.standings import with_positions
from scoreboard.catalog import query
from scoreboard.errors import ConvergenceError
from scoreboard.functions.scores import growth
from scoreboard.functions.text import normalize_text
from scoreboard.models.elections import (
    TEAM_SEASON,
    assign_race_labels,
    update_team_labels,
)
from scoreboard.models.fields import Fields
from scoreboard.operators.joins import lookup, anti_join
from scoreboard.operators.ordered import row_number, scan, total
from scoreboard.operators.ranking import most_common
from scoreboard.operators.spelling import find_fuzzy_matches
from scoreboard.plans.history import History
from scoreboard.session import materialize, materialize_parquet
from scoreboard.sources.files import rolling_store

# Fuzzy match threshold: names match if they differ by at most one edit per this many characters.
_CHARACTERS_PER_EDIT = 6


class Championships(NamedTuple):
    """The `championship` label of each race, and each team's primary championship per season."""

    races: DataFrame
    teams: DataFrame


def championships(entries: DataFrame, max_sweeps: int = 100) -> Championships:
    """Infer championships from race line-ups by running label propagation to convergence.

    The results do not identify championships. Each team's label starts as its lowest race id; races
    then take their entrants' most common label, and teams that of their races. A team that enters
    every race has only one vote in each, so it does not merge separate championships.
    """
    season_entries = entries.selectExpr(
        "race_id", "constructor_id", "year(m) AS season", "0 AS n_beaten"
    )
    persisted_blocks = Fields.of(season_entries).pinned(TEAM_SEASON)
    with persisted_blocks as race_blocks, rolling_store(
        entries.sparkSession
    ) as checkpoint:
        initial_label = F.min("race_id").alias("championship")
        team_labels = checkpoint(
            season_entries.groupBy(*TEAM_SEASON).agg(initial_label)
        )
        for _ in range(max_sweeps):
            team_labels = checkpoint(update_team_labels(race_blocks, team_labels))
            if not team_labels.filter("changed").count():
                race_labels = materialize_parquet(
                    assign_race_labels(race_blocks, team_labels)
                )
                return Championships(
                    race_labels, materialize_parquet(team_labels.drop("changed"))
                )
    raise ConvergenceError(
        f"championships were still changing after {max_sweeps} sweeps"
    )


def compute_championship_standings(
    entries: DataFrame, race_labels: DataFrame
) -> DataFrame:
    """Rank teams by the points they earned in each `championship` they entered."""
    season_totals = (
        lookup(entries, race_labels.hint("shuffle_hash"), "race_id")
        .groupBy("constructor_id", F.year("m").alias("season"), "championship")
        .agg(F.sum("points").alias("season_points"))
    )
    return with_positions(season_totals, "championship", "season_points")


def find_arrivals_and_departures(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Return two rows per constructor: its arrival, and its departure in the season after its last.

    Each row has the `championship` for that `season`, the team's `form` in its first or last active
    season, and its first or last month `m` with the total `points_m`.
    """
    career_window = Window.partitionBy("constructor_id").orderBy("season")
    month_total = F.struct("m", "points_m")
    seasons = (
        entries.groupBy("constructor_id", "m")
        .agg(F.sum("points").alias("points_m"), F.count("points").alias("n_races"))
        .groupBy("constructor_id", F.year("m").alias("season"))
        .agg(
            F.min(month_total).alias("opening"),
            F.max(month_total).alias("closing"),
            F.try_divide(F.sum("points_m"), F.sum("n_races")).alias("form"),
        )
    )
    seasons = materialize_parquet(
        seasons.join(
            championships(entries).teams.hint("merge"), TEAM_SEASON
        ).withColumns(
            {
                "is_first": F.lag("season").over(career_window).isNull(),
                "next": F.lead(F.struct("season", "championship")).over(career_window),
            }
        )
    )
    # Map each championship to the one its teams most commonly enter the following season.
    continuing_teams = seasons.filter("next.season = season + 1").selectExpr(
        "season", "championship", "next.championship AS onward"
    )
    next_championships = most_common(
        continuing_teams, ["season", "championship"], "onward"
    )
    arrivals = seasons.filter("is_first").selectExpr(
        "constructor_id",
        "false AS leaves",
        "season",
        "championship",
        "form",
        "opening.*",
    )
    final_seasons = seasons.filter("next IS NULL")
    departures = lookup(
        final_seasons, next_championships.hint("merge"), ["season", "championship"]
    ).selectExpr("constructor_id", "true", "season + 1", "onward", "form", "closing.*")
    return lookup(arrivals.union(departures), names, "constructor_id")


def find_successors(entries: DataFrame, names: DataFrame) -> DataFrame:
    """Match departed constructors one-to-one with their likely successors.

    `evidence` is `name` for an exact or fuzzy name match, and `vacancy` if exactly one team left a
    championship and one joined it. With several candidates it is `unresolved`: matching by form is
    barely better than chance, so only `candidate_id` is set and the successor is null.
    `confidence` is the probability that a random pairing would be correct.
    """
    normalized_name = F.nullif(normalize_text(F.col("constructor_name")), F.lit(""))
    events = materialize(
        find_arrivals_and_departures(entries, names).withColumn(
            "spelling", normalized_name
        )
    )
    events = materialize(_with_closest_spelling(events))
    name_matches = materialize(_match_by_rank(events, ["season", "spelling"]))
    matched_keys = name_matches.selectExpr(
        "stack(2, old.constructor_id, true, new.constructor_id, false) AS (constructor_id, leaves)"
    )
    unmatched = anti_join(events, matched_keys, ["constructor_id", "leaves"])
    vacancy_matches = _match_by_rank(unmatched, ["season", "championship"])
    matches = name_matches.withColumn("evidence", F.lit("name")).unionByName(
        vacancy_matches.withColumn(
            "evidence", F.expr("IF(n_candidates = 1, 'vacancy', 'unresolved')")
        )
    )
    return (
        matches.withColumn("heir", F.expr("IF(evidence = 'unresolved', NULL, new)"))
        .selectExpr(
            "old.constructor_id AS predecessor_id",
            "old.constructor_name AS predecessor_name",
            "heir.constructor_id AS successor_id",
            "heir.constructor_name AS successor_name",
            "new.constructor_id AS candidate_id",
            "evidence",
            "1 / n_candidates AS confidence",
            "old.m AS last_m",
            "heir.m AS first_m",
            "old.points_m AS last_points_m",
            "heir.points_m AS first_points_m",
        )
        .withColumn(
            "bridged_growth", growth(F.col("first_points_m"), F.col("last_points_m"))
        )
    )


def _with_closest_spelling(events: DataFrame) -> DataFrame:
    """Set each arrival's `spelling` to its closest match among same-season departures, if any."""
    spellings = events.selectExpr("leaves", "season", "spelling AS text").distinct()
    arrivals, departures = (
        spellings.filter(cond).drop("leaves") for cond in ("NOT leaves", "leaves")
    )
    best_matches = (
        find_fuzzy_matches(arrivals, departures, within=["season"])
        .filter(f"edit_distance * {_CHARACTERS_PER_EDIT} <= len(text)")
        .groupBy("season", F.col("text").alias("spelling"))
        .agg(
            F.min(F.struct("edit_distance", "known_text"))["known_text"].alias(
                "closest"
            )
        )
    )
    joined = lookup(events, best_matches, ["season", "spelling"])
    return joined.withColumn("spelling", F.coalesce("closest", "spelling")).drop(
        "closest"
    )


def _match_by_rank(events: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Rank departures and arrivals by form within each `blocking_keys` group and join on rank."""
    ranked = scan(
        events.dropna(subset=list(blocking_keys)),
        [*blocking_keys, "leaves"],
        [F.desc_nulls_last("form"), "constructor_id"],
        rank=row_number(),
        n=total(F.lit(1)),
    )
    team = F.struct("constructor_id", "constructor_name", "m", "points_m", "n")
    departures = ranked.filter("leaves").select(
        *blocking_keys, "rank", team.alias("old")
    )
    arrivals = ranked.filter("NOT leaves").select(
        *blocking_keys, "rank", team.alias("new")
    )
    return departures.join(arrivals, [*blocking_keys, "rank"]).selectExpr(
        "old", "new", "greatest(old.n, new.n) AS n_candidates"
    )


@query
def successor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departed constructors, their likely successors and the points growth between them."""
    history = History.load(spark, data_dir)
    return find_successors(
        materialize_parquet(history.entries.drop("race_date")), history.names
    )


@query
def championship_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's standings for the championships inferred from race line-ups."""
    entries = materialize_parquet(
        History.load(spark, data_dir).entries.drop("race_date")
    )
    return compute_championship_standings(entries, championships(entries).races)
