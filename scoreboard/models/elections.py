"""One iteration of label propagation on the bipartite graph of teams and the races they start in.

Each `Fields` block holds complete races, so it can assign race labels and count their votes locally.
It receives only one label per team and returns a few counts per team. Ties go to the lowest label.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.models.fields import Fields
from scoreboard.operators.joins import lookup
from scoreboard.operators.ranking import keep_first_per_key, most_common

TEAM_SEASON = ["constructor_id", "season"]


def assign_race_labels(fields: Fields, teams: DataFrame) -> DataFrame:
    """Label each race with the most common `championship` among the `teams` that start in it."""
    race_labels = _majority_vote_in_blocks(fields, teams, as_votes=False)
    return (
        race_labels
        if fields.crowded is None
        else race_labels.union(_label_large_races(fields, teams))
    )


def update_team_labels(fields: Fields, teams: DataFrame) -> DataFrame:
    """Relabel each team with the most common `championship` of its races and flag if it `changed`."""
    votes = _majority_vote_in_blocks(fields, teams, as_votes=True)
    if fields.crowded is not None:
        previous_labels = teams.selectExpr(*TEAM_SEASON, "championship AS earlier")
        entries = lookup(fields.crowded, previous_labels, TEAM_SEASON)
        changed = F.expr("championship IS DISTINCT FROM earlier")
        large_race_votes = lookup(
            entries, _label_large_races(fields, teams), "race_id", "inner"
        )
        votes = votes.union(
            large_race_votes.groupBy(*TEAM_SEASON, "championship", changed).count()
        )
    vote_counts = (
        votes.repartition(*TEAM_SEASON)
        .groupBy(*TEAM_SEASON, "championship", "changed")
        .agg(F.sum("count").alias("count"))
    )
    return keep_first_per_key(
        vote_counts, TEAM_SEASON, [F.desc("count"), "championship"]
    ).drop("count")


def _label_large_races(fields: Fields, teams: DataFrame) -> DataFrame:
    return most_common(
        lookup(fields.crowded, teams, TEAM_SEASON), ["race_id"], "championship"
    )


def _majority_vote_in_blocks(
    fields: Fields, teams: DataFrame, as_votes: bool
) -> DataFrame:
    """Return each packed race's label or, if `as_votes` is set, each team's race count per label."""

    def count_labels(group_ids: np.ndarray, labels: np.ndarray, n_labels: int) -> tuple:
        pairs, counts = np.unique(
            group_ids.astype(np.int64) * n_labels + labels, return_counts=True
        )
        return *np.divmod(pairs, n_labels), counts

    def majority_vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            sizes, team_indices = (
                np.frombuffer(block[x].as_py(), "<i4") for x in ("sizes", "seats")
            )
            team_labels = block["sent"].values.sort(by="seat").field("value")
            _, first_indices, label_codes = np.unique(
                team_labels.to_numpy(zero_copy_only=False), True, True
            )
            unique_labels = team_labels.take(first_indices)
            race, label, count = count_labels(
                np.arange(len(sizes)).repeat(sizes),
                label_codes[team_indices],
                len(unique_labels),
            )
            # The sort is stable, so ties go to the lowest label.
            majority_codes = label[np.lexsort((-count, race))][
                np.diff(race, prepend=-1) > 0
            ]
            if not as_votes:
                races = block["races"].values
                yield pa.record_batch(
                    {
                        "race_id": races,
                        "championship": unique_labels.take(majority_codes),
                    }
                )
                continue
            team_idx, label, count = count_labels(
                team_indices, majority_codes.repeat(sizes), len(unique_labels)
            )
            yield pa.record_batch(
                {
                    "constructor_id": block["teams"].values.take(team_idx),
                    "season": pa.repeat(block["season"], len(team_idx)),
                    "championship": unique_labels.take(label),
                    "changed": label != label_codes[team_idx],
                    "count": count,
                }
            )

    dtypes = dict(teams.dtypes)
    team_id_type = dtypes["constructor_id"]
    race_id_type = dtypes["championship"]
    schema = (
        f"constructor_id {team_id_type}, season int, championship {race_id_type}, changed boolean, count long"
        if as_votes
        else f"race_id {race_id_type}, championship {race_id_type}"
    )
    labels = teams.selectExpr(*TEAM_SEASON, "championship AS value")
    return fields.supplied(labels).mapInArrow(majority_vote, schema)
