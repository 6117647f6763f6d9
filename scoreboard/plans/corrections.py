"""Apply and version the feed's official corrections: score updates and withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.functions.scores import null_if_negative
from scoreboard.operators.joins import lookup, anti_join
from scoreboard.operators.ordered import following, row_number, previous, scan
from scoreboard.operators.ranking import keep_first_per_key
from scoreboard.sources.warehouse import PAIR_KEY


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null result key and issue timestamp."""
    return messages.filter(
        "race_id IS NOT NULL AND constructor_id IS NOT NULL AND issued_at IS NOT NULL"
    )


def decisions(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each `score` or `void` message to a result state: `points` and a `withdrawn` flag."""
    is_withdrawn = F.col("kind") == "void"
    return (
        filter_valid_messages(messages)
        .filter("kind IN ('score', 'void')")
        .select(
            *PAIR_KEY,
            *extra_cols,
            "update_id",
            "issued_at",
            F.when(~is_withdrawn, null_if_negative(F.col("points"))).alias("points"),
            is_withdrawn.alias("withdrawn"),
        )
    )


def get_latest_decisions(decisions_df: DataFrame) -> DataFrame:
    """Return the latest decision for each result, breaking ties by highest `update_id`."""
    return keep_first_per_key(
        decisions_df, PAIR_KEY, [F.desc("issued_at"), F.desc("update_id")]
    )


def compute_corrected_scores(
    scores: DataFrame, messages: DataFrame, dates: DataFrame
) -> DataFrame:
    """Apply the latest decisions to cleaned `scores` as upserts and deletes, without persisting."""
    latest_decisions = get_latest_decisions(decisions(messages))
    upserts = lookup(
        latest_decisions.filter("NOT withdrawn"), dates, "race_id", "inner"
    )
    return anti_join(scores, latest_decisions, PAIR_KEY).unionByName(
        upserts.select(*scores.columns)
    )


def build_version_history(decisions_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each result, with one version per state change.

    A decision that repeats the current state creates no new version. The number of messages per
    result is unbounded, so its history is scanned in slices.
    """
    deduped_df = keep_first_per_key(
        decisions_df, [*PAIR_KEY, "issued_at"], [F.desc("update_id")]
    )
    state = F.struct("withdrawn", "points")
    state_changes = scan(
        deduped_df, PAIR_KEY, ["issued_at"], before=previous(state)
    ).filter(~state.eqNullSafe(F.col("before")))
    versions = scan(
        state_changes,
        PAIR_KEY,
        ["issued_at"],
        version_no=row_number(),
        valid_to=following("issued_at"),
    )
    return versions.select(
        *PAIR_KEY,
        "version_no",
        "update_id",
        "points",
        "withdrawn",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
    )
