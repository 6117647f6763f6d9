"""Fuzzy matching of strings within edit distance 2, using blocking keys to avoid a cross join.

Each string is split into segments. Two edits affect at most two segments, so a match contains all
the others unchanged, offset by the length changes of the edited ones. Each known string is
therefore indexed by what remains after masking any two segments, and each input string probes that
index with every length and shift its original could have had. Levenshtein distance is computed
only for candidate pairs that share a key, and so agree on about three quarters of their characters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.operators.joins import lookup, semi_join, split_by_bloom_filter
from scoreboard.session import materialize_parquet

MAX_EDITS = 2

# Narrow segments prevent key skew when many strings share a long prefix or suffix.
_SEGMENT_WIDTH = 3
_MIN_SEGMENTS = 8
_MAX_SEGMENTS = 32

# Possible length changes of the first and second edited segments.
_SHIFTS = [
    (shift_a, shift_b)
    for shift_a in range(-MAX_EDITS, MAX_EDITS + 1)
    for shift_b in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(shift_a) + abs(shift_b) <= MAX_EDITS
]


def find_fuzzy_matches(
    df: DataFrame, known_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return all (`text`, `known_text`) pairs at most two edits apart, with their `edit_distance`.

    Both inputs need a `text` column. An edit inserts, deletes or substitutes one code point.
    The `within` columns must match exactly and are included in the output.
    """
    df = _assign_text_ids(df, within)
    known_df = _assign_text_ids(known_df, within)
    probe_df = _explode_shifts(df, _SHIFTS)
    index_df = _explode_shifts(known_df, [(0, 0)])
    # Filter out lengths with no match on the other side before exploding rows into keys.
    length_cols = [*within, "size"]
    probe_keys = _build_blocking_keys(
        semi_join(probe_df, index_df, length_cols), within
    )
    known_renames = {"text": "known_text", "text_no": "known_no"}
    index_keys = _build_blocking_keys(
        semi_join(index_df, probe_df, length_cols), within
    ).withColumnsRenamed(known_renames)
    probe_keys, _ = split_by_bloom_filter(probe_keys, index_keys, ["key"])
    distance = F.levenshtein("text", "known_text", MAX_EDITS)
    return (
        # Force sort-merge joins: Spark's size estimates ignore the explode, so broadcast is unsafe.
        lookup(probe_keys, index_keys.hint("merge"), "key", "inner")
        .select("text_no", "known_no")
        .distinct()
        .join(df.hint("merge"), "text_no")
        .join(
            known_df.drop(*within).withColumnsRenamed(known_renames).hint("merge"),
            "known_no",
        )
        .select(*within, "text", "known_text", distance.alias("edit_distance"))
        .filter("edit_distance >= 0")
    )


def _assign_text_ids(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Give each distinct string a surrogate `text_no`, to avoid copying it to hundreds of keys."""
    distinct_df = df.select(*within, "text").filter("text IS NOT NULL").distinct()
    return materialize_parquet(
        distinct_df.withColumn("text_no", F.monotonically_increasing_id())
    )


def _explode_shifts(df: DataFrame, shifts: list[tuple[int, int]]) -> DataFrame:
    """Explode each string into one row per shift, with the implied original length as `size`."""
    shift_structs = ", ".join(
        f"({shift_a} AS grow_a, {shift_b} AS grow_b)" for shift_a, shift_b in shifts
    )
    shifted_df = df.selectExpr("*", f"inline(array({shift_structs}))")
    return shifted_df.withColumn("size", F.expr("length(text) - grow_a - grow_b"))


def _build_blocking_keys(variants: DataFrame, within: Sequence[str]) -> DataFrame:
    """Hash the substrings before, between and after each pair of masked segments `a` and `b`."""
    n_segments = (
        f"least(greatest(size DIV {_SEGMENT_WIDTH}, {_MIN_SEGMENTS}), {_MAX_SEGMENTS})"
    )
    return (
        variants.withColumn("n", F.expr(n_segments))
        .withColumn("a", F.expr("explode(sequence(0, n - 2))"))
        .withColumn("b", F.expr("explode(sequence(a + 1, n - 1))"))
        # If both edits fall in one segment, the rest are unchanged, so one pairing is enough.
        .filter(f"abs(grow_a) < {MAX_EDITS} OR b = n - 1")
        .filter(f"abs(grow_b) < {MAX_EDITS} OR a = n - 2")
        .selectExpr(
            "*",
            "size * a DIV n AS a_start",
            "size * (a + 1) DIV n + grow_a AS a_end",
            "size * b DIV n + grow_a AS b_start",
            "size * (b + 1) DIV n + grow_a + grow_b AS b_end",
        )
        .filter("a_start <= a_end AND b_start <= b_end")
        .select(
            "text_no",
            F.xxhash64(
                # xxhash64 skips nulls, so hash an explicit null flag as well.
                *(part for name in within for part in (name, F.isnull(name))),
                "size",
                "a",
                "b",
                F.expr("left(text, a_start)"),
                F.expr("substr(text, a_end + 1, b_start - a_end)"),
                F.expr("substr(text, b_end + 1)"),
            ).alias("key"),
        )
    )
