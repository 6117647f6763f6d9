"""Head-to-head pairing of the constructors in each race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.operators.joins import lookup

BLOCK_SIZE = 64
_TASK_MEETINGS = 10**6


def with_field_size(entries: DataFrame) -> DataFrame:
    """Add `field_size`, the number of entries in the row's race."""
    field_sizes = entries.groupBy("race_id").agg(F.count("*").alias("field_size"))
    return lookup(entries, field_sizes, "race_id")


def pair_race_entries(entries: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one row per unordered pair of entries in a race.

    The entry with the higher id supplies `opponent_id` and `opponent_points`. Output is quadratic
    in `field_size`, so use this only when the pairs themselves are needed. Entries are hashed into
    blocks and each pair of blocks gets its own join key, which spreads a large race across tasks.
    `entries` is scanned three times.
    """
    n_pairs = entries.agg(F.zeroifnull(F.sum(F.col("field_size") - 1))).first()[0] // 2
    shuffle_partitions = int(
        entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(shuffle_partitions, n_pairs // _TASK_MEETINGS)
    n_blocks = F.ceil(F.col("field_size") / block_size)
    block_id = F.pmod(F.xxhash64("constructor_id"), n_blocks)
    entry = F.struct("constructor_id", "points")
    race_cols = [
        name for name in entries.columns if name not in ("constructor_id", "points")
    ]
    left = entries.select(
        *race_cols,
        entry.alias("one"),
        block_id.alias("low"),
        F.explode(F.sequence(block_id, n_blocks - 1)).alias("high"),
    )
    right = entries.select(
        "race_id",
        entry.alias("other"),
        F.explode(F.sequence(F.lit(0), block_id)).alias("low"),
        block_id.alias("high"),
    )
    # Repartition explicitly, as Spark would size tasks by input entries rather than output pairs.
    join_key = F.concat_ws(" ", "low", "high", "race_id").alias("blocks")
    left = left.select("*", join_key).repartition(n_tasks, "blocks")
    right = right.select(join_key, "other").repartition(n_tasks, "blocks")
    # A broadcast join would generate all pairs of a large race in the few tasks that hold it.
    pairs = left.join(right.hint("merge"), "blocks")
    first = F.least("one", "other")
    second = F.greatest("one", "other")
    pair_cols = {
        "constructor_id": first["constructor_id"],
        "points": first["points"],
        "opponent_id": second["constructor_id"],
        "opponent_points": second["points"],
    }
    unique_pairs = pairs.filter(
        "low < high OR one.constructor_id < other.constructor_id"
    )
    return unique_pairs.withColumns(pair_cols).select(*race_cols, *pair_cols)
