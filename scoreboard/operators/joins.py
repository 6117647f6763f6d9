"""Equi-joins that Spark can broadcast when one side is small and split when a key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.session import set_default

BROADCAST_BYTES = 128 * 2**20
# Bloom filter sizing: keys per 64-bit word, and bits each key sets within its word.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `table` onto `df` using null-safe key equality.

    No broadcast hint is applied because tables grow with the data; Spark decides based on size.

    Null-safe equality also guards against skew. Adaptive execution splits a hot key only if both
    sides come directly from a shuffle. With plain equality, a `table` that was just aggregated by
    the key would keep its partitioning, sending all rows of a hot key to one task. For the same
    reason, the session is set to optimize skewed joins even if that adds a shuffle downstream.
    """
    set_default(df.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", True)
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(table.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key occurs in `table`."""
    return lookup(df, _distinct_keys(table, on), on, "left_semi")


def anti_join(df: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key does not occur in `table`."""
    return lookup(df, _distinct_keys(table, on), on, "left_anti")


def broadcast_if_small(
    table: DataFrame, n_rows: int | None = None, row_bytes: float = 64
) -> DataFrame:
    """Add a broadcast hint to a checkpointed table if it is small; otherwise return it unchanged.

    Spark only learns a checkpoint's size after shuffling both sides of the join, so the rows are
    counted here unless `n_rows` is given. The default `row_bytes` suits a few numeric columns.
    """
    n_rows = table.count() if n_rows is None else n_rows
    return F.broadcast(table) if is_small(n_rows, row_bytes) else table


def is_small(n_rows: int, row_bytes: float = 64) -> bool:
    """Return whether the estimated data size is small enough to broadcast or collect."""
    return n_rows * row_bytes <= BROADCAST_BYTES


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str], n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches in `table` and definite non-matches.

    Only the possible matches need a join. The Bloom filter is always small enough to broadcast;
    a very large key count, or one above `n_keys`, only increases the false positive rate.
    """
    if df.select(*on).dtypes != table.select(*on).dtypes:
        # Equal values of different types have different hashes.
        return df, df.limit(0)
    n_words = BROADCAST_BYTES // 64 + 1
    if n_keys is not None:
        n_words = min(n_words, n_keys // _KEYS_PER_WORD + 1)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in on)})"
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    word_idx = F.expr(f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {n_words})")
    bloom_filter = table.groupBy(word_idx.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    might_match = F.expr(f"(~nvl(_bits, 0) & ({bitmask})) = 0")
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)


def _distinct_keys(table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Deduplicate the right side's keys, as semi and anti joins can only split left-side skew."""
    return table.select(on if isinstance(on, str) else list(on)).distinct()
