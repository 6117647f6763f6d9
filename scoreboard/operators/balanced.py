"""Skew-resistant joins and counts by key, with a bounded number of rows per task.

Adaptive query execution sizes tasks by compressed bytes, never creates more tasks than the session
has shuffle partitions, and only splits partitions that are several times the median size. This can
miss a key holding a tenth of the rows, so these operators count rows first and size tasks to match.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.operators.joins import lookup

_TASK_ROWS = 2**20
# Keys are counted in hash buckets to keep memory use low regardless of key cardinality.
_BUCKETS = 2**13
# Each salt covers only a fraction of a task's rows, since several may hash to the same partition.
_SALTS_PER_TASK = 8


def salted_lookup(
    df: DataFrame, table: DataFrame, on: str, sized_by: DataFrame | None = None
) -> DataFrame:
    """Perform a left `lookup` on an id, salting hot keys to spread their rows across tasks.

    Eagerly scans `table` and, unless it can be broadcast, the join keys of `df`. If those keys are
    expensive to compute, pass a DataFrame with a similar key distribution as `sized_by`.
    """
    if _fits_broadcast(table):
        return lookup(df, F.broadcast(table), on)
    n_tasks, n_salts = _plan_salting(df if sized_by is None else sized_by, [on])
    left_type, right_type = (dict(side.dtypes)[on] for side in (df, table))
    # Equal values of different types have different hashes.
    if n_tasks == 1 or left_type != right_type or left_type not in ("bigint", "string"):
        return lookup(df, table, on)

    def build_join_keys(key_col: str, salt_col: str) -> list[Column]:
        """Build explicit null-safe keys so that the join reuses the partitioning applied here.

        The hash distinguishes null from 0. Spark could optimize a null check out of the join.
        """
        return [
            F.coalesce(key_col, F.lit(0).cast(left_type)),
            F.hash(key_col),
            F.col(salt_col),
        ]

    left_keys = build_join_keys(on, "_part")
    right_keys = build_join_keys("_key", "_copy")
    # Salt by partition id, which is stable across task retries, unlike row position or rand().
    salted = df.withColumn("_part", F.spark_partition_id() % n_salts).repartition(
        n_tasks, *left_keys
    )
    replicated = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    replicated = replicated.withColumnRenamed(on, "_key").repartition(
        n_tasks, *right_keys
    )
    joined = salted.join(
        replicated.hint("merge"),
        [a == b for a, b in zip(left_keys, right_keys)],
        "left",
    )
    return joined.drop("_part", "_key", "_copy")


def find_duplicate_keys(
    df: DataFrame, on: Sequence[str], counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Return the keys that occur more than once in `df`.

    Scans the keys once to size the tasks, unless `counts` provides the row count per `key_bucket`.
    """

    def get_duplicates(keys: DataFrame) -> DataFrame:
        return keys.groupBy(*on).count().filter("count > 1").drop("count")

    keys = df.select(*on)
    n_tasks, n_salts = _plan_salting(keys, on, counts)
    if n_tasks == 1:
        return get_duplicates(keys)
    # Map-side aggregation shrinks hot keys, but would hold all other scanned keys in memory.
    unskewed_keys = keys.filter(n_salts == 1).repartition(n_tasks, *on)
    return get_duplicates(unskewed_keys).union(get_duplicates(keys.filter(n_salts > 1)))


def key_bucket(on: Sequence[str]) -> Column:
    """Return the hash bucket used to count a row's key; never null."""
    return F.pmod(F.xxhash64(*on), F.lit(_BUCKETS))


def _plan_salting(
    df: DataFrame, on: Sequence[str], counts: Mapping[int, int] | None = None
) -> tuple[int, Column]:
    """Return the number of tasks `df` needs and an expression for the number of salts per key."""
    bucket = key_bucket(on)
    if counts is None:
        counts = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(counts.values())
    if n_rows <= _TASK_ROWS:
        return 1, F.lit(1)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(shuffle_partitions, math.ceil(n_rows / _TASK_ROWS))
    rows_per_salt = max(_TASK_ROWS / _SALTS_PER_TASK, 2 * n_rows / _BUCKETS)
    hot_buckets_sql = ", ".join(
        f"{b}L, {math.ceil(n / rows_per_salt)}"
        for b, n in counts.items()
        if n > rows_per_salt
    )
    return n_tasks, (
        F.coalesce(F.expr(f"map({hot_buckets_sql})")[bucket], F.lit(1))
        if hot_buckets_sql
        else F.lit(1)
    )


def _fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is within the session's broadcast threshold.

    The size estimate assumes numeric, date and string columns.
    """
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    max_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, F.lit(8 + 8 * len(table.columns)))
    return (
        max_bytes >= 0
        and table.agg(F.zeroifnull(F.sum(row_bytes))).collect()[0][0] <= max_bytes
    )
