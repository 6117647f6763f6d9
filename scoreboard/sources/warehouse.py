"""Schemas and storage locations of the warehouse layers."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreboard.session import new_scratch_path
from scoreboard.sources import files
from scoreboard.sources.keyed_log import BUCKETS, KeyedLog
from scoreboard.sources.table import Table, TableSpec

PAIR_KEY = ("race_id", "constructor_id")
MONTH_KEY = ("constructor_id", "m")

BRONZE = TableSpec(
    "bronze",
    {
        "race_id": "bigint",
        "race_date": "timestamp_ntz",
        "constructor_id": "bigint",
        "constructor_name": "string",
        "points": "double",
    },
)
MONTH_LAYER = TableSpec("month_layer", {**BRONZE.columns, "m": "date"})
SILVER = TableSpec(
    "silver",
    {
        "race_id": "bigint",
        "race_date": "timestamp_ntz",
        "m": "date",
        "constructor_id": "bigint",
        "constructor_name": "string",
        "points": "double",
    },
    key=PAIR_KEY,
)
# Silver plus audit columns: the outcome of merging late results into a row, and the ID of the last
# correction applied to it. Both are null for rows that have never been updated.
REVISED_SILVER = replace(
    SILVER,
    columns={**SILVER.columns, "outcome": "string", "update_id": "bigint"},
    optional=("outcome", "update_id"),
)
GOLD = TableSpec(
    "gold",
    {
        "constructor_id": "bigint",
        "constructor_name": "string",
        "m": "date",
        "points_m": "double",
        "mom_growth": "double",
    },
    key=MONTH_KEY,
    order=(*MONTH_KEY, "constructor_name"),
)
LEADERBOARDS = TableSpec(
    "leaderboards",
    {
        "ym": "string",
        "pos": "bigint",
        "constructor_id": "bigint",
        "constructor_name": "string",
        "points_m": "double",
        "mom_growth": "double",
    },
    key=("ym", "pos"),
    order=("ym", "pos"),
    day="CAST(ym AS date)",
)


@dataclass(frozen=True)
class Warehouse:
    """The tables, logs and other job outputs stored under one root directory.

    If silver and gold will be updated in place, set `split_by` to "decade", "season" or "month";
    updates rewrite whole partitions of that granularity. `log_buckets` is the bucket count for the
    logs and index used by updates. Size both for a few gigabytes per partition. `before_replace` is
    called with a table's name just before it is overwritten, and may raise to abort the run.
    """

    spark: SparkSession
    root: str
    split_by: str | None = None
    before_replace: Callable[[str], None] | None = None
    log_buckets: int = BUCKETS

    @classmethod
    def scratch(cls, spark: SparkSession, split_by: str | None = None) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark), split_by)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec, self.split_by, self.before_replace)

    def log(self, name: str, schema: StructType | str, key: str) -> KeyedLog:
        return KeyedLog(self.spark, self.path(name), schema, key, self.log_buckets)

    @property
    def bronze(self) -> Table:
        return replace(self.table(BRONZE), split_by=None)

    @property
    def month_layer(self) -> Table:
        return replace(self.table(MONTH_LAYER), split_by=None)

    @property
    def silver(self) -> Table:
        return self.table(SILVER)

    @property
    def revised_silver(self) -> Table:
        return self.table(REVISED_SILVER)

    @property
    def gold(self) -> Table:
        return self.table(GOLD)

    @property
    def leaderboards(self) -> Table:
        """Leaderboards, partitioned by decade to avoid small files (only a few rows per month)."""
        return replace(self.table(LEADERBOARDS), split_by="decade")

    @property
    def archive(self) -> "Warehouse":
        """A separate warehouse for the layers built from external archives."""
        return replace(self, root=self.path("archive"))

    def quarantine(self, name: str, rejected: DataFrame) -> DataFrame:
        """Quarantine a step's rejected rows, overwriting those from its previous run."""
        return files.write_parquet(rejected, self.path("quarantine", name))
