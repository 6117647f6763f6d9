"""A Parquet table that supports full overwrites and in-place upserts.

A full overwrite is staged and validated before the live table is modified.

Plain Parquet has no row-level updates, so an upsert rewrites the affected date partitions with
Spark's dynamic partition overwrite. That step is not atomic, so the new data is staged first; if an
update is interrupted, the next one completes it from the staged data.
Concurrent writers are not supported.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreboard.errors import TableNotReadyError
from scoreboard.operators.checks import require_columns
from scoreboard.operators.joins import (
    broadcast_if_small,
    is_small,
    semi_join,
    split_by_bloom_filter,
    anti_join,
)
from scoreboard.session import (
    SMALL_FILE_OPTIONS,
    materialize,
    session_settings,
    small_file_scan_settings,
)
from scoreboard.sources import files
from scoreboard.sources.publishing import Publication

DELETED = "deleted"
# Name of the publication that replaces all layers under a root in one commit.
REFRESH = "refresh"

# Supported partition granularities, mapped to the SQL that derives a date's partition value.
PERIODS = {
    "decade": "year({day}) - year({day}) % 10",
    "season": "year({day})",
    "month": "year({day}) * 100 + month({day})",
}
DEFAULT_PERIOD = "season"


@dataclass(frozen=True)
class TableSpec:
    """A table's directory name, schema and storage layout."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    # SQL expression for the date that determines a row's partition.
    day: str = "m"
    # Columns that may be missing from stored files, in which case they are read as null.
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class Table:
    """A table defined by `spec` and stored under `root`.

    A full write is unpartitioned unless `split_by` sets a granularity. The first update partitions
    an unpartitioned table, by season by default; later updates follow the existing partitioning.
    `before_replace` is called with the table name once an overwrite is ready; raising aborts it.
    """

    spark: SparkSession
    root: str
    spec: TableSpec
    split_by: str | None = None
    before_replace: Callable[[str], None] | None = None

    @property
    def path(self) -> str:
        return f"{self.root}/{self.spec.name}"

    def exists(self) -> bool:
        """Return whether the table has been completely written."""
        return files.is_write_complete(self.spark, self.path)

    def receipt(self) -> dict | None:
        """Return the table's build metadata. Updates preserve it; a full overwrite clears it."""
        return (
            files.read_json(self.spark, self._receipt_note) if self.exists() else None
        )

    def leave_receipt(self, metadata: dict) -> None:
        files.write_json(self.spark, self._receipt_note, metadata)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table, raising on missing required columns and dropping extra ones.

        If `around` is given, prune the scan to the partitions that its rows belong to.
        """
        commit_pending = any(
            publication.is_unfinished() for publication in self._publications
        )
        if commit_pending or files.read_json(self.spark, self._pending_note):
            raise TableNotReadyError(
                f"an update of {self.path} is unfinished; run it again"
            )
        if not self.exists():
            raise TableNotReadyError(f"there is no finished table at {self.path}")
        period = _period_of_folder(files.first_entry(self.spark, self.path) or "")
        can_prune = period and around is not None
        return self._read_folders(
            self._rows_per_folder(around, period) if can_prune else None
        )

    def has_rows(self) -> bool:
        """Return whether the table exists and is non-empty, without validating its schema."""
        first_entry = self.exists() and files.first_entry(self.spark, self.path)
        return (
            bool(first_entry)
            and not files.read_parquet(self.spark, self.path).isEmpty()
        )

    def read_or_empty(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        if files.exists(self.spark, self.path):
            return self.read(around)
        return files.empty_dataframe(self.spark, self.spec.schema)

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage `df` and yield it for validation; overwrite the table if the block succeeds."""
        # Recover first, or a pending update could later be replayed over the new table.
        self.recover()
        df = df.select(*self.spec.columns)
        with self._publications[-1].draft([self.spec.name]) as staging_dir:
            staging_table = replace(self, root=staging_dir)
            if self.split_by:
                staging_table._write_folders(df, self.split_by)
            else:
                ordered = df.orderBy(*self._order()) if self.spec.order else df
                files.write_parquet(ordered, staging_table.path)
            yield staging_table._read_like(df)
            if self.before_replace:
                self.before_replace(self.spec.name)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read it back. A failed write leaves it unchanged."""
        with self.replacing(df) as staged:
            pass
        return self._read_like(staged)

    def recover(self) -> None:
        """Complete any interrupted overwrite or update."""
        for publication in self._publications:
            publication.finish()
        self._publish_staged()

    def require(self) -> None:
        """Complete any interrupted write, then raise if the table does not exist."""
        self.recover()
        if not self.exists():
            raise TableNotReadyError(
                f"there is no finished table at {self.path} to update"
            )

    def read_for_update(self, around: DataFrame | None = None) -> DataFrame:
        """Prepare the table for an update and return its rows (empty if never written)."""
        self._prepare_update()
        return self.read_or_empty(around)

    def find(self, keys_df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Prepare for an update and return the rows matching `keys_df` within its partitions.

        `keys_df` should be checkpointed because it is evaluated more than once.
        """
        period = self._prepare_update()
        if not self.exists():
            return self.read_or_empty()
        row_counts = self._rows_per_folder(keys_df, period)
        key = on or self.spec.key
        n_keys = sum(row_counts.values())
        candidates, _ = _prefilter_for_join(
            self._read_folders(row_counts), keys_df, key, n_keys
        )
        return semi_join(candidates, broadcast_if_small(keys_df, n_keys), key)

    def upsert(self, changes: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Merge `changes` into the table, replacing rows with matching keys and inserting the rest.

        Rows with `deleted` set to true are tombstones. Moving a key to another partition requires a
        tombstone in the old one. Returns the materialized changes, safe to read after the write.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        changes = materialize(changes)
        upserts = changes.filter(~F.col(DELETED)).select(*self.spec.columns)
        period = self._prepare_update()
        if not files.exists(self.spark, self.path):
            self._rewrite(upserts, period)
            return changes

        self.require()
        if partitions := self._rows_per_folder(changes, period):
            key = on or self.spec.key
            n_changes = sum(partitions.values())
            candidates, retained = _prefilter_for_join(
                self._read_folders(partitions), changes, key, n_changes
            )
            unmatched = anti_join(
                candidates, broadcast_if_small(changes, n_changes), key
            )
            # A shuffle join mixes periods, so rebalance its output together with the upserted rows.
            retained, unclustered = (
                (unmatched, upserts)
                if retained is None
                else (retained, unmatched.unionByName(upserts))
            )
            rebalanced = unclustered.withColumn(period, self._folder_no(period)).hint(
                "rebalance", period
            )
            self._rewrite(
                retained.unionByName(rebalanced.drop(period)),
                period,
                only=list(partitions),
            )
        return changes

    @property
    def _publications(self) -> list[Publication]:
        return [
            Publication(self.spark, self.root, name)
            for name in (REFRESH, self.spec.name)
        ]

    @property
    def _receipt_note(self) -> str:
        return f"{self.path}/_receipt.json"

    @property
    def _staged_rows(self) -> str:
        return f"{self.root}/staging/{self.spec.name}"

    @property
    def _pending_note(self) -> str:
        return f"{self._staged_rows}.json"

    def _order(self) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.spec.order]

    def _folder_no(self, period: str) -> Column:
        return F.expr(PERIODS[period].format(day=self.spec.day))

    def _rows_per_folder(self, df: DataFrame, period: str) -> dict[int, int]:
        """Count rows per partition. Date partitions are few enough to collect safely."""
        return dict(df.groupBy(self._folder_no(period)).count().collect())

    def _extent(self, period: str) -> list[Column]:
        """Return aggregate expressions for the row count and the distinct partition values."""
        partition_values = F.collect_set(self._folder_no(period))
        return [F.count("*").alias("n_rows"), partition_values.alias("folders")]

    def _read_like(self, df: DataFrame) -> DataFrame:
        """Read the table back using the schema and column order of the just-written `df`."""
        return files.read_parquet(self.spark, self.path, schema=df.schema).select(
            *df.columns
        )

    def _read_folders(self, partition_values: Iterable[int] | None = None) -> DataFrame:
        """Read all or selected partitions with their stored types, checking required columns."""
        first_entry = files.first_entry(self.spark, self.path)
        period = _period_of_folder(first_entry or "")
        paths = [self.path]
        if period and partition_values is not None:
            partition_paths = (
                f"{self.path}/{period}={value}" for value in partition_values
            )
            paths = [path for path in partition_paths if files.exists(self.spark, path)]
        if not (first_entry and paths):
            return files.empty_dataframe(self.spark, self.spec.schema)
        df = files.read_parquet(self.spark, *paths)
        require_columns(
            self.spec.name, df, set(self.spec.columns) - set(self.spec.optional)
        )
        if not set(self.spec.columns) <= set(df.columns):
            merged_spec = replace(
                self.spec, columns=dict(self.spec.columns) | dict(df.dtypes)
            )
            df = files.read_parquet(self.spark, *paths, schema=merged_spec.schema)
        return df.select(*self.spec.columns)

    def _write_folders(self, df: DataFrame, period: str, **write_options: bool) -> None:
        df = df.withColumn(period, self._folder_no(period))
        files.write_partitioned(df, self.path, period, self._order(), **write_options)

    def _prepare_update(self) -> str:
        """Recover pending writes, partition the table if needed, and return its granularity."""
        self.recover()
        first_entry = (
            files.first_entry(self.spark, self.path) if self.exists() else None
        )
        if stored_period := _period_of_folder(first_entry or ""):
            return stored_period
        period = self.split_by or DEFAULT_PERIOD
        if first_entry:
            self._rewrite(self._read_folders(), period)
        return period

    def _rewrite(
        self, df: DataFrame, period: str, only: list[int] | None = None
    ) -> None:
        """Overwrite all partitions, or those in `only`, staging `df` first for crash recovery."""
        observation = Observation()
        observed = df.observe(observation, *self._extent(period))
        files.write_parquet(observed, self._staged_rows, **SMALL_FILE_OPTIONS)
        pending = {
            "schema": df.schema.toNullable().toDDL(),
            "period": period,
            "only": only,
        }
        files.write_json(
            self.spark, self._pending_note, pending | {"receipt": self.receipt()}
        )
        self._publish_staged(observation.get)

    def _publish_staged(self, stats: dict | None = None) -> None:
        """Commit the pending update, if any. After a crash, `stats` has to be recomputed."""
        pending = files.read_json(self.spark, self._pending_note)
        if not pending:
            return
        period = pending["period"]
        partitions = pending["only"]
        staged = files.read_parquet(
            self.spark, self._staged_rows, schema=pending["schema"]
        )
        if partitions is None:
            self._write_folders(staged, period)
            if pending["receipt"]:
                self.leave_receipt(pending["receipt"])
        else:
            stats = stats or staged.agg(*self._extent(period)).first().asDict()
            n_rows = stats["n_rows"]
            # Staged rows are already clustered by period, so only shuffle to avoid tiny files.
            rebalance = is_small(n_rows)
            # Without a shuffle, each task sorts all the files that it reads.
            with session_settings(
                self.spark, {} if rebalance else small_file_scan_settings(n_rows)
            ):
                self._write_folders(
                    staged, period, keep_others=True, rebalance=rebalance
                )
            # Dynamic overwrite skips partitions with no remaining rows, so clear them explicitly.
            for value in set(map(int, partitions)).difference(stats["folders"]):
                files.write_parquet(staged.limit(0), f"{self.path}/{period}={value}")
        files.write_json(self.spark, self._pending_note, None)


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the `upsert` changes that turn `old` into `new`. Neither may contain duplicates."""
    return (
        old.withColumn(DELETED, F.lit(True))
        .unionByName(new.withColumn(DELETED, F.lit(False)))
        .groupBy(*new.columns)
        .agg(F.bool_or(DELETED).alias(DELETED), F.count("*").alias("sides"))
        .filter("sides = 1")
        .drop("sides")
    )


def _prefilter_for_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into join candidates and non-matches, or `(df, None)` for a broadcast join."""
    return (
        (df, None)
        if is_small(n_keys)
        else split_by_bloom_filter(df, keys_df, key, n_keys)
    )


def _period_of_folder(dir_name: str) -> str | None:
    period, is_partition, _ = dir_name.partition("=")
    return period if is_partition and period in PERIODS else None
