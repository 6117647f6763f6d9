"""An append-only log, hash-partitioned by key so that lookups scan only the matching buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreboard.operators.joins import semi_join
from scoreboard.sources import files

BUCKETS = 16
# Number of appends between compactions.
COMPACT_EVERY = 32


@dataclass(frozen=True)
class KeyedLog:
    """A single-writer Parquet log under `path`, with one partition per hash bucket of `key`.

    Rows are deduplicated on read, so an interrupted or repeated append is harmless. The number
    of `buckets` is fixed by the first append.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: str
    buckets: int = BUCKETS

    def exists(self) -> bool:
        """Return whether at least one append has completed."""
        return files.is_write_complete(self.spark, self._rows)

    def append(self, df: DataFrame) -> None:
        """Append `df` as one file per affected bucket, periodically compacting small files."""
        self._finish_compaction()
        if not self.exists():
            files.write_json(self.spark, self._note("buckets"), self.buckets)
        files.append_partitioned(
            df.withColumn("bucket", self._bucket()), self._rows, "bucket"
        )
        n_appends = (files.read_json(self.spark, self._note("appends")) or 0) + 1
        files.write_json(self.spark, self._note("appends"), n_appends)
        if n_appends % COMPACT_EVERY == 0:
            self._compact()

    def find(self, wanted: DataFrame, *, repeats: bool = False) -> DataFrame:
        """Return the distinct rows whose key appears in `wanted`, which is evaluated twice.

        Set `repeats` to allow duplicates and avoid the memory and shuffle cost of deduplication.
        """
        self._finish_compaction()
        bucket_ids = [
            bucket for (bucket,) in wanted.select(self._bucket()).distinct().collect()
        ]
        matched = semi_join(self._read(bucket_ids), wanted, self.key)
        return matched if repeats else matched.distinct()

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    def _note(self, name: str) -> str:
        return f"{self.path}/{name}.json"

    def _bucket(self) -> Column:
        n_buckets = files.read_json(self.spark, self._note("buckets")) or self.buckets
        return F.pmod(F.hash(self.key), F.lit(n_buckets))

    def _read(self, buckets: Sequence[int]) -> DataFrame:
        bucket_paths = (f"{self._rows}/bucket={bucket}" for bucket in buckets)
        existing_paths = [
            path for path in bucket_paths if files.exists(self.spark, path)
        ]
        return files.read_parquet(self.spark, *existing_paths, schema=self.schema)

    def _compact(self) -> None:
        """Compact buckets with too many files, staging the output first for crash recovery."""
        counts = files.list_files(self.spark, self._rows).groupBy("bucket").count()
        to_compact = [
            row.bucket
            for row in counts.filter(f"count > {COMPACT_EVERY // 2}").collect()
        ]
        if to_compact:
            files.write_parquet(
                self._read(to_compact).distinct(), f"{self.path}/merged"
            )
            files.write_json(self.spark, self._note("compacting"), True)
            self._finish_compaction()

    def _finish_compaction(self) -> None:
        if files.read_json(self.spark, self._note("compacting")):
            compacted = files.read_parquet(
                self.spark, f"{self.path}/merged", schema=self.schema
            )
            bucketed = compacted.withColumn("bucket", self._bucket())
            files.write_partitioned(
                bucketed, self._rows, "bucket", [self.key], keep_others=True
            )
            files.write_json(self.spark, self._note("compacting"), False)
