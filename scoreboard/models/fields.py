"""Block-partitioned race data for iterative rating algorithms.

Races with similar line-ups share a block, so a block has many entries but few constructors. Each
iteration sends a block one value per constructor and returns one sum per constructor, without
shuffling the entries. Skewed races are excluded from the blocks and aggregated across tasks with
the same accuracy.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.models.encounters import (
    credit_received,
    expected_wins,
    split_skewed_races,
)
from scoreboard.session import materialize_parquet

_RACES_PER_BLOCK = 5000
_BLOCKS_PER_TASK = 64

# Maps entrant values and `n_beaten` counts to per-entrant sums. Each array has one row per race.
RaceSums = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Fields:
    """Races packed into `blocks` for repeated aggregation.

    `seats` maps constructors to their index in each block. `crowded` holds the entries of skewed
    races, if any.
    """

    blocks: DataFrame
    seats: DataFrame
    crowded: DataFrame | None
    blocks_per_season: dict[int, int]

    @classmethod
    def of(cls, entry_stats: DataFrame) -> "Fields":
        """Pack materialized `compute_head_to_head_stats` output, split by `season` if present."""
        if "season" not in entry_stats.columns:
            entry_stats = entry_stats.withColumn("season", F.lit(0))
        regular, skewed = split_skewed_races(entry_stats)
        blocks = materialize_parquet(_pack_blocks(regular))
        team_index = blocks.selectExpr(
            "season", "block", "posexplode(teams) AS (seat, constructor_id)"
        )
        block_counts = dict(blocks.groupBy("season").count().collect())
        return cls(blocks, team_index, skewed, block_counts)

    def in_season(self, season: int) -> "Fields":
        """Return a copy filtered to one season."""
        blocks, team_index, skewed = (
            None if df is None else df.filter(f"season = {season}")
            for df in (self.blocks, self.seats, self.crowded)
        )
        return Fields(
            blocks, team_index, skewed, {season: self.blocks_per_season.get(season, 0)}
        )

    @contextmanager
    def pinned(
        self, join_keys: Sequence[str] = ("constructor_id",)
    ) -> Iterator["Fields"]:
        """Yield a copy persisted to executor disk, partitioned for repeated joins on `join_keys`."""
        blocks = self.blocks.repartition(self._n_tasks, "block")
        team_index = self.seats.repartition(self._n_tasks, *join_keys)
        try:
            for df in (blocks, team_index):
                df.persist(StorageLevel.DISK_ONLY).count()
            yield replace(self, blocks=blocks, seats=team_index)
        finally:
            for df in (blocks, team_index):
                df.unpersist()

    def supplied(self, values: DataFrame) -> DataFrame:
        """Join team `values` to each block as `sent`, an array of (`seat`, `value`) structs."""
        # Avoid a broadcast join, which would collect all values on the driver every iteration.
        block_values = (
            self.seats.join(values.hint("shuffle_hash"), values.drop("value").columns)
            .repartition(self._n_tasks, "block")
            .groupBy("block")
            .agg(F.collect_list(F.struct("seat", "value")).alias("sent"))
        )
        return self.blocks.join(block_values.hint("shuffle_hash"), "block", "left")

    def expected_wins(self, ratings: DataFrame) -> DataFrame:
        """Return partial sums of `expected` wins per constructor. Missing ratings default to 0."""

        def sum_win_probabilities(
            rating: np.ndarray, n_beaten: np.ndarray
        ) -> np.ndarray:
            half_ratings = np.ascontiguousarray(rating.T) / 2
            margins = np.zeros_like(half_ratings)
            for offset in range(1, len(half_ratings)):
                # Use the tanh form of the logistic function to avoid overflow.
                margin = np.tanh(half_ratings[offset:] - half_ratings[:-offset])
                margins[offset:] += margin
                margins[:-offset] -= margin
            return (margins.T + len(half_ratings) - 1) / 2

        partial_sums = self._sums(ratings, "rating", sum_win_probabilities, "expected")
        return (
            partial_sums
            if self.crowded is None
            else partial_sums.union(expected_wins(self.crowded, ratings))
        )

    def credit_received(self, credits: DataFrame) -> DataFrame:
        """Return partial sums of beaten opponents' `credit` per constructor, as `amount`."""

        def sum_beaten_credit(credit: np.ndarray, n_beaten: np.ndarray) -> np.ndarray:
            return np.take_along_axis(
                np.pad(credit.cumsum(1), [(0, 0), (1, 0)]), n_beaten, 1
            )

        partial_sums = self._sums(credits, "credit", sum_beaten_credit, "amount")
        if self.crowded is None:
            return partial_sums
        return partial_sums.union(credit_received(self.crowded, credits))

    @property
    def _n_tasks(self) -> int:
        n_blocks = sum(self.blocks_per_season.values())
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(min(n_blocks, parallelism), n_blocks // _BLOCKS_PER_TASK, 1)

    def _sums(
        self, values: DataFrame, value_col: str, sum_fn: RaceSums, output_col: str
    ) -> DataFrame:
        """Apply `sum_fn` to each race and total the results per block and constructor."""

        def aggregate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_struct_array()):
                teams = block["teams"].values
                sparse_values = block["sent"].values
                sizes, team_indices, n_beaten = (
                    np.frombuffer(block[name].as_py(), "<i4")
                    for name in ("sizes", "seats", "n_beaten")
                )
                dense_values = np.zeros(len(teams))
                if sparse_values is not None:
                    dense_values[sparse_values.field("seat").to_numpy()] = (
                        sparse_values.field("value").to_numpy()
                    )
                offsets = sizes.cumsum() - sizes
                sums = np.zeros(len(team_indices))
                for size in np.unique(sizes):
                    idx = offsets[sizes == size, None] + np.arange(size)
                    sums[idx] = sum_fn(dense_values[team_indices[idx]], n_beaten[idx])
                yield pa.record_batch(
                    {
                        "constructor_id": teams,
                        output_col: np.bincount(team_indices, sums),
                    }
                )

        inputs = values.selectExpr(
            "constructor_id", f"double(nvl({value_col}, 0)) AS value"
        )
        id_type = dict(self.seats.dtypes)["constructor_id"]
        return self.supplied(inputs).mapInArrow(
            aggregate_blocks, f"constructor_id {id_type}, {output_col} double"
        )


def _pack_blocks(entry_stats: DataFrame) -> DataFrame:
    """Pack races into one row per `block`, with `teams`, `races`, `sizes`, `seats` and `n_beaten`.

    `sizes` holds each race's entry count. `seats` and `n_beaten` hold one integer per entry,
    ordered from last place to first within each race. `seats` values are indices into `teams`.
    """
    races_per_block = _RACES_PER_BLOCK

    def encode_block(races: pa.RecordBatch) -> pa.RecordBatch:
        entrants = races["entrants"].flatten().dictionary_encode()
        teams = pa.ListArray.from_arrays(
            [0, len(entrants.dictionary)], entrants.dictionary
        )
        race_ids = pa.ListArray.from_arrays([0, len(races)], races["race_id"])
        int_arrays = {
            "sizes": races["entrants"].value_lengths(),
            "seats": entrants.indices,
            "n_beaten": races["n_beaten"].flatten(),
        }
        buffers = {
            name: [arr.to_numpy().astype("<i4").tobytes()]
            for name, arr in int_arrays.items()
        }
        return pa.record_batch(
            {
                "season": races["season"][:1],
                "teams": teams,
                "races": race_ids,
                **buffers,
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seasons = batch["season"].to_numpy()
            for season in np.unique(seasons):
                races = batch.filter(seasons == season)
                for start in range(0, len(races), races_per_block):
                    yield encode_block(races.slice(start, races_per_block))

    line_ups = materialize_parquet(
        entry_stats.repartition("race_id")
        .groupBy("race_id", "season")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n_beaten, constructor_id))) AS field"
            )
        )
        .selectExpr(
            "race_id",
            "season",
            "field.constructor_id AS entrants",
            "CAST(field.n_beaten AS array<smallint>) AS n_beaten",
            "sort_array(transform(field.constructor_id, team -> hash(team))) AS hashes",
        )
        # MinHash: similar line-ups tend to share their lowest hashes. Use two in case one team
        # appears in every race.
        .withColumns({"lowest": F.get("hashes", 0), "second": F.get("hashes", 1)})
        .drop("hashes")
    )
    sort_keys = ["season", "lowest", "second", "race_id"]
    dtypes = dict(entry_stats.dtypes)
    schema = (
        f"season int, teams array<{dtypes['constructor_id']}>, races array<{dtypes['race_id']}>, "
        "sizes binary, seats binary, n_beaten binary"
    )
    return (
        line_ups.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(pack_partition, schema)
        .withColumn("block", F.monotonically_increasing_id())
    )
