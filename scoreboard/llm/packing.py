"""Training sequence packing with the sum-of-squares bin packing algorithm (Csirik et al., 2006).

Open sequences are counted by their remaining capacity (gap). Each piece is placed to minimize the
sum of the squared counts, which keeps many gap sizes available and makes exact fits likely.
The original algorithm is online. Here all pieces are known up front, so they are packed longest
first and a sequence is opened only when a piece fits in no other, leaving very few underfilled.

Pieces are hash-partitioned into shards, which are packed independently, one task per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreboard.errors import InvalidArgument
from scoreboard.llm.columns import unwrap_rows, wrap_rows
from scoreboard.llm.staging import write_staging_table, workspace

SHARD_PIECES = 2**15


class Packer:
    """Packs one shard, tracking its open sequences by remaining capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Ties go to the tightest fit."""
        new_gaps = np.flatnonzero(self.counts[length:])
        if len(new_gaps):
            # Decrementing a count n lowers the sum of squares by 2n - 1; incrementing adds 2n + 1.
            delta = 2 * (self.counts[new_gaps] - self.counts[new_gaps + length]) + (
                new_gaps > 0
            )
            gap = int(new_gaps[delta.argmin()]) + length
            self.counts[gap] -= 1
            sequence_id = self.sequences[gap].pop()
        else:
            gap, sequence_id = self.capacity, self.opened
            self.opened += 1
        if gap > length:
            self.counts[gap - length] += 1
            self.sequences[gap - length].append(sequence_id)
        return sequence_id, self.capacity - gap


def pack(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add or replace `sequence_id` and `offset`, packing pieces contiguously up to `capacity`.

    Only `length` is read; a null length or one outside [1, `capacity`] raises
    `InvalidArgument`. Duplicate rows are packed separately, and empty input returns an empty
    DataFrame. Each shard of `shard_pieces` pieces wastes about one sequence of capacity.
    """
    with workspace(pieces.sparkSession) as stage:
        # Materialize the row ids so that a retried task assigns the same pieces to each shard.
        row_id = F.monotonically_increasing_id()
        wrapped = stage(wrap_rows(pieces, length=F.col("length"), number=row_id))
        is_valid_length = F.col("length").between(1, capacity)
        n_pieces, n_valid = wrapped.agg(
            F.count("*"), F.count_if(is_valid_length)
        ).first()
        if n_valid < n_pieces:
            raise InvalidArgument(
                f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
            )
        n_shards = max(1, math.ceil(n_pieces / shard_pieces))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packer, current_shard = None, None
            for batch in batches:
                sequence_ids, offsets = [], []
                for shard, length in zip(
                    batch["shard"].to_pylist(), batch["length"].to_pylist()
                ):
                    if shard != current_shard:
                        packer, current_shard = Packer(capacity), shard
                    sequence_id, offset = packer.place(length)
                    sequence_ids.append(sequence_id * n_shards + shard)
                    offsets.append(offset)
                placements = {"sequence_id": sequence_ids, "offset": offsets}
                yield pa.record_batch({"row": batch["row"], **placements})

        sharded = wrapped.withColumn("shard", F.pmod(F.hash("number"), F.lit(n_shards)))
        schema = (
            StructType([wrapped.schema["row"]])
            .add("sequence_id", "long")
            .add("offset", "long")
        )
        packed = (
            sharded.repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", F.desc("length"), "number")
            .mapInArrow(pack_partition, schema)
        )
        return write_staging_table(
            unwrap_rows(
                packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
            )
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `ids` and the pieces' `doc_ids` and `offsets` per `sequence_id`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
