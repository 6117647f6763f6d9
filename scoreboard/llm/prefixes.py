"""Select each document's rarest shingles by corpus-wide document frequency.

A corpus has about as many shingles as words, so they are not shuffled as individual rows. Documents
are hash-partitioned into shards of bounded size. Each shard packs its distinct shingles and partial
counts by bucket; each bucket sums the counts and returns the totals that are greater than one.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from scoreboard.llm.batches import Columns, map_cogroups, map_groups
from scoreboard.llm.columns import document_key, text_bytes
from scoreboard.llm.prefix_join import JaccardThreshold
from scoreboard.llm.shingles import build_shingle_set
from scoreboard.llm.staging import Stage
from scoreboard.operators.joins import semi_join, anti_join

SHARD_BYTES = 4 * 2**20
_ROW_OVERHEAD_BYTES = 64
_COUNTS_SCHEMA = "shard long, bucket long, keys binary, counts binary"
_PREFIXES_SCHEMA = (
    "doc struct<doc_id: long, text_hash: long>, "
    "size long, digest binary, prefix array<long>, shingles binary"
)


def build_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's `doc` key, binary `text` and contribution to shard size in `bytes`."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("text"))
    return texts.withColumn("bytes", F.length("text") + _ROW_OVERHEAD_BYTES)


def compute_shared_prefixes(
    texts: DataFrame,
    keys: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    stage: Stage,
) -> DataFrame:
    """Compute the set `size`, `digest`, `prefix` and packed `shingles` of each distinct `doc`.

    `texts` comes from `build_keyed_texts`, and `keys` is a materialized copy without the text.

    Shingles are ordered by document frequency, then by fingerprint. Those unique to one row sort
    first and cannot match, so `prefix` omits them. If that leaves the prefix empty, the row has no
    near-duplicates, and its `digest`, `prefix` and `shingles` are null.
    """
    key_counts = keys.groupBy("doc", "bytes").count()
    total_bytes, n_duplicate_keys = key_counts.selectExpr(
        "nvl(sum(bytes), 0)", "count_if(count > 1)"
    ).first()
    if n_duplicate_keys:
        # Duplicate rows always hash to the same shard, so deduplicate them first to avoid skew.
        duplicate_keys = stage(key_counts.filter("count > 1"))
        deduplicated = stage(semi_join(texts, duplicate_keys, "doc").distinct())
        texts = anti_join(texts, duplicate_keys, "doc").union(deduplicated)
    n_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        keys.sparkSession.sparkContext.defaultParallelism,
    )
    texts = texts.select(
        "doc", "text", F.pmod(F.xxhash64("doc"), F.lit(n_shards)).alias("shard")
    )
    shard_counts = map_groups(
        texts,
        ["shard"],
        partial(_count_shingles, width=width, buckets=n_shards),
        _COUNTS_SCHEMA,
    )
    totals = stage(
        map_groups(shard_counts, ["bucket"], _sum_bucket_counts, _COUNTS_SCHEMA)
    )
    select_prefixes = partial(
        _select_prefixes, width=width, buckets=n_shards, threshold=threshold
    )
    return stage(
        map_cogroups(texts, totals, ["shard"], select_prefixes, _PREFIXES_SCHEMA)
    )


def _compute_counter_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map shingles to counter keys: the bucket in the high 32 bits, the key within it in the low 32.

    A collision only overestimates the shingles' frequency, so the join remains exact.
    """
    return ((shingles >> 32) % buckets << 32) | (shingles & 0xFFFFFFFF)


def _pack_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> Columns:
    """Serialize keys and counts. Most counts are small, so each array uses the narrowest dtype."""
    return {
        "keys": [part.astype("<u4").tobytes() for part in keys],
        "counts": [
            part.astype(np.min_scalar_type(part.max())).tobytes() for part in counts
        ],
    }


def _unpack_counts(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, key and count of every packed entry."""
    keys = [np.frombuffer(part, "<u4") for part in packed["keys"].to_pylist()]
    counts = [
        np.frombuffer(part, f"u{len(part) // len(row_keys)}").astype(np.int64)
        for part, row_keys in zip(packed["counts"].to_pylist(), keys)
    ]
    row_idx = np.repeat(np.arange(len(keys)), [*map(len, keys)])
    return row_idx, np.concatenate(keys), np.concatenate(counts)


def _pack_by_owner(
    owner_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return the distinct `owner_ids` and the packed entries of each. The ids must be sorted."""
    starts = np.flatnonzero(np.diff(owner_ids, prepend=-1))
    return owner_ids[starts], _pack_counts(
        np.split(keys, starts)[1:], np.split(counts, starts)[1:]
    )


def _count_shingles(shard: pa.Table, width: int, buckets: int) -> Columns:
    shingles = np.concatenate(
        [build_shingle_set(text, width) for text in shard["text"].to_pylist()]
    )
    counter_keys, counts = np.unique(
        _compute_counter_keys(shingles, buckets), return_counts=True
    )
    bucket_ids, packed = _pack_by_owner(counter_keys >> 32, counter_keys, counts)
    return {
        "shard": np.full(len(bucket_ids), shard["shard"][0].as_py()),
        "bucket": bucket_ids,
        **packed,
    }


def _sum_bucket_counts(bucket: pa.Table) -> Columns:
    row_idx, keys, counts = _unpack_counts(bucket)
    key_idx = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_idx, counts).astype(np.int64)[key_idx]
    is_shared = totals > 1
    rows, packed = _pack_by_owner(
        row_idx[is_shared], keys[is_shared], totals[is_shared]
    )
    return {
        "shard": bucket["shard"].take(rows),
        "bucket": bucket["bucket"].take(rows),
        **packed,
    }


def _select_prefixes(
    shard: pa.Table,
    totals: pa.Table,
    width: int,
    buckets: int,
    threshold: JaccardThreshold,
) -> Columns:
    shingle_sets = [
        build_shingle_set(text, width) for text in shard["text"].to_pylist()
    ]
    sizes = [*map(len, shingle_sets)]
    counter_keys, key_idx = np.unique(
        _compute_counter_keys(np.concatenate(shingle_sets), buckets),
        return_inverse=True,
    )
    global_counts = np.ones(len(counter_keys), np.int64)
    if totals.num_rows:
        row_idx, keys, counts = _unpack_counts(totals)
        global_counts[
            np.searchsorted(
                counter_keys, totals["bucket"].to_numpy()[row_idx] << 32 | keys
            )
        ] = counts

    prefixes = []
    for shingles, doc_freq in zip(
        shingle_sets, np.split(global_counts[key_idx], np.cumsum(sizes)[:-1])
    ):
        n_unique = np.count_nonzero(doc_freq == 1)
        prefix_length = threshold.prefix_length(len(shingles))
        prefix_idx = (
            doc_freq.argsort(kind="stable")[n_unique:prefix_length]
            if n_unique < prefix_length
            else None
        )
        prefixes.append(None if prefix_idx is None else shingles[prefix_idx])
    packed = [
        None if prefix is None else s.tobytes()
        for prefix, s in zip(prefixes, shingle_sets)
    ]
    return {
        "doc": shard["doc"],
        "size": sizes,
        "digest": [shingles and xxh3_128_digest(shingles) for shingles in packed],
        "prefix": prefixes,
        "shingles": packed,
    }
