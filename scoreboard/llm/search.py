"""Exact top-k search with the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

Vector dimensions are split round-robin into `parts`. Each part gives every query a list of partial
scores, and a candidate's score is the sum across the lists. No list is ever shuffled in full:

1. Compute exact scores for the top entries of each list. The k-th best is the threshold (`bar`),
   a lower bound on the score of every true result.
2. Fetch all entries that meet the cutoff of threshold / parts. Any candidate that meets the
   threshold has at least one such partial score.
3. Prune candidates whose upper bound is below the threshold, and score the rest exactly.

The paper's first phase treats missing partial scores as zero, which is unsafe for negative scores,
so exact scores are used instead. The query set grows with the table, so nothing is broadcast in
full: lists are tiled by query block and candidate block, and a tile gets only its queries' cutoffs.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import Columns, expand_ranges, map_cogroups
from scoreboard.llm.staging import write_staging_table, workspace
from scoreboard.operators.ranking import top_k

# Maps a tile's queries, candidate ids and score matrix to the row and column indices to emit.
CandidateSelector = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]

_CANDIDATES_PER_RESULT = 8
_NO_THRESHOLD = -(2**62)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to `floor(scale * x)`; return null if any is null, infinite or NaN."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    parts: int = 2,
    tile: tuple[int, int] = (512, 8192),
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`; inner products must fit in 62 bits.
    Self-matches are excluded, and ties go to the smaller id. If there are fewer than `k` candidates,
    all are returned. Rows with a null id, vector or component are dropped. Rows are deduplicated by
    id, keeping the greatest vector. Shorter vectors are zero-padded, and other columns are
    ignored. `parts` and `tile` (queries and candidates per task) do not affect the result.
    """
    if min(k, parts, *tile) < 1:
        raise InvalidArgument("k, parts and the sides of a tile must be at least 1")
    rank_order = [F.desc("score"), "vec_id"]
    with workspace(queries.sparkSession) as stage:
        queries = stage(_clean_vectors(queries).withColumnRenamed("vec_id", "query_id"))
        # Identical vectors always tie, so keep only the first k, plus one in case of a self-match.
        candidates = stage(
            top_k(_clean_vectors(candidates), ["vector"], ["vec_id"], k + 1).drop("pos")
        )
        row_counts = queries.count(), candidates.count()
        block_counts = [
            max(1, math.ceil(count / block_size))
            for count, block_size in zip(row_counts, tile)
        ]
        scorer = _PartialScores(queries, candidates, parts, *block_counts)

        depth = _CANDIDATES_PER_RESULT * k
        top_per_tile = scorer.ask(
            scorer.to_every_block(queries),
            partial(_select_top_candidates, depth=depth + 1),
        )
        top_per_part = top_k(top_per_tile, ["query_id", "part"], rank_order, depth)
        thresholds = stage(
            top_k(scorer.exact_scores(top_per_part), ["query_id"], rank_order, k)
            .filter(F.col("pos") == k)
            .selectExpr("query_id", "score AS bar", "vec_id AS bar_id")
        )

        queries_with_threshold = queries.join(thresholds, "query_id", "left").fillna(
            _NO_THRESHOLD, ["bar", "bar_id"]
        )
        entries = scorer.ask(
            scorer.to_every_block(queries_with_threshold),
            partial(_select_by_threshold, parts=parts),
        )
        candidate_pairs = (
            entries.groupBy("query_id", "vec_id")
            .agg(F.sum("score").alias("known"), (parts - F.count("*")).alias("unknown"))
            .join(thresholds, "query_id", "left")
            .withColumn("cutoff", F.expr(f"(bar - pmod(bar, {parts})) DIV {parts}"))
            .filter("bar IS NULL OR known + unknown * cutoff >= bar")
        )

        results = top_k(
            scorer.exact_scores(candidate_pairs), ["query_id"], rank_order, k
        )
        return write_staging_table(
            results.selectExpr("query_id", "int(pos) AS rank", "vec_id", "score")
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


@dataclass(frozen=True)
class _PartialScores:
    """Partial scores for all query-candidate pairs, computed per tile on demand."""

    queries: DataFrame
    candidates: DataFrame
    parts: int
    query_blocks: int
    candidate_blocks: int

    def to_every_block(self, queries: DataFrame) -> DataFrame:
        return queries.withColumn("block", _explode_range(self.candidate_blocks))

    def ask(self, requests: DataFrame, choose: CandidateSelector) -> DataFrame:
        """Score each query against its candidate `block` per part; keep the entries `choose` selects."""
        query_side = requests.withColumn(
            "query_block", _assign_block("query_id", self.query_blocks)
        )
        candidate_side = self.candidates.withColumn(
            "block", _assign_block("vec_id", self.candidate_blocks)
        )
        return map_cogroups(
            self._in_parts(query_side),
            self._in_parts(candidate_side).withColumn(
                "query_block", _explode_range(self.query_blocks)
            ),
            ["query_block", "block", "part"],
            partial(_score_tile, choose=choose),
            "query_id long, part int, vec_id long, score long",
        )

    def exact_scores(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact `score` of each distinct (`query_id`, `vec_id`) pair."""
        block = _assign_block("vec_id", self.candidate_blocks).alias("block")
        requests = pairs.groupBy("query_id", block).agg(
            F.collect_set("vec_id").alias("wanted")
        )
        entries = self.ask(
            requests.join(self.queries, "query_id"), _select_requested_ids
        )
        return entries.groupBy("query_id", "vec_id").agg(F.sum("score").alias("score"))

    def _in_parts(self, vectors: DataFrame) -> DataFrame:
        subvector = F.filter("vector", lambda _, i: i % self.parts == F.col("part"))
        return vectors.withColumn("part", _explode_range(self.parts)).withColumn(
            "vector", subvector
        )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _assign_block(key_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(n_blocks)).cast("int")


def _score_tile(
    queries: pa.Table, candidates: pa.Table, choose: CandidateSelector
) -> Columns | None:
    if not (queries.num_rows and candidates.num_rows):
        return None
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    scores = _compute_inner_products(
        [_to_matrix(table["vector"]) for table in (queries, candidates)]
    )
    rows, columns = choose(queries, candidate_ids, scores)
    not_self_match = query_ids[rows] != candidate_ids[columns]
    rows = rows[not_self_match]
    columns = columns[not_self_match]
    return {
        "query_id": query_ids[rows],
        "part": queries["part"].take(rows),
        "vec_id": candidate_ids[columns],
        "score": scores[rows, columns],
    }


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position and value of every element in a list column."""
    lengths = pc.list_value_length(lists).to_numpy()
    return (
        *expand_ranges(np.zeros_like(lengths), lengths),
        pc.list_flatten(lists).to_numpy(),
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    rows, positions, values = _flatten_lists(vectors)
    matrix = np.zeros((len(vectors), positions.max(initial=0) + 1), np.int64)
    matrix[rows, positions] = values
    return matrix


def _compute_inner_products(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the pairwise inner products of the rows of two matrices.

    Uses doubles when they are exact (below 2^53), as they multiply much faster than integers.
    """
    width = min(matrix.shape[1] for matrix in matrices)
    upper_bound = width * math.prod(int(np.abs(matrix).max()) for matrix in matrices)
    left, right = (
        matrix[:, :width].astype(float if upper_bound < 2**53 else np.int64)
        for matrix in matrices
    )
    return (left @ right.T).astype(np.int64)


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, depth: int
) -> tuple:
    depth = min(depth, len(ids))
    columns = np.argpartition(scores, -depth, axis=1)[:, -depth:]
    return np.repeat(np.arange(len(scores)), depth), columns.ravel()


def _select_by_threshold(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, parts: int
) -> tuple:
    """Select the entries whose partial score meets the per-part cutoff.

    Candidates with an id above `bar_id` must exceed the threshold, which avoids shuffling many ties.
    """
    threshold, threshold_id = (
        queries[name].to_numpy()[:, None] for name in ("bar", "bar_id")
    )
    cutoff, remainder = np.divmod(threshold, parts)
    return np.nonzero(
        (scores > cutoff)
        | ((scores == cutoff) & (remainder == 0) & (ids <= threshold_id))
    )


def _select_requested_ids(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    rows, _, requested_ids = _flatten_lists(queries["wanted"])
    return rows, np.searchsorted(ids, requested_ids)
