"""Exact nearest neighbor search on sparse vectors using a block-max index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from scoreboard.llm.batches import expand_ranges

_DIGITS = 10


class SparseVector(NamedTuple):
    """A sparse vector with non-negative weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive vectors, with each block's maximum weight."""

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 128
    ):
        self.block_size = block_size
        self.n_blocks = len(vectors) // block_size + 1
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        term_block_ids = terms * self.n_blocks + vector_ids // block_size
        order = np.argsort(term_block_ids, kind="stable")
        self.places = (vector_ids % block_size)[order].astype(np.int32)
        self.weights = weights[order]
        self.starts = np.searchsorted(
            term_block_ids[order], np.arange(n_terms * self.n_blocks + 1)
        )
        self.highest = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.highest, (terms, vector_ids // block_size), weights)

    def nearest(
        self, query: SparseVector, k: int, skip: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors by positive inner product.

        Blocks are scanned in descending order of upper bound until none can exceed the k-th score.
        Ties are broken by scan order. The vector at index `skip` is excluded.
        """
        upper_bounds = (query.weights @ self.highest[query.terms]).round(_DIGITS)
        pending = np.argsort(-upper_bounds, kind="stable")
        batch_size = 4
        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        while len(
            pending := pending[
                upper_bounds[pending] > (scores[-1] if len(vector_ids) == k else 0)
            ]
        ):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            new_ids, new_scores = self._score_blocks(query, blocks)
            is_candidate = (
                new_scores > (scores[-1] if len(vector_ids) == k else 0)
            ) & (new_ids != skip)
            vector_ids = np.concatenate([vector_ids, new_ids[is_candidate]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            top_k = np.argsort(-scores, kind="stable")[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
        return vector_ids, scores

    def _score_blocks(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (query.terms[:, None] * self.n_blocks + blocks).ravel()
        range_idx, posting_idx = expand_ranges(
            self.starts[term_block_ids], self.starts[term_block_ids + 1]
        )
        term_idx, block_idx = np.divmod(range_idx, len(blocks))
        vector_ids = (
            blocks[:, None] * self.block_size + np.arange(self.block_size)
        ).ravel()
        products = query.weights[term_idx] * self.weights[posting_idx]
        scores = np.bincount(
            block_idx * self.block_size + self.places[posting_idx],
            products,
            len(vector_ids),
        )
        return vector_ids, scores.round(_DIGITS)
