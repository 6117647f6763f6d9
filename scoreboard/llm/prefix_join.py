"""Grouped prefix join over one bounded tile of documents (Bouros, Ge and Mamoulis, 2012)."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

from scoreboard.llm.batches import Columns

# The bounds below use only arithmetic, so they work on scalars, NumPy arrays and Spark columns.
Size = TypeVar("Size")


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold, stored as an exact fraction."""

    numerator: int
    denominator: int

    def prefix_length(self, size: int) -> int:
        """Return the prefix length guaranteed to share an element with any similar set."""
        return min(
            size, size * (self.denominator - self.numerator) // self.denominator + 1
        )

    def reached(self, overlap: Size, size: Size, other_size: Size) -> Size:
        """Check whether two sets of these sizes sharing `overlap` elements meet the threshold."""
        return (
            overlap * self.denominator >= (size + other_size - overlap) * self.numerator
        )


def link_tile(members: pa.Table, threshold: JaccardThreshold) -> Columns:
    """Return enough edges to connect all similar `members` with different `side` values.

    Pairs in the same `component` are already connected, so they skip verification.
    """
    linker = _Linker(_ShingleSets(members, threshold), members["component"].to_numpy())
    for member, candidates in _generate_candidates(members, threshold):
        linker.connect(member, candidates)
    edges = members["doc_id"].to_numpy()[
        np.array(linker.links, np.int64).reshape(-1, 2)
    ]
    return {"node": edges[:, 0], "neighbour": edges[:, 1]}


def count_tile(members: pa.Table, threshold: JaccardThreshold) -> Columns:
    """For each member's `digest`, sum the `copies` of similar members with a different `side`."""
    shingle_sets = _ShingleSets(members, threshold)
    copies = members["copies"].to_numpy()
    n_links = np.zeros(len(copies), np.int64)
    for member, candidates in _generate_candidates(members, threshold):
        matches = shingle_sets.similar(member, candidates)
        n_links[member] += copies[matches].sum()
        n_links[matches] += copies[member]
    return {"digest": members["digest"], "n_links": n_links}


def _generate_candidates(
    members: pa.Table, threshold: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Filter group pairs, then yield each member with its candidates, emitting each pair once.

    `prefix` holds only the end of a member's prefix; shingles unique to the document are omitted.
    """
    sides = members["side"].combine_chunks().dictionary_encode().indices.to_numpy()
    sizes = members["size"].to_numpy()
    members_by_key = defaultdict(list)
    for member, prefix in enumerate(members["prefix"].to_pylist()):
        members_by_key[int(sizes[member]), tuple(prefix)].append(member)
    groups = sorted(members_by_key.items())
    group_ids = np.empty(len(sizes), np.int64)
    for group, (_, group_members) in enumerate(groups):
        group_ids[group_members] = group

    index = _PrefixIndex([key for key, _ in groups], threshold)
    for group, (_, group_members) in enumerate(groups):
        others = np.flatnonzero(index.partners(group)[group_ids])
        for member in group_members:
            is_new_pair = (group_ids[others] != group) | (others < member)
            if len(
                candidates := others[is_new_pair & (sides[others] != sides[member])]
            ):
                yield member, candidates


class _PrefixIndex:
    """An inverted index over group prefixes, built from `(size, prefix)` pairs."""

    def __init__(
        self, groups: list[tuple[int, tuple[int, ...]]], threshold: JaccardThreshold
    ):
        self.threshold = threshold
        self.sizes = np.array([size for size, _ in groups])
        self.entries = []
        postings = defaultdict(list)
        for group, (size, prefix) in enumerate(groups):
            # An overlap starting at a shingle is bounded by the number of elements from there on.
            max_overlap = size - threshold.prefix_length(size) + len(prefix)
            self.entries.append(
                [(shingle, max_overlap - pos) for pos, shingle in enumerate(prefix)]
            )
            for shingle, remaining in self.entries[-1]:
                postings[shingle].append((group, remaining))
        self.postings = {
            shingle: np.array(rows) for shingle, rows in postings.items() if rows[1:]
        }

    def partners(self, group: int) -> np.ndarray:
        """Return a mask selecting `group` and the earlier groups that pass the positional filter."""
        mask = np.arange(len(self.sizes)) == group
        hits = [
            (self.postings[s], remaining)
            for s, remaining in self.entries[group]
            if s in self.postings
        ]
        if hits:
            posting_lists, group_remaining = zip(*hits)
            other_groups, other_remaining = np.concatenate(posting_lists).T
            max_overlap = np.minimum(
                other_remaining, np.repeat(group_remaining, [*map(len, posting_lists)])
            )
            passes_filter = self.threshold.reached(
                max_overlap, self.sizes[group], self.sizes[other_groups]
            )
            mask[other_groups[passes_filter & (other_groups < group)]] = True
        return mask


class _ShingleSets:
    """The members' full shingle sets, used for exact verification."""

    def __init__(self, members: pa.Table, threshold: JaccardThreshold):
        self.threshold = threshold
        self.sizes = members["size"].to_numpy()
        shingles = np.frombuffer(b"".join(members["shingles"].to_pylist()), np.int64)
        vocabulary, codes = np.unique(shingles, return_inverse=True)
        self.sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(vocabulary), np.int32)

    def similar(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` that are similar to `member`. Requires at least one candidate."""
        self.marks[self.sets[member]] = 1
        hits = self.marks[np.concatenate([self.sets[other] for other in candidates])]
        self.marks[self.sets[member]] = 0
        sizes = self.sizes[candidates]
        overlaps = np.add.reduceat(hits, np.cumsum(sizes) - sizes)
        return candidates[self.threshold.reached(overlaps, self.sizes[member], sizes)]


class _Linker:
    """Verifies and links candidate pairs, skipping those already in the same component."""

    def __init__(self, shingle_sets: _ShingleSets, components: np.ndarray):
        self.sets = shingle_sets
        self.components = components.copy()
        self.links: list[tuple[int, int]] = []

    def connect(self, member: int, candidates: np.ndarray) -> None:
        """Link `member` to every component that contains a similar candidate."""
        pending, batch_size = candidates, 1
        while len(
            pending := pending[self.components[pending] != self.components[member]]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            for other in self.sets.similar(member, batch):
                self._merge(member, other)

    def _merge(self, member: int, other: int) -> None:
        if self.components[member] != self.components[other]:
            self.components[self.components == self.components[member]] = (
                self.components[other]
            )
            self.links.append((member, other))
