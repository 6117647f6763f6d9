"""The two partition-local steps of suffix sorting by prefix-free parsing (Boucher et al., 2019).

A *trigger* is a window whose minimum rolling hash is at its first or last position. This depends
only on the window's bytes and, unlike a hash-modulo-p test, bounds the distance between triggers.
A *phrase* runs from the start of one trigger to the end of the next, so no phrase suffix containing
a trigger is a proper prefix of another. Every corpus suffix is such a phrase suffix followed by a
suffix of the parse, so sorting by that pair gives the corpus suffix order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from scoreboard.llm.batches import Columns, expand_ranges

HASHED_BYTES = 8
_SCAN_BYTES = 2**16
_SORT_BYTES = 2**25


@dataclass(frozen=True)
class Parsing:
    """A parser for sorting suffixes by their first `depth` bytes, which always contain a phrase."""

    depth: int

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.depth - HASHED_BYTES + 1) // 3

    @property
    def window(self) -> int:
        """The trigger length in bytes."""
        return self.gap + HASHED_BYTES

    @property
    def rows_per_sort(self) -> int:
        """The number of parse entries that fit in the memory budget of one comparison batch."""
        return max(16, _SORT_BYTES // (self.gap * (self.gap + self.window)))

    def triggers(self, data: bytes, start: int, stop: int) -> np.ndarray:
        """Return the offsets of the triggers in `data` that begin in `[start, stop)`."""
        count = min(stop, len(data) - self.window + 1) - start
        if count <= 0:
            return np.empty(0, np.int64)
        byte_windows = np.ndarray(count + self.gap, "<u8", data, start, (1,))
        hashes = ((byte_windows * np.uint64(0x9E3779B97F4A7C15)) >> 32).astype(
            np.uint32
        )
        minima, covered = hashes, 1
        while covered <= self.gap:
            step = min(covered, self.gap + 1 - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return start + np.flatnonzero(
            (minima == hashes[:count]) | (minima == hashes[self.gap :])
        )

    def parse(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Emit one row per phrase of each `doc`, with its `start` offset and `phrase` fingerprint.

        Each row represents the suffix at `start` and the `lead` suffixes since the previous
        trigger. `context` fingerprints the range covering the first `depth` bytes of all of them.
        """
        texts = docs["text"].to_pylist()
        data = b"".join(texts)
        doc_offsets = np.cumsum([0, *map(len, texts)])

        def hash_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
            hashes = [
                xxh3_64_intdigest(data[a:b])
                for a, b in zip(starts.tolist(), stops.tolist())
            ]
            return np.array(hashes, np.uint64).view(np.int64)

        for scan_start in range(0, len(data), _SCAN_BYTES):
            scan_end = scan_start + _SCAN_BYTES
            offsets = self.triggers(
                data, max(scan_start - self.gap, 0), scan_end + self.gap
            )
            doc_idx = np.searchsorted(doc_offsets, offsets, "right") - 1
            context_start = np.maximum(
                np.r_[-1, offsets][:-1] + 1, doc_offsets[doc_idx]
            )
            context_end = np.minimum(offsets + self.depth, doc_offsets[doc_idx + 1])
            phrase_end = np.r_[offsets, len(data)][1:] + self.window
            long_enough = (phrase_end <= context_end) & (
                context_end - context_start >= self.depth
            )
            mask = (scan_start <= offsets) & (offsets < scan_end) & long_enough
            offsets = offsets[mask]
            doc_idx = doc_idx[mask]
            context_start = context_start[mask]
            yield {
                "doc": docs["doc"].take(doc_idx),
                "start": offsets - doc_offsets[doc_idx],
                "lead": offsets - context_start,
                "reach": context_end[mask] - offsets,
                "phrase": hash_ranges(offsets, phrase_end[mask]),
                "context": hash_ranges(context_start, context_end[mask]),
            }

    def compare_by_tail(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Find repeated suffixes in a batch of parse entries sorted by `tail`.

        `head` holds the bytes before an entry's trigger and `tail` the bytes from the trigger on.
        Suffixes that share `depth` bytes with a neighbour are emitted as a range of start offsets,
        `first` to `last`. If a suffix's neighbour may be in another batch, its entry is emitted in
        full with a `mirror` column: the reversed bytes of the phrase that ends in its trigger.
        """
        lcp = _common_prefix_lengths(batch["tail"].to_pylist())
        row, back, matches_prev = self._corpus_order(
            batch, lcp, np.maximum(lcp[:-1], lcp[1:])
        )
        yield self._repeats(batch, row, back, matches_prev)

        at_boundary = ~matches_prev & (
            _boundary_prefix_lengths(lcp)[row] + back >= self.depth
        )
        boundary_rows = batch.take(np.unique(row[at_boundary]))
        reversed_phrases = [phrase[::-1] for phrase in self._phrases(boundary_rows)]
        yield dict(
            zip(boundary_rows.column_names, boundary_rows.columns),
            mirror=reversed_phrases,
        )

    def compare_by_head(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Find repeated suffixes in a batch sorted by `mirror`, which groups equal phrase suffixes.

        A suffix whose neighbour may still be in another batch is emitted with a digest in `edge`.
        """
        tail_order = pc.sort_indices(batch["tail"]).to_numpy()
        boundary_lcp = _boundary_prefix_lengths(
            _common_prefix_lengths(batch["mirror"].to_pylist())
        )[tail_order]
        batch = batch.take(tail_order)
        heads = batch["head"].to_pylist()
        tails = batch["tail"].to_pylist()
        lengths = np.array([*map(len, tails)])
        row, back, matches_prev = self._corpus_order(
            batch, _common_prefix_lengths(tails), lengths
        )
        yield self._repeats(batch, row, back, matches_prev)

        at_boundary = ~matches_prev & (boundary_lcp[row] >= self.window + back)
        row, back = row[at_boundary], back[at_boundary]
        starts = batch["start"].to_numpy()[row]
        yield {
            "doc": batch["doc"].take(row),
            "start": starts,
            "first": starts - back,
            "last": starts - back,
            "edge": [
                xxh3_128_digest(
                    heads[r][len(heads[r]) - b :] + tails[r][: self.depth - b]
                )
                for r, b in zip(row.tolist(), back.tolist())
            ],
        }

    def _phrases(self, batch: pa.RecordBatch) -> list[bytes]:
        heads = batch["head"].to_pylist()
        tails = batch["tail"].to_pylist()
        return [head + tail[: self.window] for head, tail in zip(heads, tails)]

    def _corpus_order(
        self, batch: pa.RecordBatch, lcp: np.ndarray, max_match_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort suffixes by their rank in the dictionary, then by their row's rank in the parse.

        Returns each suffix's row index, its distance `back` from the trigger, and whether it
        matches the previous suffix. Skips suffixes needing over `max_match_lengths` tail bytes.
        """
        head_lengths = pc.binary_length(batch["head"]).to_numpy()
        row, back = expand_ranges(self.depth - max_match_lengths, head_lengths + 1)
        rank = _rank_dictionary_suffixes(
            self._phrases(batch), row, head_lengths[row] - back
        )
        order = np.argsort(rank * len(batch) + row)
        row = row[order]
        back = back[order]
        rank = rank[order]
        run_ids = np.cumsum(
            lcp[:-1] < self.depth - np.arange(self.gap)[:, None], axis=1
        )
        return row, back, ~np.diff([rank, run_ids[back, row]], prepend=-1).any(axis=0)

    def _repeats(
        self,
        batch: pa.RecordBatch,
        row: np.ndarray,
        back: np.ndarray,
        matches_prev: np.ndarray,
    ) -> Columns:
        is_repeated = matches_prev | np.roll(matches_prev, -1)
        repeat_mask = np.zeros((len(batch), self.gap), bool)
        repeat_mask[row[is_repeated], back[is_repeated]] = True
        repeat_rows = np.flatnonzero(repeat_mask.any(axis=1))
        starts = batch["start"].to_numpy()[repeat_rows]
        return {
            "doc": batch["doc"].take(repeat_rows),
            "start": starts,
            "first": starts
            - (self.gap - 1 - repeat_mask[repeat_rows, ::-1].argmax(axis=1)),
            "last": starts - repeat_mask[repeat_rows].argmax(axis=1),
        }


def _common_prefix_lengths(strings: list[bytes]) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of sorted strings.

    The result is padded with the full lengths of the first and last strings, as upper bounds on
    their LCP with strings outside the batch.
    """
    lengths = np.array([*map(len, strings)])
    width = lengths.max()
    byte_matrix = (
        np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
    )
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    return np.r_[
        lengths[0], np.minimum.reduce([lcp, lengths[1:], lengths[:-1]]), lengths[-1]
    ]


def _boundary_prefix_lengths(lcp: np.ndarray) -> np.ndarray:
    """Return each string's LCP length with the first or last string, whichever is greater."""
    lcp_with_last = np.minimum.accumulate(lcp[:0:-1])[::-1]
    return np.maximum(np.minimum.accumulate(lcp[:-1]), lcp_with_last)


def _rank_dictionary_suffixes(
    phrases: list[bytes], phrase_idx: np.ndarray, skip: np.ndarray
) -> np.ndarray:
    """Rank each `phrases[phrase_idx][skip:]` in the suffix array of the distinct phrases.

    Equal suffixes share a rank. Since the suffixes are prefix-free, padding preserves their order.
    """
    width = max(map(len, phrases))
    dictionary, codes = np.unique(
        np.array(phrases, f"S{2 * width}"), return_inverse=True
    )
    offsets, offset_idx = np.unique(
        codes[phrase_idx] * 2 * width + skip, return_inverse=True
    )
    suffixes = sliding_window_view(dictionary.view(np.uint8), width)[offsets].view(
        f"S{width}"
    )[:, 0]
    suffix_array = np.argsort(suffixes, kind="stable")
    sorted_suffixes = suffixes[suffix_array]
    ranks = np.empty(len(offsets), np.int64)
    ranks[suffix_array] = np.cumsum(
        np.r_[False, sorted_suffixes[1:] != sorted_suffixes[:-1]]
    )[: len(offsets)]
    return ranks[offset_idx]
