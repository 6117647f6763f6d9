"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram is encoded by binding its letter vectors:
each is rotated by its position, then all are multiplied. A text profile bundles (sums) its n-gram
vectors, and a language prototype bundles its text profiles. The prediction is the language with
the highest cosine similarity.

Letter vectors are derived from code points, so any script works without a lookup table.
Fitting shuffles one vector per language and batch of texts; prediction requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import Columns, split_by_size, map_slices, splitmix64
from scoreboard.llm.columns import text_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
_NGRAM_ORDER = 3
_BATCH_CHARS = 2**18
_BATCH_TEXTS = 96
_BATCH_NGRAMS = 1024
# Long texts are encoded in chunks that end on a word boundary, unless the word is too long.
_CHUNK_PATTERN = re.compile(rf".{{1,{_BATCH_CHARS}}}\S{{0,256}}", re.DOTALL)


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profile vectors of length `dimensions`, which must be a multiple of 64."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(
        self, texts: Sequence[bytes], group_ids: Sequence[int], n_groups: int
    ) -> np.ndarray:
        """Return one profile per group, summed over the group's texts.

        An n-gram's weight grows by one each time its count in a text doubles, so that a
        frequently repeated line does not dominate the profile.
        """
        parts = [
            (group_id, f" {part} ")
            for group_id, text in zip(group_ids, texts)
            for part in _CHUNK_PATTERN.findall(text.decode(errors="replace").lower())
        ]
        profiles = np.zeros((n_groups, self.dimensions))
        for start, stop in split_by_size(
            [len(p) for _, p in parts], _BATCH_CHARS, _BATCH_TEXTS
        ):
            batch_group_ids, batch_parts = zip(*parts[start:stop])
            ngrams, ngram_idx, part, counts = _count_ngrams(batch_parts)
            group_id, weights = np.array(batch_group_ids)[part], np.frexp(counts)[1]
            for offset in range(0, len(ngrams), _BATCH_NGRAMS):
                bits = self.bind(ngrams[offset : offset + _BATCH_NGRAMS])
                span = slice(
                    *np.searchsorted(ngram_idx, [offset, offset + _BATCH_NGRAMS])
                )
                flat_idx = group_id[span] * len(bits) + ngram_idx[span] - offset
                group_weights = np.bincount(
                    flat_idx, weights[span], n_groups * len(bits)
                )
                group_weights = group_weights.reshape(n_groups, len(bits))
                negative_sums = group_weights.astype(np.float32) @ bits.astype(
                    np.float32
                )
                profiles += group_weights.sum(axis=1, keepdims=True) - 2 * negative_sums
        return profiles

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each row of code points as a vector. Set bits mean -1, so XOR multiplies signs."""
        letters, letter_idx = np.unique(ngrams, return_inverse=True)
        word_idx = np.arange(self.dimensions // 64, dtype=np.uint64)
        states = (letters.astype(np.uint64)[:, None] << 32 | word_idx) + np.uint64(
            self.seed << 53
        )
        vectors = splitmix64(splitmix64(states)).view(np.uint8)
        rotated = [
            np.roll(vectors, pos, axis=1)[letter_idx[:, pos]]
            for pos in range(_NGRAM_ORDER)
        ]
        return np.unpackbits(np.bitwise_xor.reduce(rotated), axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length prototype vectors for `languages`, which are sorted by name."""

    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray


def fit_language_model(
    examples: DataFrame, encoder: Encoder = Encoder()
) -> LanguageModel:
    """Fit one prototype per `lang` from the full `text` of its examples.

    Rows with a null language or no letters are ignored. To bound the model size, more than
    `MAX_LANGUAGES` languages raise `InvalidArgument`.
    """
    if encoder.dimensions < 64 or encoder.dimensions % 64:
        raise InvalidArgument(
            f"dimensions must be a multiple of 64, not {encoder.dimensions}"
        )
    labelled = examples.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise InvalidArgument(f"the examples name more than {MAX_LANGUAGES} languages")
    label_to_id = {label: label_id for label_id, label in enumerate(labels)}

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        label_ids = [label_to_id[label] for label in batch["lang"].to_pylist()]
        unique_ids, group_ids = np.unique(label_ids, return_inverse=True)
        profiles = encoder.bundle(batch["text"].to_pylist(), group_ids, len(unique_ids))
        yield {"language": unique_ids, "profile": list(profiles.astype(np.int64))}

    sums = (
        map_slices(
            labelled,
            encode_batch,
            "language long, profile array<long>",
            max_bytes=2**23,
        )
        .select("language", F.posexplode("profile"))
        .groupBy("language", "pos")
        .sum("col")
        .toArrow()
    )
    prototypes = np.zeros((len(labels), encoder.dimensions))
    prototypes[sums[0].to_numpy(), sums[1].to_numpy()] = sums[2].to_numpy()
    norms = np.linalg.norm(prototypes, axis=1)
    nonzero_ids = np.flatnonzero(norms)
    normalized = prototypes[nonzero_ids] / norms[nonzero_ids, None]
    return LanguageModel(
        encoder, [labels[label_id] for label_id in nonzero_ids], normalized
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and its cosine `score` for each row.

    Predictions use the full `text` only. Null texts and texts without letters get `und` with score
    0, as do all texts if the model has no languages. Negative similarities are clipped to 0, and
    ties are broken by language name. Duplicate rows are preserved, other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        profiles = model.encoder.bundle(
            batch["text"].to_pylist(), range(len(batch)), len(batch)
        )
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        similarities = (profiles @ model.prototypes.T / np.maximum(norms, 1)).round(12)
        # The last column ("undetermined") is selected only for a zero profile or an empty model.
        best_idx = np.hstack([similarities, np.where(norms > 0, -2, 2)]).argmax(axis=1)
        scores = similarities.max(axis=1, initial=0)
        yield {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[best_idx],
            "score": scores,
        }

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "doc_id long, lang_pred string, score double"
    batch_limits = {
        "max_bytes": _BATCH_CHARS - 2 * _BATCH_TEXTS,
        "max_rows": _BATCH_TEXTS,
    }
    return map_slices(texts, predict_batch, schema, **batch_limits)


def _count_ngrams(parts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Count the character n-grams in each part.

    Returns the distinct n-grams as rows of code points, then parallel arrays of n-gram index, part
    index and count, sorted by n-gram. Each run of non-letters is treated as a single space.
    """
    code_points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points)).tolist()
    alphabet = np.array(
        [ord(" "), *(point for point in unique_points if chr(point).isalpha())]
    )
    alphabet_index = np.zeros(unique_points[-1] + 1, np.int64)
    alphabet_index[alphabet] = np.arange(len(alphabet))
    codes = alphabet_index[code_points]
    part_idx = np.repeat(np.arange(len(parts), dtype=np.uint8), [*map(len, parts)])
    keep_mask = np.r_[
        True, (codes[1:] > 0) | (codes[:-1] > 0) | (part_idx[1:] != part_idx[:-1])
    ]
    codes = codes[keep_mask]
    part_idx = part_idx[keep_mask]

    n_ngrams = max(len(codes) - _NGRAM_ORDER + 1, 0)
    keys = codes[:n_ngrams]
    for pos in range(1, _NGRAM_ORDER):
        keys = keys * len(alphabet) + codes[pos : pos + n_ngrams]
    same_part = part_idx[:n_ngrams] == part_idx[_NGRAM_ORDER - 1 :]
    keys, counts = np.unique(
        (keys << 8 | part_idx[:n_ngrams])[same_part], return_counts=True
    )
    is_new = np.diff(keys >> 8, prepend=-1) > 0
    letters = np.column_stack(
        np.unravel_index(keys[is_new] >> 8, (len(alphabet),) * _NGRAM_ORDER)
    )
    return alphabet[letters], np.cumsum(is_new) - 1, keys & 255, counts
