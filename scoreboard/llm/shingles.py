"""Word shingle sets, represented as sorted 64-bit fingerprints."""

import re

import numpy as np
from xxhash import xxh3_64_intdigest

from scoreboard.llm.batches import splitmix64

# Matches up to 1 MiB, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def split_into_chunks(text: bytes) -> list[bytes]:
    """Split text at word boundaries to avoid materializing all words of a large text at once."""
    return _CHUNK_PATTERN.findall(text)


def build_shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct fingerprints of the text's `width`-word shingles.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than `width` words
    produces one shingle containing all of them; a text with no words produces none.
    """
    hashes_by_chunk = [
        np.fromiter(map(xxh3_64_intdigest, chunk.lower().split()), np.uint64)
        for chunk in split_into_chunks(text)
    ]
    word_hashes = np.concatenate(hashes_by_chunk or [np.empty(0, np.uint64)])
    n_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = (
            shingles * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(splitmix64(shingles).view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
