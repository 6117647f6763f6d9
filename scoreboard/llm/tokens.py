"""Tokenize documents and split the token ids into chunks."""

import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import Columns, map_slices
from scoreboard.llm.columns import text_bytes
from scoreboard.llm.shingles import split_into_chunks

_ID_BYTES = 4
_CACHE_BYTES = 96 * 2**20
_ENTRY_BYTES = 160
_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = re.compile(f'({_LATIN_LETTER}+)([!"#$%&)*,.:;?]*)')
_PROBE_TEXT = (
    "The  Éclair's\ttaste,\n\nSTRAßE?! costs 12.50 €; señor. (naïve) x-ray\r\n".encode()
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `eos_token_id` and split the ids into chunks of `max_length`.

    Each chunk has `doc_id`, `piece` (its zero-based index), `start` (its token offset), `length`,
    and `ids` packed as little-endian uint32. A document's last chunk may be shorter. Null or empty
    text produces one chunk containing only `eos_token_id`. Every row is a separate document,
    regardless of its id; other columns are ignored. `tokenizer_file` is a JSON file in the
    `tokenizers` format and only needs to exist on the driver.
    """
    if max_length < 1:
        raise InvalidArgument(f"a piece holds at least 1 token, not {max_length}")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes, chunk_bytes = (
        eos_token_id.to_bytes(_ID_BYTES, "little"),
        _ID_BYTES * max_length,
    )
    encode = None

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        nonlocal encode
        encode = encode or make_text_encoder(Tokenizer.from_str(tokenizer_json.value))
        encoded = (encode(text) + eos_bytes for text in batch["text"].to_pylist())
        row_idx, chunk_idx, ids = zip(
            *(
                (row_idx, offset // chunk_bytes, ids[offset : offset + chunk_bytes])
                for row_idx, ids in enumerate(encoded)
                for offset in range(0, len(ids), chunk_bytes)
            )
        )
        yield {
            "doc_id": batch["doc_id"].take(np.array(row_idx)),
            "piece": chunk_idx,
            "start": np.array(chunk_idx) * max_length,
            "length": [len(packed) // _ID_BYTES for packed in ids],
            "ids": ids,
        }

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_slices(
        texts,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed token ids, without adding special tokens.

    A tokenizer that discards whitespace encodes a word the same way in any context, so its output
    is cached per word. A probe text checks for this; other tokenizers encode each text in full.
    """
    cache = _WordTokenCache(tokenizer)
    return (
        cache.of_text
        if cache.of_text(_PROBE_TEXT) == cache.ask(_PROBE_TEXT)
        else cache.ask
    )


class _WordTokenCache(dict):
    """Lazily populated cache of packed token ids per word, cleared when it exceeds its size limit."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.held = 0
        letters = re.findall(_LATIN_LETTER, bytes(range(256)).decode("latin-1"))
        self.symbols = str.maketrans(
            {letter: self._prepared(letter) for letter in letters}
        )

    def ask(self, text: bytes) -> bytes:
        texts = [text.decode(errors="replace")]
        batch = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return array("I", batch[0].ids).tobytes()

    def of_text(self, text: bytes) -> bytes:
        return b"".join(
            [
                b"".join(map(self.__getitem__, chunk.split()))
                for chunk in split_into_chunks(text)
            ]
        )

    def __missing__(self, word: bytes) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not word_match:
            ids = self.ask(word)
        elif punct_len := len(word_match[2]):
            ids = self[word[:-punct_len]] + self[word[-punct_len:]]
        else:
            # Letter-only words can skip pre-tokenization, which dominates the tokenizer's runtime.
            tokens = self.merge(word_match[1].translate(self.symbols))
            ids = array("I", [token.id for token in tokens]).tobytes()
        if self.held > _CACHE_BYTES:
            self.clear()
            self.held = 0
        self.held += len(word) + len(ids) + _ENTRY_BYTES
        self[word] = ids
        return ids

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)
