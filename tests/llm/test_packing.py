"""Tests for tokenization and packing: lossless round trips and sum-of-squares bin packing."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreboard.errors import InvalidArgument
from scoreboard.llm import queries
from scoreboard.llm.packing import Packer, assemble_sequences, pack
from scoreboard.llm.tokens import make_text_encoder, tokenize_and_chunk
from tests.helpers import make_df, tuples
from tests.llm.made_up import documents, random_text, with_conflicting_columns

FRAGMENTS = [
    *"aZßÉÿµªİΣς中😀 \n\t\x1c\x85\xa0\u0301 .,!?'\"#)*7",
    "'s",
    "'LL",
    "<|endoftext|>",
]


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, make_text_encoder(tokenizer)


@given(text=st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
@settings(max_examples=1000, deadline=None)
def test_word_cache_does_not_change_token_ids(encoders, text):
    tokenizer, encode = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected


@given(st.lists(st.integers(1, 12), max_size=80))
@settings(deadline=None)
def test_placement_minimizes_sum_of_squared_gap_counts(lengths):
    packer, gaps = Packer(12), {}

    def sum_of_squares(updated_gaps: dict) -> int:
        return sum(
            n * n for gap, n in Counter((gaps | updated_gaps).values()).items() if gap
        )

    for length in lengths:
        costs = {
            s: sum_of_squares({s: gap - length})
            for s, gap in gaps.items()
            if gap >= length
        }
        sequence, offset = packer.place(length)
        assert costs[sequence] == min(costs.values()) if costs else sequence not in gaps
        assert offset == 12 - gaps.get(sequence, 12)
        gaps[sequence] = 12 - offset - length


def test_packing_round_trip_preserves_document_tokens(spark):
    rng, capacity = random.Random(1), 64
    rows = [(n, random_text(rng, rng.randint(1, 40))) for n in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, "a " * 63),
        (303, "a " * 64),
        (304, random_text(rng, 9000)),
    ]
    rows += [rows[0], (None, "no id")]
    chunks_df = tokenize_and_chunk(documents(spark, rows), tokenizer_file(), capacity)
    packed_df = pack(chunks_df, capacity, shard_pieces=300)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * capacity

    actual, offsets = Counter(), defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert (chunk.offset, chunk.start) == (
            offsets[chunk.sequence_id],
            chunk.piece * capacity,
        )
        offsets[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual[chunk.doc_id, chunk.start, tuple(ids.tolist())] += 1

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
        for n, t in rows
    ]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    chunks_df = (
        with_conflicting_columns(spark.range(4))
        .drop("length")
        .selectExpr("*", "5 AS length")
    )
    assert tuples(pack(chunks_df, 10), "sequence_id", "offset", "shard") == [
        (sequence, offset, "extra") for sequence in (0, 1) for offset in (0, 5)
    ]
    with pytest.raises(InvalidArgument, match="3 pieces"):
        pack(make_df(spark, "length long", [(None,), (0,), (10,), (11,)]), 10)


def test_sequence_count_is_close_to_lower_bound(spark, medium_dir):
    packed_df = queries.packed_pieces(spark, medium_dir)
    n_sequences, lower_bound = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length) / 2048"
    ).first()
    assert lower_bound <= n_sequences <= 1.005 * lower_bound + 1
