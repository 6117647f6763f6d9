"""Tests for repeated substring removal, compared with a brute-force substring count."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreboard.errors import InvalidArgument
from scoreboard.llm import prefix_free
from scoreboard.llm.prefix_free import Parsing
from scoreboard.llm.queries import repeated_passages
from scoreboard.llm.repeats import remove_repeated_substrings
from tests.llm.made_up import documents, random_text


def brute_force_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    substring_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    spans = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans.append([run.span() for run in re.finditer(b"x+", mask)])
    return spans


def make_corpus_with_repeats(length: int) -> list[tuple]:
    rng = random.Random(length)
    passage = random_text(rng, length)
    frequent = random_text(rng, length // 3)
    rare = random_text(rng, length)
    at_threshold = random_text(rng, length)[:length]
    below_threshold = random_text(rng, length)[: length - 1]
    texts = [
        None,
        "",
        "short",
        "a" * length,
        "b" * (length + 1),
        "xyz" * length,
        "\0" * 3 * length,
    ]
    texts += [
        f"{a}{fragment}{b}"
        for fragment in (at_threshold, below_threshold)
        for a, b in ("12", "34")
    ]
    texts += [rare[: length - 5], rare[length - 5 : length + 9], rare]
    texts += [f"{delimiter}{passage[:length]}{delimiter}" for delimiter in "é©è"]
    texts += [
        f"{random_text(rng, 30)}{frequent}{random_text(rng, 30)}" for _ in range(60)
    ]
    for _ in range(40):
        start = rng.randrange(len(passage))
        fragment = passage[start : start + rng.randint(length // 2, 2 * length)]
        texts.append(
            random_text(rng, rng.randint(0, 9), "aé")
            + fragment
            + random_text(rng, rng.randint(0, 9))
        )
    texts += ["".join(rng.choices("01", [30, 1], k=3 * length)) for _ in range(10)]
    texts.append(
        random_text(rng, 10_900) + passage + random_text(rng, 15_000) + frequent
    )
    duplicate = random_text(rng, length)
    return [
        *enumerate(texts),
        (-1, duplicate),
        (-1, duplicate),
        (-1, random_text(rng, length)),
        (None, passage),
    ]


@pytest.mark.parametrize("length", [400, 40])
def test_removes_exactly_the_repeated_bytes(
    spark, many_partitions, monkeypatch, length
):
    # Use tiny sort partitions so that the frequent passage spans many of them.
    monkeypatch.setattr(prefix_free, "_SORT_BYTES", 1)
    corpus = make_corpus_with_repeats(length)
    rows = remove_repeated_substrings(documents(spark, corpus), length).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(corpus)

    texts = [(row.text or "").encode() for row in rows]
    for row, text, spans in zip(rows, texts, brute_force_spans(texts, length)):
        assert [tuple(span) for span in row.removed_spans] == spans
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        segments = [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row.kept_bytes == b"".join(segments)
        decoded_text = "".join(segment.decode(errors="ignore") for segment in segments)
        assert row.kept_text == (row.text and decoded_text)
        assert row.spans == row.doc == "extra"


def test_report_uses_400_byte_threshold_regardless_of_word_count(spark, tmp_path):
    # Synthetic data: passages of random words, each shared by two documents.
    rng = random.Random(1)
    below_threshold = random_text(rng, 200)[:399]
    at_threshold = random_text(rng, 200)[:400]
    single_word = "".join(rng.choices("äöü", k=200))
    assert len(below_threshold.split()) > 50
    texts = [
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        f"3{at_threshold}3",
        f"4{single_word}4",
    ]
    texts += [f"5{at_threshold}5{single_word}5", random_text(rng, 400)[:803], None]
    documents(spark, [*enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")

    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    report_df = repeated_passages(spark, str(tmp_path))
    rows = report_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (0, 401, 0, 0, sha256_hex(texts[0])),
        (1, 401, 0, 0, sha256_hex(texts[1])),
        (2, 402, 400, 1, sha256_hex("33")),
        (3, 402, 400, 1, sha256_hex("44")),
        (4, 803, 800, 2, sha256_hex("555")),
        (5, 803, 0, 0, sha256_hex(texts[5])),
        (6, 0, 0, 0, sha256_hex("")),
    ]


@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0" * 20, b"random words"]), min_size=40)
)
@settings(deadline=None)
def test_triggers_have_bounded_gaps_and_depend_only_on_their_window(fragments):
    parsing, data = Parsing(40), b"".join(fragments)
    last_start = len(data) - parsing.window
    triggers = parsing.triggers(data, 0, len(data)).tolist()
    assert np.diff([-1, *triggers, last_start + 1]).max() <= parsing.gap
    windows = (data[i : i + parsing.window] for i in range(last_start + 1))
    assert triggers == [
        i for i, w in enumerate(windows) if len(parsing.triggers(w, 0, 1))
    ]


def test_rejects_length_too_short_to_parse(spark):
    with pytest.raises(InvalidArgument):
        remove_repeated_substrings(documents(spark, []), 8)
