"""Tests for language identification: vector encoding, edge cases and held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pytest

from scoreboard.llm import queries
from scoreboard.llm.language import Encoder, fit_language_model, identify_languages
from tests.helpers import make_df, tuples
from tests.llm.made_up import documents, random_text, with_conflicting_columns

ALPHABETS = {"front": "abcdef", "back": "uvwxyz", "greek": "αβγδεζ"}


def ngram_sign_vectors(encoder: Encoder, *ngrams: str) -> np.ndarray:
    return 1 - 2 * encoder.bind(
        np.array([[*map(ord, ngram)] for ngram in ngrams])
    ).astype(int)


def test_profile_is_weighted_sum_of_trigram_vectors():
    encoder = Encoder(256)
    normalized = " the thé the the other "
    counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    expected = [count.bit_length() for count in counts.values()] @ ngram_sign_vectors(
        encoder, *counts
    )
    texts = ["The, thé... THE 42 the\nother".encode(), b"123"]
    assert encoder.bundle(texts, [0, 1], 2).tolist() == [expected.tolist(), [0] * 256]


def test_ngram_vectors_are_order_sensitive_and_nearly_orthogonal():
    vectors = ngram_sign_vectors(Encoder(4096), "abc", "acb", "cba", "abd", "aaa")
    assert np.abs(vectors @ vectors.T / 4096 - np.eye(5)).max() < 0.08


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 200, alphabet)) for lang, alphabet in ALPHABETS.items()
    ] * 2
    rows += [
        (None, random_text(rng, 500, "abcdef")),
        ("front", None),
        ("digits", "123 456"),
    ]
    return with_conflicting_columns(
        make_df(spark, "lang string, text string", rows).coalesce(2)
    )


def test_handles_edge_case_texts(spark, examples):
    rng = random.Random(2)
    model = fit_language_model(examples)
    assert model.languages == sorted(ALPHABETS)
    # The text starts in its minority language, so reading only a prefix would misclassify it.
    long_text = (
        random_text(rng, 3_000, "abc") + " " + random_text(rng, 120_000, "uvwxyz")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, "ΑΒΓ δε"),
        (4, "ΑΒΓ δε"),
        (5, long_text),
    ]
    predictions_df = identify_languages(
        documents(spark, [*rows, (None, "faded bead")]), model
    )
    assert tuples(
        predictions_df, "doc_id", "lang_pred", "score > 0 AND score <= 1"
    ) == [
        *((doc_id, "und", False) for doc_id in (1, 2, 3)),
        *((doc_id, lang, True) for doc_id, lang in [(4, "greek")] * 2 + [(5, "back")]),
        (None, "front", True),
    ]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    train_df = make_df(
        spark, "lang string, text string", [("zz", "same words"), ("aa", "same words")]
    )
    docs_df = documents(spark, [(1, "same words")])
    assert tuples(identify_languages(docs_df, fit_language_model(train_df))) == [
        (1, "aa", 1.0)
    ]
    assert tuples(
        identify_languages(docs_df, fit_language_model(train_df.limit(0)))
    ) == [(1, "und", 0.0)]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 250 and accuracy >= 0.98
