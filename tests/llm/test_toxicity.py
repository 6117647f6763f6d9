"""Tests for toxicity scoring: the index against brute force, edge cases, and held-out accuracy."""

import random

import numpy as np
import pytest

from scoreboard.llm import queries
from scoreboard.llm.block_max import BlockMaxIndex, SparseVector
from scoreboard.llm.logistic import fit_logistic, sigmoid
from scoreboard.llm.toxicity import score_toxicity
from tests.helpers import make_df
from tests.llm.made_up import documents, random_text, words

# Synthetic placeholders for toxic terms: whole words and variants that share one stem.
INSULTS = ["zorp", "wuzzy", *(f"xrrq{suffix}" for suffix in "stuvwxyz")]


def test_index_returns_top_k_inner_products():
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1) / 4
    vectors = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 30, block_size=8)
    for query_id, query in enumerate(vectors[:150]):
        products = dense @ dense[query_id]
        expected = sorted(np.delete(products, query_id), reverse=True)[:7]
        rows, scores = index.nearest(query, 7, skip=query_id)
        assert (
            scores.tolist() == products[rows].tolist() == [s for s in expected if s > 0]
        )
        assert len({query_id, *rows}) == len(rows) + 1


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    vectors = [
        SparseVector(np.array([0]), np.array([weight / 1000])) for weight in range(1000)
    ]
    index = BlockMaxIndex(vectors, 1, block_size=10)
    scanned_blocks = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda q, b: scanned_blocks.extend(b) or score_blocks(q, b),
    )
    assert index.nearest(vectors[500], 3)[0].tolist() == [999, 998, 997]
    assert len(scanned_blocks) <= 4


def test_fit_logistic_recovers_true_coefficients():
    features = np.column_stack([np.ones(5000), np.linspace(0, 1, 5000)])
    probabilities = sigmoid(features @ [-2.0, 5.0])
    assert fit_logistic(features, probabilities, np.zeros(2), 0.01) == pytest.approx(
        [-2, 5], abs=0.01
    )


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(1)
    vocabulary = words(rng, 300)

    def make_text(length: int, insults: list[str]) -> str:
        return " ".join([*rng.choices(vocabulary, k=length), *insults])

    rows = [
        (n, make_text(100, rng.choices(INSULTS, k=3 * (n % 6 == 0))))
        for n in range(300)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    # Near-duplicates of one toxic text must not make its rare benign word score as toxic.
    duplicated_text = make_text(200, ["zorp"] * 4 + ["teapot"])
    rows += [(n, f"{duplicated_text} {n}") for n in range(400, 440)]
    labels += [(n, 1) for n in range(400, 440)]
    cases = {
        "toxic": make_text(100, ["Zorp!", "WUZZY"]),
        "new ending": make_text(100, ["xrrqab", "xrrqcd"]),
        "toxic at the very end": make_text(200_000, INSULTS * 600),
        "clean": make_text(100, []),
        "teapot": make_text(50, ["teapot"]),
        "null": None,
        "empty": "",
        "same as example": rows[0][1],
    }
    rows += [
        *enumerate(cases.values(), 1000),
        (1000, cases["toxic"]),
        (None, cases["toxic"]),
    ]
    scores_df = score_toxicity(
        documents(spark, rows), make_df(spark, "doc_id long, toxic int", labels)
    )
    assert scores_df.count() == len(rows)
    rows_by_id = {row.doc_id: row for row in scores_df.collect()}
    return rows_by_id | {
        name: rows_by_id[doc_id] for doc_id, name in enumerate(cases, 1000)
    }


def test_detects_insults_at_any_position_and_in_unseen_variants(scored):
    toxic_cases = "toxic", "new ending", "toxic at the very end"
    assert all(scored[name].score > 0.8 for name in toxic_cases)
    assert all(
        scored[name].score < 0.1 for name in ("clean", "teapot", "null", "empty")
    )


def test_score_depends_only_on_text(scored):
    assert scored["same as example"].score == scored[0].score
    assert scored[None].score == scored["toxic"].score


def test_evidence_lists_toxic_examples_by_descending_similarity(scored):
    evidence = scored["toxic"].evidence
    assert len(evidence) == 9 and all(example.toxic for example in evidence)
    assert [e.cosine for e in evidence] == sorted(
        (e.cosine for e in evidence), reverse=True
    )
    assert scored["null"].evidence == []


def test_predicts_held_out_labels(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall, false_positive_rate, brier = held_out_df.selectExpr(
        "avg(IF(toxic = 1, predicted, NULL))",
        "avg(IF(toxic = 0, predicted, NULL))",
        "avg(pow(score - toxic, 2))",
    ).first()
    assert recall >= 0.8 and false_positive_rate <= 0.02 and brier <= 0.03


def test_heavily_duplicated_example_does_not_make_benign_words_toxic(spark):
    # The insult and all other words are synthetic.
    rng = random.Random(7)
    benign_text = random_text(rng, 20)
    rows = [
        (n, random_text(rng, 40) + " grumbleguts" * 3 * (n < 20)) for n in range(100)
    ]
    rows += [(100, f"{benign_text} grumbleguts")] * 300 + [
        (101, benign_text),
        (102, "you grumbleguts"),
    ]
    labels = [(n, int(n < 20 or n == 100)) for n in range(101)]
    scores_df = score_toxicity(
        documents(spark, rows), make_df(spark, "doc_id long, toxic int", labels)
    )
    scores_by_id = {row.doc_id: row.score for row in scores_df.collect()}
    assert scores_by_id[101] < 0.5 <= scores_by_id[102]
