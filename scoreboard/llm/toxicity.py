"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity.

The labelled examples are broadcast as a block-max inverted index, so texts are never shuffled.
The nearest neighbours cast distance-weighted votes and are returned as evidence. Votes are
calibrated to probabilities by Platt scaling, fitted on the examples' leave-one-out votes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.batches import Columns, broadcast_model, map_slices
from scoreboard.llm.block_max import BlockMaxIndex, SparseVector
from scoreboard.llm.columns import document_key, text_bytes, unwrap_rows, wrap_rows
from scoreboard.llm.logistic import fit_logistic, sigmoid
from scoreboard.llm.staging import Stage, write_staging_table, workspace
from scoreboard.llm.toxic_terms import count_terms, select_terms

TOXICITY_THRESHOLD = 0.5
# The out-of-vocabulary term occurs in nearly every text. This small IDF floor lets it dilute an
# isolated toxic term in a long text, but not a text in which one word in fifty is abusive.
_MIN_IDF = 0.02
# Keeps the vote weight of an identical example finite.
_MIN_DISTANCE = 0.05
# Prior intercept and slope for Platt scaling: a vote share of 0.5 maps to a probability of 0.5.
_PLATT_PRIOR = np.array([-3.0, 6.0])
_EVIDENCE_TYPE = "array<struct<doc_id: long, toxic: int, cosine: double>>"


class KnnVote(NamedTuple):
    """The weighted share of toxic neighbours (0 if none), and each neighbour's id, label and cosine."""

    share: float
    evidence: list[tuple[int, int, float]]


@dataclass(frozen=True)
class KnnClassifier:
    """A distance-weighted k-nearest-neighbours classifier over the labelled examples."""

    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int

    def vote(
        self, terms: Sequence[int], counts: Sequence[int], exclude_idx: int = -1
    ) -> KnnVote:
        """Return the kNN vote for the given term counts, excluding the example at `exclude_idx`."""
        indices, cosines = self.index.nearest(
            tf_idf(terms, counts, self.idf), self.k, exclude_idx
        )
        weights = (1 - cosines + _MIN_DISTANCE) ** -2
        share = weights @ self.labels[indices] / weights.sum() if len(indices) else 0.0
        neighbours = (
            self.doc_ids[indices].tolist(),
            self.labels[indices].tolist(),
            cosines.tolist(),
        )
        return KnnVote(share, list(zip(*neighbours)))


def tf_idf(
    terms: Sequence[int], counts: Sequence[int], idf: np.ndarray
) -> SparseVector:
    """Return the L2-normalized TF-IDF vector for the given term counts."""
    terms = np.array(terms, np.int64)
    weights = idf[terms] * counts
    return SparseVector(terms, weights / (math.sqrt(weights @ weights) or 1))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 9,
    max_examples: int = 40_000,
    max_terms: int = 1_000,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, a `score` from 0 to 1 and `evidence` for each row of `docs`.

    `labels` marks some `doc_id`s as `toxic` (1) or not (0). Of those present in `docs`, the
    `max_examples` with the lowest hash form the training set; this and `max_terms` bound the index
    size. Document frequencies are computed over all of `docs`. `evidence` lists the `k` nearest
    examples, nearest first.

    Texts are never truncated, and ties between examples go to the first one encountered. Identical
    texts get identical scores, and a text that is null or has no words gets the lowest. Null labels
    and ids are excluded from training, and an id with conflicting labels is treated as toxic. If
    either class is missing, no terms are selected and all texts with words get the same score. Rows
    with a duplicate id are scored separately but count as one example. Other columns are ignored,
    and empty input produces empty output.
    """
    if min(k, max_examples, max_terms) < 1:
        raise InvalidArgument("k, max_examples and max_terms must be at least 1")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("text"))
    texts = texts.select("doc.*", "text")
    with workspace(spark) as stage:
        sample = stage(
            _sample_by_hash(stage(_get_labelled_docs(labels, docs)), max_examples)
        )
        vocabulary = select_terms(
            _deduplicate_sampled_texts(texts, sample, stage), max_terms, stage
        )
        term_counts = stage(count_terms(texts, vocabulary))
        examples = stage(
            term_counts.join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.min_by(F.struct("terms", "counts"), "text_hash").alias("vector"))
            .select("doc_id", "toxic", "vector.*")
        )
        classifier_bc = broadcast_model(
            spark,
            _build_classifier(examples, _compute_idf(term_counts, len(vocabulary)), k),
        )
        intercept, slope = _calibrate(examples, classifier_bc)

        def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            shares, evidence = zip(
                *_predict_votes(batch, classifier_bc.value, own_seats={})
            )
            scores = sigmoid(intercept + slope * np.array(shares))
            keys = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield keys | {"score": scores, "evidence": evidence}

        schema = f"doc_id long, text_hash long, score double, evidence {_EVIDENCE_TYPE}"
        return write_staging_table(
            map_slices(term_counts, score_batch, schema, sized_by=None)
        )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that `score_toxicity` scores below `threshold`, with all columns."""
    toxic_docs = score_toxicity(docs, labels).filter(F.col("score") >= threshold)
    toxic_keys = toxic_docs.select(
        F.struct("doc_id", "text_hash").alias("doc")
    ).distinct()
    return unwrap_rows(
        wrap_rows(docs, doc=document_key()).join(toxic_keys, "doc", "left_anti")
    )


def _get_labelled_docs(labels: DataFrame, docs: DataFrame) -> DataFrame:
    return (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.groupBy("doc_id").agg(F.count("*").alias("n_rows")), "doc_id")
    )


def _sample_by_hash(labelled: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the lowest hash. A prefilter limits the sort to about twice that."""
    id_hash = F.xxhash64("doc_id")
    is_candidate = id_hash / 2.0**64 + 0.5 <= (2 * size + 100) / max(
        labelled.count(), 1
    )
    return labelled.filter(is_candidate).orderBy(id_hash, "doc_id").limit(size)


def _deduplicate_sampled_texts(
    texts: DataFrame, sample: DataFrame, stage: Stage
) -> DataFrame:
    """Return one row per sampled id. Only texts with duplicate ids are shuffled."""
    unique = texts.join(F.broadcast(sample.filter("n_rows = 1")), "doc_id")
    duplicates = texts.join(F.broadcast(sample.filter("n_rows > 1")), "doc_id")
    deduplicated = duplicates.groupBy("doc_id", "toxic").agg(
        F.min_by("text", "text_hash").alias("text")
    )
    return unique.select(*deduplicated.columns).union(stage(deduplicated))


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_freq = np.zeros(n_terms)
    for term, count in (
        term_counts.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_freq[term] = count
    n_texts = term_counts.filter("size(terms) > 0").count()
    return np.maximum(np.log((1 + n_texts) / (1 + doc_freq)), _MIN_IDF)


def _build_classifier(examples: DataFrame, idf: np.ndarray, k: int) -> KnnClassifier:
    table = examples.toArrow().sort_by("doc_id")
    pairs = zip(table["terms"].to_pylist(), table["counts"].to_pylist())
    vectors = [tf_idf(terms, counts, idf) for terms, counts in pairs]
    # Sort examples by their highest-weighted term to keep the per-block upper bounds tight.
    top_terms = [max(zip(v.weights, v.terms), default=(0, 0))[::-1] for v in vectors]
    order = sorted(range(len(vectors)), key=top_terms.__getitem__)
    index = BlockMaxIndex([vectors[i] for i in order], len(idf))
    return KnnClassifier(
        idf,
        index,
        table["doc_id"].to_numpy()[order],
        table["toxic"].to_numpy()[order],
        k,
    )


def _predict_votes(
    batch: pa.RecordBatch, classifier: KnnClassifier, own_seats: Mapping[int, int]
) -> Iterator[KnnVote]:
    """Yield the kNN vote for each row.

    `own_seats` maps a `doc_id` to the index position to exclude for leave-one-out voting. Texts with
    only out-of-vocabulary words all have the same vector, so their vote is computed once.
    """
    oov_vote = classifier.vote([0], [1])
    columns = (batch[name].to_pylist() for name in ("doc_id", "terms", "counts"))
    for doc_id, terms, counts in zip(*columns):
        yield (
            oov_vote
            if terms == [0]
            else classifier.vote(terms, counts, own_seats.get(doc_id, -1))
        )


def _calibrate(examples: DataFrame, classifier_bc: Broadcast) -> tuple[float, float]:
    """Fit Platt scaling on leave-one-out votes and return the intercept and slope.

    The slope is clamped at 0 so that a higher toxic vote share never lowers a score.
    """

    def predict_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        index_by_doc_id = {
            doc_id: i for i, doc_id in enumerate(classifier_bc.value.doc_ids.tolist())
        }
        shares = [
            vote.share
            for vote in _predict_votes(batch, classifier_bc.value, index_by_doc_id)
        ]
        yield {"share": shares, "toxic": batch["toxic"]}

    votes = map_slices(
        examples, predict_batch, "share double, toxic int", sized_by=None
    ).toArrow()
    votes = votes.sort_by([("share", "ascending"), ("toxic", "ascending")])
    features = np.column_stack([np.ones(votes.num_rows), votes["share"].to_numpy()])
    intercept, slope = fit_logistic(
        features, votes["toxic"].to_numpy(), _PLATT_PRIOR, 0.25
    )
    return float(intercept), max(float(slope), 0.0)
