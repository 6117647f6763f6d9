"""Tests for the pipeline on a synthetic corpus, and for every query on empty tables."""

import random
from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scoreboard.llm import queries
from scoreboard.llm.staging import write_staging_table, workspace
from scoreboard.sources import files
from tests.helpers import make_df, run_concurrently
from tests.llm.made_up import random_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    corpus_pipeline.run,
    queries.jaccard_classes,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.nearest_vectors,
    queries.source_mix,
    queries.document_languages,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.license_notices,
    queries.page_texts,
]

RNG = random.Random(1)
PASSAGE = random_text(RNG, 90)
CLEAN_DOCS = {n: random_text(RNG, 120) for n in range(90)} | {
    90: None,
    91: "",
    92: random_text(RNG, 30_000),
}
# Synthetic data: "zorp" is a placeholder for abusive language.
TOXIC_DOCS = {n: f"zorp {random_text(RNG, 120)} zorp" for n in range(100, 120)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} and more"}
UNIQUE_TEXTS = {n: f"{random_text(RNG, 100)}{n}" for n in (300, 301, 302)}
DOCS_WITH_SHARED_PASSAGE = {n: text + PASSAGE for n, text in UNIQUE_TEXTS.items()} | {
    303: PASSAGE
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_SHARED_PASSAGE
    rows = [
        (n, t, None, [None, "a", "b"][n % 3], len(t or "")) for n, t in texts.items()
    ]
    rows += [rows[0], (None, "a row without an id", "en", "a", None)]
    labels = [(n, int(n in TOXIC_DOCS)) for n in range(115) if n in texts]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3)
    )
    stage_outputs, input_dtypes = {}, docs_df.dtypes
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = write_staging_table(run_stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_removes_labelled_and_unlabelled_toxic_documents(outputs):
    assert ids(outputs["toxicity"]) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *DOCS_WITH_SHARED_PASSAGE, 0, None]
    )


def test_removes_duplicates_and_keeps_originals(outputs):
    assert ids(outputs["near_duplicates"]) == Counter(
        [*CLEAN_DOCS, *DOCS_WITH_SHARED_PASSAGE, None]
    )


def test_removes_repeated_passage_and_preserves_clean_texts(outputs):
    rows = [row for row in outputs["repeated_passages"] if row.doc_id is not None]
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCS | UNIQUE_TEXTS
    assert all(
        (row.n_chars, row.kept_text) == (len(row.text or ""), "extra") for row in rows
    )


def test_every_copy_in_the_mix_is_packed(outputs):
    mixed_counts = ids(outputs["mixing"])
    assert (
        set(mixed_counts) <= set(ids(outputs["repeated_passages"]))
        and max(mixed_counts.values()) == 2
    )
    assert (
        ids(chunk for chunk in outputs["packing"] if chunk.piece == 0) == mixed_counts
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_text")
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")

    def run_query(query):
        return query(spark.newSession(), str(data_dir)).collect()

    return run_concurrently({query: partial(run_query, query) for query in QUERIES})


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(on_empty_tables, query):
    assert on_empty_tables[query].result() == []


def test_workspace_stages_tables_in_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace(spark) as stage:
        (staged_file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
        result_df = write_staging_table(spark.read.parquet(staged_file))
    assert spark.conf.get("spark.checkpoint.dir") in staged_file
    assert not files.exists(spark, staged_file) and result_df.count() == 3
