"""Queries that run each operator on a full table, given a Spark session and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.errors import InvalidArgument
from scoreboard.llm.extraction import extract_main_text
from scoreboard.llm.language import fit_language_model, identify_languages
from scoreboard.llm.licenses import scan_licenses
from scoreboard.llm.mixing import plan_mix
from scoreboard.llm.near_duplicates import cluster_near_duplicates
from scoreboard.llm.packing import pack
from scoreboard.llm.repeats import remove_repeated_substrings
from scoreboard.llm.search import quantize, top_k_inner_products
from scoreboard.llm.text_quality import build_quality_report
from scoreboard.llm.tokens import tokenize_and_chunk
from scoreboard.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from scoreboard.sources.files import read_parquet

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_repeats": 2}
# Phrases whose exact matches are counted and located in the licence report.
COUNTED_PHRASES = ("cc by", "general public license", "all rights reserved")

_SQL = Path(__file__).with_name("sql")
NEAREST_VECTORS_SQL = (_SQL / "nearest_vectors.sql").read_text("utf-8")
JACCARD_CLASSES_SQL = (_SQL / "jaccard_classes.sql").read_text("utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Hash `doc_id` to a fold, for splitting rows into training and held-out sets."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity model's training labels, holding out one fifth for evaluation."""
    return read_table(spark, data_dir, "labels").filter(assign_fold(5) != 0)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidArgument(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    chunks = tokenize_and_chunk(
        docs, f"{tokenizer_dir}/{TOKENIZER_FILE}", SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 400-byte repeats, and hash the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs, 400).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(3) == 1
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.get("evidence", 0)["doc_id"].alias("nearest_example"),
        F.get("evidence", 0)["cosine"].alias("nearest_cosine"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk all documents and pack the chunks into 2048-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the filters."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return build_quality_report(docs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), **SOURCE_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels. `score` is the edit similarity of its best match."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(*COUNTED_PHRASES)
    )
    similarities = F.transform(
        "matches", lambda m: 1 - m["edits"] / F.length(m["phrase"])
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )
