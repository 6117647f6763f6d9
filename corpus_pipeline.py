"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns, regardless of column names. Every stage
processes text without truncation and returns an empty DataFrame for empty input.
Columns that a stage does not mention may be null.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.columns import unwrap_rows, wrap_rows
from scoreboard.llm.mixing import mix_sources
from scoreboard.llm.near_duplicates import drop_near_duplicates
from scoreboard.llm.queries import (
    SOURCE_MIX,
    pack_documents,
    read_table,
    read_training_labels,
)
from scoreboard.llm.repeats import remove_repeated_substrings
from scoreboard.llm.staging import write_staging_table, workspace
from scoreboard.llm.toxicity import drop_toxic
from scoreboard.session import build_session

# 50 words at 5 bytes each, so repeated passages longer than 50 words are removed.
MIN_REPEAT_LENGTH = 250


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic, using the training labels in `data_dir`.

    Null and empty texts get the lowest score, a score of exactly 0.5 counts as toxic, and
    duplicate rows are kept or dropped together. Rows with a null id are classified as usual.
    """
    return drop_toxic(docs, read_training_labels(spark, data_dir))


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    The document with the lowest id is kept, and duplicate rows collapse to one. Rows with null
    text, no words or a null id never match and are always kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove long repeated substrings, update `n_chars` and drop documents left blank as a result.

    Documents without repeats, including null and empty ones, pass through unchanged. Every
    occurrence of a repeat is removed, even across duplicate rows. Ids may be null.
    """
    wrapped = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    deduplicated = remove_repeated_substrings(wrapped, MIN_REPEAT_LENGTH)
    is_modified = F.size("removed_spans") > 0
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = deduplicated.filter(~is_modified | F.col("kept_text").rlike(r"\S"))
    return unwrap_rows(
        filtered.select(F.when(is_modified, row).otherwise(F.col("row")).alias("row"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their original id.

    A null source is treated as its own source. Null texts and texts with no words get only their
    source's guaranteed copies. Duplicate rows tie during sampling and get the same number of
    copies. Ids may be null.
    """
    return mix_sources(docs, **SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences, returning one row per chunk.

    Duplicate rows are packed separately, null or empty texts yield only the end token, and long
    texts are split into chunks. Sequences are chosen by best fit. Other columns are dropped.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each stage's output."""
    docs = read_table(spark, data_dir, "documents")
    with workspace(spark) as materialize:
        for _, transform in STAGES[:-1]:
            docs = materialize(transform(spark, docs, data_dir))
        return write_staging_table(STAGES[-1][1](spark, docs, data_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Pack cleaned documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
