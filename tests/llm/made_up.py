"""Synthetic text and DataFrame generators for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row doc spans kept_text removed_spans shard size digest prefix group score toxic terms copies
    target rank draw certain length number offset sequence_id n_words kept base_failed matches part
""".split()


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate `count` random words of two to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, count, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions and conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(3)
    )
