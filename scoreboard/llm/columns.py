"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column, replacing nulls with empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return a document join key that works even if `doc_id` is null or shared by different texts."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if several lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def wrap_rows(input_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with `temp_columns`."""
    return input_df.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unwrap_rows(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo `wrap_rows` and append `new_columns`, replacing any columns with the same name."""
    names = wrapped_df.schema["row"].dataType.names
    restored_columns = {
        name: F.col("row")[name] for name in names if name.lower() not in new_columns
    }
    # With a single select, Spark could resolve a temp column to a restored one of the same name.
    return wrapped_df.select("row", *_alias_columns(new_columns)).select(
        *_alias_columns(restored_columns), *new_columns
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
