"""Parsing helpers for exported text: missing values, numbers, IDs, names and lap times.

Unparseable strings become null instead of raising an error, regardless of ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Missing-value markers written by database dumps, spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "\\N",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Stricter than Spark's built-in casts, which also accept `1d`, `0x1p3`, `inf` and tabs.
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
_LAP_TIME_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}\z"


def is_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return whether a string is null or exactly matches a missing-value token."""
    return text.isNull() | text.isin(*tokens)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return F.when(~text.isin(*tokens), text)


def null_if_non_finite(number: Column) -> Column:
    """Replace NaN and infinities with null so that they cannot outrank valid scores."""
    infinity = F.lit(float("inf"))
    return F.nanvl(F.nullif(F.nullif(number, infinity), -infinity), F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; null if invalid."""
    return null_if_non_finite(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    )


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer ID; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_lap_time(text: Column) -> Column:
    """Parse an `M:SS.mmm` or `MM:SS.mmm` lap time into milliseconds; null if invalid."""
    minutes = F.substring_index(text, ":", 1).try_cast("bigint")
    millis = F.replace(F.substring_index(text, ":", -1), F.lit(".")).try_cast("bigint")
    return F.when(text.rlike(_LAP_TIME_PATTERN), minutes * 60_000 + millis)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase a string for comparison."""
    return F.lower(F.trim(text))


def is_string_column(df: DataFrame, col_name: str) -> bool:
    """Return whether a column's data type is `StringType`."""
    return isinstance(df.schema[col_name].dataType, StringType)


def as_number(df: DataFrame, col_name: str) -> Column:
    """Convert a string or numeric column to finite doubles."""
    column = F.col(col_name)
    return (
        parse_number(column)
        if is_string_column(df, col_name)
        else null_if_non_finite(column.cast("double"))
    )


def as_id(df: DataFrame, col_name: str, keep_text: bool = False) -> Column:
    """Convert a string or numeric column to 64-bit IDs; `keep_text` leaves strings unchanged."""
    column = F.col(col_name)
    if is_string_column(df, col_name):
        return column if keep_text else parse_id(column)
    return column.try_cast("bigint")
