"""Text statistics for the quality rules, computed with native Spark expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.llm.columns import WORD_PATTERN, let

WINDOW_WORDS = 5
_WHITESPACE = " \t\n\x0b\x0c\r"
_POSITION_BITS = 31


class Text(NamedTuple):
    """A non-null text column and its counts. Words are split on ASCII whitespace."""

    whole: Column
    n_words: Column
    # Number of code points in words.
    word_chars: Column
    # Number of characters typical of markup and spam.
    n_symbols: Column
    # Number of non-blank lines that duplicate an earlier line.
    n_dup_lines: Column
    # Number of words covered by a repeated 5-gram, including its first occurrence.
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column, words: Column | None = None) -> "Text":
        """Build the count expressions. Each is evaluated only where it is used."""
        words = _split_words(text) if words is None else words
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(
                non_blank_lines(text),
                lambda lines: F.size(lines) - _count_distinct(lines),
            ),
            let(let(words, _find_repeated_windows), _count_covered_words),
        )
        return cls(text, *(count.cast("long") for count in counts))


COUNT_COLUMNS = Text._fields[1:]


def with_text_counts(df: DataFrame) -> DataFrame:
    """Add all counts for the `text` column, splitting it into words only once."""

    def build_counts(words: Column) -> Column:
        text = Text.of(F.col("text"), words)
        return F.struct(*(getattr(text, name).alias(name) for name in COUNT_COLUMNS))

    return df.select(
        "*", F.inline(F.transform(F.array(_split_words(F.col("text"))), build_counts))
    )


def non_blank_lines(text: Column) -> Column:
    """Return an array of the non-blank lines in `text`."""
    return F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(_WHITESPACE)) != ""
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _find_repeated_windows(words: Column) -> Column:
    """Return the sorted start positions of word windows that occur more than once.

    Integers sort much faster than strings, so only windows with matching hashes are compared in full.
    """

    def hash_window(word: Column, pos: Column) -> Column:
        partial_hash = F.xxhash64(word, words[pos + 1], words[pos + WINDOW_WORDS - 1])
        return F.shiftleft(partial_hash, _POSITION_BITS) + pos

    def extract_window(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window = F.concat_ws(" ", F.slice(words, pos + 1, WINDOW_WORDS))
        return F.struct(window.alias("words"), pos.alias("at"))

    n_windows = F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    keys = F.transform(F.slice(words, 1, n_windows), hash_window)
    candidates = _find_duplicates(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    duplicates = _find_duplicates(
        F.transform(candidates, extract_window), lambda a, b: a["words"] == b["words"]
    )
    return F.sort_array(duplicates["at"])


def _find_duplicates(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort `values` and return those that match an adjacent value according to `is_equal`."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: is_equal(x, F.get(ordered, i - 1))
            | is_equal(x, F.get(ordered, i + 1)),
        )

    return let(F.sort_array(values), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts, lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(WINDOW_WORDS))
    )
    return F.aggregate(increments, F.lit(0), lambda total, words: total + words)
