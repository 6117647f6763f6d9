"""Load the input tables and parse their raw strings into typed columns."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.dates import as_timestamp_ntz, is_unparseable_date
from scoreboard.functions.text import MISSING_TOKENS, as_id, as_number, null_if_missing
from scoreboard.operators.checks import require_columns
from scoreboard.sources.warehouse import BRONZE

MESSAGE_COLUMNS = {
    "update_id": "bigint",
    "race_id": "bigint",
    "constructor_id": "bigint",
    "kind": "string",
    "points": "string",
    "issued_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}


class Inputs(Protocol):
    """The three input tables of a refresh, as returned by the `parse_*` functions."""

    results: DataFrame
    calendar: DataFrame
    constructors: DataFrame


@dataclass(frozen=True)
class InputFrames:
    """Inputs supplied by the caller as DataFrames."""

    results: DataFrame
    calendar: DataFrame
    constructors: DataFrame


def parse_results(
    df: DataFrame, *extra_columns: str, text_ids: bool = False
) -> DataFrame:
    """Parse results, setting unparseable ids and points to null. Negative points are kept."""
    require_columns("results", df, ["race_id", "constructor_id", "points"])
    return df.select(
        *extra_columns,
        as_id(df, "race_id", text_ids).alias("race_id"),
        as_id(df, "constructor_id", text_ids).alias("constructor_id"),
        as_number(df, "points").alias("points"),
    )


def parse_calendar(
    df: DataFrame,
    *extra_columns: str,
    zone: str | None = None,
    date_format: str | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Parse races with a valid id. `unreadable_date` flags unparseable dates, not missing ones."""
    require_columns("calendar", df, ["race_id", "race_date"])
    return df.select(
        *extra_columns,
        as_id(df, "race_id", text_ids).alias("race_id"),
        as_timestamp_ntz(df, "race_date", zone, date_format).alias("race_date"),
        is_unparseable_date(df, "race_date", date_format).alias("unreadable_date"),
    ).filter("race_id IS NOT NULL")


def parse_constructors(
    df: DataFrame,
    *extra_columns: str,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    text_ids: bool = False,
) -> DataFrame:
    """Parse constructors with a valid id, setting names that are missing-value tokens to null."""
    require_columns("constructors", df, ["constructor_id", "constructor_name"])
    return df.select(
        *extra_columns,
        as_id(df, "constructor_id", text_ids).alias("constructor_id"),
        null_if_missing(F.col("constructor_name"), missing_tokens).alias(
            "constructor_name"
        ),
    ).filter("constructor_id IS NOT NULL")


def parse_archive(df: DataFrame) -> DataFrame:
    """Parse pre-joined external archive results. Dates and points stay strings until validation."""
    require_columns("archive", df, BRONZE.columns)
    return df.withColumn("constructor_name", null_if_missing(F.col("constructor_name")))


def parse_messages(df: DataFrame) -> DataFrame:
    """Parse batch or streaming result feed messages, converting their points to numbers."""
    require_columns("result feed", df, MESSAGE_COLUMNS)
    return df.select(*MESSAGE_COLUMNS).withColumn("points", as_number(df, "points"))


def late_results(messages: DataFrame) -> DataFrame:
    """Extract results from the feed's `score` messages."""
    return messages.filter("kind = 'score'").select(
        "race_id", "constructor_id", "points"
    )


class InputTables:
    """Lazy reader for a directory that stores each input table as `<name>.parquet`.

    `zone` and `date_format` control parsing of timezone-aware or non-ISO calendar dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        zone: str | None = None,
        date_format: str | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.zone = zone
        self.date_format = date_format

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def raw(self, name: str, *columns: str) -> DataFrame:
        """Read an unparsed table, optionally selecting only `columns`, which must exist."""
        df = self.spark.read.parquet(self.path(name))
        return require_columns(name, df, columns).select(*columns) if columns else df

    @property
    def paths(self) -> list[str]:
        """Paths of the three input tables of a refresh."""
        return [
            self.path(name) for name in ("constructor_results", "races", "constructors")
        ]

    @cached_property
    def results(self) -> DataFrame:
        return parse_results(self.raw("constructor_results"))

    @cached_property
    def calendar(self) -> DataFrame:
        return parse_calendar(
            self.raw("races"), zone=self.zone, date_format=self.date_format
        )

    @cached_property
    def constructors(self) -> DataFrame:
        return parse_constructors(self.raw("constructors"))

    @cached_property
    def messages(self) -> DataFrame:
        return parse_messages(self.raw("result_updates"))

    @cached_property
    def archive(self) -> DataFrame:
        return parse_archive(self.raw("archive_results"))
