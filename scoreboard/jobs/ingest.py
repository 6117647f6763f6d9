"""Ingest a delivery of CSV files, quarantining rejected files and malformed lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.errors import ChecksFailed, RejectedFilesError
from scoreboard.quality.profiles import Report, observe_counts
from scoreboard.sources.csv import HEADER_MAPPINGS, Delivery
from scoreboard.sources.inputs import (
    InputTables,
    parse_calendar,
    parse_constructors,
    parse_results,
)
from scoreboard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"
MALFORMED_LINES = "torn_lines"
# A result without an ID is still usable; a race or constructor without one cannot be joined.
_DATASETS_REQUIRING_ID = ("races", "constructors")


def load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Load the CSV files stored in the `csv_files` input table."""
    file_contents = InputTables(spark, data_dir).raw(
        "csv_files", "file_id", "dataset", "body"
    )
    return Delivery.from_bodies(file_contents)


def run_ingest_checks(
    delivery: Delivery,
    warehouse: Warehouse,
    datasets: Sequence[str] = tuple(HEADER_MAPPINGS),
    *,
    need_all_files: bool = False,
    need_whole_lines: bool = False,
) -> Report:
    """Quarantine rejected files and malformed lines, and count the records without an ID.

    `need_all_files` raises on rejected files and `need_whole_lines` raises on malformed lines, in
    both cases after they have been quarantined.
    """

    def quarantine_and_count(name: str, df: DataFrame) -> int:
        df, get_counts = observe_counts(df.filter(F.col("dataset").isin(*datasets)))
        warehouse.quarantine(name, df)
        return get_counts()["n_rows"]

    counters = {
        "rejected_files": quarantine_and_count(
            REJECTED_FILES, delivery.rejected_files()
        ),
        "rejected_files_listed_in": warehouse.path("quarantine", REJECTED_FILES),
        "torn_lines": quarantine_and_count(MALFORMED_LINES, delivery.torn_lines()),
        "records_without_id": {
            dataset: delivery.records_without_id(dataset).count()
            for dataset in datasets
            if dataset in _DATASETS_REQUIRING_ID
        },
    }
    log.info("intake: %s", counters)
    if need_all_files and counters["rejected_files"]:
        raise RejectedFilesError(
            counters["rejected_files"], counters["rejected_files_listed_in"]
        )
    if need_whole_lines and counters["torn_lines"]:
        raise ChecksFailed("the delivery", {"closed_quotes": counters["torn_lines"]})
    return counters


def _load_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    delivery = load_delivery(spark, data_dir)
    run_ingest_checks(delivery, Warehouse.scratch(spark), [dataset])
    return delivery.fields(dataset)


@query
def csv_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse race IDs and dates from the delivered calendar files."""
    return parse_calendar(_load_dataset(spark, data_dir, "races"), "file_id").drop(
        "unreadable_date"
    )


@query
def csv_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse constructor IDs and names from the delivered constructor files."""
    return parse_constructors(_load_dataset(spark, data_dir, "constructors"), "file_id")


@query
def csv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the delivered result files, setting unparseable values to null."""
    return parse_results(
        _load_dataset(spark, data_dir, "constructor_results"), "file_id"
    )


@query
def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file has its required columns, and which are missing."""
    return load_delivery(spark, data_dir).header_verdicts()
