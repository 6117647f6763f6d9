"""Record-level validation of delivered CSV files, with a line number and reason per failure."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import parse_timestamp
from scoreboard.functions.text import is_missing, parse_id, parse_number
from scoreboard.operators.joins import lookup
from scoreboard.operators.ordered import row_number, scan
from scoreboard.quality.profiles import Report
from scoreboard.sources import csv, files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.warehouse import Warehouse

INVALID_LINES = "faulty_lines"

_FILE_KEY = ["file_id", "dataset"]
_VALUE_PARSERS = {"race_date": parse_timestamp, "points": parse_number}


def split_bodies_into_lines(bodies: DataFrame) -> DataFrame:
    """Explode each file's `body` into one row per `line`, with a 1-based `line_no`."""
    lines = bodies.select(*_FILE_KEY, F.posexplode(F.split("body", "\r?\n")))
    return lines.selectExpr(*_FILE_KEY, "bigint(pos + 1) AS line_no", "col AS line")


def read_numbered_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each dataset's lines with a 1-based `line_no`. Large files are numbered in parallel."""
    dfs = (csv.read_lines(spark.read, dataset, path) for dataset, path in paths.items())
    lines = reduce(DataFrame.union, dfs).withColumn(
        "place", F.monotonically_increasing_id()
    )
    numbered = scan(lines, _FILE_KEY, ["block_start", "place"], line_no=row_number())
    return numbered.select(*_FILE_KEY, "line_no", "line")


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid records from files that have all their required columns."""
    header = csv.column_names(F.col("line")).alias("header")
    headers = (
        lines.filter("line_no = 1")
        .select(*_FILE_KEY, header)
        .filter(_case_by_dataset(_has_columns))
    )
    n_fields = F.size("fields")
    n_columns = F.size("header")
    reason = (
        F.when(csv.has_malformed_quotes(F.col("line")), "broken_quoting")
        .when(n_fields < n_columns, "too_few_fields")
        .when(n_fields > n_columns, "too_many_fields")
        .otherwise(_case_by_dataset(_invalid_field_reason))
    )
    return (
        lookup(lines.filter("line_no > 1 AND line <> ''"), headers, _FILE_KEY, "inner")
        # A generator stops Spark from inlining the split into every downstream field reference.
        .withColumn("fields", F.explode(F.array(csv.split_fields(F.col("line")))))
        .select(
            *_FILE_KEY,
            "line_no",
            reason.alias("reason"),
            F.col("line").alias("line_text")
        )
        .filter("reason IS NOT NULL")
    )


def run_record_audit(lines: DataFrame, warehouse: Warehouse) -> Report:
    """Quarantine the invalid lines and return their counts by reason."""
    quarantined = warehouse.quarantine(INVALID_LINES, faulty_lines(lines))
    return dict(sorted(quarantined.groupBy("reason").count().collect()))


def _case_by_dataset(rule: Callable[[Mapping[str, str]], Column]) -> Column:
    dataset = F.col("dataset")
    cases = (
        F.when(dataset == name, rule(columns))
        for name, columns in csv.HEADER_MAPPINGS.items()
    )
    return F.coalesce(*cases)


def _has_columns(columns: Mapping[str, str]) -> Column:
    return F.size(F.array_except(F.lit(list(columns)), "header")) == 0


def _invalid_field_reason(columns: Mapping[str, str]) -> Column:
    fields = {
        name: csv.unquote(
            F.get("fields", (F.array_position("header", header_name) - 1).cast("int"))
        )
        for header_name, name in columns.items()
    }
    bad_ids = [
        parse_id(field).isNull()
        for name, field in fields.items()
        if name.endswith("_id")
    ]
    bad_values = [
        ~is_missing(fields[name]) & parser(fields[name]).isNull()
        for name, parser in _VALUE_PARSERS.items()
        if name in fields
    ]
    bad_id, bad_value = (
        reduce(or_, conditions, F.lit(False)) for conditions in (bad_ids, bad_values)
    )
    return F.when(bad_id, "bad_id").when(bad_value, "bad_value")


@query
def csv_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivery's invalid lines and return them with line number and reason."""
    bodies = InputTables(spark, data_dir).raw("csv_files", *_FILE_KEY, "body")
    warehouse = Warehouse.scratch(spark)
    run_record_audit(split_bodies_into_lines(bodies), warehouse)
    return files.read_parquet(spark, warehouse.path("quarantine", INVALID_LINES))
