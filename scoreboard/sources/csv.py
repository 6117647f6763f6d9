"""Reader for CSV exports whose headers differ from file to file.

Spark's CSV reader maps all files to the first header by position, so it silently misreads a file
with a different column order. This module reads files as text instead and parses each line against
its own file's header. Multiline records are not supported.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scoreboard.functions.text import parse_id
from scoreboard.operators.joins import broadcast_if_small, lookup
from scoreboard.session import materialize
from scoreboard.sources.inputs import parse_calendar, parse_constructors, parse_results

# Required header names per dataset, mapped to column names. The id must come first.
HEADER_MAPPINGS = {
    "races": {"raceId": "race_id", "date": "race_date"},
    "constructors": {"constructorId": "constructor_id", "name": "constructor_name"},
    "constructor_results": {
        "raceId": "race_id",
        "constructorId": "constructor_id",
        "points": "points",
    },
}

_FILE_KEY = ("file_id", "dataset")
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
# Matches a comma and the next field, either quoted (with inner quotes doubled) or unquoted.
_FIELD_PATTERN = rf",({_QUOTED_PATTERN}|[^,]*+)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class Delivery:
    """A set of CSV files used as the inputs of a refresh."""

    # One row per file: file_id, dataset, header (its column names) and n_records.
    files: DataFrame
    # One row per chunk of records: file_id, dataset, header and an array of lines.
    records: DataFrame
    # Format of non-ISO calendar dates, such as "DD/MM/YYYY".
    date_format: str | None = None

    @classmethod
    def from_bodies(cls, bodies: DataFrame) -> "Delivery":
        """Build a delivery from rows of `file_id`, `dataset` and `body` (the full file text)."""
        body_sql = r"replace(coalesce(body, ''), '\r\n', '\n')"
        records = bodies.select(
            *_FILE_KEY,
            column_names(F.expr(rf"substring_index({body_sql}, '\n', 1)")).alias(
                "header"
            ),
            F.expr(rf"split({body_sql}, '\n') AS lines"),
        ).withColumn("lines", F.expr("array_remove(slice(lines, 2, size(lines)), '')"))
        files = records.selectExpr(
            *_FILE_KEY, "header", "bigint(size(lines)) AS n_records"
        )
        return cls(files, records)

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Mapping[str, str]) -> "Delivery":
        """Build a delivery from a file or directory per dataset, reading large files in parallel."""
        lines = {
            dataset: read_lines(spark.read, dataset, path)
            for dataset, path in paths.items()
        }
        # Empty files yield no lines, so they only appear in the file listing.
        listing = reduce(
            DataFrame.unionByName, map(_list_input_files, lines, lines.values())
        )
        numbered = reduce(DataFrame.unionByName, map(number_lines, lines.values()))
        return cls.from_lines(numbered.unionByName(listing, allowMissingColumns=True))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Delivery":
        """Build a delivery from `number_lines` output, eagerly extracting headers in one pass."""
        file_info = materialize(_extract_headers(lines))
        n_files, row_bytes = file_info.selectExpr(
            "count(*)",
            "64 + zeroifnull(avg(octet_length(file_id) + 3 * octet_length(first_line)))",
        ).first()
        headers = file_info.select(*_FILE_KEY, "header", "first_line")
        records = (
            lookup(
                lines.filter("line <> ''"),
                broadcast_if_small(headers, n_files, row_bytes),
                _FILE_KEY,
            )
            .filter("line <> first_line")
            .selectExpr(*_FILE_KEY, "header", "array(line) AS lines")
        )
        repeated_headers = file_info.filter("n_repeats > 0").selectExpr(
            *_FILE_KEY,
            "header",
            "explode(array_repeat(array(first_line), int(n_repeats)))",
        )
        return cls(
            file_info.select(*_FILE_KEY, "header", "n_records"),
            records.union(repeated_headers),
        )

    @property
    def results(self) -> DataFrame:
        return parse_results(self.fields("constructor_results"))

    @property
    def calendar(self) -> DataFrame:
        return parse_calendar(self.fields("races"), date_format=self.date_format)

    @property
    def constructors(self) -> DataFrame:
        return parse_constructors(self.fields("constructors"))

    def fields(self, dataset: str) -> DataFrame:
        """Extract the required fields of a dataset's accepted files as renamed string columns."""
        accepted = self.records.filter(
            (F.col("dataset") == dataset) & (F.size(_missing_columns(dataset)) == 0)
        )
        columns = HEADER_MAPPINGS[dataset]
        index_exprs = [
            f"int(array_position(header, '{header_name}')) - 1 AS {name}"
            for header_name, name in columns.items()
        ]
        values = [
            unquote(F.expr(f"get(fields, {name})")).alias(name)
            for name in columns.values()
        ]
        return (
            accepted.selectExpr("file_id", "lines", *index_exprs)
            .withColumn("line", F.explode("lines"))
            .withColumn("fields", split_fields(F.col("line")))
            # A generator stops Spark from inlining the split into every downstream field reference.
            .select("file_id", F.inline(F.array(F.struct(*values))))
        )

    def torn_lines(self) -> DataFrame:
        """Return records with a stray or unclosed quote, e.g. from a newline inside a field."""
        lines = self.records.select(*_FILE_KEY, F.explode("lines").alias("line"))
        return lines.filter(
            F.col("dataset").isin(*HEADER_MAPPINGS)
            & has_malformed_quotes(F.col("line"))
        )

    def header_verdicts(self) -> DataFrame:
        """Validate the header of each file in a known dataset, listing missing required columns."""
        missing = F.coalesce(
            *(
                F.when(F.col("dataset") == dataset, _missing_columns(dataset))
                for dataset in HEADER_MAPPINGS
            )
        )
        return (
            self.files.filter(F.col("dataset").isin(*HEADER_MAPPINGS))
            .select(
                *_FILE_KEY,
                F.array_join(missing, ",").alias("missing_columns"),
                "n_records",
            )
            .withColumn("passed", F.col("missing_columns") == "")
        )

    def rejected_files(self) -> DataFrame:
        """Return the files rejected by header validation, with their missing columns."""
        return self.header_verdicts().filter("NOT passed").drop("passed")

    def records_without_id(self, dataset: str) -> DataFrame:
        """Return records from accepted files where the dataset's first id cannot be parsed."""
        id_column = next(iter(HEADER_MAPPINGS[dataset].values()))
        return self.fields(dataset).filter(parse_id(F.col(id_column)).isNull())


def read_lines(
    reader: DataFrameReader | DataStreamReader, dataset: str, path: str
) -> DataFrame:
    """Read a dataset's files as lines, in batch or streaming mode. `file_id` is the file path."""
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.expr(
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file's first block, so that the lowest `line_no` is its header."""
    line_no = F.when(F.col("block_start") == 0, F.monotonically_increasing_id())
    return lines.select(*_FILE_KEY, line_no.alias("line_no"), "line")


def has_malformed_quotes(line: Column) -> Column:
    """Return whether a line has a double quote that is not part of a properly quoted field."""
    valid_pattern = rf'^(?:,(?:{_QUOTED_PATTERN}|[^,"]*+))*+\z'
    return line.contains('"') & ~F.concat(F.lit(","), line).rlike(valid_pattern)


def _list_input_files(dataset: str, lines: DataFrame) -> DataFrame:
    """Return the input files of `lines` as a DataFrame, reusing the listing from scan planning."""
    spark = lines.sparkSession
    jvm = lines.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        lines._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    file_id = F.regexp_replace("value", "^([^/]*):///", "$1:/").alias("file_id")
    return DataFrame(listing.toDF(), spark).select(
        file_id, F.lit(dataset).alias("dataset")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `first_line`, `header`, `n_records` and header repeat count `n_repeats`.

    Line numbers are not stable across scans, so later scans filter out the header by its text. That
    also drops identical records, so lines containing an id header name are counted to restore them.
    """
    id_headers = dict.fromkeys(
        next(iter(columns)) for columns in HEADER_MAPPINGS.values()
    )
    has_id_header = " OR ".join(f"contains(line, '{name}')" for name in id_headers)
    line_groups = lines.groupBy(
        *_FILE_KEY, F.expr(f"IF({has_id_header}, line, NULL) AS heading")
    ).agg(
        F.expr("min(line_no) AS line_no"),
        F.expr("min_by(line, line_no) AS line"),
        F.expr("count_if(line <> '') AS n"),
    )
    return (
        line_groups.groupBy(*_FILE_KEY)
        .agg(
            F.expr("coalesce(min_by(line, line_no), '') AS first_line"),
            F.expr("min_by(IF(heading IS NULL, 0, n - 1), line_no) AS n_repeats"),
            F.expr("sum(n) AS n_lines"),
        )
        .withColumn("n_records", F.expr("n_lines - int(first_line <> '')"))
        .withColumn("header", column_names(F.col("first_line")))
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def column_names(header_line: Column) -> Column:
    """Parse a header line into column names, ignoring a leading byte order mark."""
    without_bom = F.regexp_replace(header_line, f"^{_BYTE_ORDER_MARK}", "")
    return F.transform(split_fields(without_bom), unquote)


def _missing_columns(dataset: str) -> Column:
    return F.array_except(F.lit(sorted(HEADER_MAPPINGS[dataset])), "header")
