"""Audits of string parsing and referential integrity in the raw inputs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import (
    format_month,
    is_month_start,
    month_start,
    parse_timestamp,
    extract_zone_offset,
)
from scoreboard.functions.scores import null_if_negative
from scoreboard.functions.text import is_missing, parse_number
from scoreboard.operators.joins import lookup, semi_join
from scoreboard.plans.history import max_points_per_pair
from scoreboard.sources.inputs import InputTables


def audit_points(results: DataFrame) -> DataFrame:
    """Report the row count, parsed value and validation status of each distinct points string."""
    points_text = F.col("points_text")
    parsed_points = F.col("parsed")
    status = (
        F.when(is_missing(points_text), "missing")
        .when(parsed_points.isNull(), "unreadable")
        .when(parsed_points < 0, "negative")
        .otherwise("valid")
    )
    return (
        results.groupBy(F.col("points").alias("points_text"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("parsed", parse_number(points_text))
        .withColumns({"cleaned": null_if_negative(parsed_points), "verdict": status})
    )


def audit_dates(races: DataFrame) -> DataFrame:
    """Parse each race's distinct date strings and flag those whose month differs in UTC."""
    date_text = F.col("date_text")
    local_ts = F.col("race_date")
    zone = F.col("zone")
    status = (
        F.when(is_missing(date_text), "missing")
        .when(local_ts.isNull(), "unreadable")
        .when(zone.isNull(), "local")
        .otherwise("zoned")
    )
    month = month_start(local_ts)
    utc_ts = F.convert_timezone(F.coalesce(zone, F.lit("Z")), F.lit("UTC"), local_ts)
    return (
        races.selectExpr("race_id", "race_date AS date_text")
        .distinct()
        .withColumns(
            {
                "race_date": parse_timestamp(date_text),
                "zone": extract_zone_offset(date_text),
            }
        )
        .select(
            "race_id",
            "date_text",
            status.alias("verdict"),
            "race_date",
            month.alias("m"),
            format_month(month).alias("ym"),
            F.dayofmonth(local_ts).alias("day_of_month"),
            (month_start(utc_ts) != month).alias("other_month_in_utc"),
        )
    )


def audit_month_labels(archive: DataFrame) -> DataFrame:
    """Validate month labels and report the row count and share per archive and status."""
    supplied_month = F.col("booked")
    race_month = F.col("raced")
    status = (
        F.when(is_missing(F.col("m")), "missing")
        .when(supplied_month.isNull(), "unreadable")
        .when(~is_month_start(supplied_month), "not_first_day")
        .when(race_month.isNull(), "undated")
        .when(supplied_month != race_month, "other_month")
        .otherwise("ok")
    )
    archive_row_count = F.sum("n_rows").over(Window.partitionBy("archive_name"))
    return (
        archive.withColumn("booked", parse_timestamp(F.col("m")).cast("date"))
        .withColumn("raced", month_start(parse_timestamp(F.col("race_date"))))
        .groupBy("archive_name", status.alias("verdict"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share", F.col("n_rows") / archive_row_count)
    )


def find_orphans(
    results: DataFrame, calendar: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Find results with no race date or constructor name after the joins, with the cause."""
    race_flags = calendar.groupBy("race_id").agg(
        F.expr("count(race_date) > 0 AS dated")
    )
    constructor_flags = constructors.groupBy("constructor_id").agg(
        F.expr("count(constructor_name) > 0 AS named")
    )
    return (
        lookup(
            lookup(results, race_flags, "race_id"), constructor_flags, "constructor_id"
        )
        .selectExpr(
            "result_id",
            "race_id",
            "constructor_id",
            """CASE WHEN race_id IS NULL THEN 'null_id'
                    WHEN dated IS NULL THEN 'unknown'
                    WHEN NOT dated THEN 'no_date' END AS race_problem""",
            """CASE WHEN constructor_id IS NULL THEN 'null_id'
                    WHEN named IS NULL THEN 'unknown'
                    WHEN NOT named THEN 'no_name' END AS constructor_problem""",
        )
        .filter("race_problem IS NOT NULL OR constructor_problem IS NOT NULL")
        .distinct()
    )


def find_rescheduled(calendar: DataFrame, results: DataFrame) -> DataFrame:
    """Find races with dates in multiple months, with the affected result count and points."""
    month = month_start(F.col("race_date"))
    rescheduled_races = (
        calendar.groupBy("race_id")
        .agg(F.min(month).alias("counted_m"), F.max(month).alias("latest_m"))
        .filter("counted_m < latest_m")
    )
    affected_totals = (
        max_points_per_pair(semi_join(results, rescheduled_races, "race_id"))
        .groupBy("race_id")
        .agg(F.count("*").alias("n_results"), F.sum("points").alias("points_at_stake"))
    )
    return rescheduled_races.join(affected_totals, "race_id", "left").fillna(
        0, ["n_results", "points_at_stake"]
    )


@query
def points_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct points string is parsed and cleaned, with its row count."""
    return audit_points(
        InputTables(spark, data_dir).raw("constructor_results", "points")
    )


@query
def date_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each calendar date is parsed, flagging races whose month differs in UTC."""
    return audit_dates(
        InputTables(spark, data_dir).raw("races", "race_id", "race_date")
    )


@query
def month_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's share of missing, malformed, mismatched and valid month labels."""
    tables = InputTables(spark, data_dir)
    return audit_month_labels(
        tables.raw("archive_results", "archive_name", "m", "race_date")
    )


@query
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List results whose race has no date or whose constructor has no name, with the cause."""
    tables = InputTables(spark, data_dir)
    results = tables.raw(
        "constructor_results", "result_id", "race_id", "constructor_id"
    )
    return find_orphans(results, tables.calendar, tables.constructors)


@query
def calendar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rescheduled races whose points would change month if their latest date were used."""
    tables = InputTables(spark, data_dir)
    return find_rescheduled(tables.calendar, tables.results)
