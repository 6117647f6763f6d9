"""Individual refresh steps exposed as standalone queries.

Use these to debug a report: each shows one step's output on the full dataset, without running
the downstream steps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions import dates, scores, text
from scoreboard.jobs.ingest import load_delivery
from scoreboard.jobs.layers import get_silver_source
from scoreboard.jobs.reports import read_gold
from scoreboard.operators import checks
from scoreboard.plans import layers, leaderboards
from scoreboard.plans.history import History
from scoreboard.plans.leaderboards import EXAMPLE_MONTH, DEFAULT_TOP_K
from scoreboard.quality.profiles import (
    profile_keys,
    month_range_aggs,
    row_count_agg,
    value_issue_aggs,
)
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables, parse_results
from scoreboard.sources.warehouse import PAIR_KEY, Warehouse

# Reading and writing


@query
def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructors with missing-value tokens replaced by null."""
    columns = ["constructor_ref", "constructor_name", "nationality", "url"]
    constructors = InputTables(spark, data_dir).raw(
        "constructors", "constructor_id", *columns
    )
    return constructors.withColumns(
        {name: text.null_if_missing(F.col(name)) for name in columns}
    )


@query
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered results with columns renamed and values still unparsed."""
    return load_delivery(spark, data_dir).fields("constructor_results")


@query
def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed results to Parquet, creating parent directories, and read them back."""
    path = Warehouse.scratch(spark).path("inputs", "results")
    return files.write_parquet(InputTables(spark, data_dir).results, path)


@query
def parquet_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and read it back with column validation, as the gold job does."""
    warehouse = Warehouse.scratch(spark)
    warehouse.silver.replace(History.load(spark, data_dir).silver)
    return warehouse.silver.read()


@query
def parquet_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver job's fallback input and its `source` when the month layer is missing."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze.replace(_build_bronze(spark, data_dir))
    source = get_silver_source(warehouse)
    return source.read().withColumn("source", F.lit(source.spec.name))


@query
def parquet_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold and read it back as the reports do."""
    warehouse = Warehouse.scratch(spark)
    warehouse.gold.replace(History.load(spark, data_dir).gold)
    return read_gold(warehouse)


@query
def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a temp view of stored silver for each month's constructor count and highest total."""
    parquet_checked(spark, data_dir).createOrReplaceTempView("stored_silver")
    return spark.sql("""
        WITH totals AS (
          SELECT m, constructor_id, sum(points) AS points_m FROM stored_silver GROUP BY ALL
        )
        SELECT m, count(*) AS n_constructors, max(points_m) AS best_points_m FROM totals GROUP BY m
        """)


# Parsing


@query
def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's raw and parsed points."""
    results = InputTables(spark, data_dir).raw(
        "constructor_results", "result_id", "points"
    )
    return results.withColumn("number", text.parse_number(F.col("points")))


@query
def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar row with its parsed date and a flag for unparseable dates."""
    return InputTables(spark, data_dir).calendar


@query
def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar row's wall-clock time and the zone offset stripped from it."""
    races = InputTables(spark, data_dir).raw("races", "race_id", "race_date")
    return races.select(
        "race_id",
        dates.as_timestamp_ntz(races, "race_date").alias("wall_clock"),
        dates.extract_zone_offset(F.col("race_date")).alias("dropped_zone"),
    )


# Joins and month derivation


@query
def join_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to every calendar date listed for its race."""
    tables = InputTables(spark, data_dir)
    return layers.attach_dates(tables.results, tables.calendar)


@query
def join_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to every name listed for its constructor."""
    tables = InputTables(spark, data_dir)
    return layers.attach_names(tables.results, tables.constructors)


@query
def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated race with its resolved date and month start."""
    return History.load(spark, data_dir).dates


@query
def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day component of each archive result's supplied month, which should be 1."""
    validated = layers.validate_results(InputTables(spark, data_dir).archive)
    return validated.select(*PAIR_KEY, "m", F.dayofmonth("m").alias("day_of_month"))


@query
def add_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive results with their month recomputed from the race date."""
    return layers.with_month(InputTables(spark, data_dir).archive).select(
        *PAIR_KEY, "race_date", "m"
    )


@query
def ensure_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive results with their supplied month and quarantine reason, if any."""
    return layers.validate_results(
        InputTables(spark, data_dir).archive, keep_undated=True
    )


# Cleaning


@query
def dedupe_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dated bronze rows to the best per race and constructor; keep negative points."""
    return layers.deduplicate_results(_build_month_layer(spark, data_dir))


@query
def clean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each result's points, replacing unparseable or negative values with null."""
    results = InputTables(spark, data_dir).raw("constructor_results")
    return layers.nullify_negative_points(parse_results(results, "result_id"))


# Profiling and validation


@query
def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows and their distinct and duplicate (race, constructor) keys."""
    return profile_keys(_build_bronze(spark, data_dir), PAIR_KEY)


@query
def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month layer's row count, month count, and first and last month."""
    return _build_month_layer(spark, data_dir).agg(row_count_agg(), *month_range_aggs())


@query
def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the month layer rows that deduplication keeps and drops."""
    key_profile = profile_keys(_build_month_layer(spark, data_dir), PAIR_KEY)
    return key_profile.selectExpr("n_keys AS kept", "n_rows - n_keys AS dropped")


@query
def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative points, missing points and missing names in the deduplicated rows."""
    return dedupe_best(spark, data_dir).agg(*value_issue_aggs())


@query
def check_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the parsed calendar dates have a temporal type and that none failed to parse."""
    calendar = InputTables(spark, data_dir).calendar
    return checks.run_checks(
        calendar, [checks.temporal_types(calendar), layers.parseable_dates_check()]
    )


@query
def check_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every bronze row's derived month is a month start; undated rows fail."""
    return checks.run_checks(
        layers.with_month(_build_bronze(spark, data_dir)), [checks.month_start_check()]
    )


@query
def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that gold has at least one row to report."""
    sample = History.load(spark, data_dir).dated_results.limit(1)
    return checks.run_checks(sample, [checks.non_empty()])


# Totals and growth


@query
def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's total points per month."""
    history = History.load(spark, data_dir)
    return history.named(history.totals)


@query
def growth_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly total with its growth over the constructor's previous total."""
    return layers.with_growth(History.load(spark, data_dir).totals)


# Reports


@query
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three gold columns used in charts."""
    return History.load(spark, data_dir).gold.select(
        "m", "constructor_name", "points_m"
    )


@query
def filter_month(
    spark: SparkSession, data_dir: str, month: str = EXAMPLE_MONTH
) -> DataFrame:
    """Return all gold rows for one month."""
    history = History.load(spark, data_dir)
    return history.as_gold(history.totals_in(month), month)


@query
def top_k_month(
    spark: SparkSession,
    data_dir: str,
    month: str = EXAMPLE_MONTH,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute one month's leaderboard directly from the inputs."""
    history = History.load(spark, data_dir)
    leaders = leaderboards.top_k_per_month(history.totals_in(month), k)
    return leaderboards.leaderboards(history.as_gold(leaders, month), k)


@query
def top_k_all_months(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute every month's leaderboard directly from the inputs."""
    return leaderboards.leaderboards_from_history(History.load(spark, data_dir), k)


@query
def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct month labels in gold, in ascending order."""
    return leaderboards.month_index(spark, data_dir).select("ym").orderBy("ym")


@query
def format_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated race with the label of its reporting month."""
    races = History.load(spark, data_dir).dates
    return races.select("race_id", dates.format_month(F.col("m")).alias("ym"))


@query
def parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each label in the month index back into its month start."""
    index = leaderboards.month_index(spark, data_dir)
    return index.select("ym", dates.parse_month(F.col("ym")).alias("m"))


@query
def report_labels(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the title and key of each monthly report."""
    month = F.col("ym")
    return leaderboards.month_index(spark, data_dir).select(
        month,
        scores.report_title(month, k).alias("title"),
        scores.report_key(month, k).alias("report_key"),
    )


def _build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.to_bronze(InputTables(spark, data_dir))


def _build_month_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.with_month(_build_bronze(spark, data_dir)).filter("m IS NOT NULL")
