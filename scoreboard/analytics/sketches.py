"""Approximate aggregations using bounded-size sketches, for when exact results cost too much."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import format_month
from scoreboard.operators.joins import lookup
from scoreboard.plans.history import History
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.warehouse import PAIR_KEY, Warehouse

COVERAGE_SUMMARIES = "coverage_summaries"

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def _build_hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union forces an estimate from the registers alone, making it independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def coverage_summaries(results: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute each month's exact row count and HLL sketches of races, constructors and pairs."""
    dated_results = lookup(
        results.filter("constructor_id IS NOT NULL"), dates, "race_id", "inner"
    )
    return dated_results.groupBy("m").agg(
        F.count("*").alias("n_rows"),
        _build_hll_sketch("race_id").alias("races"),
        _build_hll_sketch("constructor_id").alias("constructors"),
        _build_hll_sketch(F.xxhash64(*PAIR_KEY)).alias("pairs"),
    )


def estimate_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall by merging monthly sketches."""
    sketch_cols = ("races", "constructors", "pairs")
    month = format_month(F.col("m"))
    periods = F.array(month, F.substring(month, 1, 4), F.lit("all"))
    return (
        summaries.withColumn("period_label", F.explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(F.hll_union_agg(c).alias(c) for c in sketch_cols),
        )
        .select(
            "period_label",
            "n_rows",
            *(_estimate_distinct_count(c).alias(f"approx_{c}") for c in sketch_cols),
        )
    )


def estimate_season_quantiles(scored_totals: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each season's monthly totals."""
    percentiles = F.percentile_approx("points_m", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return scored_totals.groupBy(F.year("m").alias("season")).agg(
        F.count("*").alias("n_totals"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
        F.max("points_m").alias("max_points_m"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the values in each column with a relative frequency of at least `min_support`.

    The first pass keeps 2 / `min_support` counters per column, guaranteeing no false negatives.
    The second counts only these candidates, which avoids shuffling all distinct values.
    """
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    key_cols = ["column_name", "value_text"]
    candidates = (
        string_df.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), *key_cols)
        .selectExpr(
            "column_name", "explode(value_text) AS value_text", "true AS shortlisted"
        )
    )
    return (
        lookup(string_df.unpivot([], list(columns), *key_cols), candidates, key_cols)
        .groupBy(
            "column_name", F.expr("IF(shortlisted, value_text, NULL) AS value_text")
        )
        .agg(F.count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.expr("sum(approx_rows) OVER (PARTITION BY column_name)")
        )
        .filter(
            F.col("value_text").isNotNull()
            & (F.expr("approx_rows / total_rows") >= min_support)
        )
    )


def estimate_opponent_counts(results: DataFrame) -> DataFrame:
    """Count each constructor's races and estimate its distinct opponents from per-race sketches."""
    entries = results.select(*PAIR_KEY).dropna().distinct()
    race_sketches = entries.groupBy("race_id").agg(
        _build_hll_sketch("constructor_id").alias("field")
    )
    return (
        lookup(entries, race_sketches, "race_id")
        .groupBy("constructor_id")
        .agg(F.count("*").alias("n_races"), F.hll_union_agg("field").alias("met"))
        .select(
            "constructor_id",
            "n_races",
            (_estimate_distinct_count("met") - 1).alias("approx_opponents"),
        )
    )


@query
def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct races, constructors and pairs per month, per year and overall."""
    tables = InputTables(spark, data_dir)
    summaries = coverage_summaries(tables.results, History(tables).dates)
    summaries_path = Warehouse.scratch(spark).path(COVERAGE_SUMMARIES)
    return estimate_coverage(files.write_parquet(summaries, summaries_path))


@query
def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of monthly totals for each season."""
    return estimate_season_quantiles(History.load(spark, data_dir).scored_totals)


@query
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids and points strings that appear in at least 1% of the raw results."""
    columns = [*PAIR_KEY, "points"]
    results = InputTables(spark, data_dir).raw("constructor_results", *columns)
    return find_heavy_hitters(results, columns)


@query
def approx_opponent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents each constructor has raced against."""
    return estimate_opponent_counts(InputTables(spark, data_dir).results)
