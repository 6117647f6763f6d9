"""Transformations between the medallion layers.

bronze       results joined to all matching calendar and constructor rows
month layer  bronze with the month of each race
silver       one cleaned, deduplicated row per race and constructor
gold         one total per constructor and month, with month-over-month growth
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreboard.functions.dates import (
    as_timestamp_ntz,
    is_month_start,
    is_unparseable_date,
    month_start,
    parse_month,
)
from scoreboard.functions.scores import growth, null_if_negative
from scoreboard.functions.text import as_id, as_number, is_string_column
from scoreboard.operators import checks
from scoreboard.operators.balanced import salted_lookup, find_duplicate_keys
from scoreboard.operators.joins import split_by_bloom_filter
from scoreboard.operators.ordered import previous, scan
from scoreboard.operators.ranking import keep_first_per_key
from scoreboard.session import materialize_parquet
from scoreboard.sources.inputs import Inputs
from scoreboard.sources.warehouse import BRONZE, PAIR_KEY, SILVER


def unique_pair() -> checks.Check:
    """Build a check that each (race, constructor) pair is unique."""
    return checks.unique_check("unique_pair", PAIR_KEY)


def parseable_dates_check() -> checks.Check:
    """Build a check that every non-missing calendar date can be parsed."""
    return checks.row_check("readable_date", F.col("unreadable_date"))


def attach_dates(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join results to all matching calendar rows. Unmatched races get a null date."""
    return salted_lookup(results, calendar.select("race_id", "race_date"), "race_id")


def attach_names(
    results: DataFrame, constructors: DataFrame, sizing_df: DataFrame | None = None
) -> DataFrame:
    """Left join results to all matching constructor rows. Unmatched ids get a null name.

    If `results` comes from a join, pass that join's input as `sizing_df` to avoid running it twice.
    """
    names = constructors.select("constructor_id", "constructor_name")
    return salted_lookup(results, names, "constructor_id", sizing_df)


def to_bronze(inputs: Inputs) -> DataFrame:
    """Join results to dates and names. No result is dropped; duplicates in any input fan out."""
    dated_results = attach_dates(inputs.results, inputs.calendar)
    return attach_names(dated_results, inputs.constructors, inputs.results).select(
        *BRONZE.columns
    )


def with_month(df: DataFrame, zone: str | None = None) -> DataFrame:
    """Convert `race_date` to TIMESTAMP_NTZ and set `m` to its month, replacing any existing `m`."""
    converted_df = df.withColumn("race_date", as_timestamp_ntz(df, "race_date", zone))
    return converted_df.withColumn("m", month_start(F.col("race_date")))


def validate_results(
    df: DataFrame, *, keep_undated: bool = False, zone: str | None = None
) -> DataFrame:
    """Cast joined results to the silver schema and add a rejection `reason`, null for valid rows.

    An existing `m` must be the first day of a month but is not checked against the race date.
    If the column is absent, it is derived. `keep_undated` accepts rows with a month but no date.
    Timezone-aware timestamps are converted to local time in `zone`, and string ids stay strings.
    """
    has_month = "m" in df.columns
    race_date = as_timestamp_ntz(df, "race_date", zone)
    month = (
        as_timestamp_ntz(df, "m", zone).cast("date")
        if has_month
        else month_start(race_date)
    )
    typed_df = df.select(
        as_id(df, "race_id", keep_text=True).alias("race_id"),
        race_date.alias("race_date"),
        month.alias("m"),
        as_id(df, "constructor_id", keep_text=True).alias("constructor_id"),
        "constructor_name",
        as_number(df, "points").alias("points"),
        is_unparseable_date(df, "race_date").alias("bad_date"),
        (is_unparseable_date(df, "m") if has_month else F.lit(False)).alias(
            "bad_month"
        ),
    )
    reason = (
        F.when(F.col("bad_date"), "unreadable_date")
        .when(F.col("race_date").isNull() & F.lit(not keep_undated), "missing_date")
        .when(F.col("bad_month"), "unreadable_month")
        .when(F.col("m").isNull(), "missing_month")
        .when(~is_month_start(F.col("m")), "month_not_first_day")
    )
    return typed_df.select(*SILVER.columns, reason.alias("reason"))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the rows that passed validation and drop the `reason` column."""
    return validated_df.filter("reason IS NULL").drop("reason")


def deduplicate_results(
    df: DataFrame, *, stored: bool = False, counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Keep the row with the highest points for each race and constructor.

    An amended result replaces the earlier one and is never added to it. Ties are broken by the
    remaining columns, so the output is deterministic regardless of input order.

    Duplicates are rare, so only candidate duplicates are shuffled and sorted. Finding them takes
    extra scans, so `df` is materialized first unless `stored` says it already comes from a table.
    Passing `counts`, the precomputed row counts per `key_bucket` of the pair key, saves one scan.
    """
    df = df if stored else materialize_parquet(df)
    candidate_duplicates, unique_df = split_by_bloom_filter(
        df, find_duplicate_keys(df, PAIR_KEY, counts), PAIR_KEY
    )
    tiebreakers = [
        F.asc_nulls_last(name) for name in ("race_date", "constructor_name", "m")
    ]
    return unique_df.union(
        keep_first_per_key(
            candidate_duplicates, PAIR_KEY, [F.desc_nulls_last("points"), *tiebreakers]
        )
    )


def nullify_negative_points(df: DataFrame) -> DataFrame:
    """Replace negative points with null. The row is kept because the constructor participated."""
    return df.withColumn("points", null_if_negative(F.col("points")))


def to_silver(df: DataFrame, *, keep_undated: bool = False) -> DataFrame:
    """Validate, deduplicate and clean joined results from any source, with or without `m`."""
    return nullify_negative_points(
        deduplicate_results(
            filter_valid_rows(validate_results(df, keep_undated=keep_undated))
        )
    )


def sum_by_month(df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum points by `group_cols` and month. The total is null if all points are null."""
    return df.groupBy(*group_cols, "m").agg(F.sum("points").alias("points_m"))


def constructor_month_window() -> WindowSpec:
    """Return a per-constructor window ordered by month. The month count bounds partition size."""
    return Window.partitionBy("constructor_id").orderBy("m")


def with_growth(totals: DataFrame) -> DataFrame:
    """Add `mom_growth` relative to the constructor's previous total, even across month gaps."""
    previous_points = F.lag("points_m").over(constructor_month_window())
    return totals.withColumn("mom_growth", growth(F.col("points_m"), previous_points))


def to_gold(
    silver: DataFrame, *, many_names: bool = False, ranges: bool = True
) -> DataFrame:
    """Compute monthly totals and growth, with one row per constructor id, name and month.

    Set `many_names` when names are free text. A single id, especially the null id, can then have
    unbounded rows, so its history is scanned in slices. The output is the same.

    `ranges` enables range partitioning by constructor, which computes the totals twice, first to
    sample the bounds. Disable it when gold is partitioned by period and does not need that order.
    """
    totals = sum_by_month(silver, "constructor_id", "constructor_name")
    order_by = ["m", F.asc_nulls_last("constructor_name")]
    if many_names:
        totals = scan(
            totals, ["constructor_id"], order_by, earlier=previous("points_m")
        )
    else:
        if ranges:
            # A single shuffle serves both the window and gold's sort order on write.
            totals = totals.repartitionByRange(F.asc_nulls_last("constructor_id"))
        totals = totals.withColumn(
            "earlier",
            F.lag("points_m").over(constructor_month_window().orderBy(*order_by)),
        )
    return totals.withColumn(
        "mom_growth", growth(F.col("points_m"), F.col("earlier"))
    ).drop("earlier")


def normalize_gold(gold: DataFrame) -> DataFrame:
    """Normalize gold's `m` to a date, whether it was stored as a date, timestamp or string."""
    month = as_timestamp_ntz(gold, "m").cast("date")
    if is_string_column(gold, "m"):
        month = F.coalesce(month, parse_month(F.col("m")))
    return gold if dict(gold.dtypes)["m"] == "date" else gold.withColumn("m", month)
