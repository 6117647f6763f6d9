"""Time-series analytics on each constructor's monthly totals.

Every window is partitioned by constructor, so its size is bounded by the number of months.
Consecutive windows reuse a single shuffle by constructor.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import month_number
from scoreboard.functions.scores import null_safe_add, growth
from scoreboard.operators.joins import lookup
from scoreboard.operators.ranking import top_k
from scoreboard.plans.history import History
from scoreboard.plans.layers import constructor_month_window, with_growth
from scoreboard.plans.leaderboards import DEFAULT_TOP_K
from scoreboard.sources.warehouse import MONTH_KEY

# Weights double every half-life, so reset them after this many half-lives to avoid overflow.
_HALF_LIVES_PER_SEGMENT = 400
# Fitted values with a smaller magnitude than this are treated as floating-point noise.
_EPSILON = 1e-9


def explain_growth(totals: DataFrame) -> DataFrame:
    """Add each total's growth baseline and a label explaining why growth may be null."""
    growth_basis_sql = """
        CASE WHEN prev_m IS NULL THEN 'first_month'
             WHEN points_m IS NULL THEN 'total_missing'
             WHEN prev_points_m IS NULL THEN 'previous_missing'
             WHEN prev_points_m = 0 THEN 'previous_zero'
             WHEN months_back > 1 THEN 'across_gap'
             ELSE 'adjacent' END"""
    return (
        totals.withColumn("prev_m", F.lag("m").over(constructor_month_window()))
        .withColumn("prev_points_m", F.lag("points_m").over(constructor_month_window()))
        .withColumn("months_back", month_number("m") - month_number("prev_m"))
        .withColumn("growth_basis", F.expr(growth_basis_sql))
    )


def fill_missing_months(totals: DataFrame) -> DataFrame:
    """Zero-fill gaps in each constructor's monthly series and compute month-over-month growth."""
    months_to_next = F.lead(month_number("m")).over(
        constructor_month_window()
    ) - month_number("m")
    is_observed = F.col("offset") == 0
    filled = (
        totals.withColumn("span", F.coalesce(months_to_next, F.lit(1)))
        .withColumn("offset", F.expr("explode(sequence(0, span - 1))"))
        .select(
            "constructor_id",
            F.add_months("m", F.col("offset")).alias("m"),
            is_observed.alias("observed"),
            F.when(is_observed, F.col("points_m")).otherwise(0.0).alias("points_m"),
        )
    )
    prev_points = F.lag("points_m").over(constructor_month_window())
    return filled.withColumn("calendar_growth", growth(F.col("points_m"), prev_points))


def compare_year_over_year(totals: DataFrame) -> DataFrame:
    """Compare monthly and year-to-date totals with their values twelve months earlier."""
    month_window = Window.partitionBy("constructor_id").orderBy("month_no")
    ytd_window = Window.partitionBy("constructor_id", "season").orderBy("month_no")
    prior_ytd = F.max(F.struct("month_no", "season", "ytd_points")).over(
        month_window.rangeBetween(-23, -12)
    )
    return (
        totals.repartition("constructor_id")
        .withColumns({"month_no": month_number("m"), "season": F.year("m")})
        .withColumn("ytd_points", F.sum("points_m").over(ytd_window))
        .withColumns(
            {
                "prior_points_m": F.max("points_m").over(
                    month_window.rangeBetween(-12, -12)
                ),
                "last_year": prior_ytd,
            }
        )
        .select(
            *MONTH_KEY,
            "points_m",
            "prior_points_m",
            growth(F.col("points_m"), F.col("prior_points_m")).alias("yoy_growth"),
            "ytd_points",
            F.expr(
                "IF(last_year.season = season - 1, last_year.ytd_points, NULL) AS prior_ytd_points"
            ),
        )
    )


def with_decayed_sums(
    monthly: DataFrame, half_life: float, **values: Column
) -> DataFrame:
    """Add exponentially decayed running sums per constructor, with `half_life` in months.

    Decaying old values is equivalent to upweighting new ones and dividing by the current weight,
    so a plain running sum is enough.
    """
    segment_months = half_life * _HALF_LIVES_PER_SEGMENT
    month_no = month_number("m")
    weight = F.pow(2, month_no % segment_months / half_life)
    segment_id = F.floor(month_no / segment_months)
    segment_window = Window.partitionBy("constructor_id", "stretch").orderBy("m")
    prior_segments_window = (
        Window.partitionBy("constructor_id")
        .orderBy("stretch")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def compute_carryover(name: str) -> Column:
        non_null_sum = F.when(
            F.col(name).isNotNull(), F.struct(month_no.alias("month_no"), name)
        )
        latest = F.max(non_null_sum).over(prior_segments_window)
        return latest[name] * F.pow(0.5, (month_no - latest["month_no"]) / half_life)

    return (
        monthly.repartition("constructor_id")
        .withColumn("stretch", segment_id)
        .withColumns(
            {
                name: F.sum(value * weight).over(segment_window) / weight
                for name, value in values.items()
            }
        )
        .withColumns(
            {
                name: null_safe_add(F.col(name), compute_carryover(name))
                for name in values
            }
        )
        .drop("stretch")
    )


def compute_trailing_form(totals: DataFrame, half_life: float = 6) -> DataFrame:
    """Compute rolling stats over twelve calendar months and an exponentially decayed total."""
    trailing_window = (
        Window.partitionBy("constructor_id").orderBy("month_no").rangeBetween(-11, 0)
    )
    return (
        with_decayed_sums(totals, half_life, decayed_points=F.col("points_m"))
        .withColumn("month_no", month_number("m"))
        .select(
            *MONTH_KEY,
            F.count("points_m").over(trailing_window).alias("scored_months"),
            F.sum("points_m").over(trailing_window).alias("points_12m"),
            F.max("points_m").over(trailing_window).alias("best_12m"),
            "decayed_points",
        )
    )


def find_top_movers(gold: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each month's top `k` constructors by growth and top `k` by decline."""
    movers = gold.filter("mom_growth <> 0").withColumn(
        "direction", F.expr("IF(mom_growth > 0, 'up', 'down')")
    )
    return top_k(
        movers, ["m", "direction"], [F.abs("mom_growth").desc(), "constructor_id"], k
    )


def with_prior_form(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the total and growth from the constructor's latest prior month with a non-null total.

    Every entry's month has a row in `totals`, so the lookback is computed once per month and
    joined on the month key.
    """
    non_null_form = F.when(
        F.col("points_m").isNotNull(), F.struct("m", "points_m", "mom_growth")
    )
    latest_form = F.last(non_null_form, ignorenulls=True).over(
        constructor_month_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_form = with_growth(totals).select(*MONTH_KEY, latest_form.alias("form"))
    return lookup(entries, prior_form, MONTH_KEY).selectExpr(
        "race_id",
        *MONTH_KEY,
        "points",
        "form.m AS form_m",
        "form.points_m AS form_points_m",
        "form.mom_growth AS form_growth",
    )


def fit_linear_trends(scored_totals: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares line to each constructor's totals over months since its first total."""

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) < _EPSILON, 0.0).otherwise(value)

    regression_stats = (
        scored_totals.withColumn("x", month_number("m"))
        .groupBy("constructor_id")
        .agg(
            F.count("*").alias("n_months"),
            F.expr("min(points_m) < max(points_m) AS varies"),
            F.expr("regr_slope(points_m, x) AS slope"),
            F.expr("regr_r2(points_m, x) AS r_squared"),
            F.expr("avg(points_m) AS mean_points"),
            F.expr("(sum(x) - count(*) * min(x)) / count(*) AS mean_age"),
        )
    )
    slope = F.when(F.col("varies"), F.col("slope")).otherwise(0.0)
    return regression_stats.filter(F.col("n_months") >= min_months).select(
        "constructor_id",
        "n_months",
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(F.col("mean_points") - slope * F.col("mean_age")).alias(
            "intercept"
        ),
        snap_to_zero(F.when(F.col("varies"), F.col("r_squared"))).alias("r_squared"),
    )


@query
def previous_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each growth value's baseline month, the lag in months, and why it may be null."""
    return explain_growth(History.load(spark, data_dir).totals)


@query
def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per constructor, with month-over-month growth."""
    return fill_missing_months(History.load(spark, data_dir).team_totals)


@query
def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and year-to-date totals with the same month of the previous year."""
    return compare_year_over_year(History.load(spark, data_dir).team_totals)


@query
def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's rolling 12-month stats and decayed points (6-month half-life)."""
    return compute_trailing_form(History.load(spark, data_dir).team_totals)


@query
def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten constructors by growth and top ten by decline."""
    history = History.load(spark, data_dir)
    return history.named(find_top_movers(with_growth(history.team_totals))).select(
        "m",
        "direction",
        "pos",
        "constructor_id",
        "constructor_name",
        "points_m",
        "mom_growth",
    )


@query
def pre_race_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with the constructor's latest known form before the race month."""
    history = History.load(spark, data_dir)
    return with_prior_form(history.entries, history.team_totals)


@query
def points_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-term linear trend of each constructor's monthly totals."""
    return fit_linear_trends(History.load(spark, data_dir).scored_totals)
