"""Monthly leaderboards and the datasets for their charts and index page."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.catalog import query
from scoreboard.functions.dates import format_month, month_literal
from scoreboard.functions.scores import report_key, report_title
from scoreboard.operators.joins import semi_join
from scoreboard.operators.ranking import top_k
from scoreboard.plans.history import History
from scoreboard.plans.layers import with_growth
from scoreboard.sources.warehouse import LEADERBOARDS

DEFAULT_TOP_K = 10
# Default month for single-month queries.
EXAMPLE_MONTH = "2012-08"


def leaderboard_order(points_col: str = "points_m") -> list[Column]:
    """Return the leaderboard sort order: points descending, id ascending, nulls last in both."""
    return [F.desc_nulls_last(points_col), F.asc_nulls_last("constructor_id")]


def top_k_per_month(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` rows per month, with rank `pos` and month label `ym`."""
    return top_k(totals, ["m"], leaderboard_order(), k).withColumn(
        "ym", format_month(F.col("m"))
    )


def leaderboards(gold: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build all monthly leaderboards in a single pass over gold."""
    return top_k_per_month(gold, k).select(*LEADERBOARDS.columns)


def leaderboards_from_history(history: History, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build all monthly leaderboards without a gold table, joining names only to the top `k`."""
    # Compute growth before the top-k filter, which may drop the previous month's row.
    leaders = top_k_per_month(with_growth(history.totals), k)
    return history.named(leaders).select(*LEADERBOARDS.columns)


def filter_month(df: DataFrame, month: str) -> DataFrame:
    """Filter rows to a month given as `YYYY-MM`."""
    return df.filter(F.col("m") == month_literal(month))


def get_leaderboard(gold: DataFrame, month: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the leaderboard for one month, which is empty if the month has no results."""
    return leaderboards(filter_month(gold, month), k)


def number_months(df: DataFrame) -> DataFrame:
    """Number distinct months in order as `month_no`. Months are few, so a global window is safe."""
    month_no = F.row_number().over(Window.orderBy("m")).cast("bigint")
    return df.select("m").distinct().withColumn("month_no", month_no)


def build_month_index(df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build the month picker entries: each month in `df` in order, with the latest flagged."""
    month_label = format_month(F.col("m"))
    n_months = F.count("*").over(Window.partitionBy())
    return number_months(df).select(
        month_label.alias("ym"),
        F.col("month_no").alias("pos"),
        report_key(month_label, k).alias("report_key"),
        n_months.alias("n_months"),
        (F.col("month_no") == n_months).alias("is_latest"),
    )


def to_chart_bars(leaderboards_df: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Convert top-`k` leaderboards to horizontal bars, numbered bottom-up with the leader last."""
    n_bars = F.count("*").over(Window.partitionBy("ym"))
    return leaderboards_df.select(
        "ym",
        (n_bars - F.col("pos") + 1).alias("bar_pos"),
        "constructor_id",
        F.col("constructor_name").alias("bar_label"),
        F.col("points_m").alias("bar_value"),
        report_title(F.col("ym"), k).alias("title"),
        report_key(F.col("ym"), k).alias("report_key"),
    )


@query
def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars, title and report key for each month's top-ten chart."""
    history = History.load(spark, data_dir)
    return to_chart_bars(history.named(top_k_per_month(history.totals)))


@query
def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months that have a report, in order, with the latest flagged as the default."""
    history = History.load(spark, data_dir)
    return build_month_index(
        semi_join(history.dates, history.inputs.results, "race_id")
    )
