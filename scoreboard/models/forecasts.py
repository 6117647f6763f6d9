"""Predict results from entry lists and the data available before each month.

Both models use the same features. A constructor's form is its time-decayed historical share of the
points, relative to an even split. Normalizing by the total form of a race's entrants gives its
expected share; recent races provide an estimate of the points available.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.analytics.trends import with_decayed_sums
from scoreboard.catalog import query
from scoreboard.functions.dates import month_literal
from scoreboard.operators.joins import lookup
from scoreboard.operators.quantiles import histogram
from scoreboard.plans.history import History
from scoreboard.plans.layers import constructor_month_window
from scoreboard.quality.profiles import Report, collect_report
from scoreboard.session import materialize
from scoreboard.sources import files
from scoreboard.sources.warehouse import MONTH_KEY, PAIR_KEY, Warehouse

log = logging.getLogger(__name__)

FIRST_TEST_MONTH = "2016-01"
_FORM_HALF_LIFE_MONTHS = 24
_SCALE_MONTHS = 3


@dataclass(frozen=True)
class PredictionResult:
    """A model's persisted predictions and evaluation metrics."""

    rows: DataFrame
    accuracy: Report


def build_entry_features(entries: DataFrame) -> DataFrame:
    """Add features to each entry, using only points from earlier months to avoid target leakage.

    Include entries with null points: whether points will be valid is unknown at prediction time.
    """
    entries = materialize(entries.select(*PAIR_KEY, "m", "points"))
    races = entries.groupBy("race_id", "m").agg(
        F.sum("points").alias("awarded"), F.avg("points").alias("even_points")
    )
    features = lookup(
        entries,
        _compute_prior_form(lookup(entries, races.drop("m"), "race_id")),
        MONTH_KEY,
    )
    features = materialize(lookup(features, _compute_prior_scale(races), "m"))
    race_features = features.groupBy("race_id").agg(
        F.count("*").alias("field_size"),
        F.sum("form").alias("field_form"),
        F.avg("scoring_odds").alias("field_scoring_odds"),
    )
    return lookup(features, race_features, "race_id")


def _compute_prior_form(entries: DataFrame) -> DataFrame:
    """Compute `form` and `scoring_odds` per constructor and month from the preceding months."""
    agg_exprs = {
        "relative": "sum(try_divide(points, even_points))",
        "n_relative": "count(try_divide(points, even_points))",
        "n_scored": "count_if(points > 0)",
        "n_blank": "count_if(points = 0)",
    }
    monthly = entries.groupBy(*MONTH_KEY).agg(
        *(F.expr(sql).alias(n) for n, sql in agg_exprs.items())
    )
    decayed = with_decayed_sums(
        monthly, _FORM_HALF_LIFE_MONTHS, **{n: F.col(n) for n in agg_exprs}
    )
    lagged = decayed.withColumns(
        {n: F.zeroifnull(F.lag(n).over(constructor_month_window())) for n in agg_exprs}
    )
    # Smooth with a prior of half a race at average form to handle constructors with no history.
    return lagged.selectExpr(
        *MONTH_KEY,
        "(relative + 0.5) / (n_relative + 0.5) AS form",
        "ln((n_scored + 0.5) / (n_blank + 0.5)) AS scoring_odds",
    )


def _compute_prior_scale(races: DataFrame) -> DataFrame:
    """Compute typical points per race and per entry over the preceding months with races.

    Uses geometric means to limit the effect of outliers. Returns one row per month.
    """
    trailing_window = Window.orderBy("m").rowsBetween(-_SCALE_MONTHS, -1)
    monthly = races.groupBy("m").agg(
        F.expr("sum(ln(awarded)) AS race_points"),
        F.expr("sum(ln(even_points)) AS entry_points"),
        F.expr("count_if(awarded > 0) AS n_races"),
    )

    def geometric_mean(log_sum_col: str) -> Column:
        log_mean = F.try_divide(
            F.sum(log_sum_col).over(trailing_window),
            F.sum("n_races").over(trailing_window),
        )
        return F.zeroifnull(F.exp(log_mean)).alias(log_sum_col)

    return monthly.select(
        "m", geometric_mean("race_points"), geometric_mean("entry_points")
    )


def run_forecast(
    entries: DataFrame, warehouse: Warehouse, first_month: str = FIRST_TEST_MONTH
) -> PredictionResult:
    """Train on monthly totals before `first_month` and forecast totals from that month onward."""
    feature_exprs = {
        "by_field": "race_points * form / field_form",
        "by_form": "entry_points * form",
        "by_entries": "race_points / field_size",
    }
    previous_total = F.last("points_m", ignorenulls=True).over(
        constructor_month_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly = (
        build_entry_features(entries)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("points").alias("points_m"),
            # Totals over more races have higher variance; downweight them so that the most
            # active team does not dominate the fit.
            F.expr("1 / count(*) AS weight"),
            *(F.expr(f"sum({sql}) AS {name}") for name, sql in feature_exprs.items()),
        )
        .withColumn("naive_points", F.zeroifnull(previous_total))
        .filter("points_m IS NOT NULL")
    )
    # Omit the intercept so the model generalizes across points scales.
    estimator = LinearRegression(
        labelCol="points_m",
        weightCol="weight",
        fitIntercept=False,
        solver="normal",
        regParam=1e-6,
    )
    predictions = _fit_and_predict(
        monthly,
        list(feature_exprs),
        estimator,
        warehouse.path("models", "monthly_points"),
        first_month,
        estimate=F.greatest(F.col("prediction"), F.lit(0.0)),
        untrained=F.col("by_field"),
    )
    output_df = files.write_parquet(
        predictions.selectExpr(
            *MONTH_KEY, "points_m", "naive_points", "estimate AS predicted_points"
        ),
        warehouse.path("predictions", "monthly_points"),
    )
    metrics = output_df.selectExpr(
        "avg(abs(predicted_points - points_m)) AS mean_absolute_error",
        "avg(abs(naive_points - points_m)) AS naive_mean_absolute_error",
    )
    return reported("monthly points", output_df, metrics)


def run_scoring_model(
    entries: DataFrame, warehouse: Warehouse, first_month: str = FIRST_TEST_MONTH
) -> PredictionResult:
    """Train on races before `first_month` and predict scoring probabilities from then onward."""
    examples = (
        build_entry_features(entries)
        .filter("points IS NOT NULL")
        .selectExpr(
            *PAIR_KEY,
            "m",
            "CAST(points > 0 AS double) AS label",
            "ln(form / field_form) AS log_share",
            "ln(field_size) AS log_field_size",
            "scoring_odds",
            "field_scoring_odds",
        )
    )
    predictions = _fit_and_predict(
        examples,
        ["log_share", "log_field_size", "scoring_odds", "field_scoring_odds"],
        GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-3),
        warehouse.path("models", "scoring"),
        first_month,
        estimate=F.col("prediction"),
        untrained=F.expr("1 / (1 + exp(-scoring_odds))"),
    )
    output_df = files.write_parquet(
        predictions.selectExpr(
            *PAIR_KEY, "m", "label = 1 AS scored", "estimate AS probability"
        ),
        warehouse.path("predictions", "scoring"),
    )
    return reported(
        "scoring", output_df, area_under_curve(output_df, "probability", "scored")
    )


def area_under_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Compute the exact ROC AUC from the average ranks of positive examples; ties count as half."""
    score_counts = histogram(
        df, [], score_col, F.count_if(label_col).cast("double").alias("hits")
    )
    return score_counts.selectExpr(
        """try_divide(sum(hits * (n_below + n_equal / 2)) - pow(sum(hits), 2) / 2,
                      sum(hits) * sum(n_equal - hits)) AS area_under_curve"""
    )


def reported(
    model_name: str, predictions: DataFrame, metrics: DataFrame
) -> PredictionResult:
    """Collect and log the single-row `metrics`, and return them with the predictions."""
    result = PredictionResult(predictions, collect_report(metrics))
    log.info("%s model: %s", model_name, result.accuracy)
    return result


def _fit_and_predict(
    examples: DataFrame,
    feature_cols: list[str],
    estimator: Estimator,
    model_path: str,
    first_month: str,
    *,
    estimate: Column,
    untrained: Column,
) -> DataFrame:
    """Fit, save and reload a model, then add its `estimate` to examples from `first_month` onward.

    Falls back to `untrained` if the training set is empty or its label is constant.
    """
    examples = materialize(examples).withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    is_test = F.col("m") >= month_literal(first_month)
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)
    label_col = estimator.getLabelCol()
    if not train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
        log.warning(
            "nothing to learn from before %s; predicting from form alone", first_month
        )
        return test_df.withColumn("estimate", untrained)
    model = estimator.fit(train_df)
    model.write().overwrite().save(model_path)
    return (
        type(model).load(model_path).transform(test_df).withColumn("estimate", estimate)
    )


@query
def forecast_monthly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals from 2016 onward with their forecast and a naive no-change baseline."""
    return run_forecast(
        History.load(spark, data_dir).entries, Warehouse.scratch(spark)
    ).rows


@query
def scoring_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the constructor scores, for each result from 2016 onward."""
    return run_scoring_model(
        History.load(spark, data_dir).entries, Warehouse.scratch(spark)
    ).rows
