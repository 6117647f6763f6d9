"""Constructor-circuit affinity model.

A prediction starts from the constructor's mean points share and adds three adjustments:

    recency   weights recent seasons more heavily than earlier ones
    doubt     shrinks constructors with little history towards the mean across constructors
    lift      the dot product of the team's and the circuit's latent factors; circuits that suit
              the same teams get similar factors, so this generalizes to circuits where the team
              has never raced

The adjustment weights are fitted by first predicting each constructor's penultimate season, so an
adjustment with no predictive value in the data gets no weight. The factors are fitted twice: with
that season held out to learn the weights, and with it included for the final prediction.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.analytics.races import get_race_circuits, with_points_share
from scoreboard.catalog import query
from scoreboard.models.forecasts import PredictionResult, reported
from scoreboard.operators.factorization import factorize
from scoreboard.operators.joins import lookup
from scoreboard.plans.history import History
from scoreboard.session import materialize, materialize_parquet
from scoreboard.sources import files
from scoreboard.sources.inputs import InputTables
from scoreboard.sources.warehouse import Warehouse

_TEAM_CIRCUIT_KEY = ("constructor_id", "circuit_id")
_ADJUSTMENTS = ("recency", "doubt", "lift")
_HALF_LIFE_SEASONS = 3
# Pseudo-counts, in races, for shrinking a team's mean towards the overall mean and its factors
# towards zero.
_RECORD_SHRINKAGE = 2
_VECTOR_SHRINKAGE = 10
_VECTOR_L2_PENALTY = 0.005


def run_affinity(
    scored_entries: DataFrame, races: DataFrame, warehouse: Warehouse, sweeps: int = 6
) -> PredictionResult:
    """Predict each constructor's points share per circuit in its last season from earlier seasons."""
    circuit_entries = lookup(
        with_points_share(scored_entries), get_race_circuits(races), "race_id", "inner"
    )
    shares = materialize_parquet(
        circuit_entries.select(*_TEAM_CIRCUIT_KEY, F.year("m").alias("season"), "share")
    )
    last_seasons = shares.groupBy("constructor_id").agg(
        F.max("season").alias("last_season")
    )
    # The join output is skewed by constructor. Materializing it to Parquet rebalances the partitions.
    shares = materialize_parquet(
        lookup(shares, last_seasons, "constructor_id").selectExpr(
            *_TEAM_CIRCUIT_KEY, "share", "last_season - season AS age"
        )
    )

    recent_shares = shares.filter("age <= 1")
    features = recent_shares.groupBy(*_TEAM_CIRCUIT_KEY, "age").agg(
        F.avg("share").alias("actual_share")
    )
    history = _point_in_time_history(shares.withColumnRenamed("age", "race_age"))
    features = lookup(
        features,
        _compute_constructor_stats(history),
        ["constructor_id", "age"],
        "inner",
    )
    features = materialize(_with_circuit_lift(features, history, sweeps))

    weights = _fit_weights(features.filter("age = 1"))
    adjusted = sum(
        (F.col(name) * w for name, w in weights.items()), F.col("baseline_share")
    )
    predicted = F.least(F.greatest(adjusted, F.lit(0.0)), F.lit(1.0)).alias(
        "predicted_share"
    )
    predictions = files.write_parquet(
        features.filter("age = 0").select(
            *_TEAM_CIRCUIT_KEY, "actual_share", "baseline_share", predicted
        ),
        warehouse.path("predictions", "circuit_shares"),
    )
    metrics = predictions.selectExpr(
        "sqrt(avg(pow(predicted_share - actual_share, 2))) AS root_mean_squared_error",
        "sqrt(avg(pow(baseline_share - actual_share, 2))) AS baseline_root_mean_squared_error",
    )
    return reported("circuit affinity", predictions, metrics)


def _point_in_time_history(df: DataFrame) -> DataFrame:
    """Return the rows preceding each constructor's last (`age` 0) and penultimate (`age` 1) season."""
    return df.selectExpr("*", "explode(array(0, 1)) AS age").filter("race_age > age")


def _compute_constructor_stats(history: DataFrame) -> DataFrame:
    """Compute each constructor's mean share and its `recency` and `doubt` (shrinkage) adjustments."""
    stats = (
        history.withColumn(
            "weight", F.expr(f"pow(0.5, (race_age - age - 1) / {_HALF_LIFE_SEASONS})")
        )
        .groupBy("constructor_id", "age")
        .agg(
            F.expr("avg(share) AS baseline_share"),
            F.expr(
                "coalesce(try_divide(sum(weight * share), sum(weight)), avg(share)) AS recent"
            ),
            F.expr(
                f"{_RECORD_SHRINKAGE} / (sum(weight) + {_RECORD_SHRINKAGE}) AS unknown"
            ),
        )
    )
    stats = materialize(stats)
    overall_means = stats.groupBy("age").agg(F.avg("baseline_share").alias("typical"))
    return lookup(stats, overall_means, "age").selectExpr(
        "constructor_id",
        "age",
        "baseline_share",
        "recent - baseline_share AS recency",
        "unknown * (typical - recent) AS doubt",
    )


def _with_circuit_lift(
    features: DataFrame, history: DataFrame, sweeps: int
) -> DataFrame:
    """Add `lift`, a team's expected share at a circuit minus its mean share; 0 for unseen circuits."""
    team_key, circuit_key = ([key, "age"] for key in _TEAM_CIRCUIT_KEY)
    team_means = history.groupBy(*team_key).agg(F.avg("share").alias("usual"))
    # A season's mean is the same at both cutoffs, so aggregate it only once.
    by_season = history.filter("age = 0").groupBy(*_TEAM_CIRCUIT_KEY, "race_age")
    season_means = _point_in_time_history(by_season.agg(F.avg("share").alias("share")))
    residuals = lookup(season_means, team_means, team_key).selectExpr(
        *_TEAM_CIRCUIT_KEY, "age", "share - usual AS value"
    )
    factors = factorize(residuals, team_key, circuit_key, _VECTOR_L2_PENALTY, sweeps)

    columns = features.columns
    for name, key, vectors in zip(
        ("team", "circuit"), (team_key, circuit_key), factors
    ):
        shrunk_vectors = vectors.join(history.groupBy(*key).count(), key).selectExpr(
            *key,
            *(
                f"{axis} * count / (count + {_VECTOR_SHRINKAGE}) AS {name}_{axis}"
                for axis in "xy"
            ),
        )
        features = lookup(features, shrunk_vectors, key)
    return features.selectExpr(
        *columns, "nvl(team_x * circuit_x + team_y * circuit_y, 0) AS lift"
    )


def _fit_weights(features: DataFrame) -> dict[str, float]:
    """Fit least-squares adjustment weights, building the normal equations in a single aggregation."""
    terms = [*_ADJUSTMENTS, "(actual_share - baseline_share)"]
    products = [f"coalesce(sum({a} * {b}), 0)" for a in _ADJUSTMENTS for b in terms]
    sums = np.reshape(
        features.selectExpr(*products).first(), (len(_ADJUSTMENTS), len(terms))
    )
    weights, *_ = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-6)
    return dict(zip(_ADJUSTMENTS, weights.tolist()))


@query
def circuit_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's predicted and actual points share per circuit in its last season."""
    tables = InputTables(spark, data_dir)
    races = tables.raw("races", "race_id", "circuit_id")
    return run_affinity(
        History(tables).scored_entries, races, Warehouse.scratch(spark)
    ).rows
