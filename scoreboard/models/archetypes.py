"""Cluster constructors into archetypes by race count, scoring rate and win rate."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.analytics.races import with_win_flag
from scoreboard.catalog import query
from scoreboard.plans.history import History
from scoreboard.session import materialize
from scoreboard.sources import files
from scoreboard.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ARCHETYPE_CENTRES = "archetype_centres"

_FEATURES = ("log_races", "scoring_rate", "win_rate")
_MAX_UNEXPLAINED_VARIANCE_RATIO = 1 / 3
_MAX_STARTS = 5


def build_career_features(scored_entries: DataFrame, min_races: int = 10) -> DataFrame:
    """Compute race count, scoring rate and win rate for constructors with at least `min_races` races."""
    return (
        with_win_flag(scored_entries)
        .groupBy("constructor_id")
        .agg(
            F.count("*").alias("n_races"),
            F.expr("count_if(points > 0) / count(*) AS scoring_rate"),
            F.expr("count_if(won) / count(*) AS win_rate"),
        )
        .filter(F.col("n_races") >= min_races)
    )


def run_archetypes(careers: DataFrame, warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Assign each career an `archetype` by k-means on standardised features, and write the centres."""
    # K-means initialization samples by row position, so sort to make the cluster ids reproducible.
    features = materialize(
        careers.withColumn("log_races", F.log("n_races")).sortWithinPartitions(
            "constructor_id"
        )
    )
    standardised = _standardise_features(features)
    points = standardised.withColumn(
        "features", array_to_vector(F.array(*(f"z_{c}" for c in _FEATURES)))
    )
    if points.isEmpty():
        clustered = points.withColumn("archetype", F.lit(0))
    else:
        clustered = _fit_kmeans(points, k).transform(points)
    centre_columns = [
        "n_races",
        "scoring_rate",
        "win_rate",
        *(f"z_{feature}" for feature in _FEATURES),
    ]
    centres = clustered.groupBy("archetype").agg(
        F.count("*").alias("n_constructors"),
        *(F.avg(name).alias(name) for name in centre_columns),
    )
    files.write_parquet(centres, warehouse.path("models", ARCHETYPE_CENTRES))
    return clustered.select(*careers.columns, "archetype")


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, restarting with a new seed while the unexplained variance is too high."""
    total_variance = len(_FEATURES) * points.count()
    models = []
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=k, maxIter=60, tol=0.01, seed=seed, predictionCol="archetype")
        models.append(kmeans.fit(points))
        if (
            models[-1].summary.trainingCost
            <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance
        ):
            return models[-1]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    unexplained_pct = 100 * best_model.summary.trainingCost / total_variance
    log.warning(
        "%d archetypes fit loosely: %.0f%% of the variance is unexplained",
        k,
        unexplained_pct,
    )
    return best_model


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add each feature's z-score as `z_<feature>`. Constant features become 0."""
    moments = features.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c)) for c in _FEATURES)
    ).first()
    return features.withColumns(
        {
            f"z_{feature}": (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(_FEATURES, moments)
        }
    )


@query
def constructor_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster constructors into five archetypes by race count, scoring rate and win rate."""
    careers = build_career_features(History.load(spark, data_dir).scored_entries)
    return run_archetypes(careers, Warehouse.scratch(spark))
