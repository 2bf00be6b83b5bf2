"""Cluster sessions into weather regimes with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from lapledger.functions.columns import lookup
from lapledger.operators.weather import compute_session_means
from lapledger.session import map_concurrently
from lapledger.sources.scratch import materialize

FEATURES = (
    "track_temperature",
    "air_temperature",
    "humidity",
    "wind_speed",
    "rainfall",
)


def weather_regimes(
    weather: DataFrame, n_regimes: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Assign each session a ``regime``, numbered by ascending track temperature.

    Sessions are clustered on the means of five features, scaled to unit variance. Sessions with a
    missing feature are dropped. K-means can converge to a poor local optimum, so it runs with
    several seeds and the lowest-cost model is used. There are fewer than ``n_regimes`` regimes only
    when there are fewer distinct feature vectors.
    """
    sessions = materialize(compute_session_means(weather, FEATURES).dropna())
    output_cols = (
        "session_key",
        col("track_temperature").alias("avg_track_temperature"),
    )
    k = sessions.select(*FEATURES).distinct().limit(n_regimes).count()
    if k < 2:
        return sessions.select(*output_cols, lit(1).alias("regime"))

    features_df = sessions.withColumn("features", _standardize_features(sessions))
    # With skewed distances, each initialization step may find only one new centre, so run k steps.
    estimators = [
        KMeans(k=k, seed=seed, initSteps=k, maxIter=300, tol=1e-3)
        for seed in range(n_restarts)
    ]
    models = map_concurrently(
        weather.sparkSession, lambda kmeans: kmeans.fit(features_df), estimators
    )
    models.sort(key=lambda model: model.summary.trainingCost)
    best_model = next(
        (model for model in models if all(model.summary.clusterSizes)), models[0]
    )
    clustered = best_model.transform(features_df)
    mean_temps = dict(clustered.groupBy("prediction").avg("track_temperature").take(k))
    regime_ids = {
        cluster: rank
        for rank, cluster in enumerate(sorted(mean_temps, key=mean_temps.get), 1)
    }
    return clustered.select(
        *output_cols, lookup("prediction", regime_ids, 0).alias("regime")
    )


def _standardize_features(sessions: DataFrame) -> Column:
    """Return a vector of features scaled to mean 0 and variance 1. Constant features become 0."""
    agg_exprs = (struct(avg(c), stddev_pop(c), F.max(c) > F.min(c)) for c in FEATURES)
    stats = sessions.agg(*agg_exprs).first()
    z_scores = (
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    )
    return array_to_vector(array(*z_scores))
