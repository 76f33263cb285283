"""Logistic regression and k-means with Spark ML, handling empty, single-class and tiny inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    get,
    lit,
    log,
    stddev_pop,
    struct,
)

from martkit.operators.reuse import materialize
from martkit.operators.summaries import union_by_name

# Features are hashed into a fixed number of buckets, so unseen categories need no vocabulary.
NUM_HASH_FEATURES = 2**12
# Standard deviations, in log-odds, of the zero-mean priors on coefficients and group effects.
COEFFICIENT_PRIOR_STDDEV = 1.0
GROUP_EFFECT_PRIOR_STDDEV = 0.7

MAX_KMEANS_ATTEMPTS = 20


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model and its feature hasher."""

    hasher: FeatureHasher
    regression: LogisticRegressionModel

    def with_log_odds(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``log_odds``. Null features do not contribute to the score."""
        scored_df = self.regression.transform(self.hasher.transform(df))
        return scored_df.select(
            *df.columns, vector_to_array("margins")[1].alias("log_odds")
        )


def fit_logistic(
    df: DataFrame,
    label_col: str,
    weight_col: str,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> LogisticModel:
    """Fit a ridge logistic regression of a boolean label on categorical and numeric features.

    Identical samples are aggregated first, so each solver iteration reads only distinct samples.
    A pseudo-count of 0.5 is added per class, which keeps the fit finite when a class never occurs.
    """
    feature_cols = [*categorical_cols, *numeric_cols]
    weighted_df = df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).agg(F.sum(weight_col).cast("double").alias("weight"))
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    training_df = materialize(union_by_name([weighted_df, prior_df]))
    total_weight = training_df.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (COEFFICIENT_PRIOR_STDDEV**2 * total_weight),
        standardization=False,
        tol=1e-4,
        rawPredictionCol="margins",
    )
    return LogisticModel(hasher, regression.fit(hasher.transform(training_df)))


def estimate_group_effects(
    scored_df: DataFrame, key: str, label_col: str, weight_col: str
) -> DataFrame:
    """Estimate the per-key ``effect`` to add to the log-odds, shrunk towards 0 for small groups.

    The effect is the log of the ratio of observed to expected odds, both smoothed with a
    pseudo-count derived from ``GROUP_EFFECT_PRIOR_STDDEV``.
    """
    weight = col(weight_col)
    pseudo_count = 1 / GROUP_EFFECT_PRIOR_STDDEV**2
    observed = F.sum(weight * col(label_col).cast("int"))
    expected = F.sum(weight * probability(col("log_odds")))

    def smoothed_log_odds(positives: Column) -> Column:
        return log(
            (positives + pseudo_count) / (F.sum(weight) - positives + pseudo_count)
        )

    return scored_df.groupBy(key).agg(
        (smoothed_log_odds(observed) - smoothed_log_odds(expected)).alias("effect")
    )


def assign_segments(
    df: DataFrame, features: Sequence[Column], num_segments: int
) -> DataFrame:
    """Add ``segment`` by running k-means on the standardised features.

    Segments are numbered from 1, ordered by the first feature of their centroid. Identical points
    share a segment, and no segment is empty unless there are fewer distinct points than
    ``num_segments``. ``df`` is scanned several times.
    """
    scaled_df = df.withColumn("point", array(*_standardise_features(df, features)))
    feature_vector = array_to_vector("point").alias("features")
    points_df = materialize(scaled_df.groupBy("point").count()).select(
        feature_vector, "count"
    )
    num_clusters = min(num_segments, points_df.count())
    if num_clusters < 2:
        return df.withColumn("segment", lit(1))
    model = _fit_clusters(points_df, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    clustered_df = model.transform(scaled_df.select("*", feature_vector))
    return clustered_df.select(
        *df.columns, get(segment_ids, "prediction").alias("segment")
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. A constant feature becomes 0."""
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]


def _fit_clusters(points_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means on distinct weighted points, retrying with a new seed if a cluster is empty."""
    kmeans = KMeans(k=num_clusters, weightCol="count", maxIter=100, tol=0.005)
    for attempt in range(MAX_KMEANS_ATTEMPTS):
        init_mode = "random" if attempt else "k-means||"
        model = kmeans.setSeed(attempt).setInitMode(init_mode).fit(points_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in {MAX_KMEANS_ATTEMPTS} attempts"
    )
