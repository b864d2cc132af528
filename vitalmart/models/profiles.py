"""K-means clustering and principal component analysis of area health profiles."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from vitalmart.concurrency import run_concurrently
from vitalmart.functions.columns import sum_columns, all_not_null
from vitalmart.functions.stats import is_non_constant
from vitalmart.operators.series import filter_overall_percentages
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize_with_metric

PROFILE_TOPICS = ("Diabetes", "Cardiovascular Disease", "Obesity", "Smoking")

_AREAS_PER_TASK = 250_000


class Profiles(NamedTuple):
    """A materialized table of ``LocationID`` and standardized features, with its row count."""

    rows: DataFrame
    features: list[str]
    areas: int


def build_standardized_profiles(
    observations: DataFrame, topics: Sequence[str] = PROFILE_TOPICS
) -> Profiles:
    """Compute the z-score of each topic's mean percentage for areas that report all topics."""
    features = [f"Feature{index}" for index in range(len(topics))]
    means = [avg(when(col("Topic") == topic, col("DataValue"))) for topic in topics]
    topic_means = (
        filter_overall_percentages(observations, "LocationID")
        .filter(col("Topic").isin(*topics))
        .groupBy("LocationID")
        .agg(*[mean.alias(name) for name, mean in zip(features, means, strict=True)])
        .filter(all_not_null(*features))
    )
    feature_stats = [
        array(avg(name), when(is_non_constant(name), stddev_pop(name)))
        for name in features
    ]
    topic_means, (num_areas, *feature_stats) = materialize_with_metric(
        topic_means, struct(count("*"), *feature_stats)
    )
    z_scores = {
        name: _z_score(name, *stats)
        for name, stats in zip(features, feature_stats, strict=True)
    }
    return Profiles(topic_means.withColumns(z_scores), features, num_areas)


def cluster_profiles(
    profiles: Profiles, num_clusters: int = 4, num_inits: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster areas with k-means and compute each area's distance to its cluster centroid.

    The best of ``num_inits`` runs is kept. Rows are partitioned and sorted by ID and clusters are
    numbered by their sorted centers, so the result does not depend on the input partitioning.
    """
    df, features, num_areas = profiles
    if num_areas == 0:
        return df.selectExpr("LocationID", "0 AS ClusterNo", "0D AS Distance")
    vectors = df.withColumn("features", array_to_vector(array(*features)))
    training = vectors.repartition(math.ceil(num_areas / _AREAS_PER_TASK), "LocationID")
    training = training.sortWithinPartitions("LocationID").persist()
    try:
        # The default solver fails when there are fewer distinct profiles than clusters.
        make_estimator = partial(
            KMeans, k=num_clusters, maxIter=50, tol=1e-3, solver="row"
        )
        fit_tasks = [
            partial(make_estimator(seed=seed + i).fit, training)
            for i in range(num_inits)
        ]
        models = run_concurrently(df.sparkSession, fit_tasks)
    finally:
        training.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_areas, 9)
    )
    centers = sorted(center.tolist() for center in best_model.clusterCenters())

    distances = array(
        *[_euclidean_distance(features, map(lit, center)) for center in centers]
    )
    nearest = array_position("Distances", array_min("Distances")) - 1
    assigned = df.withColumn("Distances", distances).withColumn(
        "ClusterNo", nearest.cast("int")
    )
    centroids = assigned.groupBy("ClusterNo").agg(
        *[avg(f).alias(f"Mean{f}") for f in features]
    )
    centroid_distance = _euclidean_distance(
        features, [col(f"Mean{name}") for name in features]
    )
    return lookup(assigned, centroids, ["ClusterNo"]).select(
        "LocationID", "ClusterNo", centroid_distance.alias("Distance")
    )


def compute_principal_components(
    profiles: Profiles, num_components: int = 2
) -> DataFrame:
    """Score each area on the leading components, signed so the dominant loading is positive."""
    df, features, _ = profiles
    products = [avg(col(a) * col(b)) for a in features for b in features]
    covariance = np.array(df.agg(*products).first(), dtype=float).reshape(
        len(features), -1
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.nan_to_num(covariance))
    total_variance = float(eigenvalues.sum())

    def build_component(number: int) -> Column:
        loadings = eigenvectors[:, -number]
        loadings = loadings * np.sign(loadings[np.argmax(np.abs(loadings))])
        terms = [
            col(name) * w for name, w in zip(features, loadings.tolist(), strict=True)
        ]
        variance_ratio = (
            max(float(eigenvalues[-number]), 0.0) / total_variance
            if total_variance > 0
            else None
        )
        return struct(
            lit(number).alias("ComponentNo"),
            sum_columns(terms).alias("Score"),
            lit(variance_ratio).cast("double").alias("VarianceShare"),
        )

    return df.select(
        "LocationID", inline(array(*map(build_component, range(1, num_components + 1))))
    )


def _z_score(feature: str, mean: float | None, stddev: float | None) -> Column:
    # Means of equal values can differ by floating-point error, which must not be amplified.
    if stddev is None or not stddev > 1e-12 * abs(mean):
        return lit(0.0)
    return (col(feature) - mean) / stddev


def _euclidean_distance(features: Sequence[str], center: Sequence[Column]) -> Column:
    diffs = [
        col(name) - coordinate
        for name, coordinate in zip(features, center, strict=True)
    ]
    return sqrt(sum_columns([diff * diff for diff in diffs]))
