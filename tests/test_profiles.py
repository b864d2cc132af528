"""Tests for health profile nearest neighbors, clustering and PCA against brute-force NumPy."""

import numpy as np
import pandas as pd

from tests.compare import (
    assert_rows_equal,
    assert_rows_approx_equal,
    to_pandas,
    parametrize_query,
    run_sql_to_pandas,
)
from tests.rows import make_df, observations
from vitalmart.models import profiles
from vitalmart.operators.nearest import find_nearest_areas
from vitalmart.sources import tables as input_tables

TOPIC_MEANS_SQL = f"""
SELECT LocationID, Topic, avg(DataValue) AS Mean
FROM observations
WHERE StratificationCategory1 = 'Overall' AND DataValueUnit = '%' AND LocationID IS NOT NULL
    AND Topic IN {profiles.PROFILE_TOPICS}
GROUP BY ALL
"""


def reference_z_scores(data_dir) -> pd.DataFrame:
    means = (
        run_sql_to_pandas(TOPIC_MEANS_SQL, data_dir)
        .set_index(["LocationID", "Topic"])
        .Mean
    )
    means = means.unstack().dropna()
    return (means - means.mean()) / means.std(ddof=0)


def make_profiles(spark, *area_values):
    rows = [
        {"LocationID": area, "Topic": topic, "DataValue": value}
        for area, values in enumerate(area_values)
        for topic, value in zip(profiles.PROFILE_TOPICS, values)
    ]
    return profiles.build_standardized_profiles(observations(spark, *rows))


def five_nearest_neighbors(ids, points):
    for area, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        neighbors = sorted(
            (distance, peer) for distance, peer in zip(distances, ids) if peer != area
        )
        for rank, (distance, peer) in enumerate(neighbors[:5], start=1):
            yield area, rank, peer, distance


@parametrize_query("peer_locations", "medium", "awkward")
def test_peers_match_brute_force_nearest_neighbors(result, data, tables):
    z_scores = reference_z_scores(data[tables])
    expected = five_nearest_neighbors(z_scores.index, z_scores.to_numpy())
    assert_rows_approx_equal(result, expected)


def test_nearest_neighbors_are_exact_across_cells_with_duplicates_ties_and_outliers(
    spark,
):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(250, 3))
    grid_points = rng.integers(0, 4, size=(150, 3))
    points = np.vstack([gaussian_points, grid_points, np.ones((200, 3)), [[1e6, 0, 0]]])
    ids = rng.permutation(len(points)).tolist()
    df = make_df(
        spark, "LocationID bigint, A double, B double, C double", zip(ids, *points.T)
    )
    actual = find_nearest_areas(df, ["A", "B", "C"], cell_size=8)
    assert_rows_approx_equal(actual, five_nearest_neighbors(ids, points))


def test_identical_profiles_are_mutual_neighbors_in_one_zero_variance_cluster(spark):
    identical = make_profiles(spark, *[[0.1, 0.2, 0.3, 0.7]] * 3, [1.0, 2.0, 3.0, None])
    peers = [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert_rows_equal(
        find_nearest_areas(identical.rows, identical.features),
        [(*peer, 0.0) for peer in peers],
    )
    assert_rows_equal(
        profiles.cluster_profiles(identical), [(area, 0, 0.0) for area in range(3)]
    )
    components = [
        (area, component, 0.0, None) for area in range(3) for component in (1, 2)
    ]
    assert_rows_equal(profiles.compute_principal_components(identical), components)


@parametrize_query("location_profile_clusters", "medium", "awkward")
def test_clusters_are_compact(result, data, tables):
    z_scores = reference_z_scores(data[tables])
    actual = to_pandas(result).set_index("LocationID").sort_index()
    assert actual.index.equals(z_scores.index)
    assert set(actual.ClusterNo) == {0, 1, 2, 3}

    centroids = z_scores.groupby(actual.ClusterNo).mean().to_numpy()
    distances = np.linalg.norm(z_scores.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.ClusterNo]
    np.testing.assert_allclose(actual.Distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == actual.ClusterNo).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (z_scores.to_numpy() ** 2).sum()


@parametrize_query("location_profile_clusters", "awkward")
def test_clusters_do_not_depend_on_partitioning(spark, result, data, tables):
    repartitioned_df = input_tables.observations(spark, data[tables]).repartition(
        5, "DataValue"
    )
    actual = profiles.cluster_profiles(
        profiles.build_standardized_profiles(repartitioned_df)
    )
    assert_rows_approx_equal(actual, to_pandas(result).itertuples(index=False))


@parametrize_query("profile_principal_components", "medium", "awkward")
def test_principal_components_match_svd(result, data, tables):
    z_scores = reference_z_scores(data[tables])
    _, singular_values, components = np.linalg.svd(
        z_scores.to_numpy(), full_matrices=False
    )
    expected = []
    for index, loadings in enumerate(components[:2]):
        signed_loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        variance_ratio = singular_values[index] ** 2 / (singular_values**2).sum()
        expected += [
            (area, index + 1, score, variance_ratio)
            for area, score in (z_scores @ signed_loadings).items()
        ]
    assert_rows_approx_equal(result, expected, 1e-7)
