"""Tests for k-means and silhouette scores on synthetic points."""

import logging

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tillroll.operators import kmeans
from tillroll.operators.kmeans import fit_kmeans, fit_kmeans_sweep
from tillroll.operators.silhouette import TOLERANCE, overall, compute_silhouettes
from tillroll.workspace import pin

FEATURE_COLUMNS = ["x", "y", "z"]


def create_points_df(spark, points, labels=None):
    labels = np.zeros(len(points), int) if labels is None else labels
    columns = dict(zip(FEATURE_COLUMNS, np.asarray(points, float).T)) | {
        "label": labels.astype(np.int32)
    }
    return pin(spark.createDataFrame(pa.table(columns)))


def generate_skewed_points(num_points):
    rng = np.random.default_rng(3)
    orders = rng.geometric(0.3, num_points)
    spend = orders * rng.lognormal(3, 1, num_points)
    return brute_force.standardize(
        np.column_stack([rng.uniform(0, 700, num_points), orders, spend])
    )


def test_recovers_well_separated_clusters(spark):
    labels = np.arange(400) % 4
    true_centroids = np.array([[0, 0, 0], [3, 0, 1], [0, 3, 2], [3, 3, 3]])
    points = true_centroids[labels] + np.random.default_rng(0).normal(0, 0.1, (400, 3))
    df = create_points_df(spark, points, labels)
    assert df.filter(
        fit_kmeans(df, FEATURE_COLUMNS, 4, seed=42).cluster() != F.col("label")
    ).isEmpty()


def test_clusters_are_independent_of_partitioning_and_k_sweep(spark):
    df = create_points_df(spark, generate_skewed_points(3000))
    single_model = fit_kmeans(df.coalesce(1), FEATURE_COLUMNS, 5, seed=42)
    sweep_model = fit_kmeans_sweep(
        df.repartition(7), FEATURE_COLUMNS, [2, 5, 9], seed=42
    )[5]
    np.testing.assert_allclose(sweep_model.centres, single_model.centres, rtol=1e-9)
    assert sweep_model.sizes.tolist() == single_model.sizes.tolist()


def test_fit_converges_on_all_points_with_near_optimal_wcss(spark):
    points = generate_skewed_points(3000)
    model = fit_kmeans(create_points_df(spark, points), FEATURE_COLUMNS, 6, seed=42)
    assert model.has_settled()
    assert model.sizes.sum() == len(points)
    assert model.wcss <= 1.2 * brute_force.best_wcss(points, 6)


def test_non_convergence_raises_unless_stop_after_is_set(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    df = create_points_df(spark, generate_skewed_points(3000))
    with pytest.raises(RuntimeError, match="not settled"):
        fit_kmeans(df, FEATURE_COLUMNS, 6, seed=42)
    assert not fit_kmeans(df, FEATURE_COLUMNS, 6, seed=42, stop_after=1).has_settled()


def test_separates_nearly_identical_points_despite_outlier(spark):
    points = np.array([[0, 0, step * 1e-7] for step in range(3)] * 5 + [[9, 9, 9]])
    assert fit_kmeans(
        create_points_df(spark, points), FEATURE_COLUMNS, 4, seed=42
    ).sizes.tolist() == [5, 5, 5, 1]


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    model = fit_kmeans(
        create_points_df(spark, [[0.1, 0.2, 0.3], [1, 1, 1]] * 7),
        FEATURE_COLUMNS,
        4,
        seed=42,
    )
    assert (model.sizes.tolist(), model.wcss) == ([7, 7], 0)


def test_relocates_centroid_of_empty_cluster(spark, monkeypatch):
    initial_centroids = np.array([[0.0, 0, 0], [1000, 1000, 1000]])
    monkeypatch.setattr(kmeans, "starting_centres", lambda *_: {2: initial_centroids})
    assert fit_kmeans(
        create_points_df(spark, generate_skewed_points(20)), FEATURE_COLUMNS, 2, seed=42
    ).sizes.all()


@pytest.mark.parametrize("tolerance", [0.05, 0.00001])
def test_exact_silhouette_is_within_reported_error_bound(spark, tolerance):
    points = np.vstack(
        [generate_skewed_points(1500) / 10, [[30, 30, 30]], [[0, 0, 0]] * 700]
    )
    labels = np.where(
        points[:, 0] > 20, 7, (points[:, 0] > 0) + 2 * (points[:, 1] > 0.05)
    )
    exact_scores = brute_force.silhouette(points, labels)
    [cluster_scores] = compute_silhouettes(
        create_points_df(spark, points, labels),
        FEATURE_COLUMNS,
        [F.col("label")],
        tolerance,
    )
    assert cluster_scores[7].value == 0
    masks_and_scores = [
        (labels == label, score) for label, score in cluster_scores.items()
    ]
    for mask, score in [(labels >= 0, overall(cluster_scores)), *masks_and_scores]:
        assert score.point_count == mask.sum()
        assert abs(score.value - exact_scores[mask].mean()) <= score.error_bound + 1e-12
        assert score.error_bound <= tolerance


def test_silhouette_matches_brute_force_on_heavy_tailed_data(spark):
    points = brute_force.standardize(np.random.default_rng(1).pareto(0.7, (2500, 3)))
    labels = np.digitize(points[:, 2], np.quantile(points[:, 2], [0.5, 0.9, 0.998]))
    exact_scores = brute_force.silhouette(points, labels)
    [cluster_scores] = compute_silhouettes(
        create_points_df(spark, points, labels), FEATURE_COLUMNS, [F.col("label")]
    )
    expected = {label: exact_scores[labels == label].mean() for label in range(4)}
    assert {
        label: score.value for label, score in cluster_scores.items()
    } == pytest.approx(expected, abs=0.008)


def test_cell_count_depends_on_tolerance_not_point_count(spark, caplog):
    caplog.set_level(logging.DEBUG, "tillroll.operators.silhouette")

    def count_cells(num_points, tolerance):
        points = generate_skewed_points(num_points)
        labels = (points[:, 0] > 0) + 2 * (points[:, 2] > 1)
        compute_silhouettes(
            create_points_df(spark, points, labels),
            FEATURE_COLUMNS,
            [F.col("label")],
            tolerance,
        )
        return caplog.records[-1].args[0]

    baseline = count_cells(20_000, TOLERANCE)
    assert (
        count_cells(200_000, TOLERANCE)
        < 1.5 * baseline
        < count_cells(20_000, TOLERANCE / 8)
    )


def test_silhouette_handles_single_cluster_and_identical_points(spark):
    df = create_points_df(spark, [[0.1, 0.2, 0.3]] * 9, np.arange(9) % 2)
    single_cluster, identical_clusters = compute_silhouettes(
        df, FEATURE_COLUMNS, [F.lit(0), F.col("label")]
    )
    assert (
        overall(single_cluster).point_count,
        overall(single_cluster).value,
        single_cluster[0].value,
    ) == (9, None, None)
    assert overall(identical_clusters).value == 0
