"""Test the segmentation queries against single-node reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, run_sql_to_pandas
from tillroll.plans import segmentation
from tillroll.plans.lines_sql import VALID_SALES
from tillroll.plans.retention_sql import RFM_PER_HALF
from tillroll.plans.segmentation_sql import CUSTOMER_RFM, CUSTOMER_RFM_CALENDAR
from tillroll.retail.customers import RFM, STANDARDIZED_RFM
from tillroll.retail.segment_names import classify_segment, name_segments
from tillroll.retail.segments import Segmentation

CENTROID_COLUMNS = [f"centre_{name}" for name in RFM]


def load_dated_customers(data_dir):
    customers = (
        run_sql_to_pandas(data_dir, CUSTOMER_RFM).dropna().set_index("customer_id")
    )
    customers[STANDARDIZED_RFM] = brute_force.standardize(
        customers[RFM].to_numpy(float)
    )
    return customers


def assert_near_optimal_clusters(members, cluster_ids):
    points = members[STANDARDIZED_RFM].to_numpy()
    centroids = members.groupby("cluster_id")[STANDARDIZED_RFM].mean()
    assert centroids.index.tolist() == cluster_ids
    nearest_cluster_ids = centroids.index[
        brute_force.pairwise_distances(points, centroids.to_numpy()).argmin(axis=1)
    ]
    assert np.mean(nearest_cluster_ids == members.cluster_id) >= 0.99
    wcss = np.sum((points - centroids.loc[members.cluster_id].to_numpy()) ** 2)
    assert wcss <= 1.1 * brute_force.best_wcss(points, len(cluster_ids))


def test_segmentation_job_is_consistent_with_segment_queries(spark, data, tmp_path):
    result = segmentation.customer_segmentation_job(spark, data, str(tmp_path))
    assert_matches_sql(result.drop("cluster_id"), data, CUSTOMER_RFM)
    assert result.where("(recency IS NULL) != (cluster_id IS NULL)").isEmpty()
    cluster_by_customer = dict(result.select("customer_id", "cluster_id").collect())
    members = load_dated_customers(data)
    members["cluster_id"] = [
        cluster_by_customer[customer_id] for customer_id in members.index
    ]
    assert_near_optimal_clusters(members, [0, 1, 2, 3])
    expected_counts = {
        "elbow_curve": 55,
        "silhouette_sweep": 35,
        "segment_centres": 4,
        "rfm_summary": 3,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts

    groups = members.groupby("cluster_id")
    expected_profiles = [
        (cluster_id, len(group), *group[RFM].mean().round(2))
        for cluster_id, group in groups
    ]
    assert_same_rows(segmentation.segment_profiles(spark, data), expected_profiles)

    axes = ["z_frequency", "z_monetary"]
    expected_points = members[[*axes, "cluster_id"]].join(
        groups[axes].transform("mean"), rsuffix="_mean"
    )
    assert_same_rows(
        segmentation.segment_scatter_points(spark, data), expected_points.itertuples()
    )

    lines = run_sql_to_pandas(data, VALID_SALES)
    lines["cluster_id"] = lines.customer_id.map(cluster_by_customer)
    expected = []
    for country, country_lines in lines.groupby("country"):
        for _, segment_lines in country_lines.groupby("cluster_id", dropna=False):
            revenue = segment_lines.revenue.sum()
            country_revenue = country_lines.revenue.sum()
            segment_stats = (
                cluster_by_customer[segment_lines.customer_id.iloc[0]],
                len(segment_lines),
                segment_lines.customer_id.nunique(),
            )
            expected.append(
                (
                    country,
                    *segment_stats,
                    revenue,
                    country_revenue,
                    100 * revenue / country_revenue,
                )
            )
    assert_same_rows(segmentation.segment_revenue_by_country(spark, data), expected)


def test_elbow_curve(spark, data):
    points = load_dated_customers(data)[STANDARDIZED_RFM].to_numpy()
    curve = segmentation.elbow_curve(spark, data).toPandas().sort_values("cluster_id")
    assert sorted(set(curve.k)) == list(range(1, 11))
    for k, fit in curve.groupby("k"):
        distances = brute_force.pairwise_distances(
            points, fit[CENTROID_COLUMNS].to_numpy()
        )
        labels = distances.argmin(axis=1)
        assert fit.cluster_id.tolist() == list(range(k))
        assert fit.customer_count.tolist() == np.bincount(labels).tolist()
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(k)]
        )
        assert np.linalg.norm(centroids - fit[CENTROID_COLUMNS], axis=1).max() <= 0.01
        np.testing.assert_allclose(fit.wcss, np.sum(distances.min(axis=1) ** 2))
        assert fit.wcss.max() <= 1.15 * brute_force.best_wcss(points, k)


def test_silhouette_sweep(spark, data):
    points = load_dated_customers(data)[STANDARDIZED_RFM].to_numpy()
    sweep = (
        segmentation.silhouette_sweep(spark, data).toPandas().sort_values("cluster_id")
    )
    assert sorted(set(sweep.k)) == list(range(2, 9))
    for _, fit in sweep.groupby("k"):
        labels = brute_force.pairwise_distances(
            points, fit[CENTROID_COLUMNS].to_numpy()
        ).argmin(axis=1)
        assert fit.customer_count.tolist() == np.bincount(labels).tolist()
        exact_score = brute_force.silhouette(points, labels).mean()
        np.testing.assert_allclose(fit.silhouette, exact_score, atol=0.008)


def test_silhouette_scores_for_rule_based_groups(spark, data):
    customers = load_dated_customers(data)
    group_names = np.char.add(
        np.where(customers.recency <= 180, "recent", "lapsed"),
        np.where(customers.frequency >= 10, "_frequent", "_occasional"),
    )
    exact_scores = brute_force.silhouette(
        customers[STANDARDIZED_RFM].to_numpy(), group_names
    )
    rows = segmentation.silhouette_scores(spark, data).collect()
    assert {row.group_name for row in rows} == {*group_names, "all"}
    for name, count, silhouette in rows:
        scores = exact_scores if name == "all" else exact_scores[group_names == name]
        assert (count, silhouette) == (
            len(scores),
            pytest.approx(scores.mean(), abs=0.008),
        )


def test_calendar_rfm_clusters_and_diagnostics(spark, data):
    result = segmentation.rfm_clusters_with_distance(spark, data)
    z_scores_sql = f"SELECT customer_id, {', '.join(STANDARDIZED_RFM)} FROM ({CUSTOMER_RFM_CALENDAR})"
    assert_matches_sql(result.drop("cluster_id", "distance"), data, z_scores_sql)
    customers = result.toPandas()
    assert (
        customers.cluster_id.isna() == customers[STANDARDIZED_RFM].isna().any(axis=1)
    ).all()
    members = customers.dropna().astype({"cluster_id": int})
    assert_near_optimal_clusters(members, [1, 2, 3, 4])
    groups = members.groupby("cluster_id")[STANDARDIZED_RFM]
    deviations = members[STANDARDIZED_RFM] - groups.transform("mean")
    np.testing.assert_allclose(
        members.distance, np.linalg.norm(deviations, axis=1), atol=1e-12
    )

    centroid_distances = brute_force.pairwise_distances(
        groups.mean().to_numpy(), groups.mean().to_numpy()
    )
    np.fill_diagonal(centroid_distances, np.inf)
    stddevs = [groups.std(), groups.var().mean(axis=1) ** 0.5]
    radius = members.groupby("cluster_id").distance.max()
    nearest_cluster_stats = [
        centroid_distances.argmin(axis=1) + 1,
        centroid_distances.min(axis=1),
    ]
    expected = np.column_stack(
        [
            radius.index,
            groups.size(),
            groups.mean(),
            *stddevs,
            radius,
            *nearest_cluster_stats,
        ]
    )
    diagnostics = (
        segmentation.cluster_diagnostics(spark, data)
        .toPandas()
        .sort_values("cluster_id")
    )
    np.testing.assert_allclose(diagnostics, expected, atol=1e-12)

    n = len(members)
    total_ss = (n - 1) * members[STANDARDIZED_RFM].var()
    within_ss = (deviations**2).sum()
    sums_of_squares = zip(
        [*RFM, "overall"], [*total_ss, total_ss.mean()], [*within_ss, within_ss.mean()]
    )
    expected_variance_explained = [
        (
            name,
            n,
            (sst / (n - 1)) ** 0.5,
            (ssw / (n - 4)) ** 0.5,
            1 - ssw / sst,
            (sst / ssw - 1) * (n - 4) / 3,
        )
        for name, sst, ssw in sums_of_squares
    ]
    assert_same_rows(
        segmentation.cluster_variance_explained(spark, data),
        expected_variance_explained,
    )


def test_segment_names_match_rfm_profiles(spark, data):
    segments = (
        segmentation.name_customer_segments(spark, data)
        .toPandas()
        .set_index("segment_name")
    )
    assert sorted(segments.cluster_id) == [0, 1, 2, 3]
    assert segments.suggested_action.notna().all()
    assert segments.avg_frequency.idxmax() == "VIP"
    assert segments.avg_recency.idxmax() == "at risk"
    active_segments = segments.drop("at risk")
    assert active_segments.avg_monetary.idxmax() == "VIP"
    assert active_segments.avg_recency.max() < segments.avg_recency[["at risk"]].min()


def test_classifies_typical_rfm_profiles(spark):
    profiles = [
        (-1.0, 3.0, 3.0, False, "VIP"),
        (2.0, -0.3, -0.2, True, "at risk"),
        (1.0, 3.0, 3.0, False, "at risk"),
        (-1.0, -0.6, -0.1, True, "new"),
        (-1.0, -0.01, -0.1, False, "occasional"),
        (0.1, -0.5, -0.5, True, "occasional"),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(profiles, ["r", "f", "m", "rare", "name"])
    segment_name = classify_segment(df.r, df.f, df.m, df.rare)
    assert_same_rows(df.withColumn("name", segment_name), profiles)


@pytest.mark.parametrize(("orders", "name"), [(1, "new"), (5, "occasional")])
def test_new_segment_requires_low_order_count(spark, orders, name):
    profiles = [(20, 40, 9000.0), (600, 2, 150.0), (5, orders, 60.0), (200, 3, 200.0)]
    rows = [(n, profiles[n % 4][0] + n % 5, *profiles[n % 4][1:]) for n in range(80)]
    rfm_df = spark.createDataFrame(rows, ["customer_id", *RFM])
    segments_df = name_segments(Segmentation(rfm_df)).select(
        "avg_frequency", "segment_name"
    )
    assert dict(segments_df.collect()) == {
        40: "VIP",
        2: "at risk",
        orders: name,
        3: "occasional",
    }


def test_segment_migration(spark, data, tmp_path):
    result = segmentation.segment_migration_job(spark, data, str(tmp_path))
    assert_matches_sql(result.drop("early_cluster", "late_cluster"), data, RFM_PER_HALF)
    migrations = result.toPandas()
    early, late = (
        migrations[[f"{period}_{name}" for name in [*RFM, "cluster"]]]
        .set_axis([*RFM, "cluster_id"], axis=1)
        .dropna(how="all")
        for period in ("early", "late")
    )
    for period_rfm in (early, late):
        period_rfm[STANDARDIZED_RFM] = (period_rfm[RFM] - early[RFM].mean()) / early[
            RFM
        ].std(ddof=0)
    assert_near_optimal_clusters(early, [0, 1, 2, 3])
    centroids = early.groupby("cluster_id")[STANDARDIZED_RFM].mean().to_numpy()
    nearest_cluster_ids = brute_force.pairwise_distances(
        late[STANDARDIZED_RFM].to_numpy(), centroids
    ).argmin(axis=1)
    assert late.cluster_id.tolist() == nearest_cluster_ids.tolist()
    migration_counts = Counter(
        map(tuple, result.select("early_cluster", "late_cluster").collect())
    )
    saved_counts_df = spark.read.parquet(f"{tmp_path}/move_counts")
    assert_same_rows(
        saved_counts_df,
        [(*cluster_pair, count) for cluster_pair, count in migration_counts.items()],
    )


def test_segment_count_is_configurable(spark, tiny_data):
    assert segmentation.segment_profiles(spark, tiny_data, k=8).count() == 8
    with pytest.raises(ValueError, match="from 2 to 8"):
        segmentation.segment_profiles(spark, tiny_data, k=9)
