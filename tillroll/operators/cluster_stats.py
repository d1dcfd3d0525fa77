"""Compactness and separation metrics for fitted clusters."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns, square
from tillroll.operators.kmeans import Clustering
from tillroll.operators.results import divide_or_nan, create_local_table

OVERALL = "overall"


def summarize_clusters(points_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each cluster's size, per-column ``mean_`` and ``std_``, radius and nearest cluster."""
    columns = clustering.columns
    cluster = F.col("cluster")
    assigned_df = points_df.dropna(subset=columns).withColumn(
        "cluster", clustering.cluster()
    )
    stats_df = assigned_df.groupBy("cluster").agg(
        F.count("*").alias("point_count"),
        *[F.avg(name).alias(f"mean_{name}") for name in columns],
        *[F.stddev_samp(name).alias(f"std_{name}") for name in columns],
        F.sqrt(sum_columns(F.var_samp(name) for name in columns) / len(columns)).alias(
            "rms_std"
        ),
        F.max(clustering.distance_to_mean(cluster)).alias("radius"),
    )
    neighbours_df = create_local_table(
        points_df.sparkSession,
        _nearest_neighbours(clustering.means),
        "cluster int, nearest_cluster int, nearest_distance double",
    )
    return stats_df.join(F.broadcast(neighbours_df), "cluster", "left")


def variance_explained(points_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Return total and within-cluster std dev, R-squared and pseudo-F, per column and overall."""
    columns, k = clustering.columns, clustering.k
    assigned_df = points_df.dropna(subset=columns).withColumn(
        "cluster", clustering.cluster()
    )
    residuals = [
        F.col(name) - clustering.mean_of(F.col("cluster"), name) for name in columns
    ]
    n, total_ss_by_col, within_ss_by_col = assigned_df.agg(
        F.count("*"),
        F.array(*[F.zeroifnull(F.var_pop(name) * F.count("*")) for name in columns]),
        F.array(*[F.zeroifnull(F.sum(square(residual))) for residual in residuals]),
    ).first()
    sums_of_squares = [
        *zip(columns, total_ss_by_col, within_ss_by_col),
        (OVERALL, np.mean(total_ss_by_col), np.mean(within_ss_by_col)),
    ]

    rows = []
    for name, total_ss, within_ss in sums_of_squares:
        # Identical points can differ from their computed mean due to floating-point error.
        within_ss = 0.0 if within_ss < 1e-20 * total_ss else min(within_ss, total_ss)
        rows.append(
            {
                "measure": name,
                "point_count": n,
                "total_std": math.sqrt(divide_or_nan(total_ss, max(n - 1, 0))),
                "within_std": math.sqrt(divide_or_nan(within_ss, n - k)),
                "r_squared": 1 - divide_or_nan(within_ss, total_ss),
                "pseudo_f": divide_or_nan(
                    divide_or_nan(total_ss - within_ss, k - 1),
                    divide_or_nan(within_ss, n - k),
                ),
            }
        )
    return create_local_table(
        points_df.sparkSession,
        rows,
        "measure string, point_count bigint, total_std double, within_std double, "
        "r_squared double, pseudo_f double",
    )


def _nearest_neighbours(centroids: np.ndarray) -> list[dict]:
    if len(centroids) < 2:
        return []
    distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)
    np.fill_diagonal(distances, np.inf)
    return [
        {
            "cluster": cluster,
            "nearest_cluster": row.argmin(),
            "nearest_distance": row.min(),
        }
        for cluster, row in enumerate(distances)
    ]
