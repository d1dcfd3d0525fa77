"""The published k-means clustering of customers on calendar-day RFM, with diagnostics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cluster_stats import summarize_clusters, variance_explained
from tillroll.operators.kmeans import fit_kmeans
from tillroll.retail.customers import RFM, STANDARDIZED_RFM
from tillroll.retail.segments import SEED, SEGMENT_COUNT


class BatchClusters:
    """K-means clustering of the ``rfm_as_of`` output into up to ``k`` clusters, numbered from 1.

    Customers missing any of the three standardized features are not assigned to a cluster.
    """

    def __init__(
        self, rfm: DataFrame, k: int = SEGMENT_COUNT, max_iterations: int = 100
    ) -> None:
        self._points = rfm.select("customer_id", *STANDARDIZED_RFM)
        self.clustering = fit_kmeans(
            self._points, STANDARDIZED_RFM, k, SEED, max_iterations
        )

    def customers(self) -> DataFrame:
        """Return each customer's standardized features, cluster and distance to its centroid."""
        cluster = F.col("cluster")
        return self._points.withColumn("cluster", self.clustering.cluster()).select(
            *self._points.columns,
            (cluster + 1).alias("cluster_id"),
            self.clustering.distance_to_mean(cluster).alias("distance"),
        )

    def diagnostics(self) -> DataFrame:
        """Return each cluster's size, centroid, dispersion, radius and nearest cluster."""
        renames = {
            f"{stat}_z_{name}": f"{stat}_{name}"
            for stat in ("mean", "std")
            for name in RFM
        }
        return (
            summarize_clusters(self._points, self.clustering)
            .withColumns(
                {name: F.col(name) + 1 for name in ("cluster", "nearest_cluster")}
            )
            .withColumnsRenamed(
                {"cluster": "cluster_id", "point_count": "customer_count", **renames}
            )
        )

    def variance_explained(self) -> DataFrame:
        """Return the variance explained by the clusters per measure, with the pseudo-F score."""
        return (
            variance_explained(self._points, self.clustering)
            .replace(STANDARDIZED_RFM, RFM, "measure")
            .withColumnRenamed("point_count", "customer_count")
        )
