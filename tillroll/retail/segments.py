"""Customer segmentation with k-means on standardized RFM, plus model selection and profiling."""

from collections.abc import Container, Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import indicator, round_half_even
from tillroll.operators.kmeans import Clustering, fit_kmeans_sweep
from tillroll.operators.results import create_local_table
from tillroll.operators.scaling import standardize
from tillroll.operators.silhouette import overall, compute_silhouettes
from tillroll.retail.customers import RFM, STANDARDIZED_RFM

SEED = 42
SEGMENT_COUNT = 4
SEGMENT_COUNTS = range(2, 9)
ELBOW_COUNTS = range(1, 11)


def standardize_rfm(rfm_df: DataFrame) -> DataFrame:
    """Drop customers with a null recency and add population z-scores of the RFM features."""
    return standardize(rfm_df.filter(F.col("recency").isNotNull()), RFM)


class Segmentation:
    """Cluster the customers in ``rfm_df`` into ``k`` segments, also fitting any ``other_counts``.

    All models are fitted in one sweep. The ``k`` segments do not depend on ``other_counts``.
    """

    def __init__(
        self,
        rfm_df: DataFrame,
        k: int = SEGMENT_COUNT,
        other_counts: Iterable[int] = (),
        seed: int = SEED,
    ) -> None:
        if k not in SEGMENT_COUNTS:
            raise ValueError(
                f"k must be from {SEGMENT_COUNTS[0]} to {SEGMENT_COUNTS[-1]}."
            )
        self._spark = rfm_df.sparkSession
        self._undated = rfm_df.filter(F.col("recency").isNull())
        self._points = standardize_rfm(rfm_df)
        self._fits = fit_kmeans_sweep(
            self._points, STANDARDIZED_RFM, {k, *other_counts}, seed
        )
        self.clustering = self._fits[k]
        self._members = self._points.withColumn("cluster_id", self.clustering.cluster())

    def customers(self) -> DataFrame:
        """Return each customer's unscaled RFM and ``cluster_id`` (null if recency is null)."""
        clustered_df = self._members.select("customer_id", *RFM, "cluster_id")
        return clustered_df.unionByName(self._undated, allowMissingColumns=True)

    def profiles(self) -> DataFrame:
        """Return each segment's size and mean unscaled RFM values, rounded to two decimals."""
        return self._members.groupBy("cluster_id").agg(
            F.count("*").alias("customer_count"),
            *[round_half_even(F.avg(name)).alias(f"avg_{name}") for name in RFM],
        )

    @cached_property
    def orders_rarely(self) -> list[bool]:
        """Whether each segment's mean frequency is at or below the median customer frequency.

        True if more than half of the customers order at least as often as the segment mean. This
        is robust to a few very large accounts, even though such outliers compress the z-scores.
        """
        means = self.clustering.means[:, RFM.index("frequency")].tolist()
        shares = [
            F.avg(indicator(F.col("z_frequency") >= mean - 1e-12)) for mean in means
        ]
        return (
            [share > 0.5 for share in self._points.agg(*shares).first()]
            if means
            else []
        )

    def scatter_points(self) -> DataFrame:
        """Return each clustered customer's frequency and monetary z-scores and segment means."""
        cluster_mean = self.clustering.mean_of
        return self._members.select(
            "customer_id",
            "z_frequency",
            "z_monetary",
            "cluster_id",
            cluster_mean(F.col("cluster_id"), "z_frequency").alias("centre_frequency"),
            cluster_mean(F.col("cluster_id"), "z_monetary").alias("centre_monetary"),
        )

    def centres(self) -> DataFrame:
        """Return the standardized centroid and size of each segment."""
        centroids_df = self._centre_table(
            [(self.clustering, self.clustering.wcss)], "wcss"
        )
        return centroids_df.drop("k", "wcss")

    def elbow(self) -> DataFrame:
        """Return the centroids and within-cluster sum of squares for each fitted k."""
        return self._centre_table(
            [(model, model.wcss) for model in self._complete(self._fits)], "wcss"
        )

    def silhouette_sweep(self) -> DataFrame:
        """Return the centroids and mean silhouette score for each fitted k from 2 to 8."""
        models = self._complete(SEGMENT_COUNTS)
        scores = compute_silhouettes(
            self._points, STANDARDIZED_RFM, [model.cluster() for model in models]
        )
        mean_scores = [overall(cluster_scores).value for cluster_scores in scores]
        return self._centre_table(zip(models, mean_scores), "silhouette")

    def revenue_by_country(self, valid_sales_df: DataFrame) -> DataFrame:
        """Aggregate line count, customer count and revenue by country and segment.

        Lines are pre-aggregated by customer and country before joining to the segments, so
        large accounts do not skew the join.
        """
        purchases_df = (
            valid_sales_df.filter(F.col("country").isNotNull())
            .groupBy("customer_id", "country")
            .agg(F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
        )
        segments_df = self._members.select("customer_id", "cluster_id")
        totals_df = (
            purchases_df.join(segments_df, "customer_id", "left")
            .groupBy("country", "cluster_id")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.count("*").alias("customer_count"),
                F.sum("revenue").alias("total_revenue"),
            )
        )
        country_revenue = F.sum("total_revenue").over(Window.partitionBy("country"))
        return totals_df.withColumn("country_revenue", country_revenue).withColumn(
            "share_percent", 100 * F.col("total_revenue") / F.col("country_revenue")
        )

    def _complete(self, k_values: Container[int]) -> list[Clustering]:
        """Return the models for ``k_values`` that had enough distinct points to form k clusters."""
        return [
            model
            for k, model in sorted(self._fits.items())
            if k in k_values and model.k == k
        ]

    def _centre_table(
        self, scored_models: Iterable[tuple[Clustering, float]], score_col: str
    ) -> DataFrame:
        rows = [
            {
                "k": model.k,
                "cluster_id": cluster_id,
                "customer_count": size,
                score_col: score,
            }
            | {f"centre_{name}": coordinate for name, coordinate in zip(RFM, centroid)}
            for model, score in scored_models
            for cluster_id, (centroid, size) in enumerate(
                zip(model.centres, model.sizes)
            )
        ]
        centroid_ddl = ", ".join(f"centre_{name} double" for name in RFM)
        ddl = f"k int, cluster_id int, {centroid_ddl}, customer_count bigint, {score_col} double"
        return create_local_table(self._spark, rows, ddl)


def activity_groups(
    recent_days: int = 180, frequent_orders: int = 10
) -> dict[str, Column]:
    """Return rule-based group conditions by name, as a baseline for the fitted segments."""
    is_recent = F.col("recency") <= recent_days
    is_frequent = F.col("frequency") >= frequent_orders
    return {
        "recent_frequent": is_recent & is_frequent,
        "recent_occasional": is_recent & ~is_frequent,
        "lapsed_frequent": ~is_recent & is_frequent,
        "lapsed_occasional": ~is_recent & ~is_frequent,
    }


def compute_grouping_silhouette(
    rfm_df: DataFrame, groups: Mapping[str, Column]
) -> DataFrame:
    """Compute the silhouette score of each non-empty group and the overall score (``all``).

    Every customer must belong to a group.
    """
    label = F.coalesce(
        *[F.when(rule, group_id) for group_id, rule in enumerate(groups.values())]
    )
    [scores] = compute_silhouettes(standardize_rfm(rfm_df), STANDARDIZED_RFM, [label])
    names = list(groups)
    scores_by_name = {names[group_id]: score for group_id, score in scores.items()} | {
        "all": overall(scores)
    }
    rows = [
        {
            "group_name": name,
            "customer_count": score.point_count,
            "silhouette": score.value,
        }
        for name, score in scores_by_name.items()
    ]
    ddl = "group_name string, customer_count bigint, silhouette double"
    return create_local_table(rfm_df.sparkSession, rows, ddl)
