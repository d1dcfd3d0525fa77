"""A segmentation model, fitted once and saved, for tracking customer segment migration over time."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.kmeans import fit_kmeans
from tillroll.operators.results import create_local_table
from tillroll.operators.scaling import Scale, compute_column_stats
from tillroll.operators.seeding import array_argmin, squared_distance
from tillroll.retail.customers import RFM, STANDARDIZED_RFM
from tillroll.retail.segments import SEED, SEGMENT_COUNT
from tillroll.sources.publish import write_table

_MODEL_SCHEMA = "measure string, origin double, factor double, centres array<double>, means array<double>"


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and standardized cluster centroids and means for each RFM measure.

    Training customers are assigned to the nearest centroid in ``centres``, and ``means`` holds
    the means of the resulting clusters. A constant measure has a scaling factor of 0.
    """

    origins: list[float | None]
    factors: list[float]
    centres: list[list[float]]
    means: list[list[float]]

    @classmethod
    def learn(
        cls, rfm: DataFrame, k: int = SEGMENT_COUNT, seed: int = SEED
    ) -> "SegmentModel":
        """Standardize a pinned RFM table and fit k-means with up to ``k`` clusters."""
        column_stats = compute_column_stats(rfm, RFM).values()
        origins = [Scale.standard(stats).origin for stats in column_stats]
        factors = [
            (stats.min_value != stats.max_value) / Scale.standard(stats).unit
            for stats in column_stats
        ]
        fit = fit_kmeans(_standardize(rfm, origins, factors), STANDARDIZED_RFM, k, seed)
        return cls(origins, factors, fit.centres.T.tolist(), fit.means.T.tolist())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        rows_by_measure = {
            row.measure: row
            for row in spark.read.parquet(f"{model_dir}/measures").collect()
        }
        return cls(*map(list, zip(*[rows_by_measure[name][1:] for name in RFM])))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as the Parquet table ``measures``."""
        column_names = ["measure", "origin", "factor", "centres", "means"]
        rows = zip(RFM, self.origins, self.factors, self.centres, self.means)
        model_df = create_local_table(
            spark, [dict(zip(column_names, row)) for row in rows], _MODEL_SCHEMA
        )
        write_table(model_df, model_dir, "measures")

    def assign(self, rfm: DataFrame, is_training: Column) -> DataFrame:
        """Add ``cluster``, using the nearest centroid for training rows and the nearest mean otherwise."""
        cluster = F.when(is_training, _nearest(self.centres)).otherwise(
            _nearest(self.means)
        )
        standardized_df = _standardize(rfm, self.origins, self.factors)
        return standardized_df.select(*rfm.columns, cluster.alias("cluster"))


def compute_segment_migration(
    rfm_per_half: DataFrame, model: SegmentModel
) -> DataFrame:
    """Pivot each customer's RFM measures and cluster by half, with nulls for a half without purchases."""
    assigned_df = model.assign(rfm_per_half, F.col("half") == "early")
    halves = ["early", "late"]
    pivot_columns = [(half, name) for half in halves for name in RFM] + [
        (h, "cluster") for h in halves
    ]
    return assigned_df.groupBy("customer_id").agg(
        *[
            F.max(F.when(F.col("half") == half, F.col(name))).alias(f"{half}_{name}")
            for half, name in pivot_columns
        ]
    )


def move_counts(transitions: DataFrame) -> DataFrame:
    """Count customers per early and late cluster. A null cluster means no purchases in that half."""
    return transitions.groupBy("early_cluster", "late_cluster").agg(
        F.count("*").alias("customer_count")
    )


def _standardize(
    rfm: DataFrame, origins: list[float | None], factors: list[float]
) -> DataFrame:
    z_scores = [
        Scale(origin).apply(name) * factor
        for name, origin, factor in zip(RFM, origins, factors)
    ]
    return rfm.withColumns(dict(zip(STANDARDIZED_RFM, z_scores)))


def _nearest(coordinates: list[list[float]]) -> Column:
    points = np.transpose(coordinates).tolist()
    distances = F.array(
        *[squared_distance(STANDARDIZED_RFM, point) for point in points]
    )
    return array_argmin(distances.cast("array<double>"))
