"""Mean Euclidean silhouette score over all points, in linear time with a guaranteed error bound.

The exact score needs all pairwise distances. MLlib's evaluator avoids them by using squared
distances, which gives a different score. This module instead aggregates points into grid cells and
compares each point with the cell statistics. By Jensen's inequality, a point's mean distance to the
members of a cell lies between ``d`` and ``sqrt(d**2 + v)``, where ``d`` is its distance to their
mean and ``v`` is their variance. This bounds each point's silhouette. The cells that contribute the
most error are split until the bounds are tight enough, so the number of cells depends on the
tolerance rather than on the number of points.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.partitioning import ensure_min_partitions
from tillroll.operators.silhouette_bounds import SilhouetteBounds
from tillroll.workspace import pin

TOLERANCE = 0.008

# Initial cells are half a standard deviation wide near the mean, and wider further out.
_INITIAL_RESOLUTION = 2
# Approximate fraction of a cell's error contribution that one split removes.
_GAIN_PER_SPLIT = 0.7
_MAX_SPLIT_ERROR_SHARE = 0.8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Silhouette:
    """Mean silhouette score of a set of points, within ``error_bound`` of the exact mean.

    ``value`` is None if there is no other cluster to compare with.
    """

    point_count: int
    value: float | None = None
    error_bound: float = 0.0


def overall(scores: Mapping[int, Silhouette]) -> Silhouette:
    """Combine per-cluster silhouettes into an overall score, weighted by cluster size."""
    count = sum(score.point_count for score in scores.values())
    if len(scores) < 2:
        return Silhouette(count)
    value = sum(score.value * score.point_count for score in scores.values()) / count
    bound = (
        sum(score.error_bound * score.point_count for score in scores.values()) / count
    )
    return Silhouette(count, value, bound)


def compute_silhouettes(
    points: DataFrame,
    columns: Sequence[str],
    groupings: Sequence[Column],
    tolerance: float = TOLERANCE,
) -> list[dict[int, Silhouette]]:
    """Compute per-cluster silhouettes for each grouping, sharing the passes over the data.

    A grouping is a low-cardinality column of integer cluster labels. ``columns`` should be
    standardized and non-null, and ``points`` should be materialized with ``pin`` because it is read
    several times. Every score is within ``tolerance`` of the exact value. Raises
    ``ArithmeticError`` if the tolerance is smaller than the floating-point error.
    """
    if not groupings:
        return []
    label_cols = [f"_grouping_{index}" for index in range(len(groupings))]
    grid = [F.rint(F.asinh(name) * _INITIAL_RESOLUTION) for name in columns]
    labelled_df = points.select(*columns, *map(Column.alias, groupings, label_cols))
    binned_df = labelled_df.withColumn("_cell", F.xxhash64(*label_cols, *grid))
    cells = _Cells.of(binned_df, columns, label_cols)
    if not len(cells.ids):
        return [{} for _ in groupings]

    clusters = [
        (i, int(label))
        for i, col in enumerate(cells.labels.T)
        for label in np.unique(col)
    ]
    errors = np.full(len(clusters), np.inf)
    while True:
        df = ensure_min_partitions(binned_df.drop("_cell"))
        sizes, values, errors, cell_errors = _score_points(
            df, cells, clusters, errors > tolerance
        )
        log.debug(
            "%d cells bound the silhouette's error by %.4f",
            len(cells.ids),
            errors.max(),
        )
        if errors.max() <= tolerance:
            break
        share = min(
            (1 - 0.9 * tolerance / errors.max()) / _GAIN_PER_SPLIT,
            _MAX_SPLIT_ERROR_SHARE,
        )
        binned_df = pin(
            cells.split(binned_df, columns, _select_top_error_cells(cell_errors, share))
        )
        previous_cells, cells = cells, _Cells.of(binned_df, columns, label_cols)
        if len(cells.ids) == len(previous_cells.ids):
            raise ArithmeticError(
                f"The silhouette's error cannot be bounded by {tolerance}."
            )

    scores: list[dict[int, Silhouette]] = [{} for _ in groupings]
    for (i, label), *score in zip(
        clusters, sizes.tolist(), values.tolist(), errors.tolist()
    ):
        is_only_cluster = np.all(cells.labels[:, i] == label)
        scores[i][label] = (
            Silhouette(score[0]) if is_only_cluster else Silhouette(*score)
        )
    return scores


@dataclass(frozen=True)
class _Cells:
    """Statistics for each non-empty cell: id, size, labels, and per-axis mean and variance."""

    ids: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], label_cols: Sequence[str]
    ) -> "_Cells":
        varies = {name: F.max(name) > F.min(name) for name in columns}
        cells = df.groupBy("_cell").agg(
            F.count("*"),
            *map(F.first, label_cols),
            *[
                F.when(varies[name], F.avg(name)).otherwise(F.min(name))
                for name in columns
            ],
            *[F.when(varies[name], F.var_pop(name)).otherwise(0) for name in columns],
        )
        ids, sizes, *rest = (
            column.to_numpy() for column in cells.toArrow().sort_by("_cell")
        )
        moments = np.hsplit(np.column_stack(rest[len(label_cols) :]), 2)
        return cls(ids, sizes, np.column_stack(rest[: len(label_cols)]), *moments)

    def split(
        self, df: DataFrame, columns: Sequence[str], indices: np.ndarray
    ) -> DataFrame:
        """Split the selected cells at their means along each high-variance axis."""
        variances = self.variances[indices]
        is_high_variance = variances >= variances.max(axis=1, keepdims=True) / 4
        thresholds = np.where(is_high_variance, self.means[indices], np.inf)
        splits = {
            f"_cut_{name}": threshold for name, threshold in zip(columns, thresholds.T)
        }
        lookup = df.sparkSession.createDataFrame(
            pa.table({"_cell": self.ids[indices], **splits})
        )
        sides = [
            F.col(name) > F.col(threshold_col)
            for name, threshold_col in zip(columns, splits)
        ]
        joined_df = df.join(F.broadcast(lookup), "_cell", "left")
        return joined_df.withColumn("_cell", F.xxhash64("_cell", *sides)).select(
            *df.columns
        )


def _score_points(
    points: DataFrame,
    cells: _Cells,
    clusters: Sequence[tuple[int, int]],
    unconverged: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's size, silhouette and error bound, and each cell's error contribution.

    Error contributions only cover the clusters flagged in ``unconverged``.
    """
    groupings, labels = np.array(clusters).T
    counts = (cells.labels[:, groupings] == labels) * cells.sizes[:, None]
    scorer = SilhouetteBounds(
        cells.means,
        cells.variances.sum(axis=1),
        groupings,
        labels,
        counts.astype(float),
        unconverged,
    )
    totals = (
        points.mapInArrow(scorer.totals, scorer.SCHEMA)
        .groupBy("slot")
        .agg(F.sum("total"))
    )
    totals = totals.toArrow().sort_by("slot")[1].to_numpy()
    low, high, cell_errors = np.split(totals, [len(clusters), 2 * len(clusters)])
    sizes = counts.sum(axis=0)
    return sizes, (low + high) / (2 * sizes), (high - low) / (2 * sizes), cell_errors


def _select_top_error_cells(errors: np.ndarray, share: float) -> np.ndarray:
    """Return the indices of the fewest cells that account for ``share`` of the total error."""
    order = np.argsort(-errors, kind="stable")
    return order[: np.searchsorted(np.cumsum(errors[order]), share * errors.sum()) + 1]
