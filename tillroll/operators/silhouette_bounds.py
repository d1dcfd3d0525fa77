"""Lower and upper silhouette bounds for batches of points. Runs on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Point-to-cell distances per block, chosen so that a block fits in the CPU cache.
_DISTANCES_PER_BLOCK = 131_072


@dataclass(frozen=True)
class SilhouetteBounds:
    """Computes silhouette bounds for points from each cell's mean and total variance.

    Cluster ``g`` has label ``labels[g]`` in grouping ``groupings[g]``, and ``members[c, g]`` of its
    points lie in cell ``c``. ``urgent`` flags the clusters that have not converged; only their
    remaining error is attributed to the cells.
    """

    SCHEMA = "slot bigint, total double"

    means: np.ndarray
    variances: np.ndarray
    groupings: np.ndarray
    labels: np.ndarray
    members: np.ndarray
    urgent: np.ndarray

    def totals(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the lower and upper bounds per cluster and the error contributions per cell.

        Input batches hold the coordinate columns followed by the label columns.
        """
        totals = np.zeros(2 * len(self.labels) + len(self.means))
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            block_count = 1 + len(matrix) * len(self.means) // _DISTANCES_PER_BLOCK
            for block in np.array_split(matrix, block_count):
                totals += self._score(*np.hsplit(block, [self.means.shape[1]]))
        yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    def _score(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        sq_dists = sum(
            np.subtract.outer(x, mean) ** 2 for x, mean in zip(points.T, self.means.T)
        )
        dists = np.sqrt(sq_dists)
        cell_gaps = np.sqrt(sq_dists + self.variances) - dists
        dist_sums = dists @ self.members
        gaps = cell_gaps @ self.members
        is_member = labels[:, self.groupings] == self.labels
        sizes = self.members.sum(axis=0)

        low, high, weights = np.zeros((3, *is_member.shape))
        for grouping in np.unique(self.groupings):
            mask = self.groupings == grouping
            is_own = is_member[:, mask]
            lower = dist_sums[:, mask]
            upper = dist_sums[:, mask] + gaps[:, mask]
            min_score = _silhouette(upper, lower, is_own, sizes[mask])
            max_score = _silhouette(lower, upper, is_own, sizes[mask])
            low[:, mask], high[:, mask] = (
                is_own * min_score[:, None],
                is_own * max_score[:, None],
            )
            # Attribute each point's error to the cells of its own and its nearest other cluster,
            # in proportion to the gaps between their distance bounds.
            inter_dists = np.where(is_own, np.inf, lower / sizes[mask])
            coeffs = (
                is_own | (inter_dists == inter_dists.min(axis=1, keepdims=True))
            ) / sizes[mask]
            point_errors = (max_score - min_score) * (
                is_own @ (self.urgent[mask] / sizes[mask])
            )
            total_gap = np.maximum(
                (coeffs * gaps[:, mask]).sum(axis=1), np.finfo(float).tiny
            )
            weights[:, mask] = coeffs * (point_errors / total_gap)[:, None]
        cell_errors = (cell_gaps.T @ weights * self.members).sum(axis=1)
        return np.concatenate([low.sum(axis=0), high.sum(axis=0), cell_errors])


def _silhouette(
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
    is_member: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Compute each point's silhouette from bounds on its intra- and inter-cluster distance sums."""
    peer_count = is_member @ sizes - 1
    intra_dist = intra_sums[is_member] / np.maximum(peer_count, 1)
    inter_dist = np.where(is_member, np.inf, inter_sums / sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_valid = (peer_count > 0) & (max_dist > 0) & np.isfinite(max_dist)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros_like(max_dist), where=is_valid
    )
