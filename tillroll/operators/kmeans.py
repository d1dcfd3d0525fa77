"""Deterministic k-means on a few standardized columns, fitting several values of k at once.

MLlib's KMeans fits one k per run, rejects k = 1 and seeds itself per partition, so its clusters
depend on how the data is partitioned. Here the initial centres are chosen by hashing, independent
of partitioning. Each iteration of Lloyd's algorithm is one aggregation, shared by every k.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.seeding import array_argmin, squared_distance, starting_centres

# A fit has converged once every centre is within SHIFT_TOLERANCE of its cluster mean, and moving
# the centres to those means would give a relative WCSS reduction of at most GAIN_TOLERANCE.
SHIFT_TOLERANCE = 0.01
GAIN_TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

# A factor below 1 still leaves each centre closer to its mean than before, so WCSS decreases.
_OVERRELAXATION_FACTOR = 0.9


@dataclass(frozen=True)
class Clustering:
    """Fitted centres, with the size and exact mean of each cluster.

    Clusters are numbered from 0, ordered by their centre's last coordinate. ``wcss`` is the
    within-cluster sum of squared distances from each point to its centre.
    """

    columns: list[str]
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    wcss: float

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    def cluster(self) -> Column:
        """Return the nearest centre's index (lowest on ties), or null if any coordinate is null."""
        distances = [
            squared_distance(self.columns, centre) for centre in self.centres.tolist()
        ]
        return array_argmin(F.array(*distances).cast("array<double>"))

    def mean_of(self, cluster: Column, column: str) -> Column:
        """Return the mean of ``column`` in the given cluster."""
        coordinates = self.means[:, self.columns.index(column)].tolist()
        return F.get(F.lit(coordinates).cast("array<double>"), cluster)

    def distance_to_mean(self, cluster: Column) -> Column:
        """Return the row's Euclidean distance to the given cluster's mean."""
        mean = [self.mean_of(cluster, name) for name in self.columns]
        return F.sqrt(squared_distance(self.columns, mean))

    def has_settled(self) -> bool:
        """Return whether the fit has converged within tolerance and has no empty clusters."""
        squared_shifts = np.sum((self.means - self.centres) ** 2, axis=1)
        gain = self.sizes @ squared_shifts
        is_gain_small = gain <= GAIN_TOLERANCE * self.wcss or np.allclose(
            squared_shifts, 0, atol=1e-18
        )
        return bool(
            self.sizes.all()
            and squared_shifts.max() <= SHIFT_TOLERANCE**2
            and is_gain_small
        )


def fit_kmeans(
    points_df: DataFrame,
    columns: Sequence[str],
    k: int,
    seed: int,
    stop_after: int | None = None,
) -> Clustering:
    """Fit ``k`` clusters, capped at the number of distinct points.

    Raises ``RuntimeError`` if the fit does not converge within ``MAX_ITERATIONS``. Set
    ``stop_after`` to return the fit after at most that many iterations, converged or not.
    """
    return fit_kmeans_sweep(points_df, columns, [k], seed, stop_after)[k]


def fit_kmeans_sweep(
    points_df: DataFrame,
    columns: Sequence[str],
    k_values: Iterable[int],
    seed: int,
    stop_after: int | None = None,
) -> dict[int, Clustering]:
    """Fit each of ``k_values`` as in ``fit_kmeans``. Rows with a null coordinate are ignored.

    ``points_df`` is read every iteration, so it should be pinned or a projection of a pinned table.
    """
    k_values, columns = list(k_values), list(columns)
    max_iterations = MAX_ITERATIONS if stop_after is None else stop_after
    if min(k_values) < 1 or max_iterations < 1:
        raise ValueError("k and stop_after must be at least 1.")
    points_df = points_df.select(*columns).dropna()
    active_centres = starting_centres(points_df, k_values, seed)
    if not len(initial_centres := active_centres[k_values[0]]):
        return dict.fromkeys(
            k_values,
            Clustering(
                columns, initial_centres, initial_centres, np.empty(0, int), 0.0
            ),
        )

    assignment = _AssignmentStep(points_df, max(k_values))
    fits: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        previous_fits, fits = fits, fits | assignment.run(active_centres)
        unconverged = [k for k in active_centres if not fits[k].has_settled()]
        active_centres = {
            k: _update_centres(points_df, fits[k], previous_fits.get(k))
            for k in unconverged
        }
        if not active_centres:
            break
    if active_centres and stop_after is None:
        raise RuntimeError(
            f"k-means has not settled in {max_iterations} steps for k in {sorted(active_centres)}."
        )
    return fits


class _AssignmentStep:
    """Lloyd's assignment step for several sets of centres, giving cluster sizes, means and costs.

    Centres are passed as data rather than inlined as constants, so all iterations and all k share
    one set of expressions and one small piece of generated code.
    """

    def __init__(self, points_df: DataFrame, max_k: int) -> None:
        self._points = points_df
        self._most_centres = max_k
        columns = points_df.columns
        centres = F.col("_centres")
        self._distances = F.array(
            *[squared_distance(columns, centres[index]) for index in range(max_k)]
        )
        self._nearest = array_argmin(F.col("_distances"))
        self._totals = [
            F.count("*"),
            F.sum(F.array_min("_distances")),
            *map(F.avg, columns),
        ]

    def run(self, candidates: Mapping[int, np.ndarray]) -> dict[int, Clustering]:
        """Assign every point to its nearest centre in each set, using a single aggregation."""
        centre_sets = [
            centres[np.lexsort(centres.round(9).T)] for centres in candidates.values()
        ]
        # Pad shorter sets with duplicate centres. Ties go to the lower index, so none is selected.
        padded_sets = [
            np.resize(c, (self._most_centres, c.shape[1])).tolist() for c in centre_sets
        ]
        literal = F.from_json(
            F.lit(json.dumps(padded_sets)), "array<array<array<double>>>"
        )
        cluster_stats = (
            self._points.select("*", F.posexplode(literal).alias("_set", "_centres"))
            .withColumn("_distances", self._distances)
            .groupBy("_set", self._nearest)
            .agg(*self._totals)
            .collect()
        )
        means = [centres.copy() for centres in centre_sets]
        sizes = [np.zeros(len(centres), int) for centres in centre_sets]
        costs = [0.0] * len(centre_sets)
        for index, cluster, size, cost, *mean in sorted(cluster_stats):
            means[index][cluster], sizes[index][cluster] = mean, size
            costs[index] += cost
        fits = zip(candidates, centre_sets, means, sizes, costs)
        return {k: Clustering(self._points.columns, *fit) for k, *fit in fits}


def _update_centres(
    points_df: DataFrame, fit: Clustering, previous_fit: Clustering | None
) -> np.ndarray:
    """Move centres to their means, reseeding an empty cluster at the point with the largest error.

    Centres that keep their direction are over-relaxed, saving about a third of the iterations.
    """
    centres = fit.means.copy()
    if previous_fit is not None:
        shifts = fit.means - fit.centres
        same_direction = (
            np.sum(shifts * (previous_fit.means - previous_fit.centres), axis=1) > 1e-12
        )
        centres[same_direction] += _OVERRELAXATION_FACTOR * shifts[same_direction]
    if not fit.sizes.all():
        farthest_point = points_df.orderBy(
            fit.distance_to_mean(fit.cluster()).desc(), *fit.columns
        ).first()
        centres[fit.sizes.argmin()] = list(farthest_point)
    return centres
