"""K-means centroid initialization with scalable k-means++ (k-means||, Bahmani et al., 2012).

Samples a fixed number of candidates over a few rounds, weighting each point by its squared distance
to the nearest existing candidate. Sampling uses hashes of the coordinates, so it is independent of
partitioning. Points are then assigned to their nearest candidate and the clusters merged down to k.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns, square
from tillroll.workspace import pin

ROUNDS = 3
DRAWS_PER_ROUND = 32


def starting_centres(
    points: DataFrame, ks: Sequence[int], seed: int
) -> dict[int, np.ndarray]:
    """Return k initial centroids for each k in ``ks``, capped at the number of distinct points.

    All columns of ``points`` must be standardized, non-null coordinates.
    """
    columns = points.columns
    distinct_df = pin(points.groupBy(*columns).agg(F.count("*").alias("_copies")))
    candidates = _sample_candidates(
        distinct_df, columns, max(DRAWS_PER_ROUND, *ks), seed
    )
    if not candidates:
        return dict.fromkeys(ks, np.empty((0, len(columns))))

    distances_df = distinct_df.withColumn(
        "_distances", _squared_distances(columns, candidates)
    )
    sums = [F.sum(F.col(name) * F.col("_copies")) for name in columns]
    clusters = distances_df.groupBy(array_argmin(F.col("_distances"))).agg(
        F.sum("_copies"), *sums
    )
    totals = np.array(sorted(clusters.collect()), float)
    sizes = totals[:, 1]
    means = totals[:, 2:] / totals[:, 1:2]
    centres = {}
    for k in sorted(ks, reverse=True):
        while len(sizes) > k:
            sizes, means = _merge_min_cost_pair(sizes, means)
        centres[k] = np.array(candidates) if len(sizes) == len(candidates) else means
    return centres


def squared_distance(
    columns: Sequence[str], centre: Sequence[Column | float] | Column
) -> Column:
    """Return each row's squared Euclidean distance to ``centre``, a list or an array column."""
    return sum_columns(
        square(F.col(name) - centre[axis]) for axis, name in enumerate(columns)
    )


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of the first minimum in an array."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def _sample_candidates(
    distinct_df: DataFrame, columns: Sequence[str], sample_size: int, seed: int
) -> list[list[float]]:
    """Select candidate centroids by weighted sampling without replacement.

    Each round gives every point an exponentially distributed key, with its weight as the rate, and
    takes the ``sample_size`` points with the smallest keys.
    """
    candidates: list[list[float]] = []
    distance_weight = 1 + squared_distance(columns, [0.0] * len(columns))
    # Cast to single precision to drop the last digits, which depend on upstream summation order.
    rounded = [F.col(name).cast("float") for name in columns]
    for round_no in range(ROUNDS):
        uniform = (
            F.pmod(F.xxhash64(*rounded, F.lit(seed), F.lit(round_no)), 2**52) + 1
        ) / 2**52
        sort_key = F.try_divide(-F.log(uniform), F.col("_copies") * distance_weight)
        keyed_df = distinct_df.select(sort_key.alias("_clock"), *columns)
        sampled_rows = keyed_df.orderBy(F.asc_nulls_last("_clock"), *columns).take(
            sample_size
        )
        candidates += [point for key, *point in sampled_rows if key is not None]
        if len(candidates) < sample_size * (round_no + 1):
            break
        distance_weight = F.array_min(_squared_distances(columns, candidates))
    return candidates


def _squared_distances(columns: Sequence[str], centres: list[list[float]]) -> Column:
    centres_col = F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")
    return F.transform(centres_col, lambda centre: squared_distance(columns, centre))


def _merge_min_cost_pair(
    sizes: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the pair of clusters that least increases the sum of squares (Ward's criterion)."""
    costs = np.sum((means[:, None] - means) ** 2, axis=2) / np.add.outer(
        1 / sizes, 1 / sizes
    )
    np.fill_diagonal(costs, np.inf)
    # Break near-ties by taking the first pair, so floating-point error cannot change the choice.
    pair = np.argwhere(costs <= costs.min() * (1 + 1e-9))[0]
    mean = np.average(means[pair], axis=0, weights=sizes[pair])
    return (
        np.append(np.delete(sizes, pair), sizes[pair].sum()),
        np.vstack([np.delete(means, pair, axis=0), mean]),
    )
