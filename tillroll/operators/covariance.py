"""Column means, centred cross-products and the Pearson correlations derived from them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns
from tillroll.functions.probability import t_two_sided
from tillroll.operators.results import create_local_table
from tillroll.session import setting_unless_chosen

# Each pass correlates two blocks of this many columns, giving at most 4,096 null-pattern groups.
_BLOCK_COLUMNS = 6

# A standard deviation this small relative to the mean is treated as floating-point noise.
_CONSTANT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class CoMoments:
    """Row count, column means and scatter matrix (sums of centred cross-products)."""

    count: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of_nothing(cls, num_columns: int) -> "CoMoments":
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))

    def __add__(self, other: "CoMoments") -> "CoMoments":
        """Merge the moments of two sets of rows."""
        count = self.count + other.count
        delta = other.means - self.means
        other_weight = other.count / max(count, 1)
        between_scatter = np.outer(delta, delta) * self.count * other_weight
        return CoMoments(
            count,
            self.means + delta * other_weight,
            self.scatter + other.scatter + between_scatter,
        )

    def varies(self, index: int) -> bool:
        """Return whether the column varies by more than floating-point noise."""
        noise_floor = self.count * (_CONSTANT_TOLERANCE * self.means[index]) ** 2
        return bool(self.scatter[index, index] > noise_floor)

    def correlation(self, a: int, b: int) -> float:
        """Return the Pearson correlation of two columns, or NaN if either is constant."""
        if not (self.varies(a) and self.varies(b)):
            return math.nan
        denominator = math.sqrt(self.scatter[a, a]) * math.sqrt(self.scatter[b, b])
        return (
            1.0 if a == b else float(np.clip(self.scatter[a, b] / denominator, -1, 1))
        )


def compute_co_moments(df: DataFrame, columns: Sequence[str]) -> CoMoments:
    """Compute co-moments in one aggregation, dropping rows missing any of ``columns``."""
    moments_by_group = _aggregate_moments(df.dropna(subset=list(columns)), columns)
    return moments_by_group.get((), CoMoments.of_nothing(len(columns)))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise-complete Pearson's r and its two-sided p-value for each ordered pair.

    Up to twelve columns take one pass. Wider inputs take one pass per pair of six-column blocks.
    """
    blocks = [
        columns[start : start + _BLOCK_COLUMNS]
        for start in range(0, len(columns), _BLOCK_COLUMNS)
    ]
    pair_stats: dict[tuple[str, str], tuple[int, float]] = {}
    for column_subset in [
        [*first, *second] for first, second in combinations(blocks, 2)
    ] or blocks:
        pair_stats |= _pairwise_correlations(df, column_subset)

    rows = []
    for name_a, name_b in product(columns, repeat=2):
        count, r = pair_stats[name_a, name_b]
        rows.append(
            {
                "measure_a": name_a,
                "measure_b": name_b,
                "pair_count": count,
                "correlation": r,
                "p_value": None if name_a == name_b else _correlation_p_value(r, count),
            }
        )
    return create_local_table(
        df.sparkSession,
        rows,
        "measure_a string, measure_b string, pair_count bigint, correlation double, p_value double",
    )


def _pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], tuple[int, float]]:
    """Compute each pair's count and r by aggregating per null pattern and merging the moments."""
    presence_flags = {
        name: F.col(name).isNotNull() & ~F.isnan(name) for name in columns
    }
    filled_cols = {
        name: F.when(is_present, F.col(name)).otherwise(0)
        for name, is_present in presence_flags.items()
    }
    presence_mask = sum_columns(
        is_present.cast("int") * 2**index
        for index, is_present in enumerate(presence_flags.values())
    )
    moments_by_mask = _aggregate_moments(
        df.withColumns({"_present": presence_mask, **filled_cols}),
        columns,
        ["_present"],
    )

    pair_stats = {}
    for (a, name_a), (b, name_b) in product(enumerate(columns), repeat=2):
        pair_mask = 2**a | 2**b
        partial_moments = [
            moments
            for (mask,), moments in moments_by_mask.items()
            if mask & pair_mask == pair_mask
        ]
        pooled = sum(partial_moments, CoMoments.of_nothing(len(columns)))
        pair_stats[name_a, name_b] = pooled.count, pooled.correlation(a, b)
    return pair_stats


def _correlation_p_value(r: float, count: int) -> float:
    if count < 3 or math.isnan(r):
        return math.nan
    return (
        0.0
        if abs(r) == 1
        else t_two_sided(r * math.sqrt((count - 2) / (1 - r * r)), count - 2)
    )


def _aggregate_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> dict[tuple, CoMoments]:
    """Collect the moments of each non-empty group. ``group_cols`` must have low cardinality."""
    covariances = [
        F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)
    ]
    aggregated_df = df.groupBy(*group_cols).agg(
        F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariances)
    )
    # With seven or more columns, aggregation buffers exceed the default whole-stage codegen limit.
    with setting_unless_chosen(df.sparkSession, "spark.sql.codegen.maxFields", "200"):
        rows = aggregated_df.collect()
    moments_by_group = {}
    for *key, count, means, upper_triangle in sorted(rows):
        if count:
            upper = np.zeros((len(columns), len(columns)))
            upper[np.triu_indices(len(columns))] = upper_triangle
            scatter = count * (upper + np.triu(upper, 1).T)
            moments_by_group[tuple(key)] = CoMoments(
                count, np.array(means, dtype=float), scatter
            )
    return moments_by_group
