"""Standard and min-max scaling of scalar numeric columns.

MLlib's scalers require vectors, reject nulls, support only the sample standard deviation and map
a constant column to 0.5. These preserve nulls, map a constant column to 0 and use plain column
arithmetic.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ColumnStats(NamedTuple):
    """Column statistics used for scaling. ``std_dev`` is the sample standard deviation."""

    value_count: int
    mean_value: float | None
    std_dev: float | None
    min_value: float | None
    max_value: float | None


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute statistics for each column's non-null values in a single pass."""
    agg_funcs = (F.count, F.avg, F.stddev_samp, F.min, F.max)
    values = [F.col(name).cast("double") for name in columns]
    stats_row = df.agg(
        *[F.struct(*[func(value) for func in agg_funcs]) for value in values]
    ).first()
    return {name: ColumnStats(*stats) for name, stats in zip(columns, stats_row)}


@dataclass(frozen=True)
class Scale:
    """The linear transform ``(value - origin) / unit``.

    If fitted on no values, ``origin`` is None and the output is null.
    """

    origin: float | None
    unit: float = 1.0

    @classmethod
    def standard(cls, stats: ColumnStats, sample: bool = False) -> "Scale":
        """Create a z-score scaler. Uses population standard deviation unless ``sample`` is set."""
        if stats.min_value == stats.max_value or not stats.std_dev:
            return cls(stats.min_value)
        correction = 1.0 if sample else math.sqrt(1 - 1 / stats.value_count)
        return cls(stats.mean_value, stats.std_dev * correction)

    @classmethod
    def minmax(cls, min_value: float | None, max_value: float | None) -> "Scale":
        """Create a scaler mapping ``min_value`` to 0 and ``max_value`` to 1, without clipping."""
        return (
            cls(min_value)
            if min_value == max_value
            else cls(min_value, max_value - min_value)
        )

    def apply(self, column: str) -> Column:
        """Return the scaled column."""
        return (F.col(column) - F.lit(self.origin).cast("double")) / self.unit


def z_score_columns(
    stats_by_column: Mapping[str, ColumnStats], sample: bool = False
) -> dict[str, Column]:
    """Return a ``z_<name>`` expression for each column in ``stats_by_column``."""
    return {
        f"z_{name}": Scale.standard(stats, sample).apply(name)
        for name, stats in stats_by_column.items()
    }


def minmax_scaled_columns(
    stats_by_column: Mapping[str, ColumnStats], prefix: str = "minmax_"
) -> dict[str, Column]:
    """Return a min-max scaled ``<prefix><name>`` expression per column in ``stats_by_column``."""
    return {
        f"{prefix}{name}": Scale.minmax(stats.min_value, stats.max_value).apply(name)
        for name, stats in stats_by_column.items()
    }


def standardize(
    df: DataFrame, columns: Sequence[str], sample: bool = False
) -> DataFrame:
    """Add a ``z_<name>`` column for each of ``columns``, using statistics computed from ``df``."""
    return df.withColumns(z_score_columns(compute_column_stats(df, columns), sample))
