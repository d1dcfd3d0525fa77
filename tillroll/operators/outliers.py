"""Outlier removal and box plot statistics using Tukey's fences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frequencies import (
    QUARTILES,
    build_frequency_table,
    compute_quantiles,
    add_missing_measures,
)
from tillroll.operators.results import aggregate_rows

IQR_MULTIPLIER = 1.5

# Values this close to a fence count as inliers, to allow for floating-point error in the fence.
FENCE_TOLERANCE = 1e-9


def iqr_fences(
    q1: Column, q3: Column, multiplier: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper fences, ``multiplier`` times the IQR beyond the quartiles."""
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def within_fences(
    value: Column, q1: Column, q3: Column, multiplier: float = IQR_MULTIPLIER
) -> Column:
    """Return whether the value lies between the fences, inclusive."""
    lower, upper = iqr_fences(q1, q3, multiplier)
    return value.between(lower - FENCE_TOLERANCE, upper + FENCE_TOLERANCE)


@dataclass(frozen=True)
class OutlierFilter:
    """An IQR filter for one column. The quartiles are None if it was fitted on no rows."""

    column: str
    q1: float | None
    q3: float | None
    reach: float = IQR_MULTIPLIER

    def quartiles(self) -> tuple[Column, Column]:
        """Return Q1 and Q3 as literal columns."""
        return F.lit(self.q1).cast("double"), F.lit(self.q3).cast("double")

    def keeps(self) -> Column:
        """Return the inlier predicate. Its constant bounds allow pushdown to a Parquet scan."""
        return within_fences(F.col(self.column), *self.quartiles(), self.reach)


def fit_outlier_filters(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    multiplier: float = IQR_MULTIPLIER,
) -> list[OutlierFilter]:
    """Fit one filter per column, using exact quartiles of the rows that pass earlier filters."""
    filters: list[OutlierFilter] = []
    for column in columns:
        quartiles = compute_quantiles(
            build_frequency_table(df.filter(is_inlier(filters)), [column], weight)
        ).first()
        q1, q3 = (quartiles.q1, quartiles.q3) if quartiles else (None, None)
        filters.append(OutlierFilter(column, q1, q3, multiplier))
    return filters


def is_inlier(filters: Sequence[OutlierFilter]) -> Column:
    """Return whether the row passes every filter."""
    predicate = F.lit(True)
    for outlier_filter in filters:
        predicate &= outlier_filter.keeps()
    return predicate


def fence_report(
    df: DataFrame, filters: Sequence[OutlierFilter], weight: str | None = None
) -> DataFrame:
    """Return each filter's quartiles, fences, input row count and removed row count."""
    row_weight = F.col(weight) if weight else F.lit(1)
    remaining_counts = [
        F.zeroifnull(F.sum(F.when(is_inlier(filters[:num_applied]), row_weight)))
        for num_applied in range(len(filters) + 1)
    ]
    report = []
    for outlier_filter, rows_before, rows_after in zip(
        filters, remaining_counts, remaining_counts[1:]
    ):
        q1, q3 = outlier_filter.quartiles()
        lower, upper = iqr_fences(q1, q3, outlier_filter.reach)
        report.append(
            {
                "measure": F.lit(outlier_filter.column),
                "q1": q1,
                "q3": q3,
                "iqr": q3 - q1,
                "lower_fence": lower,
                "upper_fence": upper,
                "rows_before": rows_before,
                "rows_removed": rows_before - rows_after,
            }
        )
    return aggregate_rows(df, report)


def box_stats(
    frequency_df: DataFrame, measures: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the quartiles, whiskers and outlier count for each measure in a frequency table.

    The whiskers are the most extreme observed values within the fences, not the fences themselves.
    """
    value = F.col("value")
    in_bounds = within_fences(value, F.col("q1"), F.col("q3"), multiplier)
    stats_df = (
        frequency_df.join(F.broadcast(compute_quantiles(frequency_df)), "measure")
        .groupBy("measure")
        .agg(
            F.sum("weight").alias("value_count"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(F.when(in_bounds, value)).alias("whisker_low"),
            F.max(F.when(in_bounds, value)).alias("whisker_high"),
            F.sum(F.when(~in_bounds, F.col("weight"))).alias("outlier_count"),
        )
    )
    return add_missing_measures(stats_df, measures).fillna(
        0, ["value_count", "outlier_count"]
    )
