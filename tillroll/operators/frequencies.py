"""Exact descriptive statistics and quantiles computed from a frequency table.

Spark's exact ``percentile`` gathers all distinct values of a column in one task. This module
instead counts rows per distinct value in one scan, which also pre-aggregates hot values before the
shuffle, and range-partitions the counts. Only the partition containing a quantile's rank then has
to be sorted. All other statistics also use the frequency table rather than rescanning the input.

Tables with one row per measure, or per measure and partition, do not grow with the data and are
safe to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import square
from tillroll.operators.ordering import PARTITION_ID, range_partition
from tillroll.operators.results import create_local_table

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
STATISTICS = ["mean_value", "std_dev", "min_value", *QUARTILES, "max_value"]


class QuantilePosition(NamedTuple):
    """Two zero-based ranks and the interpolation ``fraction`` between their values."""

    low_rank: Column
    high_rank: Column
    fraction: Column


QuantileRule = Callable[[float, Column], QuantilePosition]


def interpolated(p: float, count: Column) -> QuantilePosition:
    """Interpolate linearly at position ``p * (count - 1)``. Q1 of 1, 2, 3, 10 is 1.75."""
    position = p * (count - 1)
    return QuantilePosition(
        F.floor(position), F.ceil(position), position - F.floor(position)
    )


def averaged_steps(p: float, count: Column) -> QuantilePosition:
    """Invert the empirical CDF, averaging at discontinuities. Q1 of 1, 2, 3, 10 is 1.5."""
    return QuantilePosition(F.ceil(p * count) - 1, F.floor(p * count), F.lit(0.5))


def build_frequency_table(
    df: DataFrame,
    measures: Sequence[str] | Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Count rows (``weight``) per ``measure`` and ``value``, then range-partition and materialize.

    Nulls and NaNs are excluded. If ``df`` is pre-aggregated, ``weight`` names its count column.
    """
    if not isinstance(measures, Mapping):
        measures = {name: F.col(name) for name in measures}
    values = F.array(*[value.cast("double") for value in measures.values()])
    counts_df = (
        df.select(
            F.posexplode(values).alias("index", "value"),
            (F.col(weight) if weight else F.lit(1)).alias("weight"),
        )
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("index", "value")
        .agg(F.sum("weight").alias("weight"))
        .select(
            F.lit(list(measures))[F.col("index")].alias("measure"), "value", "weight"
        )
    )
    return range_partition(counts_df, ["measure", "value"])


def build_frequency_table_from_long(long_df: DataFrame) -> DataFrame:
    """Build a frequency table from long-format rows of ``measure`` and ``value`` (double)."""
    valid_df = long_df.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts_df = valid_df.groupBy("measure", "value").agg(F.count("*").alias("weight"))
    return range_partition(counts_df, ["measure", "value"])


def compute_basic_stats(frequency_df: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each non-empty measure."""
    min_value = F.min("value")
    max_value = F.max("value")
    mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    return frequency_df.groupBy("measure").agg(
        F.sum("weight").alias("value_count"),
        F.when(min_value == max_value, min_value).otherwise(mean).alias("mean_value"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def compute_moments(frequency_df: DataFrame) -> DataFrame:
    """Extend ``compute_basic_stats`` with the sample standard deviation (null if count < 2)."""
    stats_df = compute_basic_stats(frequency_df)
    sum_of_squares = F.sum(
        F.col("weight") * square(F.col("value") - F.col("mean_value"))
    )
    return (
        frequency_df.join(F.broadcast(stats_df), "measure")
        .groupBy("measure")
        .agg(
            *[F.first(name).alias(name) for name in stats_df.columns[1:]],
            F.sqrt(F.try_divide(sum_of_squares, F.sum("weight") - 1)).alias("std_dev"),
        )
    )


def compute_quantiles(
    frequency_df: DataFrame,
    probabilities: Mapping[str, float] = QUARTILES,
    rule: QuantileRule = interpolated,
) -> DataFrame:
    """Compute quantiles of each non-empty measure, one column per named probability (0 < p < 1)."""
    positions = {
        name: rule(p, F.col("value_count")) for name, p in probabilities.items()
    }
    ranks = F.array(
        *[rank for pos in positions.values() for rank in (pos.low_rank, pos.high_rank)]
    )

    measure_window = Window.partitionBy("measure")
    partition_counts_df = frequency_df.groupBy("measure", PARTITION_ID).agg(
        F.sum(F.sum("weight")).over(measure_window).alias("value_count"),
        F.sum(F.sum("weight")).over(measure_window.orderBy(PARTITION_ID)).alias("end"),
        F.sum("weight").alias("weight"),
    )
    target_partitions_df = partition_counts_df.filter(
        F.exists(ranks, _contains_rank)
    ).select(
        "measure",
        PARTITION_ID,
        "value_count",
        (F.col("end") - F.col("weight")).alias("before"),
    )
    cumulative_window = Window.partitionBy("measure", PARTITION_ID).orderBy("value")
    ranked_df = frequency_df.join(
        F.broadcast(target_partitions_df), ["measure", PARTITION_ID]
    ).withColumn("end", F.col("before") + F.sum("weight").over(cumulative_window))
    return ranked_df.groupBy("measure").agg(
        *[_interpolate_quantile(pos).alias(name) for name, pos in positions.items()]
    )


def describe(
    frequency_df: DataFrame, measures: Sequence[str], rule: QuantileRule = interpolated
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles per measure."""
    return (
        add_missing_measures(compute_moments(frequency_df), measures)
        .join(
            F.broadcast(compute_quantiles(frequency_df, rule=rule)), "measure", "left"
        )
        .select(
            "measure", F.zeroifnull("value_count").alias("value_count"), *STATISTICS
        )
    )


def add_missing_measures(stats_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure, with null statistics for those missing from ``stats_df``."""
    measure_rows = [{"measure": name} for name in measures]
    return create_local_table(
        stats_df.sparkSession, measure_rows, "measure string"
    ).join(F.broadcast(stats_df), "measure", "left")


def _contains_rank(rank: Column) -> Column:
    """Check whether ``rank`` falls in the half-open interval ``[end - weight, end)``."""
    return (rank >= F.col("end") - F.col("weight")) & (rank < F.col("end"))


def _interpolate_quantile(position: QuantilePosition) -> Column:
    low = F.max(F.when(_contains_rank(position.low_rank), F.col("value")))
    high = F.max(F.when(_contains_rank(position.high_rank), F.col("value")))
    return F.when(low == high, low).otherwise(
        low + (high - low) * F.first(position.fraction)
    )
