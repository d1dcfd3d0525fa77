"""Equal-width histograms and density estimates for the measures in a frequency table.

A bin layout has one row per histogram: ``measure``, ``bin_count``, ``start``, ``width`` and the
measure's ``value_count``. Its size does not depend on the data, so it is broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import square
from tillroll.operators.frequencies import (
    compute_basic_stats,
    compute_moments,
    compute_quantiles,
)
from tillroll.operators.results import create_local_table
from tillroll.workspace import pin

CURVE_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-12

# Guards floor and ceil against floating-point error when a quotient should be an exact integer.
_ROUNDING_TOLERANCE = 1e-9

# At 12 bandwidths a Gaussian kernel is below 1e-31 of its peak, negligible in double precision.
_KERNEL_CUTOFF = 12


def compute_fixed_bins(
    frequency_df: DataFrame, bin_specs: Sequence[tuple[str, int]]
) -> DataFrame:
    """Return the bin layout for the given ``(measure, bin_count)`` pairs."""
    rows = [
        {"measure": measure, "bin_count": bin_count} for measure, bin_count in bin_specs
    ]
    specs_df = create_local_table(
        frequency_df.sparkSession, rows, "measure string, bin_count int"
    )
    return _layout(
        compute_basic_stats(frequency_df).join(F.broadcast(specs_df), "measure"),
        F.col("bin_count"),
    )


def compute_auto_bins(frequency_df: DataFrame) -> DataFrame:
    """Return a bin layout using the larger of the Sturges and Freedman-Diaconis bin counts."""
    count = F.col("value_count")
    span = F.col("max_value") - F.col("min_value")
    sturges = F.log2(count) + 1
    freedman_diaconis = F.try_divide(
        span * F.cbrt(count), 2 * (F.col("q3") - F.col("q1"))
    )
    bin_count = F.ceil(F.greatest(sturges, freedman_diaconis) - _ROUNDING_TOLERANCE)
    stats_df = compute_basic_stats(frequency_df).join(
        F.broadcast(compute_quantiles(frequency_df)), "measure"
    )
    return _layout(stats_df, F.when(span > 0, bin_count).otherwise(1))


def histogram(
    frequency_df: DataFrame, layout_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return each bin's edges, ``frequency`` and ``percent`` of the measure's values.

    Bins include their lower edge, and the last bin also includes the maximum. ``keep_empty`` is
    intended for fixed layouts; automatic ones can have far more bins than values.
    """
    bin_index = F.floor(
        (F.col("value") - F.col("start")) / F.col("width") + _ROUNDING_TOLERANCE
    )
    binned_df = frequency_df.join(F.broadcast(layout_df), "measure").select(
        *layout_df.columns,
        F.least(bin_index, F.col("bin_count") - 1).alias("bin_no"),
        "weight"
    )
    if keep_empty:
        all_bins = F.explode(F.sequence(F.lit(0), F.col("bin_count") - 1)).alias(
            "bin_no"
        )
        binned_df = binned_df.unionByName(
            layout_df.select("*", all_bins, F.lit(0).alias("weight"))
        )
    return (
        binned_df.groupBy(*layout_df.columns, "bin_no")
        .agg(F.sum("weight").alias("frequency"))
        .select(
            "measure",
            "bin_count",
            F.col("bin_no").cast(layout_df.schema["bin_count"].dataType),
            (F.col("start") + F.col("bin_no") * F.col("width")).alias("lower_edge"),
            (F.col("start") + (F.col("bin_no") + 1) * F.col("width")).alias(
                "upper_edge"
            ),
            "frequency",
            (100.0 * F.col("frequency") / F.col("value_count")).alias("percent"),
        )
    )


def estimate_kernel_density(
    frequency_df: DataFrame, layout_df: DataFrame, num_points: int = CURVE_POINTS
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a grid from minimum to maximum.

    Each distinct value contributes to the grid points within the kernel cutoff. ``scaled_count``
    scales the density to the histogram defined by ``layout_df``. Constant measures yield no rows.
    """
    count = F.col("value_count")
    min_value = F.col("min_value")
    step = F.col("step")
    grid_df = pin(
        compute_moments(frequency_df)
        .filter(F.col("max_value") > min_value)
        .join(F.broadcast(layout_df.select("measure", "width")), "measure")
        .withColumn("step", (F.col("max_value") - min_value) / (num_points - 1))
        .withColumn("bandwidth", F.col("std_dev") * F.pow(count, -0.2))
    )
    offset = F.col("value") - min_value
    radius = _KERNEL_CUTOFF * F.col("bandwidth")
    first_index = F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast("int")
    last_index = F.least(F.ceil((offset + radius) / step), F.lit(num_points - 1)).cast(
        "int"
    )
    kernel = _normal_density(F.col("point_no") * step - offset, F.col("bandwidth"))
    kernel_sums_df = (
        frequency_df.join(F.broadcast(grid_df), "measure")
        .withColumn("point_no", F.explode(F.sequence(first_index, last_index)))
        .groupBy("measure", "point_no")
        .agg(F.sum(kernel * F.col("weight") / count).alias("mass"))
    )
    density = F.when(F.col("mass") >= NEGLIGIBLE_DENSITY, F.col("mass")).otherwise(0.0)
    return (
        grid_df.withColumn("point_no", _explode_point_indices(num_points))
        .join(F.broadcast(kernel_sums_df), ["measure", "point_no"], "left")
        .select(
            "measure",
            "point_no",
            (min_value + F.col("point_no") * step).alias("point_value"),
            density.alias("density"),
            (density * count * F.col("width")).alias("scaled_count"),
        )
    )


def fit_normal_curve(
    df: DataFrame, column: str, num_points: int = CURVE_POINTS, num_std_devs: float = 4
) -> DataFrame:
    """Return the fitted normal density within ``num_std_devs`` of the mean; empty if constant."""
    stats_df = df.agg(
        F.avg(column).alias("mean_value"),
        F.stddev_samp(column).alias("std_dev"),
        (F.max(column) > F.min(column)).alias("varies"),
    )
    offset = (
        (2 * F.col("point_no") / (num_points - 1) - 1) * num_std_devs * F.col("std_dev")
    )
    return (
        stats_df.filter("varies")
        .withColumn("point_no", _explode_point_indices(num_points))
        .select(
            "point_no",
            (F.col("mean_value") + offset).alias("point_value"),
            _normal_density(offset, F.col("std_dev")).alias("density"),
            "mean_value",
            "std_dev",
        )
    )


def _layout(stats_df: DataFrame, bin_count: Column) -> DataFrame:
    """Build a bin layout spanning minimum to maximum, or 0.5 either side of a constant."""
    span = F.col("max_value") - F.col("min_value")
    return stats_df.select(
        "measure",
        bin_count.alias("bin_count"),
        (F.col("min_value") - F.when(span > 0, 0.0).otherwise(0.5)).alias("start"),
        (F.when(span > 0, span).otherwise(1.0) / bin_count).alias("width"),
        "value_count",
    )


def _explode_point_indices(num_points: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))


def _normal_density(offset: Column, std_dev: Column) -> Column:
    return F.exp(-square(offset / std_dev) / 2) / (std_dev * math.sqrt(2 * math.pi))
