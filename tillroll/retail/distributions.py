"""Histograms and kernel density estimates of line and order values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frequencies import (
    averaged_steps,
    describe,
    build_frequency_table,
)
from tillroll.operators.histograms import (
    compute_auto_bins,
    compute_fixed_bins,
    histogram,
    estimate_kernel_density,
)
from tillroll.retail.lines import ALL_MEASURES, CORE_MEASURES, with_revenue
from tillroll.workspace import pin

LINE_HISTOGRAM_SPECS = (("quantity", 30), ("price", 30), ("revenue", 30), ("price", 50))


def line_frequencies(valid_sales: DataFrame) -> DataFrame:
    """Build the frequency table of quantity, price and revenue.

    Revenue is derived from quantity and price, so the scan only needs to group by those two.
    """
    counts = valid_sales.groupBy("quantity", "price").agg(F.count("*").alias("lines"))
    return build_frequency_table(with_revenue(counts), CORE_MEASURES, weight="lines")


def line_histograms(
    valid_sales: DataFrame, specs: Sequence[tuple[str, int]] = LINE_HISTOGRAM_SPECS
) -> DataFrame:
    """Build a histogram for each (measure, bin count) pair in ``specs``, including empty bins."""
    frequencies = line_frequencies(valid_sales)
    bins = histogram(
        frequencies, compute_fixed_bins(frequencies, specs), keep_empty=True
    )
    return bins.drop("percent").withColumnRenamed("frequency", "line_count")


def revenue_histogram(sales: DataFrame) -> DataFrame:
    """Build a histogram of line revenue with automatic binning, omitting empty bins."""
    frequencies = build_frequency_table(sales, ["revenue"])
    return histogram(frequencies, compute_auto_bins(frequencies)).select(
        "bin_no",
        "bin_count",
        "lower_edge",
        "upper_edge",
        F.col("frequency").alias("line_count"),
        F.col("percent").alias("line_percent"),
    )


def summarize_measures(sales: DataFrame) -> DataFrame:
    """Return summary statistics for the five line measures, with non-interpolated quartiles."""
    return describe(
        build_frequency_table(sales, ALL_MEASURES), ALL_MEASURES, averaged_steps
    )


class OrderValueDistribution:
    """The distribution of invoice ``total_revenue`` on the ``raw`` and ``log`` scales."""

    def __init__(self, invoices: DataFrame) -> None:
        scales = {"raw": F.col("total_revenue"), "log": F.log1p("total_revenue")}
        self._table = build_frequency_table(invoices, scales)
        self._layout = pin(compute_auto_bins(self._table))

    def histogram(self) -> DataFrame:
        """Build a histogram for each scale with automatic binning, omitting empty bins."""
        return histogram(self._table, self._layout).select(
            F.col("measure").alias("value_scale"),
            "bin_no",
            "bin_count",
            "lower_edge",
            "upper_edge",
            F.col("frequency").alias("invoice_count"),
        )

    def density(self) -> DataFrame:
        """Estimate the kernel density for each scale, also rescaled to overlay the histogram."""
        return estimate_kernel_density(self._table, self._layout).withColumnRenamed(
            "measure", "value_scale"
        )
