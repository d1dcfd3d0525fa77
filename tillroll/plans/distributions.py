"""Distributions and correlations of line and order values."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.covariance import correlations
from tillroll.operators.histograms import fit_normal_curve
from tillroll.retail import distributions, sales
from tillroll.retail.lines import (
    ALL_MEASURES,
    CORE_MEASURES,
    filter_sale_lines,
    filter_valid_sales,
)
from tillroll.sources.publish import publish_tables
from tillroll.sources.tables import read_lines


def sales_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quantity, price, revenue, discount and shipping cost for sale lines."""
    return distributions.summarize_measures(
        filter_sale_lines(read_lines(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of quantity, price and revenue for valid sales."""
    pairs = correlations(filter_valid_sales(read_lines(spark, data_dir)), CORE_MEASURES)
    return pairs.select("measure_a", "measure_b", "correlation")


def correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the five sale line measures, with significance tests."""
    return correlations(filter_sale_lines(read_lines(spark, data_dir)), ALL_MEASURES)


def line_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a percentage histogram of line revenue, with automatic binning."""
    return distributions.revenue_histogram(
        filter_sale_lines(read_lines(spark, data_dir))
    )


def line_revenue_normal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal curve to line revenue, to compare with its histogram."""
    return fit_normal_curve(filter_sale_lines(read_lines(spark, data_dir)), "revenue")


def invoice_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of raw and log-transformed order values, with automatic binning."""
    return _load_order_values(spark, data_dir).histogram()


def invoice_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kernel densities of raw and log-transformed order values for histogram overlays."""
    return _load_order_values(spark, data_dir).density()


def distribution_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the tables for the distribution charts of valid sales.

    Writes and returns ``histograms`` of quantity, price and revenue. Also writes
    ``top_countries_by_mean_revenue``, ``top_country_shares``, ``correlation_matrix`` and
    ``monthly_revenue``.
    """
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    cube = sales.SalesCube(valid_sales)
    tables = {
        "histograms": lambda: distributions.line_histograms(valid_sales),
        "correlation_matrix": lambda: correlation_matrix(spark, data_dir),
        "top_countries_by_mean_revenue": sales.top_k_by_mean_revenue(cube.countries()),
        "top_country_shares": sales.top_k_revenue_shares(cube.countries()),
        "monthly_revenue": cube.months(),
    }
    return publish_tables(spark, output_dir, tables)["histograms"]


def _load_order_values(
    spark: SparkSession, data_dir: str
) -> distributions.OrderValueDistribution:
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    return distributions.OrderValueDistribution(
        sales.aggregate_revenue_by(valid_sales, "invoice")
    )
