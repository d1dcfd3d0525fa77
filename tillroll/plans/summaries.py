"""Summaries of the sale lines by country, region and product."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail import summaries
from tillroll.retail.lines import filter_sale_lines
from tillroll.sources.publish import write_table
from tillroll.sources.tables import read_lines
from tillroll.workspace import resolve_output_folder


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize known customers' sales by country: lines, orders, clients and revenue."""
    return summaries.summarize_countries(filter_sale_lines(read_lines(spark, data_dir)))


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the country summary up to sales regions."""
    return summaries.summarize_regions(country_summary(spark, data_dir))


def top_market_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 markets, with revenue formatted for a printed report."""
    return summaries.top_k_markets(country_summary(spark, data_dir))


def top_markets_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue of the top 12 markets by region."""
    return summaries.summarize_top_markets_by_region(country_summary(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quantity, revenue and mean price by category and description."""
    return summaries.summarize_products(filter_sale_lines(read_lines(spark, data_dir)))


def publish_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``top_products`` table with the top 25 products by revenue."""
    top_products = summaries.top_k_products(product_summary(spark, data_dir))
    return write_table(
        top_products, resolve_output_folder(spark, output_dir), "top_products"
    )


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, returns and the return rate for each product."""
    return summaries.compute_return_rates(read_lines(spark, data_dir))


def net_revenue_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross and net revenue by region, month and transaction type."""
    return summaries.summarize_gross_and_net_revenue(read_lines(spark, data_dir))
