"""Line-level queries that return invoice lines with derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month
from tillroll.retail.lines import (
    enrich,
    filter_sale_lines,
    filter_valid_sales,
    with_bands,
)
from tillroll.retail.subsets import write_subsets
from tillroll.retail.summaries import summarize_countries, with_country_totals
from tillroll.sources.tables import read_lines
from tillroll.workspace import resolve_output_folder


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive revenue, net revenue, calendar fields, region and business flags for every line."""
    return enrich(read_lines(spark, data_dir)).select(
        "row_id",
        "description",
        "revenue",
        "net_revenue",
        "sale_year",
        "sale_month",
        "week_day",
        "region",
        "customer_missing",
        "transaction_type",
        "high_value",
        "potential_score",
    )


def band_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every line with its revenue band and its quantity band."""
    return with_bands(read_lines(spark, data_dir)).select(
        "row_id", "revenue_band", "quantity_band"
    )


def valid_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the valid sales used as input to the customer and order analyses."""
    month = year_month(F.col("invoice_date")).alias("year_month")
    return filter_valid_sales(read_lines(spark, data_dir)).select(
        "row_id", "invoice", "stock_code", "customer_id", "country", month, "revenue"
    )


def split_line_subsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched lines partitioned by subset, and return the lines in each subset.

    Writes ``sales``, ``returns`` and ``customers_known`` in a single scan, with all source and
    derived columns, as Parquet under ``line_subsets/subset=<name>``.
    """
    subsets = write_subsets(
        read_lines(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return subsets.select("subset", "row_id", "customer_id", "quantity", "revenue")


def sales_with_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale line with its country's total revenue and revenue per client."""
    sales = filter_sale_lines(read_lines(spark, data_dir))
    countries = summarize_countries(sales)
    return with_country_totals(sales.select("row_id", "country", "revenue"), countries)
