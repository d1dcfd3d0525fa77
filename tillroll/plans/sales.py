"""Reports on valid sales by country, month and product."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail import sales
from tillroll.retail.lines import filter_valid_sales
from tillroll.sources.publish import publish_tables
from tillroll.sources.tables import read_lines


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by revenue, with mean line revenue and line count."""
    return sales.rank_countries(_load_country_revenue(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month."""
    return sales.aggregate_monthly_revenue(
        filter_valid_sales(read_lines(spark, data_dir))
    ).drop("line_count")


def top_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, quantity and customer metrics for the top ten countries by revenue."""
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    return sales.rank_countries(sales.compute_country_metrics(valid_sales), k=10)


def top_countries_by_mean_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten countries with the highest mean revenue per line."""
    return sales.top_k_by_mean_revenue(_load_country_revenue(spark, data_dir))


def top_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five countries' percentage shares of their combined revenue."""
    return sales.top_k_revenue_shares(_load_country_revenue(spark, data_dir))


def sales_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report KPIs, monthly revenue, top countries and best-selling products.

    Writes and returns ``sales_report``. Also writes ``top_country_metrics``, which adds mean
    revenue, line counts, quantities and customer counts for the top ten countries.
    """
    valid_sales = filter_valid_sales(read_lines(spark, data_dir))
    tables = {
        "sales_report": lambda: sales.sales_report(valid_sales),
        "top_country_metrics": top_country_metrics(spark, data_dir),
    }
    return publish_tables(spark, output_dir, tables)["sales_report"]


def _load_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.aggregate_revenue_by(
        filter_valid_sales(read_lines(spark, data_dir)), "country"
    )
