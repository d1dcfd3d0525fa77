"""Data profiling and cleaning for invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail import profiling
from tillroll.retail.cleaning import OutlierRemoval, rule_audit
from tillroll.retail.lines import CORE_MEASURES
from tillroll.sources.publish import publish_tables
from tillroll.sources.tables import read_lines


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, columns, customers, products and countries in the raw data."""
    return profiling.overview(read_lines(spark, data_dir))


def data_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column's data type, non-null count and summary statistics before cleaning.

    Writes ``column_profile``, ``overview`` and ``first_lines``. Returns ``column_profile``.
    """
    lines = read_lines(spark, data_dir)
    tables = {
        "column_profile": lambda: profiling.column_profile(lines),
        "overview": profiling.overview(lines),
        "first_lines": profiling.first_lines(lines),
    }
    return publish_tables(spark, output_dir, tables)["column_profile"]


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's null count before and after missing-value handling."""
    return profiling.missing_values(read_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule when filtering to valid sales."""
    return rule_audit(read_lines(spark, data_dir))


def outlier_fence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles, IQR fences and removed row counts for the quantity and price filters."""
    return OutlierRemoval(read_lines(spark, data_dir)).fence_report()


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot stats for quantity, price and revenue before and after outlier removal."""
    return OutlierRemoval(read_lines(spark, data_dir)).box_stats()


def outlier_effect_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of outlier removal on each country's line count and revenue."""
    return OutlierRemoval(read_lines(spark, data_dir)).effect_by_country()


def clean_lines_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing descriptions, filter to valid sales and remove quantity and price outliers.

    Writes ``clean_lines`` and the reports ``missing_values``, ``rule_audit``, ``outlier_fences``
    and ``box_stats``. Returns the main columns of ``clean_lines``.
    """
    lines = read_lines(spark, data_dir)
    outlier_removal = OutlierRemoval(lines)
    tables = {
        "clean_lines": outlier_removal.clean_lines,
        "box_stats": outlier_removal.box_stats,
        "outlier_fences": outlier_removal.fence_report,
        "missing_values": lambda: profiling.missing_values(lines),
        "rule_audit": outlier_removal.rule_audit,
    }
    return publish_tables(spark, output_dir, tables)["clean_lines"].select(
        "row_id", "invoice", "stock_code", "description", "customer_id", *CORE_MEASURES
    )
