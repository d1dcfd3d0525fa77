"""Market basket analysis and cohort retention."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail.baskets import cross_sell_suggestions
from tillroll.retail.cohorts import cohort_activity
from tillroll.retail.lines import filter_valid_sales
from tillroll.sources.publish import write_table
from tillroll.sources.tables import read_lines
from tillroll.workspace import resolve_output_folder


def cross_sell_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the top ten co-purchased products for each product, with confidence and lift.

    Writes and returns ``cross_sell``.
    """
    suggestions = cross_sell_suggestions(
        filter_valid_sales(read_lines(spark, data_dir))
    )
    return write_table(
        suggestions, resolve_output_folder(spark, output_dir), "cross_sell"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts by first-purchase month."""
    return cohort_activity(filter_valid_sales(read_lines(spark, data_dir)))
