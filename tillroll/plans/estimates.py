"""Approximate aggregations for very large datasets."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail.estimates import (
    estimate_distinct_counts_by_country,
    estimate_value_quartiles,
)
from tillroll.retail.lines import filter_valid_sales
from tillroll.sources.tables import read_lines


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, invoice and product counts, per country and overall."""
    return estimate_distinct_counts_by_country(read_lines(spark, data_dir))


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of line, order and customer values."""
    return estimate_value_quartiles(filter_valid_sales(read_lines(spark, data_dir)))
