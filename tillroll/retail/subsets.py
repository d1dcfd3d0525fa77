"""Route enriched invoice lines into subsets and write them in a single pass.

Each non-empty subset is a Parquet partition, ``line_subsets/subset=<name>``, readable on its own.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.retail.lines import enrich
from tillroll.session import setting_unless_chosen
from tillroll.sources.publish import write_table
from tillroll.sources.tables import SCHEMAS

LINE_SUBSETS = "line_subsets"
SUBSETS = SALES, RETURNS, CUSTOMERS_KNOWN = "sales", "returns", "customers_known"

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Spark falls back to a sort-based write as soon as a task has this many files open.
_MAX_WRITERS = str(len(SUBSETS) + 1)


def route_to_subsets(lines_df: DataFrame) -> DataFrame:
    """Enrich each line and emit one row per ``subset`` it belongs to. Supports streaming input.

    Each line goes to ``sales`` or ``returns``, and also ``customers_known`` if it has a customer.
    """
    base_subset = F.when(line_rules.is_sale(), SALES).otherwise(RETURNS)
    subsets = F.when(
        line_rules.has_customer(), F.array(base_subset, F.lit(CUSTOMERS_KNOWN))
    )
    return enrich(lines_df).withColumn(
        "subset", F.explode_outer(subsets.otherwise(F.array(base_subset)))
    )


def subset(routed_df: DataFrame, name: str) -> DataFrame:
    """Filter to one subset. For stored subsets, partition pruning skips the other files."""
    return routed_df.filter(F.col("subset") == name).drop("subset")


def write_subsets(lines_df: DataFrame, folder: str) -> DataFrame:
    """Route the lines, overwrite the subsets stored in ``folder`` and read them back."""
    with concurrent_subset_writers(lines_df.sparkSession):
        return write_table(
            route_to_subsets(lines_df), folder, LINE_SUBSETS, partition_by=["subset"]
        )


def read_subsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the subsets written by a batch or streaming job, ignoring uncommitted output."""
    empty_df = spark.read.schema(SCHEMAS["invoice_lines"]).parquet()
    return spark.read.schema(route_to_subsets(empty_df).schema).parquet(
        f"{folder}/{LINE_SUBSETS}"
    )


def concurrent_subset_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let each task keep one file open per subset to avoid sorting on write."""
    return setting_unless_chosen(spark, _MAX_WRITERS_SETTING, _MAX_WRITERS)


def enable_concurrent_subset_writers(spark: SparkSession) -> None:
    """Like ``concurrent_subset_writers``, but leave the config set for asynchronous writes."""
    if spark.conf.get(_MAX_WRITERS_SETTING, None) is None:
        spark.conf.set(_MAX_WRITERS_SETTING, _MAX_WRITERS)
