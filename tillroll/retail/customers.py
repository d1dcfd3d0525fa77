"""Recency, frequency and monetary value (RFM) of each customer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.functions.dates import calendar_days, elapsed_days, wall_clock
from tillroll.operators.frequencies import describe, build_frequency_table
from tillroll.operators.scaling import standardize
from tillroll.workspace import pin

RFM = ["recency", "frequency", "monetary"]
STANDARDIZED_RFM = [f"z_{name}" for name in RFM]


def aggregate_purchases(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``last_purchase``, distinct invoice count and revenue by customer and ``keys``.

    Spark counts distinct invoices by shuffling on customer and invoice first, which avoids skew
    even when one account has a third of the lines.
    """
    return lines.groupBy("customer_id", *keys).agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )


def snapshot_recency(totals: DataFrame) -> Column:
    """Return recency in whole days, as of 24 hours after the latest purchase by any customer."""
    latest_purchase = totals.agg(F.max("last_purchase")).first()[0]
    return elapsed_days(F.col("last_purchase"), wall_clock(latest_purchase)) + 1


def rfm_at_snapshot(valid_sales: DataFrame) -> DataFrame:
    """Compute RFM as of the end of the data. Recency is null for customers with no dated lines."""
    totals = pin(aggregate_purchases(valid_sales))
    return totals.withColumn("recency", snapshot_recency(totals)).select(
        "customer_id", *RFM
    )


def rfm_as_of(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute RFM and sample z-scores from sale lines as of a given date (default: today)."""
    totals = pin(aggregate_purchases(sales.filter(line_rules.has_customer())))
    rfm = totals.withColumn(
        "recency", calendar_days(F.col("last_purchase"), as_of or date.today())
    )
    return standardize(rfm.select("customer_id", *RFM), RFM, sample=True)


def describe_rfm(rfm: DataFrame) -> DataFrame:
    """Return descriptive statistics for the three RFM measures."""
    return describe(build_frequency_table(rfm, RFM), RFM)
