"""Streaming jobs that process all available input and then report on their output tables.

Rerunning a job with the same ``output_dir`` reads only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.retail.customers import RFM, snapshot_recency
from tillroll.retail.subsets import concurrent_subset_writers, read_subsets
from tillroll.sources.tables import stream_table
from tillroll.streaming import streams
from tillroll.workspace import resolve_output_folder


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV exports into ``ingested_lines`` and return counts and revenue per file."""
    folder = resolve_output_folder(spark, output_dir)
    streams.await_termination(
        streams.ingest_csv_files(stream_table(spark, data_dir, "csv_files"), folder)
    )
    return (
        spark.read.parquet(f"{folder}/{streams.INGESTED_LINES}")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("invoice_date").isNull()).alias("undated_count"),
            F.count_if(~line_rules.has_customer()).alias("anonymous_count"),
            F.sum(line_rules.revenue()).alias("total_revenue"),
        )
    )


def stream_route_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route new lines to ``sales``, ``returns`` and ``customers_known``, and return totals."""
    folder = resolve_output_folder(spark, output_dir)
    lines = stream_table(spark, data_dir, "invoice_lines")
    with concurrent_subset_writers(spark):
        streams.await_termination(streams.route_lines(lines, folder))
    return (
        read_subsets(spark, folder)
        .groupBy("subset", "region")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("high_value").alias("high_value_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update revenue by month and country, including late-arriving lines."""
    folder = resolve_output_folder(spark, output_dir)
    lines = stream_table(spark, data_dir, "invoice_lines")
    streams.await_termination(streams.track_monthly_revenue(lines, folder))
    return streams.read_tracked_table(spark, folder, streams.MONTHLY_REVENUE)


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's last purchase, order count and spend.

    A new purchase can change every customer's recency, so it is computed on read, not stored.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = stream_table(spark, data_dir, "invoice_lines")
    streams.await_termination(streams.track_customers(lines, folder))
    totals = streams.read_tracked_table(spark, folder, streams.CUSTOMER_TOTALS)
    return totals.withColumn("recency", snapshot_recency(totals)).select(
        "customer_id", "last_purchase", *RFM
    )
