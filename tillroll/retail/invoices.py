"""Aggregation of valid sales to one row per invoice.

The aggregation has two stages: lines are reduced to mergeable partial aggregates, which are then
merged per invoice. The same merge applies late-arriving lines to a stored invoice table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.encoding import label_encode
from tillroll.workspace import pin

_SUM_COLUMNS = ["line_count", "total_quantity", "total_revenue", "price_sum"]

# Each of these takes the invoice's first non-null value, ordered by row_id.
FIRST_VALUE_COLUMNS = ["customer_id", "country", "invoice_date"]


def filter_invoiced_sales(valid_sales: DataFrame) -> DataFrame:
    """Return the valid sales with a non-null invoice."""
    return valid_sales.filter(F.col("invoice").isNotNull())


def compute_invoice_partials(lines: DataFrame) -> DataFrame:
    """Compute partial aggregates per invoice and country, with the row ID of each first value.

    Grouping by country keeps all aggregation buffers fixed-width, which avoids sorting the lines.
    """
    dated_row_id = F.when(F.col("invoice_date").isNotNull(), F.col("row_id"))
    return lines.groupBy("invoice", "country").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("price").alias("price_sum"),
        *_first_value("customer_id", F.col("row_id")),
        *_first_value("invoice_date", dated_row_id),
        F.when(F.col("country").isNotNull(), F.min("row_id")).alias("country_row"),
    )


def merge_invoice_partials(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partials into one row per invoice with the same columns, plus any ``extra_aggs``."""
    first_values = [
        expr
        for name in FIRST_VALUE_COLUMNS
        for expr in _first_value(name, F.col(f"{name}_row"))
    ]
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return partials.groupBy("invoice").agg(*sums, *first_values, *extra_aggs)


def mean_price() -> Column:
    """Return the unweighted mean line price of a merged invoice."""
    return F.col("price_sum") / F.col("line_count")


def roll_up_invoices(valid_sales: DataFrame) -> DataFrame:
    """Return each invoice's totals, first values, calendar fields, country code and log revenue.

    ``day_of_week`` ranges from 0 (Monday) to 6 (Sunday).
    """
    lines = filter_invoiced_sales(valid_sales)
    # Counting distinct products separately limits the only line-level shuffle to two columns.
    product_counts = lines.groupBy("invoice").agg(
        F.count_distinct("stock_code").alias("unique_products")
    )
    invoices = (
        merge_invoice_partials(compute_invoice_partials(lines))
        .join(product_counts, "invoice")
        .select(
            "invoice",
            "total_quantity",
            mean_price().alias("avg_price"),
            "total_revenue",
            "unique_products",
            *FIRST_VALUE_COLUMNS,
        )
    )
    invoice_date = F.col("invoice_date").cast("date")
    calendar_cols = {
        "day_of_week": F.weekday(invoice_date),
        "hour_of_day": F.hour("invoice_date"),
        "month_of_year": F.month(invoice_date),
    }
    encoded = label_encode(
        pin(invoices).withColumns(calendar_cols), "country", "invoice"
    )
    return encoded.withColumn("log_revenue", F.log1p("total_revenue"))


def _first_value(name: str, row_id: Column) -> list[Column]:
    return [F.min_by(name, row_id).alias(name), F.min(row_id).alias(f"{name}_row")]
