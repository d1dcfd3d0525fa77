"""Shared filters and derived columns for invoice lines.

There are two definitions of a sale. *Valid sales* have a customer and a positive quantity and
price, and feed the customer and order analyses. *Sale lines* are all lines except returns,
regardless of price or customer, and feed the batch summaries. Neither is deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.functions.labels import quantity_band, country_to_region, revenue_band
from tillroll.functions.numbers import indicator, nan_as_null

CORE_MEASURES = ["quantity", "price", "revenue"]
ALL_MEASURES = [*CORE_MEASURES, "discount", "shipping_cost"]


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add ``revenue`` and replace NaN with null in every double column."""
    cleaned_cols = {
        name: nan_as_null(name) for name, dtype in lines.dtypes if dtype == "double"
    }
    return lines.withColumns({**cleaned_cols, "revenue": line_rules.revenue()})


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer and a positive quantity and price, and add ``revenue``."""
    valid_sales = lines.filter(
        line_rules.has_customer() & line_rules.has_positive_amounts()
    )
    return valid_sales.withColumn("revenue", line_rules.revenue())


def filter_sale_lines(lines: DataFrame) -> DataFrame:
    """Filter out returns and add ``revenue``."""
    return with_revenue(lines.filter(line_rules.is_sale()))


def enrich(lines: DataFrame) -> DataFrame:
    """Add revenue, net revenue, calendar fields, region and flags, and fill missing descriptions.

    ``week_day`` ranges from 1 (Sunday) to 7 (Saturday). Also supports streaming DataFrames.
    """
    invoice_date = F.col("invoice_date").cast("date")
    return with_revenue(lines).withColumns(
        {
            "description": line_rules.product_name(),
            "net_revenue": line_rules.net_revenue(),
            "sale_year": F.year(invoice_date),
            "sale_month": F.month(invoice_date),
            "week_day": F.dayofweek(invoice_date),
            "region": country_to_region(F.col("country")),
            "customer_missing": indicator(~line_rules.has_customer()),
            "transaction_type": line_rules.transaction_type(),
            "high_value": line_rules.is_high_value(),
            "potential_score": line_rules.potential_score(),
        }
    )


def with_bands(lines: DataFrame) -> DataFrame:
    """Add ``revenue_band`` and ``quantity_band``."""
    return lines.withColumns(
        {
            "revenue_band": revenue_band(line_rules.revenue()),
            "quantity_band": quantity_band(F.col("quantity")),
        }
    )
