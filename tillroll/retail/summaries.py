"""Published sales summaries by country, region and product.

Unlike the rankings of valid sales, these keep a null country or category as a separate group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.functions.labels import country_to_region
from tillroll.functions.numbers import format_amount
from tillroll.operators.joins import join_skewed_lookup
from tillroll.operators.ordering import top_k
from tillroll.retail.lines import enrich
from tillroll.retail.sales import revenue_sort_order


def summarize_countries(sales_df: DataFrame) -> DataFrame:
    """Summarize known-customer sales by country: region, line/order/client counts and revenue."""
    return (
        sales_df.filter(line_rules.has_customer())
        .groupBy("country")
        .agg(
            country_to_region(F.col("country")).alias("region"),
            F.count("*").alias("line_count"),
            F.count_distinct("invoice").alias("order_count"),
            F.count_distinct("customer_id").alias("client_count"),
            F.sum("revenue").alias("total_revenue"),
            F.avg("revenue").alias("avg_revenue"),
        )
        .withColumn("revenue_per_client", F.try_divide("total_revenue", "client_count"))
    )


def with_country_totals(sales_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Join ``country_revenue`` and ``revenue_per_client`` onto each sale line by country."""
    totals_df = countries_df.select(
        "country", F.col("total_revenue").alias("country_revenue"), "revenue_per_client"
    )
    return join_skewed_lookup(
        sales_df, totals_df, "country", spread_by=F.struct(*sales_df.columns)
    )


def summarize_regions(countries_df: DataFrame) -> DataFrame:
    """Roll up the country summary by region. Clients are counted once per country."""
    return countries_df.groupBy("region").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("client_count").alias("client_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.avg("revenue_per_client").alias("avg_revenue_per_client"),
    )


def top_k_markets(countries_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by revenue, with revenue formatted for display."""
    return top_k(countries_df, revenue_sort_order("country"), k).select(
        "place",
        "country",
        "region",
        "order_count",
        "client_count",
        "total_revenue",
        "revenue_per_client",
        format_amount("total_revenue").alias("revenue_text"),
    )


def summarize_top_markets_by_region(countries_df: DataFrame, k: int = 12) -> DataFrame:
    """Return the country count and total revenue by region for the top ``k`` countries."""
    return (
        top_k_markets(countries_df, k)
        .groupBy("region")
        .agg(
            F.count("*").alias("country_count"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def summarize_products(sales_df: DataFrame) -> DataFrame:
    """Aggregate quantity, revenue and unweighted mean price by category and description."""
    return sales_df.groupBy(
        "category", line_rules.product_name().alias("description")
    ).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("price").alias("avg_price"),
    )


def top_k_products(products_df: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` rows of the product summary by revenue."""
    top_df = top_k(products_df, revenue_sort_order("category", "description"), k)
    return top_df.select("place", *products_df.columns)


def compute_return_rates(lines_df: DataFrame) -> DataFrame:
    """Compute return rates by product in a single pass, avoiding a join of sales and returns."""
    is_sale = line_rules.is_sale()
    return (
        lines_df.groupBy("category", line_rules.product_name().alias("description"))
        .agg(
            F.count_if(is_sale).alias("sale_count"),
            F.count_if(~is_sale).alias("return_count"),
            F.zeroifnull(F.sum(F.when(is_sale, F.col("quantity")))).alias("units_sold"),
            F.zeroifnull(F.sum(F.when(~is_sale, -F.col("quantity")))).alias(
                "units_returned"
            ),
            F.zeroifnull(F.sum(F.when(~is_sale, -line_rules.revenue()))).alias(
                "returned_value"
            ),
        )
        .withColumn("return_rate", F.try_divide("units_returned", "units_sold"))
    )


def summarize_gross_and_net_revenue(lines_df: DataFrame) -> DataFrame:
    """Aggregate line counts and gross and net revenue by region, month and transaction type."""
    return (
        enrich(lines_df)
        .groupBy("region", "sale_year", "sale_month", "transaction_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("high_value").alias("high_value_count"),
            F.sum("revenue").alias("gross_revenue"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
