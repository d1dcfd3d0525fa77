"""Reports on valid sales by country, month and product.

Rankings round revenue to cents and break ties by name, so they are deterministic.
Line items with a null country or description are excluded from rankings on that column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, year_month
from tillroll.functions.numbers import round_to_cents
from tillroll.operators.ordering import rank_all, top_k
from tillroll.operators.results import union_with_label
from tillroll.workspace import pin


def revenue_sort_order(*tie_breakers: str) -> list[Column | str]:
    """Return sort keys for descending ``total_revenue`` with nulls last, then ``tie_breakers``."""
    return [round_to_cents("total_revenue").desc_nulls_last(), *tie_breakers]


def aggregate_revenue_by(
    valid_sales: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    """Compute total and mean revenue, line count and any ``extra_aggs`` per non-null ``group_key``."""
    return (
        valid_sales.filter(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.avg("revenue").alias("avg_revenue"),
            F.count("*").alias("line_count"),
            *extra_aggs,
        )
    )


def rank_countries(countries: DataFrame, k: int | None = None) -> DataFrame:
    """Rank per-country ``aggregate_revenue_by`` output by revenue, limited to the top ``k`` if given."""
    sort_keys = revenue_sort_order("country")
    ranked_df = (
        rank_all(countries, sort_keys) if k is None else top_k(countries, sort_keys, k)
    )
    return ranked_df.select("country", "place", *countries.drop("country").columns)


def compute_country_metrics(valid_sales: DataFrame) -> DataFrame:
    """Aggregate revenue, line count, quantity and distinct customer count per country."""
    return aggregate_revenue_by(
        valid_sales,
        "country",
        F.sum("quantity").alias("total_quantity"),
        F.avg("quantity").alias("avg_quantity"),
        F.count_distinct("customer_id").alias("customer_count"),
    )


def top_k_by_mean_revenue(countries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` countries with the highest mean revenue per line item."""
    sort_keys = [F.round("avg_revenue", 6).desc(), "country"]
    return top_k(countries, sort_keys, k).select("country", "place", "avg_revenue")


def top_k_revenue_shares(countries: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` countries by revenue, each with its percentage of their combined revenue."""
    top_countries = top_k(countries, revenue_sort_order("country"), k)
    combined_revenue = F.sum("total_revenue").over(Window.partitionBy())
    share = 100 * F.col("total_revenue") / combined_revenue
    return top_countries.select(
        "country", "place", "total_revenue", share.alias("share_percent")
    )


def aggregate_monthly_revenue(
    valid_sales: DataFrame, group_keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute line count, revenue and any ``extra_aggs`` per ``year_month`` and ``group_keys``.

    Undated line items are grouped under a null month, and months without line items are omitted.
    Also supports streaming DataFrames.
    """
    return (
        valid_sales.groupBy(
            month_start(F.col("invoice_date")).alias("year_month"), *group_keys
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("revenue").alias("total_revenue"),
            *extra_aggs,
        )
        .withColumn("year_month", year_month(F.col("year_month")))
    )


class SalesCube:
    """Valid sales pre-aggregated by country and month, so that several reports share one scan."""

    def __init__(self, valid_sales: DataFrame) -> None:
        price_sum = F.sum("price").alias("prices")
        max_quantity = F.max("quantity").alias("largest")
        self._cells = pin(
            aggregate_monthly_revenue(valid_sales, ["country"], price_sum, max_quantity)
        )

    def headline_figures(self) -> DataFrame:
        """Return one row of KPIs: total revenue, unweighted mean price and maximum quantity."""
        return self._cells.agg(
            F.sum("total_revenue").alias("total_revenue"),
            (F.sum("prices") / F.sum("line_count")).alias("avg_price"),
            F.max("largest").alias("max_quantity"),
        )

    def months(self) -> DataFrame:
        """Return total revenue per month."""
        return self._cells.groupBy("year_month").agg(
            F.sum("total_revenue").alias("total_revenue")
        )

    def countries(self) -> DataFrame:
        """Roll up to one row per country, matching the output of ``aggregate_revenue_by``."""
        return (
            self._cells.filter(F.col("country").isNotNull())
            .groupBy("country")
            .agg(
                F.sum("total_revenue").alias("total_revenue"),
                (F.sum("total_revenue") / F.sum("line_count")).alias("avg_revenue"),
                F.sum("line_count").alias("line_count"),
            )
        )


def sales_report(valid_sales: DataFrame, k: int = 10) -> DataFrame:
    """Build the sales report as one table of ``section``, ``item``, ``place`` and ``amount``."""

    def build_section(df: DataFrame, item_column: str, amount_column: str) -> DataFrame:
        rank = F.col("place") if "place" in df.columns else F.lit(None).cast("int")
        return df.select(
            F.col(item_column).alias("item"),
            rank.alias("place"),
            F.col(amount_column).cast("double").alias("amount"),
        )

    cube = SalesCube(valid_sales)
    kpis = cube.headline_figures()
    countries = cube.countries()
    top_countries_by_lines = top_k(countries, [F.desc("line_count"), "country"], k)
    top_products = top_k(
        aggregate_revenue_by(valid_sales, "description"),
        revenue_sort_order("description"),
        k,
    )
    sections = {
        "kpi": build_section(
            kpis.unpivot([], kpis.columns, "name", "value"), "name", "value"
        ),
        "month_revenue": build_section(cube.months(), "year_month", "total_revenue"),
        "country_revenue": build_section(
            rank_countries(countries, k), "country", "total_revenue"
        ),
        "country_lines": build_section(top_countries_by_lines, "country", "line_count"),
        "product_revenue": build_section(top_products, "description", "total_revenue"),
    }
    return union_with_label(sections, "section")
