"""Headline dashboard metrics, as numeric values and formatted display text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import format_amount, format_percent
from tillroll.operators.results import union_by_name, union_with_label

CURRENCY_SIGN = "£"

_COUNT_COLUMNS = ["line_count", "customer_count", "product_count", "country_count"]


def headline_figures(
    overview: DataFrame,
    sales_report: DataFrame,
    country_shares: DataFrame,
    retention_metrics: DataFrame,
    order_value_metrics: DataFrame,
) -> DataFrame:
    """Return one row per ``section`` and ``item``, with an ``amount`` or a model ``score``."""
    item, amount = F.col("item"), F.col("amount")
    counts = overview.select(*_COUNT_COLUMNS).unpivot(
        [], _COUNT_COLUMNS, "item", "amount"
    )
    count_text = F.when(item == "country_count", amount.cast("string"))
    kpis = sales_report.filter("section = 'kpi'")
    kpi_text = F.when(
        item != "max_quantity", format_amount(amount, prefix=CURRENCY_SIGN)
    )
    shares = country_shares.select("country", "share_percent").toDF("item", "amount")
    amounts = {
        "overview": (counts, count_text.otherwise(format_amount(amount, digits=0))),
        "kpi": (kpis, kpi_text.otherwise(format_amount(amount, digits=0))),
        "market_share": (shares, format_percent(amount)),
    }
    sections = {
        name: df.select(item, amount.cast("double"), text.alias("amount_text"))
        for name, (df, text) in amounts.items()
    }
    scores = union_by_name(
        retention_metrics.unpivot([], ["accuracy"], "item", "score"),
        order_value_metrics.unpivot([], ["r_squared"], "item", "score"),
    )
    sections["model"] = scores.withColumn(
        "score_text", format_percent(100 * F.col("score"))
    )
    return union_with_label(sections, "section")
