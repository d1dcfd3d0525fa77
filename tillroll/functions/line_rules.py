"""Row-level business rules, as expressions over the standard invoice line columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns, indicator, nan_as_null

UNKNOWN = "Unknown"
HIGH_VALUE_REVENUE = 150


def revenue() -> Column:
    """Return quantity times price, before discount and shipping."""
    return nan_as_null(F.col("quantity") * F.col("price"))


def net_revenue() -> Column:
    """Return discounted revenue plus shipping cost."""
    return nan_as_null(
        F.col("revenue") * (1 - F.col("discount")) + F.col("shipping_cost")
    )


def has_customer() -> Column:
    """Check whether the line has a customer ID. Guest purchases have none."""
    return F.col("customer_id").isNotNull()


def has_positive_amounts() -> Column:
    """Check whether quantity and price are positive. The comparisons are pushed down to Parquet."""
    return (F.col("quantity") > 0) & (F.col("price") > 0) & ~F.isnan("price")


def is_sale() -> Column:
    """Check whether the quantity is non-negative. A null quantity counts as a return."""
    return F.col("quantity").isNotNull() & (F.col("quantity") >= 0)


def transaction_type() -> Column:
    """Classify the line as ``Sale`` or ``Return``."""
    return F.when(is_sale(), "Sale").otherwise("Return")


def is_high_value(threshold: float = HIGH_VALUE_REVENUE) -> Column:
    """Check whether revenue is at least ``threshold``. False if revenue is null."""
    return F.coalesce(F.col("revenue") >= threshold, F.lit(False))


def potential_score() -> Column:
    """Count how many of quantity, price and revenue are positive (0 to 3)."""
    return sum_columns(
        indicator(nan_as_null(name) > 0) for name in ("quantity", "price", "revenue")
    )


def product_name() -> Column:
    """Return the description, or ``Unknown`` if it is null, empty or all spaces."""
    return F.when(F.trim("description") != "", F.col("description")).otherwise(UNKNOWN)
