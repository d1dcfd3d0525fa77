"""Monthly cohort retention analysis, with customers grouped by month of first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, year_month
from tillroll.workspace import pin


def cohort_activity(valid_sales: DataFrame) -> DataFrame:
    """Return active customers and revenue per cohort and month, through the last month of data.

    Lines with a null date are excluded. Pre-aggregating to one row per customer and month keeps
    large accounts from skewing the later stages.
    """
    monthly = (
        valid_sales.filter(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", month_start(F.col("invoice_date")).alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    month_offset = F.months_between("month", "cohort").cast("int").alias("months_since")
    activity = pin(
        monthly.groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_count"), F.sum("revenue").alias("total_revenue")
        )
        .select("*", month_offset)
    )
    last_month = F.lit(activity.agg(F.max("month").cast("string")).first()[0]).cast(
        "date"
    )
    offsets = F.sequence(F.lit(0), F.months_between(last_month, "cohort").cast("int"))
    month_spine = activity.filter("months_since = 0").select(
        "cohort",
        F.explode(offsets).alias("months_since"),
        F.col("active_count").alias("cohort_size"),
    )
    filled = month_spine.join(activity, ["cohort", "months_since"], "left").fillna(0)
    return filled.select(
        year_month(F.col("cohort")).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_count",
        (100 * F.col("active_count") / F.col("cohort_size")).alias("retention_percent"),
        "total_revenue",
    )
