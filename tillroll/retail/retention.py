"""Customer retention datasets: features from the first half of the period, labels from the second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_days, midpoint, wall_clock
from tillroll.functions.line_rules import UNKNOWN
from tillroll.operators.encoding import label_encode
from tillroll.retail.customers import RFM, aggregate_purchases
from tillroll.workspace import pin

ACTIVITY_FEATURES = [
    "recency",
    "frequency",
    "total_revenue",
    "avg_revenue",
    "total_quantity",
    "avg_quantity",
]
FEATURES = [*ACTIVITY_FEATURES, "country_code"]


class MidpointSplit:
    """Valid sales split at the midpoint of their date range. Undated line items are in neither half.

    The midpoint is collected to the driver and used as a literal, so predicate pushdown lets a
    scan of one half skip the files and row groups of the other.
    """

    def __init__(self, valid_sales: DataFrame) -> None:
        min_date = F.min("invoice_date")
        max_date = F.max("invoice_date")
        self.midpoint, self.end = map(
            wall_clock, valid_sales.agg(midpoint(min_date, max_date), max_date).first()
        )
        self._valid = valid_sales
        self._is_early = F.col("invoice_date") <= self.midpoint
        self._is_late = F.col("invoice_date") > self.midpoint

    def labelled_purchases(self) -> DataFrame:
        """Return recency, total quantity and the ``returned`` label for each first-half customer."""
        last_purchase = F.max(F.when(self._is_early, F.col("invoice_date")))
        customers = self._valid.groupBy("customer_id").agg(
            elapsed_days(last_purchase, self.midpoint).alias("recency"),
            F.sum(F.when(self._is_early, F.col("quantity"))).alias("total_quantity"),
            F.max(self._is_late).cast("int").alias("returned"),
        )
        return customers.dropna(subset="recency")

    def labelled_activity(self) -> DataFrame:
        """Return first-half activity per customer and whether they ``returned`` in the second half."""
        return aggregate_customer_activity(self._valid, self.midpoint)

    def labelled_customers(self) -> DataFrame:
        """Return ``labelled_activity`` with the country label-encoded, covering all model ``FEATURES``."""
        return label_encode(
            pin(self.labelled_activity()), "country", "customer_id"
        ).select(
            "customer_id", *ACTIVITY_FEATURES, "country", "country_code", "returned"
        )

    def current_customers(self) -> DataFrame:
        """Return second-half activity per customer as of the end of the period, for scoring."""
        return pin(
            aggregate_customer_activity(
                self._valid.filter(self._is_late), self.end
            ).drop("returned")
        )

    def rfm_per_half(self) -> DataFrame:
        """Return recency, frequency and monetary value per customer and ``half`` with purchases.

        ``half`` is ``early`` or ``late``, and recency is measured as of the end of that half.
        """
        half = F.when(self._is_early, "early").when(self._is_late, "late")
        totals = aggregate_purchases(
            self._valid.withColumn("half", half).dropna(subset="half"), "half"
        )
        half_end = F.when(F.col("half") == "early", self.midpoint).otherwise(self.end)
        recency = elapsed_days(F.col("last_purchase"), half_end)
        return totals.withColumn("recency", recency).select("customer_id", "half", *RFM)

    def balance(self) -> DataFrame:
        """Return one row with the midpoint, line counts per half and first-half customer class counts."""
        line_counts = self._valid.groupBy("customer_id").agg(
            F.count_if(self._is_early).alias("early"),
            F.count_if(self._is_late).alias("late"),
        )
        has_early_purchase = F.col("early") > 0
        has_late_purchase = F.col("late") > 0
        return line_counts.agg(
            self.midpoint.alias("midpoint"),
            F.zeroifnull(F.sum("early")).alias("early_line_count"),
            F.zeroifnull(F.sum("late")).alias("late_line_count"),
            F.count_if(has_early_purchase).alias("customer_count"),
            F.count_if(has_early_purchase & has_late_purchase).alias("returned_count"),
            F.count_if(has_early_purchase & ~has_late_purchase).alias(
                "not_returned_count"
            ),
        )


def aggregate_customer_activity(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Compute each customer's ``ACTIVITY_FEATURES`` and most frequent country as of ``cutoff``.

    ``returned`` indicates whether the customer made a purchase after the cutoff.

    Grouping sets pre-aggregate by (customer, country) and (customer, invoice) in a single scan. This
    limits skew, as a large account reaches the final aggregation as a few partial aggregates.
    """
    is_after_cutoff = F.col("invoice_date") > cutoff
    activity_columns = ["country", "invoice", "invoice_date", "revenue", "quantity"]
    masked_df = lines.filter(F.col("invoice_date").isNotNull()).select(
        "customer_id",
        is_after_cutoff.cast("int").alias("returned"),
        *[
            F.when(~is_after_cutoff, F.col(name)).alias(name)
            for name in activity_columns
        ],
    )
    grouping_sets = [["customer_id", "country"], ["customer_id", "invoice"]]
    is_country_group = F.grouping("country") == 0
    partial_aggregates = masked_df.groupingSets(
        grouping_sets, "customer_id", "country", "invoice"
    ).agg(
        F.max("returned").alias("returned"),
        F.max("invoice_date").alias("last_purchase"),
        F.when(is_country_group, F.count("invoice_date")).alias("lines"),
        F.when(is_country_group, F.sum("revenue")).alias("revenue"),
        F.when(is_country_group, F.sum("quantity")).alias("quantity"),
    )
    country_sort_key = F.when(
        F.col("country").isNotNull(), F.struct(-F.col("lines"), "country")
    )
    customers = partial_aggregates.groupBy("customer_id").agg(
        elapsed_days(F.max("last_purchase"), cutoff).alias("recency"),
        F.count("invoice").alias("frequency"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("lines")).alias("avg_revenue"),
        F.sum("quantity").alias("total_quantity"),
        F.try_divide(F.sum("quantity"), F.sum("lines")).alias("avg_quantity"),
        F.coalesce(F.min(country_sort_key).country, F.lit(UNKNOWN)).alias("country"),
        F.max("returned").alias("returned"),
    )
    return customers.dropna(subset="recency")


def with_baselines(customers: DataFrame, recency_threshold_days: int = 90) -> DataFrame:
    """Add two heuristic baselines for model comparison.

    ``predicted`` is 1 if recency is below ``recency_threshold_days``, and ``score`` ranks
    customers by ``total_quantity / (recency + 1)``.
    """
    return customers.withColumns(
        {
            "predicted": (F.col("recency") < recency_threshold_days).cast("int"),
            "score": F.col("total_quantity") / (F.col("recency") + 1),
        }
    )


def label_counts(customers: DataFrame) -> DataFrame:
    """Return one row with the number of labelled customers, in total and per ``returned`` class."""
    return customers.agg(
        F.count("*").alias("customer_count"),
        F.count_if(F.col("returned") == 1).alias("returned_count"),
        F.count_if(F.col("returned") == 0).alias("not_returned_count"),
    )
