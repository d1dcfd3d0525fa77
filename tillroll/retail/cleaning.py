"""Data cleaning for invoice lines: missing-value rules and outlier removal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_rules
from tillroll.operators import outliers
from tillroll.operators.frequencies import build_frequency_table
from tillroll.operators.results import aggregate_rows
from tillroll.retail.lines import CORE_MEASURES, filter_valid_sales
from tillroll.workspace import pin


def rule_audit(lines: DataFrame) -> DataFrame:
    """Return the row counts before and after each validation rule, and the number removed."""
    return _build_cleaning_audit(
        lines.withColumns({"is_known": line_rules.has_customer(), "lines": F.lit(1)})
    )


def _build_cleaning_audit(counts: DataFrame) -> DataFrame:
    def count_lines(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("lines"))))

    rules = {
        "known_customer": F.col("is_known"),
        "positive_quantity_and_price": line_rules.has_positive_amounts(),
    }
    steps, passes_prior_rules = [], F.lit(True)
    for step_no, (rule_name, rule) in enumerate(rules.items(), start=1):
        before = count_lines(passes_prior_rules)
        after = count_lines(passes_prior_rules & rule)
        steps.append(
            {
                "step_no": F.lit(step_no),
                "rule_name": F.lit(rule_name),
                "rows_before": before,
                "rows_after": after,
                "rows_removed": before - after,
            }
        )
        passes_prior_rules &= rule
    return aggregate_rows(counts, steps)


class OutlierRemoval:
    """Remove outliers from the valid sales, first by quantity and then by price.

    A single scan counts the lines by quantity and price. The audit, both passes and their reports
    reuse those counts, so the input is only rescanned when line-level data is needed.
    """

    def __init__(
        self, lines: DataFrame, iqr_multiplier: float = outliers.IQR_MULTIPLIER
    ) -> None:
        self._lines = lines
        self._reach = iqr_multiplier
        grouped = lines.groupBy(
            line_rules.has_customer().alias("is_known"), "quantity", "price"
        )
        self._all_counts = pin(grouped.agg(F.count("*").alias("lines")))
        self._counts = self._all_counts.filter("is_known")
        self._valid_counts = self._counts.filter(line_rules.has_positive_amounts())
        self.passes: Sequence[outliers.OutlierFilter] = outliers.fit_outlier_filters(
            self._valid_counts, ["quantity", "price"], "lines", iqr_multiplier
        )

    def clean_lines(self) -> DataFrame:
        """Return the valid sales without outliers, filling null descriptions with ``Unknown``."""
        inliers = filter_valid_sales(self._lines).filter(
            outliers.is_inlier(self.passes)
        )
        return inliers.fillna({"description": line_rules.UNKNOWN})

    def rule_audit(self) -> DataFrame:
        """Return the ``rule_audit`` of the lines without rescanning them."""
        return _build_cleaning_audit(self._all_counts)

    def fence_report(self) -> DataFrame:
        """Return the quartiles, IQR fences and removed row count for each pass."""
        return outliers.fence_report(self._valid_counts, self.passes, "lines")

    def box_stats(self) -> DataFrame:
        """Return box plot stats ``before`` (all known customers' lines) and ``after`` removal."""
        is_clean = line_rules.has_positive_amounts() & outliers.is_inlier(self.passes)
        measures = {
            f"{stage} {name}": F.when(condition, F.col(name))
            for stage, condition in (("before", F.lit(True)), ("after", is_clean))
            for name in CORE_MEASURES
        }
        counts = self._counts.withColumn("revenue", line_rules.revenue())
        frequencies = build_frequency_table(counts, measures, "lines")
        stats = outliers.box_stats(frequencies, list(measures), self._reach)
        label = F.split("measure", " ")
        return stats.select(
            label[0].alias("stage"), label[1].alias("measure"), *stats.columns[1:]
        )

    def effect_by_country(self) -> DataFrame:
        """Return line counts and revenue per country before and after applying global fences."""
        is_inlier = outliers.is_inlier(self.passes)
        revenue = F.col("revenue")
        removed_revenue = F.zeroifnull(F.sum(F.when(~is_inlier, revenue)))
        return (
            filter_valid_sales(self._lines)
            .filter(F.col("country").isNotNull())
            .groupBy("country")
            .agg(
                F.count("*").alias("line_count"),
                F.sum(revenue).alias("total_revenue"),
                F.count_if(is_inlier).alias("kept_count"),
                F.zeroifnull(F.sum(F.when(is_inlier, revenue))).alias("kept_revenue"),
                (100 * removed_revenue / F.sum(revenue)).alias("removed_percent"),
            )
        )
