"""Linear regression models for order value and line item revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.holdout import in_holdout
from tillroll.operators import residuals
from tillroll.operators.least_squares import (
    build_coefficient_table,
    fit_least_squares,
    summarize_fit,
)

HOLDOUT_SEED = 63

ORDER_FEATURES = [
    "total_quantity",
    "avg_price",
    "unique_products",
    "day_of_week",
    "hour_of_day",
    "month_of_year",
    "country_code",
]
LINE_FEATURES = ["quantity", "price", "discount", "shipping_cost"]


def with_holdout(invoices: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Add an ``is_test`` flag that assigns about 20% of invoices to the test set."""
    return invoices.withColumn("is_test", in_holdout("invoice", seed))


class OrderValueModel:
    """OLS regression of an invoice's log revenue on size, price, time and country features.

    Uses invoice-level aggregates with a non-null date. If ``hold_out`` is true, test rows are
    excluded from the fit and its diagnostics, but still appear in ``predictions``.
    """

    def __init__(self, invoices: DataFrame, hold_out: bool = False) -> None:
        self._spark = invoices.sparkSession
        self._dated = with_holdout(invoices.filter(F.col("invoice_date").isNotNull()))
        self._training = (
            self._dated.filter(~F.col("is_test")) if hold_out else self._dated
        )
        self.fit = fit_least_squares(self._training, ORDER_FEATURES, "log_revenue")

    def predictions(self) -> DataFrame:
        """Return the ``actual`` and ``predicted`` log revenue of every dated invoice."""
        return self._dated.select(
            "invoice",
            "is_test",
            F.col("log_revenue").alias("actual"),
            self.fit.predicted().alias("predicted"),
        )

    def coefficients(self) -> DataFrame:
        """Return each term's estimate, standard error, t-test and 95% confidence interval."""
        return build_coefficient_table(self._spark, self.fit).drop("vif")

    def counted_coefficients(self) -> DataFrame:
        """Return ``coefficients`` with the counts of all dated invoices and of training invoices."""
        counts = {
            "invoice_count": self._dated.count(),
            "training_count": self._training.count(),
        }
        coefficients_df = self.coefficients()
        count_columns = [
            F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
        ]
        return coefficients_df.select(
            "term", *count_columns, *coefficients_df.drop("term").columns
        )

    def fit_stats(self) -> DataFrame:
        """Return one row with R-squared, the F-test, log-likelihood, AIC and BIC."""
        return summarize_fit(self._spark, self.fit).select(
            F.col("row_count").alias("invoice_count"),
            "model_df",
            "r_squared",
            "adj_r_squared",
            "f_value",
            "f_p_value",
            "log_likelihood",
            "aic",
            "bic",
        )

    def residual_diagnostics(self) -> DataFrame:
        """Return one row with residual skewness, kurtosis and normality, plus the condition number."""
        diagnostics = residuals.compute_normality_diagnostics(self._training, self.fit)
        return diagnostics.withColumnRenamed("row_count", "invoice_count")

    def durbin_watson(self) -> DataFrame:
        """Return one row with the Durbin-Watson statistic for residual autocorrelation in invoice order."""
        statistic = residuals.durbin_watson(
            self._training, self.fit, order_by="invoice"
        )
        return statistic.withColumnRenamed("row_count", "invoice_count")


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Return one row of test-set error metrics for the order-value ``predictions``."""
    metrics = residuals.compute_error_metrics(
        predictions, "actual", "predicted", scored="is_test"
    )
    return metrics.withColumnsRenamed(
        {"row_count": "invoice_count", "scored_count": "test_count"}
    )


class LineRevenueModel:
    """OLS regression of line item revenue on quantity, price, discount and shipping cost.

    Rows with a missing value in any of these columns are excluded.
    """

    def __init__(self, sales: DataFrame) -> None:
        self._sales = sales
        self.fit = fit_least_squares(sales, LINE_FEATURES, "revenue")

    def coefficients(self) -> DataFrame:
        """Return each term's estimate, standard error, t-test and variance inflation factor."""
        coefficients_df = build_coefficient_table(self._sales.sparkSession, self.fit)
        return coefficients_df.drop("ci_low", "ci_high", "significant")

    def anova(self) -> DataFrame:
        """Return one row with the analysis of variance and goodness-of-fit statistics."""
        return (
            summarize_fit(self._sales.sparkSession, self.fit)
            .select(F.lit(self._sales.count()).cast("bigint").alias("lines_read"), "*")
            .withColumnsRenamed(
                {"row_count": "lines_used", "target_mean": "mean_revenue"}
            )
            .drop("log_likelihood", "aic", "bic")
        )

    def influence(self) -> DataFrame:
        """Return each line item used in the fit with its residual, leverage and influence."""
        return residuals.influence(
            self._sales.dropna(subset=[*LINE_FEATURES, "revenue"]), self.fit
        )
