"""Invoice features and linear regression models for order value and line revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.retail.distributions import OrderValueDistribution
from tillroll.retail.invoices import roll_up_invoices
from tillroll.retail.lines import filter_sale_lines, filter_valid_sales
from tillroll.retail.revenue_models import (
    LineRevenueModel,
    OrderValueModel,
    compute_holdout_errors,
    with_holdout,
)
from tillroll.retail.sales import aggregate_revenue_by
from tillroll.sources.publish import publish_tables
from tillroll.sources.tables import read_lines


def invoice_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid sales by invoice, with totals, calendar features and a country code."""
    return roll_up_invoices(filter_valid_sales(read_lines(spark, data_dir)))


def invoice_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign invoices to a reproducible random 80/20 train/test split."""
    invoices = aggregate_revenue_by(
        filter_valid_sales(read_lines(spark, data_dir)), "invoice"
    )
    return with_holdout(invoices.select("invoice", "line_count"))


def order_value_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a model of log order value on 80% of the invoices, then score all invoices.

    Writes ``predictions``, ``holdout_metrics``, the order value distribution (``value_histogram``,
    ``value_density``) and the training fit reports (``fit_stats``, ``coefficients``,
    ``residual_diagnostics``, ``durbin_watson``). Returns ``predictions``.
    """
    invoices = invoice_features(spark, data_dir)
    model = OrderValueModel(invoices, hold_out=True)
    distribution = OrderValueDistribution(invoices)
    tables = {
        "value_density": distribution.density,
        "value_histogram": distribution.histogram,
        "durbin_watson": model.durbin_watson,
        "predictions": model.predictions,
        "residual_diagnostics": model.residual_diagnostics,
        "holdout_metrics": lambda: compute_holdout_errors(model.predictions()),
        "fit_stats": model.fit_stats,
        "coefficients": model.coefficients,
    }
    return publish_tables(spark, output_dir, tables)["predictions"]


def order_value_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the order-value model on the holdout set, on the log scale."""
    model = OrderValueModel(invoice_features(spark, data_dir), hold_out=True)
    return compute_holdout_errors(model.predictions())


def order_value_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all invoices and return coefficients, significance tests and confidence intervals."""
    return OrderValueModel(invoice_features(spark, data_dir)).coefficients()


def order_value_training_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients, significance tests and confidence intervals for the training set fit."""
    return OrderValueModel(
        invoice_features(spark, data_dir), hold_out=True
    ).counted_coefficients()


def order_value_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order-value model's fit, F test, likelihood and information criteria."""
    return OrderValueModel(invoice_features(spark, data_dir)).fit_stats()


def order_value_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the order-value model for non-normal residuals and an ill-conditioned design matrix."""
    return OrderValueModel(invoice_features(spark, data_dir)).residual_diagnostics()


def order_value_durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the order-value model's residuals for serial correlation in invoice order."""
    return OrderValueModel(invoice_features(spark, data_dir)).durbin_watson()


def line_revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress line revenue on quantity, price, discount and shipping, with tests and VIFs."""
    return _fit_line_model(spark, data_dir).coefficients()


def line_revenue_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ANOVA and fit statistics for the line revenue regression."""
    return _fit_line_model(spark, data_dir).anova()


def line_revenue_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each line's influence on the revenue regression by leverage and Cook's distance."""
    influence = _fit_line_model(spark, data_dir).influence()
    return influence.select(
        "row_id", "fitted", "residual", "leverage", "studentized", "cooks_distance"
    )


def _fit_line_model(spark: SparkSession, data_dir: str) -> LineRevenueModel:
    return LineRevenueModel(filter_sale_lines(read_lines(spark, data_dir)))
