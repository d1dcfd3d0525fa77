"""Residual diagnostics for least-squares fits, and model-agnostic prediction error metrics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import square
from tillroll.functions.probability import chi_squared_df2_upper_tail, omnibus_statistic
from tillroll.operators.least_squares import LinearFit
from tillroll.operators.ordering import GlobalWindow
from tillroll.operators.results import divide_or_nan, create_local_table

# A difference this small relative to its operands is floating-point error and is treated as zero.
_CANCELLATION_TOLERANCE = 1e-12


def compute_normality_diagnostics(df: DataFrame, fit: LinearFit) -> DataFrame:
    """Return one row of residual normality statistics and the design matrix's condition number.

    ``df`` must be the training data. The ``raw_`` moments divide by n, and the ``adj_`` ones are
    corrected for sample bias. The normality statistics are null for a perfect fit.
    """
    diagnostics = {"row_count": fit.count, "condition_number": fit.condition_number()}
    if fit.error_ss > 0:
        n = fit.count
        residuals_df = df.select(fit.residual().alias("residual"))
        skewness, excess_kurtosis = residuals_df.agg(
            F.skewness("residual"), F.kurtosis("residual")
        ).first()
        jarque_bera = n * (skewness**2 + excess_kurtosis**2 / 4) / 6
        omnibus = omnibus_statistic(n, skewness, excess_kurtosis + 3)
        diagnostics |= {
            "raw_skewness": skewness,
            "raw_kurtosis": excess_kurtosis + 3,
            "adj_skewness": divide_or_nan(skewness * math.sqrt(n * (n - 1)), n - 2),
            "adj_excess_kurtosis": divide_or_nan(
                (n - 1) * ((n + 1) * excess_kurtosis + 6), (n - 2) * (n - 3)
            ),
            "jarque_bera": jarque_bera,
            "jarque_bera_p": chi_squared_df2_upper_tail(jarque_bera),
            "omnibus": omnibus,
            "omnibus_p": chi_squared_df2_upper_tail(omnibus),
        }
    return create_local_table(
        df.sparkSession,
        [diagnostics],
        "row_count bigint, raw_skewness double, raw_kurtosis double, adj_skewness double, "
        "adj_excess_kurtosis double, jarque_bera double, jarque_bera_p double, omnibus double, "
        "omnibus_p double, condition_number double",
    )


def durbin_watson(df: DataFrame, fit: LinearFit, order_by: str) -> DataFrame:
    """Return a one-row test of residual autocorrelation. ``order_by`` must be a unique key."""
    residuals_df = df.select(order_by, fit.residual().alias("residual"))
    window = GlobalWindow(residuals_df, [order_by], carry=["residual"])
    residual_diff = F.col("residual") - window.lag("residual")
    sums_df = window.rows.select("residual", residual_diff.alias("step")).agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(square(F.col("step")))).alias("squared_differences"),
        F.zeroifnull(F.sum(square(F.col("residual")))).alias("squared_residuals"),
    )
    statistic = F.try_divide("squared_differences", "squared_residuals")
    return sums_df.withColumn(
        "durbin_watson", F.when(F.lit(fit.error_ss > 0), statistic)
    )


def influence(df: DataFrame, fit: LinearFit) -> DataFrame:
    """Add each row's fitted value, residual, leverage, studentized residual and Cook's distance.

    The studentized residual uses the leave-one-out (LOO) error variance. All columns are computed
    row by row from the fitted parameters, so no join or shuffle is needed.
    """
    residual = F.col("residual")
    leverage = F.col("leverage")
    one_minus_leverage = F.when(1 - leverage > _CANCELLATION_TOLERANCE, 1 - leverage)
    loo_error_ss = fit.error_ss - square(residual) / one_minus_leverage
    has_loo_error = F.lit(fit.error_df > 1) & (
        loo_error_ss > _CANCELLATION_TOLERANCE * fit.error_ss
    )
    loo_variance = F.when(
        has_loo_error, F.try_divide(loo_error_ss, F.lit(fit.error_df - 1))
    )
    cooks_scale = fit.term_count * fit.error_variance if fit.error_ss > 0 else 0.0
    base_columns = {
        "fitted": fit.predicted(),
        "residual": fit.residual(),
        "leverage": fit.leverage(),
    }
    derived_columns = {
        "studentized": F.try_divide(
            residual, F.sqrt(loo_variance * one_minus_leverage)
        ),
        "cooks_distance": F.try_divide(
            square(residual / one_minus_leverage) * leverage, F.lit(cooks_scale)
        ),
    }
    return df.withColumns(base_columns).withColumns(derived_columns)


def compute_error_metrics(
    df: DataFrame, actual: str, predicted: str, scored: str | None = None
) -> DataFrame:
    """Return one row with MSE, RMSE, MAE, R-squared and the combined range of both columns.

    If ``scored`` is given, only rows where that column is true are evaluated. ``row_count`` still
    counts all rows.
    """
    is_scored = F.col(scored) if scored else F.lit(True)
    predictions_df = df.select(
        is_scored.alias("counted"),
        F.when(is_scored, F.col(actual)).alias("truth"),
        F.when(is_scored, F.col(predicted)).alias("guess"),
    )
    y_true, y_pred = F.col("truth"), F.col("guess")
    mse = F.avg(square(y_true - y_pred))
    r_squared = 1 - F.try_divide(mse, F.var_pop(y_true))
    return predictions_df.agg(
        F.count("*").alias("row_count"),
        F.count_if("counted").alias("scored_count"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(y_true - y_pred)).alias("mae"),
        F.when(F.max(y_true) > F.min(y_true), r_squared).alias("r_squared"),
        F.least(F.min(y_true), F.min(y_pred)).alias("axis_min"),
        F.greatest(F.max(y_true), F.max(y_pred)).alias("axis_max"),
    )
