"""Ordinary least squares with an intercept and classical inference statistics.

All results derive from the centred cross-products, computed in one aggregation. MLlib's
regression needs extra passes for its summary, cannot test a rank-deficient design and does not
expose the inverse matrix needed for leverages and variance inflation factors.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns, square
from tillroll.functions.probability import f_upper_tail, t_critical, t_two_sided
from tillroll.operators.covariance import CoMoments, compute_co_moments
from tillroll.operators.results import divide_or_nan, create_local_table

INTERCEPT = "intercept"

# Below these unexplained variance ratios, a column is treated as an exact linear combination.
_COLLINEARITY_TOLERANCE = 1e-11
_PERFECT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearFit:
    """A fitted OLS model. The arrays are aligned with ``kept``, the non-collinear features.

    ``whitening`` is the inverse Cholesky factor of their centred cross-products.
    """

    target: str
    features: list[str]
    kept: list[str]
    count: int
    feature_means: np.ndarray
    target_mean: float
    whitening: np.ndarray
    slopes: np.ndarray
    total_ss: float
    error_ss: float

    @property
    def term_count(self) -> int:
        """The number of estimated terms, including the intercept."""
        return len(self.kept) + 1 if self.count else 0

    @property
    def error_df(self) -> int:
        """The residual degrees of freedom."""
        return self.count - self.term_count

    @property
    def error_variance(self) -> float:
        """The unbiased estimate of the error variance."""
        return divide_or_nan(self.error_ss, self.error_df)

    def predicted(self) -> Column:
        """Return the row's predicted value."""
        return F.lit(self.target_mean if self.count else None) + self._centred(
            self.slopes
        )

    def residual(self) -> Column:
        """Return the target minus the predicted value."""
        return F.col(self.target) - self.predicted()

    def leverage(self) -> Column:
        """Return the row's diagonal entry of the hat matrix."""
        distances = [square(self._centred(direction)) for direction in self.whitening]
        return sum_columns([F.lit(divide_or_nan(1, self.count)), *distances])

    def condition_number(self) -> float:
        """Return the ratio of largest to smallest singular value of the unscaled design matrix."""
        if not self.count:
            return math.nan
        factor = np.zeros((self.term_count, self.term_count))
        factor[:, 0] = math.sqrt(self.count) * np.r_[1, self.feature_means]
        factor[1:, 1:] = np.linalg.inv(self.whitening)
        return float(np.linalg.cond(factor))

    def _centred(self, weights: np.ndarray) -> Column:
        terms = zip(self.kept, self.feature_means.tolist(), weights.tolist())
        return sum_columns(
            [F.lit(0.0), *[(F.col(name) - mean) * w for name, mean, w in terms if w]]
        )


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Fit OLS on the complete rows, dropping features that are collinear with earlier terms."""
    moments = compute_co_moments(df, [*features, target])
    selected_indices: list[int] = []
    for index in range(len(features)):
        if (
            _unexplained_variance_ratio(moments, index, selected_indices)
            > _COLLINEARITY_TOLERANCE
        ):
            selected_indices.append(index)
    whitening = _whitening_matrix(moments, selected_indices)
    target_varies = moments.varies(-1)
    total_ss = float(moments.scatter[-1, -1]) if target_varies else 0.0
    unexplained_ratio = _unexplained_variance_ratio(moments, -1, selected_indices)
    return LinearFit(
        target=target,
        features=list(features),
        kept=[features[index] for index in selected_indices],
        count=moments.count,
        feature_means=moments.means[selected_indices],
        target_mean=float(moments.means[-1]) if moments.count else math.nan,
        whitening=whitening,
        slopes=whitening.T
        @ whitening
        @ moments.scatter[selected_indices, -1]
        * target_varies,
        total_ss=total_ss,
        error_ss=(
            total_ss * unexplained_ratio
            if unexplained_ratio > _PERFECT_FIT_TOLERANCE
            else 0.0
        ),
    )


def build_coefficient_table(
    spark: SparkSession, fit: LinearFit, alpha: float = 0.05
) -> DataFrame:
    """Return each term's estimate, standard error, t-test, confidence interval and VIF.

    Terms dropped from the fit have null statistics.
    """
    rows = {term: {"term": term} for term in [INTERCEPT, *fit.features]}
    if fit.count:
        intercept = fit.target_mean - fit.slopes @ fit.feature_means
        origin_leverage = 1 / fit.count + np.sum(
            (fit.whitening @ fit.feature_means) ** 2
        )
        inverse_diagonal = np.sum(fit.whitening**2, axis=0)
        vifs = inverse_diagonal * np.sum(np.linalg.inv(fit.whitening) ** 2, axis=1)
        std_errors = np.sqrt(
            fit.error_variance * np.r_[origin_leverage, inverse_diagonal]
        )
        critical_value = t_critical(alpha, fit.error_df)
        terms = zip(
            [INTERCEPT, *fit.kept], [intercept, *fit.slopes], std_errors, [None, *vifs]
        )
        for term, estimate, std_error, vif in terms:
            t_value = divide_or_nan(estimate, std_error)
            p_value = t_two_sided(t_value, fit.error_df)
            rows[term] |= {
                "estimate": estimate,
                "std_error": std_error,
                "t_value": t_value,
                "p_value": p_value,
                "ci_low": estimate - critical_value * std_error,
                "ci_high": estimate + critical_value * std_error,
                "significant": None if math.isnan(p_value) else bool(p_value < alpha),
                "vif": vif,
            }
    return create_local_table(
        spark,
        rows.values(),
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "ci_low double, ci_high double, significant boolean, vif double",
    )


def summarize_fit(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """Return one row with the analysis of variance, goodness of fit and information criteria."""
    return create_local_table(
        spark,
        [
            {"row_count": fit.count}
            | (_compute_fit_statistics(fit) if fit.count else {})
        ],
        "row_count bigint, model_df int, error_df bigint, model_ss double, error_ss double, "
        "total_ss double, f_value double, f_p_value double, root_mse double, target_mean double, "
        "coeff_var double, r_squared double, adj_r_squared double, log_likelihood double, "
        "aic double, bic double",
    )


def _compute_fit_statistics(fit: LinearFit) -> dict[str, float]:
    n, k = fit.count, fit.term_count
    model_ss = fit.total_ss - fit.error_ss
    f_value = divide_or_nan(divide_or_nan(model_ss, k - 1), fit.error_variance)
    root_mse = math.sqrt(fit.error_variance)
    log_variance = math.log(fit.error_ss / n) if fit.error_ss > 0 else math.nan
    log_likelihood = -n / 2 * (math.log(2 * math.pi) + log_variance + 1)
    return {
        "model_df": k - 1,
        "error_df": fit.error_df,
        "model_ss": model_ss,
        "error_ss": fit.error_ss,
        "total_ss": fit.total_ss,
        "f_value": f_value,
        "f_p_value": f_upper_tail(f_value, k - 1, fit.error_df),
        "root_mse": root_mse,
        "target_mean": fit.target_mean,
        "coeff_var": divide_or_nan(100 * root_mse, fit.target_mean),
        "r_squared": divide_or_nan(model_ss, fit.total_ss),
        "adj_r_squared": 1 - divide_or_nan(fit.error_variance * (n - 1), fit.total_ss),
        "log_likelihood": log_likelihood,
        "aic": 2 * k - 2 * log_likelihood,
        "bic": k * math.log(n) - 2 * log_likelihood,
    }


def _whitening_matrix(moments: CoMoments, columns: Sequence[int]) -> np.ndarray:
    return np.tril(
        np.linalg.inv(np.linalg.cholesky(moments.scatter[np.ix_(columns, columns)]))
    )


def _unexplained_variance_ratio(
    moments: CoMoments, column: int, predictors: Sequence[int]
) -> float:
    """Return 1 - R-squared from regressing ``column`` on ``predictors`` and an intercept."""
    if not moments.varies(column) or moments.count <= len(predictors) + 1:
        return 0.0
    explained_ss = np.sum(
        (_whitening_matrix(moments, predictors) @ moments.scatter[predictors, column])
        ** 2
    )
    return float(1 - explained_ss / moments.scatter[column, column])
