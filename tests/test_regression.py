"""Test the linear models against a reference QR solution of the full design matrix."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, run_sql_to_pandas
from tillroll.functions.probability import omnibus_statistic
from tillroll.operators import residuals
from tillroll.operators.least_squares import (
    build_coefficient_table,
    fit_least_squares,
    summarize_fit,
)
from tillroll.plans import regression
from tillroll.plans.lines_sql import SALE_LINES
from tillroll.plans.regression_sql import INVOICE_FEATURES, INVOICE_TOTALS
from tillroll.retail.revenue_models import LINE_FEATURES, ORDER_FEATURES


class ReferenceFit:
    def __init__(self, pdf, features, target):
        self.design = brute_force.add_intercept(pdf[features])
        self.actual = pdf[target].to_numpy(float)
        self.n, self.k = self.design.shape
        q, r = np.linalg.qr(self.design)
        self.estimates = np.linalg.solve(r, q.T @ self.actual)
        self.residuals = self.actual - self.design @ self.estimates
        self.leverages = np.sum(q**2, axis=1)
        self.sse, self.sst = np.sum(self.residuals**2), self.n * self.actual.var()
        self.df = self.n - self.k
        self.errors = np.sqrt(
            self.sse / self.df * np.sum(np.linalg.inv(r) ** 2, axis=1)
        )
        self.t_values = self.estimates / self.errors
        self.p_values = [
            brute_force.t_two_sided(t_value, self.df) for t_value in self.t_values
        ]
        self.f_value = (self.sst - self.sse) / (self.k - 1) / (self.sse / self.df)
        self.f_test = (
            self.f_value,
            brute_force.f_tail(self.f_value, self.k - 1, self.df),
        )
        unexplained_ratio = self.sse / self.sst
        self.r_squares = (
            1 - unexplained_ratio,
            1 - unexplained_ratio * (self.n - 1) / self.df,
        )

    def assert_terms_match(self, coefficients):
        expected = np.column_stack(
            [self.estimates, self.errors, self.t_values, self.p_values]
        )
        actual = coefficients[["estimate", "std_error", "t_value", "p_value"]]
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-12)


def load_dated_invoices(data_dir):
    return (
        run_sql_to_pandas(data_dir, INVOICE_FEATURES)
        .dropna(subset="invoice_date")
        .sort_values("invoice")
    )


def test_order_value_reports(spark, data):
    fit = ReferenceFit(load_dated_invoices(data), ORDER_FEATURES, "log_revenue")
    n, k = fit.n, fit.k

    terms = regression.order_value_coefficients(spark, data).toPandas()
    assert terms.term.tolist() == ["intercept", *ORDER_FEATURES]
    fit.assert_terms_match(terms)
    assert (terms.significant == (terms.p_value < 0.05)).all()
    np.testing.assert_allclose((terms.ci_low + terms.ci_high) / 2, terms.estimate)
    for t_critical in (terms.ci_high - terms.estimate) / terms.std_error:
        assert brute_force.t_two_sided(t_critical, fit.df) == pytest.approx(0.05)

    log_likelihood = -n / 2 * (math.log(2 * math.pi * fit.sse / n) + 1)
    criteria = (
        log_likelihood,
        2 * k - 2 * log_likelihood,
        k * math.log(n) - 2 * log_likelihood,
    )
    expected_stats = (n, k - 1, *fit.r_squares, *fit.f_test, *criteria)
    assert_same_rows(regression.order_value_fit_stats(spark, data), [expected_stats])

    z = pd.Series(fit.residuals / fit.residuals.std())
    skewness, kurtosis = np.mean(z**3), np.mean(z**4)
    jarque_bera = n * (skewness**2 + (kurtosis - 3) ** 2 / 4) / 6
    normality_stats = [jarque_bera, omnibus_statistic(n, skewness, kurtosis)]
    normality_results = [
        value for stat in normality_stats for value in (stat, math.exp(-stat / 2))
    ]
    expected_diagnostics = (
        n,
        skewness,
        kurtosis,
        z.skew(),
        z.kurt(),
        *normality_results,
        np.linalg.cond(fit.design),
    )
    assert_same_rows(
        regression.order_value_residual_diagnostics(spark, data),
        [expected_diagnostics],
        1e-7,
    )

    sum_squared_diffs = np.sum(np.diff(fit.residuals) ** 2)
    expected_durbin_watson = (
        n,
        sum_squared_diffs,
        fit.sse,
        sum_squared_diffs / fit.sse,
    )
    assert_same_rows(
        regression.order_value_durbin_watson(spark, data), [expected_durbin_watson]
    )


def test_order_value_job_fits_on_training_rows_only(spark, data, tmp_path):
    invoices = load_dated_invoices(data)
    result = regression.order_value_model_job(spark, data, str(tmp_path))
    result = result.toPandas().sort_values("invoice")
    assert result.invoice.tolist() == invoices.invoice.tolist()
    fit = ReferenceFit(
        invoices[~result.is_test.to_numpy()], ORDER_FEATURES, "log_revenue"
    )
    expected = brute_force.add_intercept(invoices[ORDER_FEATURES]) @ fit.estimates
    np.testing.assert_allclose(result.predicted, expected, rtol=1e-7)
    np.testing.assert_allclose(result.actual, invoices.log_revenue)
    fit.assert_terms_match(pd.read_parquet(tmp_path / "coefficients"))
    terms = regression.order_value_training_coefficients(spark, data).toPandas()
    fit.assert_terms_match(terms)
    assert set(zip(terms.invoice_count, terms.training_count)) == {(len(result), fit.n)}
    for report in ("fit_stats", "residual_diagnostics", "durbin_watson"):
        assert pd.read_parquet(tmp_path / report).invoice_count.tolist() == [fit.n]

    holdout = result[result.is_test]
    errors = holdout.actual - holdout.predicted
    actual_and_predicted = holdout[["actual", "predicted"]].to_numpy()
    mse = np.mean(errors**2)
    metric_values = (
        mse,
        mse**0.5,
        errors.abs().mean(),
        1 - mse / holdout.actual.var(ddof=0),
    )
    expected_metrics = [
        (
            len(result),
            len(holdout),
            *metric_values,
            actual_and_predicted.min(),
            actual_and_predicted.max(),
        )
    ]
    assert_same_rows(
        regression.order_value_holdout_metrics(spark, data), expected_metrics, 1e-7
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/holdout_metrics"), expected_metrics, 1e-7
    )


def test_invoice_holdout_is_about_20_percent_per_country_and_month(spark, sample_data):
    split_df = regression.invoice_holdout_split(spark, sample_data)
    line_counts_sql = f"SELECT invoice, line_count FROM ({INVOICE_TOTALS})"
    assert_matches_sql(split_df.drop("is_test"), sample_data, line_counts_sql)
    invoices = run_sql_to_pandas(sample_data, INVOICE_FEATURES).merge(
        split_df.toPandas(), on="invoice"
    )
    groups = [
        group
        for key in ("country", "month_of_year")
        for _, group in invoices.groupby(key)
    ]
    for group in [invoices, *groups]:
        assert abs(group.is_test.sum() - len(group) / 5) <= 2 * len(group) ** 0.5


def test_line_revenue_reports(spark, data):
    sales = run_sql_to_pandas(data, SALE_LINES)
    complete_cases = sales.dropna(subset=LINE_FEATURES).sort_values("row_id")
    fit = ReferenceFit(complete_cases, LINE_FEATURES, "revenue")

    terms = regression.line_revenue_regression(spark, data).toPandas()
    fit.assert_terms_match(terms)
    expected_vif = np.diag(np.linalg.inv(complete_cases[LINE_FEATURES].corr()))
    np.testing.assert_allclose(terms.vif, [np.nan, *expected_vif])

    root_mse = (fit.sse / fit.df) ** 0.5
    mean = fit.actual.mean()
    expected_anova = (
        len(sales),
        fit.n,
        fit.k - 1,
        fit.df,
        fit.sst - fit.sse,
        fit.sse,
        fit.sst,
        *fit.f_test,
    )
    expected_anova += (root_mse, mean, 100 * root_mse / mean, *fit.r_squares)
    assert_same_rows(regression.line_revenue_anova(spark, data), [expected_anova])

    lines = (
        regression.line_revenue_influence(spark, data).toPandas().sort_values("row_id")
    )
    assert lines.row_id.tolist() == complete_cases.row_id.tolist()
    np.testing.assert_allclose(lines.fitted + lines.residual, fit.actual, atol=1e-9)
    np.testing.assert_allclose(lines.residual, fit.residuals, atol=1e-6 * root_mse)
    np.testing.assert_allclose(lines.leverage, fit.leverages)
    for index in (0, int(lines.cooks_distance.argmax())):
        leave_one_out_fit = ReferenceFit(
            complete_cases.drop(complete_cases.index[index]), LINE_FEATURES, "revenue"
        )
        std_error = math.sqrt(
            leave_one_out_fit.sse / leave_one_out_fit.df * (1 - fit.leverages[index])
        )
        squared_prediction_change = np.sum(
            (fit.design @ (fit.estimates - leave_one_out_fit.estimates)) ** 2
        )
        assert lines.studentized.iloc[index] == pytest.approx(
            fit.residuals[index] / std_error
        )
        assert lines.cooks_distance.iloc[index] == pytest.approx(
            squared_prediction_change / fit.k / root_mse**2
        )


def test_excludes_constant_and_collinear_features(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(50, 3)), columns=["a", "b", "y"])
    pdf = pdf.assign(constant=0.1, mixed=3 * pdf.a - pdf.b + 7)
    fit = fit_least_squares(
        spark.createDataFrame(pdf), ["a", "constant", "mixed", "b"], "y"
    )
    terms = build_coefficient_table(spark, fit).toPandas().set_index("term")
    assert terms.loc[["constant", "b"]].isna().all(axis=None)
    ReferenceFit(pdf, ["a", "mixed"], "y").assert_terms_match(
        terms.drop(["constant", "b"])
    )


@pytest.mark.parametrize("count", [1, 2, 20])
def test_perfect_fit_returns_estimates_with_null_test_statistics(spark, count):
    df = spark.range(count).selectExpr("id", "id * 0.1D AS x", "2 + id * 0.3D AS y")
    fit = fit_least_squares(df, ["x"], "y")
    intercept = build_coefficient_table(spark, fit).first()
    assert intercept.estimate == pytest.approx(2)
    assert (intercept.t_value, intercept.p_value) == (None, None)
    assert summarize_fit(spark, fit).first().log_likelihood is None
    assert residuals.durbin_watson(df, fit, "id").first().durbin_watson is None
    assert residuals.compute_normality_diagnostics(df, fit).first().jarque_bera is None
    influence_df = residuals.influence(df, fit).select("studentized", "cooks_distance")
    assert_same_rows(influence_df, [(None, None)] * count)
