"""Test the customer retention model against the exact optimum of its loss function."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import line
from tests.brute_force import fit_logistic_weights, sigmoid, add_intercept
from tests.support import assert_same_rows, run_sql_to_pandas, write_input
from tillroll.operators.logistic import fit_logistic
from tillroll.operators.scaling import compute_column_stats
from tillroll.plans import retention
from tillroll.plans.lines_sql import VALID_SALES
from tillroll.plans.retention_sql import RETENTION_FEATURES, RETENTION_LABEL_BALANCE
from tillroll.retail.retention import FEATURES
from tillroll.retail.return_model import (
    SCALED_FEATURES,
    score_with_holdout,
    with_holdout,
)


def index_by_customer(df):
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()
    return pdf.set_index("customer_id").sort_index()


def build_design_matrix(customers, train_customers):
    feature_min = train_customers[FEATURES].min()
    feature_range = train_customers[FEATURES].apply(np.ptp).replace(0, 1)
    return add_intercept((customers[FEATURES] - feature_min) / feature_range)


def test_holdout_predictions_and_evaluation_metrics(spark, data, tmp_path):
    customers = index_by_customer(run_sql_to_pandas(data, RETENTION_FEATURES))
    scored = index_by_customer(
        retention.retention_model_job(spark, data, str(tmp_path))
    )
    assert scored.returned.to_dict() == customers.returned.to_dict()
    assert abs(scored.is_test.sum() - len(scored) / 5) <= 2 * len(scored) ** 0.5

    train_mask = ~scored.is_test.to_numpy()
    design = build_design_matrix(customers, customers[train_mask])
    scaled = index_by_customer(retention.retention_scaled_features(spark, data))
    assert scaled.is_test.equals(scored.is_test)
    np.testing.assert_allclose(scaled[SCALED_FEATURES], design[:, 1:], atol=1e-12)

    weights = fit_logistic_weights(
        design[train_mask], customers.returned[train_mask].to_numpy()
    )
    np.testing.assert_allclose(scored.probability, sigmoid(design @ weights), atol=1e-3)
    assert (scored.predicted == (scored.probability > 0.5)).all()

    holdout = scored[scored.is_test]
    tp, fp, fn, tn = (
        int(np.sum((holdout.returned == actual) & (holdout.predicted == predicted)))
        for actual, predicted in [(1, 1), (0, 1), (1, 0), (0, 0)]
    )
    weighted_f1_sum = sum(
        (class_tp + class_fn) * 2 * class_tp / (2 * class_tp + fp + fn)
        for class_tp, class_fn in [(tp, fn), (tn, fp)]
    )
    auc = brute_force.auc(holdout.returned.to_numpy(), holdout.probability.to_numpy())
    expected_metrics = (
        tp,
        fp,
        fn,
        tn,
        (tp + tn) / len(holdout),
        weighted_f1_sum / len(holdout),
        auc,
    )
    metrics_df = retention.retention_holdout_metrics(spark, data)
    assert_same_rows(metrics_df, [(len(scored), len(holdout), *expected_metrics)])

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert_same_rows(
        read_report("confusion_matrix"),
        [(1, 1, tp), (0, 1, fp), (1, 0, fn), (0, 0, tn)],
    )
    expected_aucs = {"model": auc, "no_skill": 0.5}
    assert_same_rows(
        read_report("roc_area").select("scorer", "auc"), expected_aucs.items()
    )
    assert (
        read_report("label_counts").first().returned_count == customers.returned.sum()
    )
    class_scores = np.array(
        [
            [
                class_tp / max(class_tp + class_fp, 1),
                class_tp / (class_tp + class_fn),
                2 * class_tp / (2 * class_tp + class_fp + class_fn),
            ]
            for class_tp, class_fp, class_fn in [(tn, fn, fp), (tp, fp, fn)]
        ]
    )
    supports = [tn + fp, tp + fn]
    scores = [
        *class_scores,
        class_scores.mean(axis=0),
        np.average(class_scores, axis=0, weights=supports),
    ]
    rows = zip(
        ["0", "1", "macro", "weighted"], scores, [*supports, len(holdout), len(holdout)]
    )
    expected_report = [
        (name, *row_scores, support, (tp + tn) / len(holdout))
        for name, row_scores, support in rows
    ]
    assert_same_rows(read_report("class_report"), expected_report)
    assert_same_rows(retention.retention_class_report(spark, data), expected_report)

    curves = retention.retention_roc_curves(spark, data).toPandas()
    curves = curves.sort_values(["false_positive_rate", "true_positive_rate"]).groupby(
        "scorer"
    )
    aucs = {
        name: np.trapezoid(curve.true_positive_rate, curve.false_positive_rate)
        for name, curve in curves
    }
    assert aucs == pytest.approx(expected_aucs)


def test_final_model_coefficients_and_saved_model_scores(spark, data, tmp_path):
    customers = index_by_customer(run_sql_to_pandas(data, RETENTION_FEATURES))
    design = build_design_matrix(customers, customers)
    labels = customers.returned.to_numpy()
    optimal_weights = fit_logistic_weights(design, labels)

    def compute_loss(weights):
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + weights[1:] @ weights[1:] / 2
        )

    terms = retention.retention_coefficients(spark, data).toPandas()
    assert terms.term.tolist() == ["intercept", *FEATURES]
    np.testing.assert_allclose(terms.feature_min, [np.nan, *customers[FEATURES].min()])
    np.testing.assert_allclose(terms.feature_max, [np.nan, *customers[FEATURES].max()])
    assert compute_loss(terms.weight.to_numpy()) == pytest.approx(
        compute_loss(optimal_weights), rel=1e-6
    )

    lines = run_sql_to_pandas(data, VALID_SALES)
    recent_lines = lines[
        lines.invoice_date
        > run_sql_to_pandas(data, RETENTION_LABEL_BALANCE).midpoint[0]
    ]
    current_features = recent_lines.groupby("customer_id").agg(
        recency=(
            "invoice_date",
            lambda dates: (recent_lines.invoice_date.max() - dates.max()).days,
        ),
        frequency=("invoice", "nunique"),
        total_revenue=("revenue", "sum"),
        avg_revenue=("revenue", "mean"),
        total_quantity=("quantity", "sum"),
        avg_quantity=("quantity", "mean"),
        country=("country", lambda countries: min(countries.mode(), default="Unknown")),
    )
    current_features["country_code"] = np.searchsorted(
        sorted(set(customers.country)), current_features.country
    )
    scored = index_by_customer(
        retention.score_current_customers(spark, data, str(tmp_path))
    )
    unscaled_columns = ["recency", "frequency", "total_revenue"]
    assert scored.index.equals(current_features.index)
    np.testing.assert_allclose(
        scored[unscaled_columns], current_features[unscaled_columns]
    )
    expected = sigmoid(
        build_design_matrix(current_features, customers) @ optimal_weights
    )
    np.testing.assert_allclose(scored.probability, expected, atol=1e-3)
    assert (scored.at_risk == (scored.probability <= 0.5)).all()

    rescored_df = retention.score_current_customers(
        spark, data, model_dir=f"{tmp_path}/return_model"
    )
    np.testing.assert_allclose(
        index_by_customer(rescored_df).probability, scored.probability
    )


def test_holdout_labels_do_not_leak_into_training(spark, tiny_data):
    customers_df = retention.retention_features(spark, tiny_data)
    flipped_label = F.when(F.col("is_test"), 1 - F.col("returned")).otherwise(
        F.col("returned")
    )
    flipped_df = with_holdout(customers_df).withColumn("returned", flipped_label)
    baseline_scores, flipped_scores = (
        index_by_customer(score_with_holdout(df)) for df in (customers_df, flipped_df)
    )
    np.testing.assert_allclose(
        flipped_scores.probability, baseline_scores.probability, atol=1e-6
    )


def test_single_class_logs_warning_and_returns_null_probabilities(
    spark, tmp_path, caplog
):
    dates = [datetime(2024, 1, 1), datetime(2024, 12, 1)]
    lines = [line(n, customer_id=n // 2, invoice_date=dates[n % 2]) for n in range(60)]
    data_dir = write_input(tmp_path, "invoice_lines", lines)
    scored_df = retention.retention_model_job(spark, data_dir)
    assert_same_rows(
        scored_df.select("returned", "probability", "predicted"), [(1, None, None)] * 30
    )
    assert "lacks a class" in caplog.text
    customer_count, test_count, *metric_values = retention.retention_holdout_metrics(
        spark, data_dir
    ).first()
    assert (customer_count, test_count > 0, set(metric_values)) == (30, True, {None})
    rates_df = retention.retention_roc_curves(spark, data_dir).drop(
        "scorer", "threshold"
    )
    assert set(rates_df.collect()) == {(None, None)}


def test_fit_logistic_raises_when_not_converged(spark):
    df = spark.range(200).selectExpr("id / 200 AS x", "int(id % 7 < id / 40) AS label")
    with pytest.raises(RuntimeError, match="not converged"):
        fit_logistic(
            df,
            ["x"],
            "label",
            compute_column_stats(df, ["label"])["label"],
            max_iterations=1,
        )
