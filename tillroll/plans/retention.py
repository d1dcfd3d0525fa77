"""Predict which customers from the first half of the period buy again in the second half."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.classification import (
    RocCurve,
    class_report,
    confusion_matrix,
    count_outcomes,
)
from tillroll.retail import return_model
from tillroll.retail.lines import filter_valid_sales
from tillroll.retail.retention import MidpointSplit, label_counts, with_baselines
from tillroll.retail.return_model import (
    HoldoutEvaluation,
    ReturnModel,
    score_with_holdout,
)
from tillroll.sources.publish import publish_tables, write_table
from tillroll.sources.tables import read_lines
from tillroll.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def retention_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features from the period's first half and retention labels from the second."""
    return _load_midpoint_split(spark, data_dir).labelled_customers()


def retention_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the period at its midpoint and count the retained and churned first-half customers."""
    return _load_midpoint_split(spark, data_dir).balance()


def retention_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers into training and test sets and scale both using only the training ranges."""
    customers = return_model.with_holdout(retention_features(spark, data_dir))
    train_ranges = return_model.compute_feature_ranges(
        customers.filter(~F.col("is_test"))
    )
    scaled = return_model.scale_features(customers, train_ranges)
    return scaled.select(
        "customer_id", "returned", "is_test", *return_model.SCALED_FEATURES
    )


def retention_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the retention model on 80% of customers, score all and evaluate on the holdout set.

    Writes and returns ``scored_customers``. Also writes ``label_counts`` and the holdout reports
    ``holdout_metrics``, ``confusion_matrix``, ``class_report``, ``roc_curves`` and ``roc_area``.
    """
    folder = resolve_output_folder(spark, output_dir)
    scored = score_with_holdout(retention_features(spark, data_dir))
    scored = write_table(scored, folder, "scored_customers")
    evaluation = HoldoutEvaluation(scored)
    roc = evaluation.roc
    outcomes = evaluation.outcomes()
    tables = {
        "roc_curves": lambda: roc.curve_beside_baseline("model"),
        "roc_area": lambda: roc.area_beside_baseline("model"),
        "holdout_metrics": evaluation.summary,
        "class_report": lambda: class_report(outcomes),
        "confusion_matrix": confusion_matrix(outcomes, "customer_count"),
        "label_counts": label_counts(scored),
    }
    if publish_tables(spark, folder, tables)["roc_area"].first().auc is None:
        log.warning(
            "The ROC curve is undefined: the training set or the hold-out lacks a class."
        )
    return scored


def retention_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trained retention model on the holdout set."""
    return _evaluate_holdout(spark, data_dir).summary()


def retention_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retention model's precision, recall and F1 per class on the holdout set."""
    return class_report(_evaluate_holdout(spark, data_dir).outcomes())


def retention_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout ROC curves for the retention model and the no-skill baseline."""
    return _evaluate_holdout(spark, data_dir).roc.curve_beside_baseline("model")


def retention_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all labelled customers and return its coefficients and scaling."""
    return ReturnModel.train(retention_features(spark, data_dir)).terms()


def score_current_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score second-half customers with a saved model and flag those at risk of churn.

    If ``model_dir`` is None, the final model is first trained and saved as ``return_model``.
    """
    midpoint_split = _load_midpoint_split(spark, data_dir)
    if model_dir is None:
        model_dir = f"{resolve_output_folder(spark, output_dir)}/return_model"
        ReturnModel.train(midpoint_split.labelled_customers()).save(model_dir)
    scored = ReturnModel.load(spark, model_dir).score(
        midpoint_split.current_customers()
    )
    at_risk = (F.col("predicted") == 0).alias("at_risk")
    return scored.select(
        "customer_id", "recency", "frequency", "total_revenue", "probability", at_risk
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the baseline rule "bought within 90 days"."""
    outcomes = count_outcomes(
        _score_baselines(spark, data_dir), "returned", "predicted"
    )
    return confusion_matrix(outcomes, "customer_count")


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy for the baseline rule "bought within 90 days"."""
    return class_report(
        count_outcomes(_score_baselines(spark, data_dir), "returned", "predicted")
    )


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of ``total_quantity / (recency + 1)`` and the no-skill baseline."""
    roc = RocCurve(_score_baselines(spark, data_dir), "returned", "score")
    return roc.area_beside_baseline("stand_in")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of the baseline score ``total_quantity / (recency + 1)``."""
    return RocCurve(_score_baselines(spark, data_dir), "returned", "score").curve()


def _load_midpoint_split(spark: SparkSession, data_dir: str) -> MidpointSplit:
    return MidpointSplit(filter_valid_sales(read_lines(spark, data_dir)))


def _score_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_baselines(_load_midpoint_split(spark, data_dir).labelled_purchases())


def _evaluate_holdout(spark: SparkSession, data_dir: str) -> HoldoutEvaluation:
    return HoldoutEvaluation(score_with_holdout(retention_features(spark, data_dir)))
