"""Repeat-purchase model: training, persistence, scoring and evaluation."""

from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.holdout import in_holdout
from tillroll.operators import classification
from tillroll.operators.encoding import label_encode
from tillroll.operators.least_squares import INTERCEPT
from tillroll.operators.logistic import LogisticFit, fit_logistic
from tillroll.operators.results import create_local_table
from tillroll.operators.scaling import ColumnStats, Scale, compute_column_stats
from tillroll.retail.retention import FEATURES
from tillroll.sources.publish import publish_tables

HOLDOUT_SEED = 10
SCALED_FEATURES = [f"scaled_{name}" for name in FEATURES]

FeatureRanges = dict[str, tuple[float | None, float | None]]


def with_holdout(customers: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Add an ``is_test`` flag that assigns about 20% of customers to the test set."""
    return customers.withColumn("is_test", in_holdout("customer_id", seed))


def compute_feature_ranges(training_df: DataFrame) -> FeatureRanges:
    """Return the minimum and maximum of each feature in the training data."""
    return _ranges_from_stats(compute_column_stats(training_df, FEATURES))


def scale_features(customers: DataFrame, ranges: FeatureRanges) -> DataFrame:
    """Add ``SCALED_FEATURES`` by min-max scaling. Values outside the training range are not clipped."""
    scaled_columns = [Scale.minmax(*ranges[name]).apply(name) for name in FEATURES]
    return customers.withColumns(dict(zip(SCALED_FEATURES, scaled_columns)))


@dataclass(frozen=True)
class ReturnModel:
    """A logistic regression model with the feature ranges and country codes used in training.

    ``fit`` is None if the training data contains only one class; probabilities are then null.
    """

    ranges: FeatureRanges
    fit: LogisticFit | None
    countries: DataFrame

    @classmethod
    def train(cls, customers: DataFrame) -> "ReturnModel":
        """Fit the scaling and the model using only the given labelled customers."""
        stats = compute_column_stats(customers, [*FEATURES, "returned"])
        ranges = _ranges_from_stats(stats)
        scaled_df = scale_features(customers, ranges)
        fit = fit_logistic(scaled_df, SCALED_FEATURES, "returned", stats["returned"])
        return cls(ranges, fit, customers.select("country", "country_code").distinct())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ReturnModel":
        """Load a model written by ``save``."""
        terms = {
            row.term: row for row in spark.read.parquet(f"{model_dir}/terms").collect()
        }
        ranges = {
            name: (terms[name].feature_min, terms[name].feature_max)
            for name in FEATURES
        }
        weights = {
            scaled_name: terms[name].weight
            for scaled_name, name in zip(SCALED_FEATURES, FEATURES)
        }
        intercept = terms[INTERCEPT].weight
        fit = None if intercept is None else LogisticFit(intercept, weights)
        return cls(ranges, fit, spark.read.parquet(f"{model_dir}/countries"))

    def save(self, model_dir: str) -> None:
        """Save the model as two Parquet tables, ``terms`` and ``countries``."""
        tables = {"terms": self.terms(), "countries": self.countries}
        publish_tables(self.countries.sparkSession, model_dir, tables)

    def terms(self) -> DataFrame:
        """Return the intercept, followed by each feature's training range and weight."""
        weights = [self.fit.intercept, *self.fit.weights.values()] if self.fit else []
        ranges = {INTERCEPT: (None, None), **self.ranges}
        rows = [
            {
                "term": term,
                "feature_min": min_value,
                "feature_max": max_value,
                "weight": weight,
            }
            for (term, (min_value, max_value)), weight in zip_longest(
                ranges.items(), weights
            )
        ]
        schema = "term string, feature_min double, feature_max double, weight double"
        return create_local_table(self.countries.sparkSession, rows, schema)

    def score(self, customers: DataFrame) -> DataFrame:
        """Add the repeat-purchase ``probability`` and the ``predicted`` class.

        If the ``country_code`` column is missing, it is derived from the training countries. This
        encoding also handles countries not seen in training.
        """
        if "country_code" not in customers.columns:
            customers = label_encode(
                customers, "country", "customer_id", self.countries
            )
        probability = self.fit.probability() if self.fit else F.lit(None).cast("double")
        return (
            scale_features(customers, self.ranges)
            .withColumn("probability", probability)
            .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
            .drop(*SCALED_FEATURES)
        )


def score_with_holdout(customers: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Train on about 80% of the labelled customers, then score both training and test rows."""
    split_df = with_holdout(customers, seed)
    scored = ReturnModel.train(split_df.filter(~F.col("is_test"))).score(split_df)
    return scored.select(
        "customer_id", "returned", "is_test", "probability", "predicted"
    )


class HoldoutEvaluation:
    """Test-set evaluation metrics for the output of ``score_with_holdout``."""

    def __init__(self, scored: DataFrame) -> None:
        self._scored = scored
        self._test = scored.filter("is_test")

    def outcomes(self) -> DataFrame:
        """Return one row with the four confusion matrix counts."""
        return classification.count_outcomes(self._test, "returned", "predicted")

    @cached_property
    def roc(self) -> classification.RocCurve:
        """The ROC curve and AUC of the predicted probabilities."""
        return classification.RocCurve(self._test, "returned", "probability")

    def summary(self) -> DataFrame:
        """Return one row of counts and evaluation metrics.

        Without a fitted model or test rows, only ``customer_count`` and ``test_count`` are non-null.
        """
        test_prediction = F.when(F.col("is_test"), F.col("predicted"))
        counts = self._scored.agg(
            F.count("*").alias("customer_count"),
            F.count_if("is_test").alias("test_count"),
            F.count(test_prediction).alias("predictions"),
            *classification.confusion_matrix_counts(F.col("returned"), test_prediction),
        )
        metrics = {
            name: F.col(name) for name in classification.CONFUSION_MATRIX_CELLS.values()
        } | {
            "accuracy": classification.accuracy(),
            "weighted_f1": classification.weighted_f1(),
            "auc": self.roc.area().select("auc").scalar(),
        }
        has_predictions = F.col("predictions") > 0
        return counts.select(
            "customer_count",
            "test_count",
            *[
                F.when(has_predictions, metric).alias(name)
                for name, metric in metrics.items()
            ],
        )


def _ranges_from_stats(stats: dict[str, ColumnStats]) -> FeatureRanges:
    return {name: (stats[name].min_value, stats[name].max_value) for name in FEATURES}
