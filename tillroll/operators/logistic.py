"""Logistic regression with an L2 penalty, fitted by MLlib and applied as a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns
from tillroll.operators.scaling import ColumnStats


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability that a row belongs to class 1."""
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return 1 / (1 + F.exp(-sum_columns([F.lit(self.intercept), *terms])))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    label_stats: ColumnStats,
    penalty: float = 1.0,
    max_iterations: int = 1000,
) -> LogisticFit | None:
    """Minimize the summed log loss plus ``penalty / 2`` times the sum of squared weights.

    The intercept is not penalized. Returns None unless ``label_stats`` (from
    ``compute_column_stats``) shows that both labels 0 and 1 occur. Raises ``RuntimeError`` if the
    fit reaches ``max_iterations`` before converging.
    """
    row_count = label_stats.value_count
    if label_stats.min_value == label_stats.max_value:
        return None
    vector = array_to_vector(
        F.array(*[F.col(name).cast("double") for name in features])
    )
    # MLlib regularizes the mean loss rather than the sum, so divide the penalty by the row count.
    estimator = LogisticRegression(
        regParam=penalty / row_count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-7,
    )
    model = estimator.fit(
        df.select(vector.alias("features"), F.col(label).alias("label"))
    )
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"The logistic fit has not converged in {max_iterations} iterations."
        )
    return LogisticFit(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
