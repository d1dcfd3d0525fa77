"""Evaluation metrics for binary classification. Class 1 is the positive class."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_columns, ratio_or_zero
from tillroll.operators.ordering import GlobalWindow
from tillroll.operators.results import (
    create_local_table,
    union_by_name,
    union_with_label,
)

CLASSES = (0, 1)

# Column name of each confusion matrix cell, keyed by (actual, predicted) class.
CONFUSION_MATRIX_CELLS = {
    (1, 1): "true_positives",
    (0, 1): "false_positives",
    (1, 0): "false_negatives",
    (0, 0): "true_negatives",
}


def confusion_matrix_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return count aggregates for the ``CONFUSION_MATRIX_CELLS``, ignoring rows with a null."""
    return [
        F.count_if((actual == actual_class) & (predicted == predicted_class)).alias(
            name
        )
        for (actual_class, predicted_class), name in CONFUSION_MATRIX_CELLS.items()
    ]


def count_outcomes(df: DataFrame, actual_col: str, predicted_col: str) -> DataFrame:
    """Return one row of ``CONFUSION_MATRIX_CELLS`` counts, used to derive the other metrics."""
    return df.agg(*confusion_matrix_counts(F.col(actual_col), F.col(predicted_col)))


def confusion_matrix(counts_df: DataFrame, count_col: str = "row_count") -> DataFrame:
    """Return one row per ``actual`` and ``predicted`` class pair, including zero counts."""
    cells = [
        F.struct(F.lit(a), F.lit(p), F.col(name))
        for (a, p), name in sorted(CONFUSION_MATRIX_CELLS.items())
    ]
    cell_type = f"struct<actual: int, predicted: int, {count_col}: bigint>"
    return counts_df.select(
        F.inline(F.array(*[cell.cast(cell_type) for cell in cells]))
    )


def class_report(counts_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus macro and weighted averages.

    Every row also includes the overall accuracy. Any 0/0 is treated as 0.
    """
    metrics = {"precision_score": _precision, "recall_score": _recall, "f1_score": _f1}
    rows = {
        str(c): ([metric(c) for metric in metrics.values()], _support(c))
        for c in CLASSES
    }
    rows["macro"] = (
        [
            sum_columns(map(metric, CLASSES)) / len(CLASSES)
            for metric in metrics.values()
        ],
        _total_count(),
    )
    rows["weighted"] = (
        [_weighted_mean(metric) for metric in metrics.values()],
        _total_count(),
    )
    report = [
        F.struct(
            F.lit(row_name).alias("row_name"),
            *[value.alias(name) for name, value in zip(metrics, values)],
            support.alias("support"),
        )
        for row_name, (values, support) in rows.items()
    ]
    return counts_df.select(F.inline(F.array(*report)), accuracy().alias("accuracy"))


def accuracy() -> Column:
    """Compute the fraction of correct predictions from the ``count_outcomes`` columns."""
    return ratio_or_zero(sum_columns(_cell(c, c) for c in CLASSES), _total_count())


def weighted_f1() -> Column:
    """Compute the support-weighted mean F1 from the ``count_outcomes`` columns."""
    return _weighted_mean(_f1)


class RocCurve:
    """The exact ROC curve of a score, without binning. Rows with a missing score are dropped.

    Rows are pre-aggregated by distinct score, which handles ties and avoids skew from hot values.
    """

    def __init__(self, df: DataFrame, label: str, score: str) -> None:
        counts_df = (
            df.dropna(subset=[score])
            .groupBy(F.col(score).cast("double").alias("threshold"))
            .agg(
                F.count_if(F.col(label) == 1).alias("positives"),
                F.count_if(F.col(label) == 0).alias("negatives"),
            )
        )
        self._spark = df.sparkSession
        self._steps = GlobalWindow(
            counts_df, [F.desc("threshold")], carry=["positives", "negatives"]
        )

    def area(self) -> DataFrame:
        """Return one row with the class counts and ``auc`` (null unless both classes occur)."""
        positives_above = self._steps.running_sum("positives") - F.col("positives") / 2
        counts_df = self._steps.rows.withColumn(
            "wins", positives_above * F.col("negatives")
        )
        pair_count = F.sum("positives").cast("double") * F.sum("negatives")
        return counts_df.agg(
            F.zeroifnull(F.sum("positives")).alias("positive_count"),
            F.zeroifnull(F.sum("negatives")).alias("negative_count"),
            F.try_divide(F.sum("wins"), pair_count).alias("auc"),
        )

    def area_beside_baseline(self, scorer_name: str) -> DataFrame:
        """Return the AUC labelled ``scorer_name``, plus a constant-score ``no_skill`` baseline."""
        baseline_auc = F.when(F.col("auc").isNotNull(), 0.5)
        scorers = F.stack(
            F.lit(2), F.lit(scorer_name), "auc", F.lit("no_skill"), baseline_auc
        )
        return (
            self.area()
            .select(scorers.alias("scorer", "area"), "positive_count", "negative_count")
            .select(
                "scorer", "positive_count", "negative_count", F.col("area").alias("auc")
            )
        )

    def curve(self, drop_redundant: bool = True) -> DataFrame:
        """Return counts and rates at or above each threshold, plus an origin with a null threshold.

        A point is redundant if the increments before and after it are equal.
        """
        window = self._steps
        matches_next = [
            window.lead(name).eqNullSafe(F.col(name))
            for name in ("positives", "negatives")
        ]
        points_df = window.rows.select(
            window.running_sum("negatives").alias("false_positives"),
            window.running_sum("positives").alias("true_positives"),
            "threshold",
            (matches_next[0] & matches_next[1] & (window.row_number() > 1)).alias(
                "redundant"
            ),
        )
        if drop_redundant:
            points_df = points_df.filter(~F.col("redundant"))
        origin_rows = [{"false_positives": 0, "true_positives": 0}]
        origin_df = create_local_table(
            self._spark, origin_rows, "false_positives bigint, true_positives bigint"
        )
        negative_count, positive_count = self._class_sizes
        rates = {
            "false_positive_rate": F.try_divide(
                "false_positives", F.lit(negative_count)
            ),
            "true_positive_rate": F.try_divide("true_positives", F.lit(positive_count)),
        }
        return union_by_name(points_df.drop("redundant"), origin_df).withColumns(rates)

    def curve_beside_baseline(self, scorer_name: str) -> DataFrame:
        """Return the ``curve`` rates labelled ``scorer_name``, plus the ``no_skill`` diagonal.

        Unless both classes have scored rows, the curve is undefined and all rates are null.
        """
        curve_cols = ["threshold", "false_positive_rate", "true_positive_rate"]
        endpoints = [
            dict(zip(curve_cols, point))
            for point in ((None, 0.0, 0.0), (0.0, 1.0, 1.0))
        ]
        schema = ", ".join(f"{name} double" for name in curve_cols)
        baseline_df = create_local_table(self._spark, endpoints, schema)
        curves = {
            scorer_name: self.curve().select(*curve_cols),
            "no_skill": baseline_df,
        }
        masked_rates = {
            name: F.when(F.lit(all(self._class_sizes)), F.col(name))
            for name in curve_cols[1:]
        }
        return union_with_label(curves, "scorer").withColumns(masked_rates)

    @cached_property
    def _class_sizes(self) -> tuple[int, int]:
        return tuple(
            self._steps.rows.agg(F.sum("negatives"), F.sum("positives"))
            .fillna(0)
            .first()
        )


def _cell(actual: int, predicted: int) -> Column:
    return F.col(CONFUSION_MATRIX_CELLS[actual, predicted])


def _support(label: int) -> Column:
    return sum_columns(_cell(label, predicted) for predicted in CLASSES)


def _predicted_count(label: int) -> Column:
    return sum_columns(_cell(actual, label) for actual in CLASSES)


def _total_count() -> Column:
    return sum_columns(map(F.col, CONFUSION_MATRIX_CELLS.values()))


def _precision(label: int) -> Column:
    return ratio_or_zero(_cell(label, label), _predicted_count(label))


def _recall(label: int) -> Column:
    return ratio_or_zero(_cell(label, label), _support(label))


def _f1(label: int) -> Column:
    return ratio_or_zero(
        2 * _cell(label, label), _support(label) + _predicted_count(label)
    )


def _weighted_mean(score: Callable[[int], Column]) -> Column:
    return ratio_or_zero(
        sum_columns(score(c) * _support(c) for c in CLASSES), _total_count()
    )
