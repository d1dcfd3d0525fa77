"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed document statistics. Its moments come from one Spark
aggregation over all labelled rows, so no sampling is needed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.crf import sigmoid
from tillroll.llm.hashing import hash_pairs
from tillroll.llm.texts import Texts, Words, map_texts

# To stabilize variance, sizes use a log transform and ratios an arcsine square root transform.
SIZE_STATISTICS = ["words", "word_bytes", "line_words"]
RATIO_STATISTICS = [
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "echoed_words",
    "alternating_words",
    "repeated_words",
    "repeated_lines",
    "unfinished_lines",
]
STATISTICS = SIZE_STATISTICS + RATIO_STATISTICS


def document_statistics(text: Column | str) -> Column:
    """Return the transformed ``STATISTICS`` of a full text as an array; zeros if null or empty."""

    def compute_batch(texts: Texts) -> pa.Array:
        offsets = len(STATISTICS) * np.arange(len(texts) + 1)
        return ragged.to_lists(_compute_statistics(texts).ravel(), offsets)

    return map_texts(compute_batch, text, "array<double>")


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional density with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "_Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = (((features - self.mean) @ self.whitener.T) ** 2).sum(
            axis=1
        )
        return np.log(np.diag(self.whitener)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier: the prior log-odds of label 1, and the densities of labels 0 and 1."""

    prior_log_odds: float
    classes: tuple[_Gaussian, _Gaussian] | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        pooling: float = 0.1,
        shrinkage: float = 0.02,
        statistics_col: str = "statistics",
        label_col: str = "quality",
    ) -> "QualityModel":
        """Fit the model on rows with ``document_statistics`` and a label of 0 or 1.

        Each class covariance is shrunk towards the pooled one by ``pooling``, then towards the
        diagonal of overall variances by ``shrinkage``, which must be positive. Rows with a null
        in either column are skipped, and duplicate rows all count. If either label is missing,
        the model scores every text with the Laplace-smoothed proportion of label 1.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling must be within [0, 1] and shrinkage within (0, 1]"
            )
        moments = _compute_class_moments(labelled_df, statistics_col, label_col)
        class_counts = moments[:, 0, 0]
        prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        if not class_counts.all():
            return cls(prior_log_odds, None)

        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=class_counts)
        overall_variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
        shrinkage_target = np.diag(np.maximum(overall_variances, 1e-4))
        blended_covs = [
            (1 - pooling) * cov + pooling * pooled_cov for cov in covariances
        ]
        shrunk_covs = [
            (1 - shrinkage) * cov + shrinkage * shrinkage_target for cov in blended_covs
        ]
        return cls(prior_log_odds, tuple(map(_Gaussian.of, means, shrunk_covs)))

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1 given ``document_statistics``.

        Identical texts get the same score.
        """

        def score_batch(batch: pa.Array) -> pa.Array:
            features = ragged.from_lists(batch)[0].reshape(len(batch), len(STATISTICS))
            log_odds = np.full(len(features), self.prior_log_odds)
            if self.classes:
                low_quality, high_quality = self.classes
                log_odds += high_quality.log_density(
                    features
                ) - low_quality.log_density(features)
            return pa.array(sigmoid(log_odds))

        return F.arrow_udf(score_batch, "double")(statistics)


def _compute_class_moments(
    labelled_df: DataFrame, statistics_col: str, label_col: str
) -> np.ndarray:
    """Sum the pairwise products of ``[1, *statistics]`` for each label."""
    df = labelled_df.select(F.col(label_col).cast("int"), statistics_col).toDF(
        "label", "x"
    )
    terms = ["1D", *[f"x[{i}]" for i in range(len(STATISTICS))]]
    row_indices, col_indices = np.triu_indices(len(terms))
    sum_exprs = [
        F.expr(f"sum({terms[i]} * {terms[j]})")
        for i, j in zip(row_indices, col_indices)
    ]
    moments = np.zeros((2, len(terms), len(terms)))
    valid_df = df.where("label IN (0, 1) AND x IS NOT NULL")
    for label, *totals in valid_df.groupBy("label").agg(*sum_exprs).collect():
        moments[label, row_indices, col_indices] = moments[
            label, col_indices, row_indices
        ] = totals
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _compute_statistics(texts: Texts) -> np.ndarray:
    data = texts.data
    words = texts.words()
    lines = texts.words(data != ord("\n"))
    word_keys = _hash_pieces(words)
    word_bytes = words.ends - words.starts
    is_upper = texts.between("A", "Z")
    is_digit = texts.between("0", "9")
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = texts.between("!", "~") & ~(
        is_upper | is_digit | is_period_or_comma | texts.between("a", "z")
    )
    has_terminal_punctuation = np.isin(
        data[lines.ends - 1], np.frombuffer(b'.!?"', np.uint8)
    )

    def average_per_text(values: np.ndarray, segments: Texts | Words) -> np.ndarray:
        return ragged.segment_sums(values, segments.bounds) / np.maximum(
            np.diff(segments.bounds), 1
        )

    raw_stats = {
        "words": words.counts,
        "word_bytes": average_per_text(word_bytes, words),
        "line_words": words.counts / np.maximum(lines.counts, 1),
        "capitals": average_per_text(is_upper, texts),
        "digits": average_per_text(is_digit, texts),
        "stops": average_per_text(is_period_or_comma, texts),
        "symbols": average_per_text(is_symbol, texts),
        "short_words": average_per_text(word_bytes <= 3, words),
        "echoed_words": average_per_text(_equals_lagged(word_keys, 1), words),
        "alternating_words": average_per_text(_equals_lagged(word_keys, 2), words),
        "repeated_words": average_per_text(_flag_duplicates(word_keys), words),
        "repeated_lines": average_per_text(
            _flag_duplicates(_hash_pieces(lines)), lines
        ),
        "unfinished_lines": average_per_text(~has_terminal_punctuation, lines),
    }
    log_sizes = [np.log1p(raw_stats[name]) for name in SIZE_STATISTICS]
    return np.column_stack(
        log_sizes + [np.arcsin(np.sqrt(raw_stats[name])) for name in RATIO_STATISTICS]
    )


def _hash_pieces(segments: Words) -> np.ndarray:
    """Hash each word or line with its text index, so duplicates match only within a text."""
    return hash_pairs(
        segments.hashes(), ragged.sizes_to_parent_indices(segments.counts)
    )


def _equals_lagged(keys: np.ndarray, lag: int) -> np.ndarray:
    is_equal = np.zeros(len(keys), bool)
    is_equal[lag:] = keys[lag:] == keys[:-lag]
    return is_equal


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    return pd.Index(keys).duplicated()
