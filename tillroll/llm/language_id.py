"""Language identification with a small byte-level convolutional network, written in NumPy.

Each window of bytes is embedded, convolved with filters of several widths, max-pooled and passed
to a softmax classifier. Window probabilities are averaged to classify the document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.frames import balanced_sample
from tillroll.llm.texts import Texts, map_texts, struct_array

UNDETERMINED = "und"

WINDOW_BYTES = 64
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
BATCH_WINDOWS = 64
EXCERPT_BYTES = 1024

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored at the maximum width. This mask zeroes the unused weights of narrower ones.
_FILTER_MASK = np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[
    :, None
] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


class Network(NamedTuple):
    """Network weights, or their gradients with the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, rng: np.random.Generator) -> "Network":
        """Create a network with randomly initialized weights."""
        input_size, num_filters = _FILTER_MASK.shape
        weights = [
            rng.normal(size=(256, EMBEDDING_SIZE)),
            rng.normal(scale=input_size**-0.5, size=(input_size, num_filters))
            * _FILTER_MASK,
            np.zeros(num_filters),
            rng.normal(scale=0.1 * num_filters**-0.5, size=(num_filters, num_classes)),
            np.zeros(num_classes),
        ]
        return cls(*[weight.astype(np.float32) for weight in weights])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        return self._classify(self._convolve(windows)[2])[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss by backpropagation."""
        ngrams, inputs, activations = self._convolve(windows)
        pooled, d_logits = self._classify(activations)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = d_logits @ self.output.T * (pooled > 0)
        d_activations = np.zeros_like(activations)
        np.put_along_axis(
            d_activations, activations.argmax(axis=0)[None], d_pooled[None], axis=0
        )
        d_inputs = (d_activations @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        return Network(
            np.column_stack(
                [np.bincount(ngrams.ravel(), grad, 256) for grad in d_inputs.T]
            ),
            (inputs.mT @ d_activations).sum(axis=0) * _FILTER_MASK,
            d_pooled.sum(axis=0),
            pooled.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, embeddings and activations, indexed by position and window."""
        ngrams = np.ascontiguousarray(
            sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0), np.intp
        )
        inputs = self.embedding.take(ngrams, axis=0).reshape(*ngrams.shape[:2], -1)
        # A small matmul per position stays single-threaded; a large one would oversubscribe cores.
        return ngrams, inputs, inputs @ self.filters

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the training languages in alphabetical order, and the network."""

    languages: list[str]
    network: Network

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_documents: int = 8000,
        steps: int = 1200,
        text_col: str = "text",
        language_col: str = "lang",
    ) -> "LanguageModel":
        """Train for ``steps`` Adam steps on at most ``max_documents``, balanced by language.

        Each sampled document contributes up to ``EXCERPT_BYTES`` from an offset derived from its
        hash. Rows with a null language or no letters are skipped, and duplicate rows count once.
        The result does not depend on partitioning.
        """
        df = labelled_df.select(F.col(language_col).cast("string"), text_col).toDF(
            "name", "text"
        )
        max_start = F.greatest(F.octet_length("text") - EXCERPT_BYTES + 1, F.lit(1))
        start = (F.pmod(F.xxhash64("text"), max_start) + 1).cast("int")
        excerpts_df = df.filter(
            F.isnotnull("name") & _has_letter(F.col("text"))
        ).select(
            "name",
            F.substring(F.col("text").cast("binary"), start, EXCERPT_BYTES).alias(
                "text"
            ),
        )
        sample = balanced_sample(excerpts_df, "name", ["text"], max_documents).toArrow()
        languages, labels = np.unique(sample["name"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(0)
        network = Network.random(len(languages), rng)
        if len(languages) > 1:
            _train(network, Texts.of(sample["text"]).ascii_lower(), labels, steps, rng)
        return cls(languages.tolist(), network)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``language`` and its mean probability, ``score``.

        Windows cover the entire text regardless of its size, and are weighted by their length.
        Ties are broken alphabetically. Returns ``und`` with a score of 0 if the text is null or
        has no letters, or if the model was trained on no languages.
        """
        text = F.col(text) if isinstance(text, str) else text
        valid_text = F.when(_has_letter(text), text)
        return map_texts(self._vote, valid_text, "language string, score double")

    def _vote(self, texts: Texts) -> pa.Array:
        texts = texts.ascii_lower()
        window_counts = -(-texts.sizes // WINDOW_BYTES)
        text_indices = ragged.sizes_to_parent_indices(window_counts)
        starts = texts.bounds[text_indices] + WINDOW_BYTES * ragged.ranges(
            0, window_counts
        )
        ends = texts.bounds[text_indices + 1]
        weights = np.minimum(ends - starts, WINDOW_BYTES) / texts.sizes[text_indices]

        # Column 0 (undetermined) stays zero, so argmax picks it only if no window was scored.
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(
            0, len(starts) if self.languages else 0, BATCH_WINDOWS
        ):
            batch = slice(batch_start, batch_start + BATCH_WINDOWS)
            probabilities = self.network.probabilities(
                _extract_windows(texts, starts[batch], ends[batch])
            )
            np.add.at(
                scores[:, 1:], text_indices[batch], probabilities * weights[batch, None]
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return struct_array(language=predictions, score=scores.max(axis=1).clip(max=1))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_windows(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract windows plus the trailing bytes the filters need, space-padded beyond ``ends``."""
    indices = starts[:, None] + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)
    return np.where(
        indices < ends[:, None],
        texts.data.take(indices, mode="clip"),
        np.uint8(ord(" ")),
    )


def _train(
    network: Network,
    texts: Texts,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on random windows, truncating some to mimic a text's last window."""
    first_moments = [np.zeros_like(weight) for weight in network]
    second_moments = [np.zeros_like(weight) for weight in network]
    for step in range(1, steps + 1):
        rows = rng.integers(len(texts), size=BATCH_WINDOWS)
        starts = rng.integers(texts.bounds[rows], texts.bounds[rows + 1])
        random_ends = starts + rng.integers(1, 4 * WINDOW_BYTES, BATCH_WINDOWS)
        windows = _extract_windows(
            texts, starts, np.minimum(texts.bounds[rows + 1], random_ends)
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        gradients = network.gradient(windows, labels[rows])
        for weight, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weight -= learning_rate * m / (np.sqrt(v) + 1e-8)
