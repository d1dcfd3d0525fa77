"""Toxic span tagging with a linear-chain conditional random field (CRF) over tokens.

``ToxicityTagger.fit`` trains on texts with labelled spans. If only document-level labels are
available, ``toxic_cues`` derives spans from the words that distinguish toxic documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.crf import ChainModel, chain_start_flags
from tillroll.llm.frames import balanced_sample, text_or_empty
from tillroll.llm.pooling import Pooling, pool_marginals
from tillroll.llm.texts import SPANS_TYPE, Texts, map_texts, struct_array
from tillroll.llm.tokens import CONSTANT_FEATURE, FEATURES_PER_TOKEN, STEM_BYTES, Tokens
from tillroll.operators.partitioning import ensure_min_partitions
from tillroll.workspace import pin

# Hard example mining: each pass takes every sampled document's highest-error tokens, with context.
TRAINING_PASSES = 2
EXCERPTS_PER_DOCUMENT = 3
CONTEXT_TOKENS = 2

_EXCERPT_SCHEMA = "features array<long>, tags array<boolean>"
_UNTRAINED_LOG_ODDS = -6.0


@dataclass(frozen=True)
class ToxicityTagger:
    """A span tagger made of a hashed feature vocabulary, a CRF and a marginal pooling model."""

    vocabulary: pd.Index
    chain: ChainModel
    pooling: Pooling = Pooling()

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_documents: int = 6000,
        penalty: float = 0.1,
        text_col: str = "text",
        spans_col: str = "spans",
        label_col: str | None = None,
    ) -> "ToxicityTagger":
        """Train on texts and their toxic spans (``start`` and ``end`` character offsets).

        A document with a span is treated as toxic unless its ``label_col`` value is 0.

        Training samples at most ``max_documents``, about half of them toxic. The sample stays on
        the executors and only a few short excerpts per document are collected, so the driver-side
        fit is bounded regardless of document length. Null texts and spans are treated as empty,
        and duplicate rows count once. A tagger trained without any spans tags nothing.
        """
        valid_spans = F.filter(spans_col, lambda span: span.start < span.end)
        has_negative_label = (
            F.col(label_col).cast("int").eqNullSafe(0) if label_col else F.lit(False)
        )
        docs_df = labelled_df.select(
            F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
            F.coalesce(valid_spans, F.array().cast(SPANS_TYPE)).alias("spans"),
            has_negative_label.alias("cleared"),
        ).withColumn("toxic", (F.size("spans") > 0) & ~F.col("cleared"))
        balanced_df = pin(balanced_sample(docs_df, "toxic", ["text"], max_documents))
        # Materialize again after repartitioning to avoid repeating the shuffle on every pass.
        sample_df = pin(ensure_min_partitions(balanced_df))

        initial_model = ChainModel(np.array([_UNTRAINED_LOG_ODDS]), np.zeros((2, 2)))
        tagger = cls(pd.Index(CONSTANT_FEATURE), initial_model)
        excerpts = []
        for _ in range(TRAINING_PASSES):
            hard_examples_df = sample_df.mapInArrow(
                tagger._hardest, _EXCERPT_SCHEMA
            ).distinct()
            excerpts.append(hard_examples_df.orderBy("features", "tags").toArrow())
            tagger = cls._fit_excerpts(pa.concat_tables(excerpts), penalty)
        return replace(tagger, pooling=tagger._fit_pooling(sample_df))

    def tag(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct of the document's ``score`` and toxic ``spans`` (character offsets).

        The score pools the tokens' highest marginal probabilities and their density, so length
        alone does not raise it. Spans are runs of tokens whose marginal is at least ``threshold``.
        Each text is processed as a single sequence regardless of length. Null texts and texts
        without tokens score 0 and have no spans.
        """

        def tag_batch(texts: Texts) -> pa.Array:
            tokens = Tokens(texts)
            marginals = self._marginals(tokens)
            scores = self.pooling.scores(marginals, tokens.words.counts)
            return struct_array(
                score=scores, spans=tokens.spans(marginals >= threshold)
            )

        return map_texts(
            tag_batch, F.make_valid_utf8(text), f"score double, spans {SPANS_TYPE}"
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.where(self.tag(text_col, threshold).score < threshold)

    def _marginals(self, tokens: Tokens) -> np.ndarray:
        return self.chain.marginals(tokens.scores(self._weights), tokens.first)

    def _weights(self, features: np.ndarray) -> np.ndarray:
        indices = self.vocabulary.get_indexer(features.ravel()).reshape(features.shape)
        return self.chain.weights[indices] * (indices >= 0)

    def _fit_pooling(self, sample: DataFrame) -> Pooling:
        def summarize_marginals(texts: Texts) -> pa.Array:
            tokens = Tokens(texts)
            marginals = self._marginals(tokens)
            summaries = pool_marginals(marginals, tokens.words.counts).round(6)
            return pa.array(summaries.tolist(), pa.list_(pa.float64()))

        summary = map_texts(summarize_marginals, "text", "array<double>")
        rows = sorted(sample.select(summary, "toxic").collect())
        return Pooling.fit(
            np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
        )

    def _hardest(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in Texts.of(batch["text"]).chunks():
                tokens = Tokens(texts)
                features = tokens.features()
                tags = tokens.tags(batch["spans"][row_slice])
                errors = np.abs(tags - self._marginals(tokens)).round(6)
                order = np.lexsort((features.sum(axis=0), -errors, tokens.owners))
                excerpt_counts = np.minimum(tokens.words.counts, EXCERPTS_PER_DOCUMENT)
                centres = order[ragged.ranges(tokens.bounds[:-1], excerpt_counts)]
                doc_indices = tokens.owners[centres]
                starts = np.maximum(
                    centres - CONTEXT_TOKENS, tokens.bounds[doc_indices]
                )
                sizes = (
                    np.minimum(
                        centres + CONTEXT_TOKENS + 1, tokens.bounds[doc_indices + 1]
                    )
                    - starts
                )
                token_indices = ragged.ranges(starts, sizes)
                offsets = ragged.sizes_to_offsets(sizes)
                flat_features = features.T[token_indices].ravel().view(np.int64)
                yield pa.record_batch(
                    {
                        "features": ragged.to_lists(
                            flat_features, FEATURES_PER_TOKEN * offsets
                        ),
                        "tags": ragged.to_lists(tags[token_indices], offsets),
                    }
                )

    @classmethod
    def _fit_excerpts(cls, excerpts: pa.Table, penalty: float) -> "ToxicityTagger":
        tags, offsets = ragged.from_lists(excerpts["tags"])
        hashes = ragged.from_lists(excerpts["features"])[0].view(np.uint64)
        hashes = hashes.reshape(-1, FEATURES_PER_TOKEN)
        # Exclude stems shared with non-toxic words so they do not generalize to unseen words.
        words = hashes[:, 0]
        stems = hashes[:, 1 : 1 + len(STEM_BYTES)]
        excluded_stems = stems[~np.isin(words, words[tags])].ravel()
        valid_indices = np.flatnonzero(~pd.Index(hashes.ravel()).isin(excluded_stems))
        features, vocabulary = pd.factorize(
            np.append(CONSTANT_FEATURE, hashes.ravel()[valid_indices])
        )
        prior = np.where(vocabulary == CONSTANT_FEATURE, _UNTRAINED_LOG_ODDS, 0)
        token_indices = valid_indices // FEATURES_PER_TOKEN
        chain = ChainModel.fit(
            features[1:],
            token_indices,
            chain_start_flags(offsets),
            tags,
            prior,
            penalty,
        )
        return cls(pd.Index(vocabulary), chain)
