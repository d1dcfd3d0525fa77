"""Tokenize texts for sequence tagging and map tokens back to character offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import ragged
from tillroll.llm.crf import chain_start_flags
from tillroll.llm.hashing import hash_prefixes
from tillroll.llm.texts import Texts, struct_array

STEM_BYTES = (4, 5, 6, 7, 8)
FEATURES_PER_TOKEN = len(STEM_BYTES) + 3
CONSTANT_FEATURE = np.zeros(1, np.uint64)

# Added to a word's hash to form the previous-word feature. On its own, marks the start of a text.
_AFTER = np.ones(1, np.uint64)


class Tokens:
    """Lowercased alphanumeric tokens of a batch of texts, which must be valid UTF-8.

    ``forms`` has one column per distinct word, holding the hashes of the whole word and of its
    prefix of each length in ``STEM_BYTES``. ``codes`` maps each token to its column.
    """

    def __init__(self, texts: Texts) -> None:
        # Arrow lowercases characters one-to-one, so the original character offsets are preserved.
        self.texts = texts = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.string())))
        word_mask = (
            texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80)
        )
        # Exclude Latin-1 signs, general punctuation and symbols, and emoji by lead byte and length.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            word_mask[
                np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(length)
            ] = False
        self.words = texts.words(word_mask)
        self.bounds = self.words.bounds
        self.owners = ragged.sizes_to_parent_indices(self.words.counts)
        self.first = chain_start_flags(self.bounds)

        hashes = self.words.hashes()
        self.codes, first_idx = ragged.factorize(hashes)
        self._starts, self._ends = (
            self.words.starts[first_idx],
            self.words.ends[first_idx],
        )
        prefix_hashes = hash_prefixes(texts.data, self._starts, self._ends, STEM_BYTES)
        self.forms = np.stack([hashes[first_idx], *prefix_hashes])

    def spellings(self, max_bytes: int) -> Texts:
        """Return each distinct word truncated to ``max_bytes``, in the same order as ``forms``."""
        return self.texts.slices(
            self._starts, np.minimum(self._ends, self._starts + max_bytes)
        )

    def features(self) -> np.ndarray:
        """Return a column of feature hashes per token: its ``forms``, previous word and bias."""
        forms = self.forms[:, self.codes]
        prev_features = np.where(self.first, _AFTER, np.roll(forms[0], 1) + _AFTER)
        return np.vstack(
            [forms, prev_features, np.repeat(CONSTANT_FEATURE, len(prev_features))]
        )

    def scores(self, get_weights: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum the weights of each token's ``features``, looking them up once per distinct word."""
        word_scores = get_weights(self.forms).sum(axis=0) + get_weights(
            CONSTANT_FEATURE
        )
        prev_scores = np.roll(get_weights(self.forms[0] + _AFTER)[self.codes], 1)
        return word_scores[self.codes] + np.where(
            self.first, get_weights(_AFTER), prev_scores
        )

    def characters(self, token_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the given tokens within their texts."""
        continuations = np.flatnonzero(self.texts.data >> 6 == 2)
        base = self.texts.bounds[self.owners[token_idx]]
        byte_offsets = np.stack(
            [base, self.words.starts[token_idx], self.words.ends[token_idx]]
        )
        base, starts, ends = byte_offsets - np.searchsorted(continuations, byte_offsets)
        return starts - base, ends - base

    def spans(self, is_tagged: np.ndarray) -> pa.Array:
        """Merge consecutive tagged tokens into a list of character spans per text."""
        offsets = ragged.find_run_offsets(self.owners, is_tagged)
        is_tagged_run = is_tagged[offsets[:-1]]
        first = offsets[:-1][is_tagged_run]
        last = offsets[1:][is_tagged_run] - 1
        spans = struct_array(
            start=self.characters(first)[0], end=self.characters(last)[1]
        )
        return ragged.to_lists(spans, np.searchsorted(first, self.bounds))

    def tags(self, spans: pa.Array) -> np.ndarray:
        """Flag the tokens that overlap a span of their text."""
        starts, ends = self.characters(np.arange(self.bounds[-1]))
        is_tagged = np.zeros(len(starts), bool)
        for low, high, text_spans in zip(
            self.bounds, self.bounds[1:], spans.to_pylist()
        ):
            for span in text_spans:
                first = low + np.searchsorted(ends[low:high], span["start"], "right")
                is_tagged[
                    first : low + np.searchsorted(starts[low:high], span["end"])
                ] = True
        return is_tagged
