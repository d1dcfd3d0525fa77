"""Main text extraction from web pages, using a conditional random field (CRF) over leaf blocks.

Each block is classified as main text or boilerplate from its ancestor tags, enclosing landmarks and
text features. Viterbi decoding finds the best label sequence for the whole page.

The training data is augmented with copies of each page whose landmarks are masked as plain ``div``
elements, so the model generalizes to pages without landmarks.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.crf import ChainModel, chain_start_flags
from tillroll.llm.frames import balanced_sample
from tillroll.llm.html_blocks import (
    FRAME,
    LANDMARK_TAGS,
    MAIN,
    UNMARKED,
    Block,
    extract_leaf_blocks,
)
from tillroll.llm.texts import Texts, map_texts

# Feature weights before training. Features absent from the training data keep their prior.
PRIOR_WEIGHTS = {
    "region=main": 16.0,
    "region=frame": -16.0,
    "region=outside": -8.0,
    "core=True": 2.0,
    "core=False": -2.0,
    "links=2": -1.0,
    "links=3": -4.0,
    "links=4": -8.0,
    "length=5": 1.0,
    "length=6": 2.0,
    "length=7": 3.0,
    "copyright=True": -2.0,
}

_REGION_MASKS = [(), (MAIN,), (MAIN, FRAME)]


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text using a feature-to-index vocabulary and a linear-chain CRF."""

    vocabulary: dict[str, int]
    chain: ChainModel

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 400,
        max_page_bytes: int = 2**17,
        penalty: float = 10.0,
        html_col: str = "html",
        main_text_col: str | None = None,
    ) -> "MainTextExtractor":
        """Train on a sample of up to ``max_pages`` pages, each at most ``max_page_bytes`` in size.

        A block is labelled main text if it matches a line of the page's ``main_text_col``. Without
        that column, labels come from main content landmarks (``article``, ``main``,
        ``class="content"``, etc.), and pages without them are skipped. Rows with null HTML or main
        text are also skipped, and the sample is deduplicated. If there are no labelled pages, the
        model falls back to ``PRIOR_WEIGHTS``.
        """
        label = F.col(main_text_col) if main_text_col else F.lit("")
        # All usable pages share one class. A literal would leave balanced_sample with no join key.
        df = pages.select(html_col, label, F.isnull(html_col)).toDF(
            "html", "main_text", "kind"
        )
        df = df.filter(
            F.octet_length("html") + F.octet_length("main_text") <= max_page_bytes
        )
        sampled_df = balanced_sample(df, "kind", ["html", "main_text"], max_pages)

        chains, train_labels = [], []
        for row in sampled_df.collect():
            blocks, lines = extract_leaf_blocks(row.html), set(
                row.main_text.split("\n")
            )
            labels = [
                b.text in lines if main_text_col else b.region == MAIN for b in blocks
            ]
            if main_text_col or any(labels):
                chains += [(blocks, mask) for mask in _REGION_MASKS]
                train_labels += labels * len(_REGION_MASKS)

        seen = {
            name
            for chain in chains
            for names in _extract_features(*chain)
            for name in names
        }
        vocabulary = {
            name: i for i, name in enumerate(sorted(seen | PRIOR_WEIGHTS.keys()))
        }
        prior = np.array([PRIOR_WEIGHTS.get(name, 0.0) for name in vocabulary])
        encoded = _encode_features(
            (_extract_features(*chain) for chain in chains), vocabulary
        )
        return cls(
            vocabulary, ChainModel.fit(*encoded, np.array(train_labels), prior, penalty)
        )

    def extract(self, html: Column | str) -> Column:
        """Return the main text blocks in document order, one per line.

        Pages are never truncated. Null pages, empty pages and pages without main text give an
        empty string. A block is excluded if its two labels have equal scores.
        """

        def extract_batch(texts: Texts) -> pa.Array:
            pages = [
                extract_leaf_blocks(text.decode(errors="replace")) for text in texts
            ]
            features, block_idx, is_start = _encode_features(
                map(_extract_features, pages), self.vocabulary
            )
            scores = np.bincount(block_idx, self.chain.weights[features], len(is_start))
            labels = iter(self.chain.viterbi(scores, is_start).tolist())
            main_blocks = [
                compress(blocks, list(islice(labels, len(blocks)))) for blocks in pages
            ]
            return pa.array(
                ["\n".join(block.text for block in page) for page in main_blocks],
                pa.string(),
            )

        return map_texts(extract_batch, html, "string")


def _extract_features(
    blocks: list[Block], hidden: Sequence[str] = ()
) -> list[list[str]]:
    """Return the feature names for each block of a page, treating ``hidden`` regions as unmarked."""
    has_main = MAIN not in hidden and any(block.region == MAIN for block in blocks)
    features, after_title = [], False
    for i, (text, tag, ancestors, region, link_density, in_core) in enumerate(blocks):
        if region in hidden:
            region = UNMARKED
            tag = "div" if tag in LANDMARK_TAGS else tag
            ancestors = ancestors - LANDMARK_TAGS
        after_title = after_title or tag == "h1"
        features.append(
            [
                f"region={'outside' if has_main and region == UNMARKED else region}",
                f"core={in_core}",
                f"tag={tag}",
                *[
                    f"ancestor={name}"
                    for name in sorted(ancestors - {"html", "body", "div"})
                ],
                f"length={min((len(text) // 6).bit_length(), 7)}",
                f"links={round(4 * link_density)}",
                f"sentence={text[-1] in '.!?'}",
                f"copyright={'©' in text}",
                f"after_title={after_title}",
                f"last={i == len(blocks) - 1}",
            ]
        )
    return features


def _encode_features(
    pages: Iterable[list[list[str]]], vocabulary: dict[str, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return in-vocabulary feature ids, their block indices and a page-start flag per block."""
    features = []
    features_per_block = []
    blocks_per_page = []
    for blocks in pages:
        blocks_per_page.append(len(blocks))
        for names in blocks:
            feature_ids = [vocabulary[name] for name in names if name in vocabulary]
            features += feature_ids
            features_per_block.append(len(feature_ids))
    block_idx = ragged.sizes_to_parent_indices(np.array(features_per_block, np.int64))
    return (
        np.array(features, np.int64),
        block_idx,
        chain_start_flags(ragged.sizes_to_offsets(blocks_per_page)),
    )
