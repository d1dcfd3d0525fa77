"""Deduplicate long byte strings across documents using longest-previous-factor (LPF) arrays.

``passages`` shards the candidate suffixes so that those with equal prefixes are co-located. Each
task concatenates its shard in id order and builds a suffix array. A suffix's longest earlier match
is with the nearest preceding or following array entry that has a smaller text position
(Crochemore and Ilie, 2008). Following these matches leads to the first occurrence, which is kept.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import ragged
from tillroll.llm.frames import select_versioned_documents
from tillroll.llm.hashing import sliding_eight_byte_values
from tillroll.llm.passages import Windows, complement_slices, with_removed_spans
from tillroll.llm.texts import Texts

_LINEAR_SCAN_STEPS = 4


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove byte strings that also occur in an earlier document.

    Returns one row per input row with its id, ``n_bytes``, ``removed`` byte spans and
    ``kept_bytes``.

    A UTF-8 byte is removed if it is part of a substring of at least ``min_bytes`` bytes that also
    occurs in the original text of a document with a smaller id. A span may split a multi-byte
    character, so ``kept_bytes`` is binary.

    Texts are never truncated, and null text is treated as empty. Duplicates within a document or
    between rows with the same id are kept. Rows with a null id are excluded from matching and keep
    all their bytes. Other columns are ignored, and empty input produces empty output.
    """
    docs = select_versioned_documents(documents, id_col, text_col)
    windows = Windows("byte", min_bytes)
    duplicates = windows.find_repeats(
        windows.shared_passages(docs),
        lambda shard, contents: _flag_duplicate_windows(shard, contents, min_bytes),
    )
    return with_removed_spans(docs, duplicates).select(
        F.col("id").alias(id_col),
        F.octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        F.arrow_udf(_remove_spans, "binary")("text", "removed").alias("kept_bytes"),
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each suffix's longest earlier match and its source index in ``starts``.

    Only suffixes at ``starts`` are compared. ``starts`` must be ascending, and each suffix must be
    at least ``max_len`` bytes long. Match lengths are capped at ``max_len``. The first suffix has
    match length 0 and is its own source.
    """
    ranks = _build_prefix_ranks(data, max_len)
    count = len(starts)
    sort_keys = ranks[-1].take(starts).astype(np.int64) << 32 | np.arange(count)
    suffix_array = np.sort(sort_keys) & 0xFFFFFFFF
    positions = starts.take(suffix_array)
    lengths = np.zeros(count, np.int32)
    sources = suffix_array.astype(np.int32)

    prev_idx = _find_previous_smaller(sources, np.arange(count))
    idx = np.flatnonzero(prev_idx >= 0)
    lengths[idx] = _common_prefix_lengths(
        ranks, positions[idx], positions[prev_idx[idx]], max_len
    )
    # The next smaller neighbour can only improve matches shorter than max_len.
    partial = np.flatnonzero(lengths < max_len)
    next_idx = count - 1 - _find_previous_smaller(sources[::-1], count - 1 - partial)
    sources[idx] = suffix_array[prev_idx[idx]]
    partial = partial[next_idx < count]
    next_idx = next_idx[next_idx < count]
    lcp = _common_prefix_lengths(
        ranks, positions[partial], positions[next_idx], max_len
    )
    longer = lcp > lengths[partial]
    lengths[partial[longer]], sources[partial[longer]] = (
        lcp[longer],
        suffix_array[next_idx[longer]],
    )

    in_text_order = np.empty((2, count), np.int32)
    in_text_order[0, suffix_array], in_text_order[1, suffix_array] = lengths, sources
    return in_text_order[0], in_text_order[1]


def _build_prefix_ranks(data: np.ndarray, depth: int) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling. Table ``k`` orders them by their first ``2**k`` bytes."""
    # Zero padding avoids bounds checks when extending matches. It never affects the result
    # because every suffix has at least ``depth`` bytes before the padding.
    data = np.concatenate([data, np.zeros(4 * max(depth, 8), np.uint8)])
    keys = sliding_eight_byte_values(data, ">u8")[:-1].astype(np.uint64)
    rank_tables = [data, (keys >> 48).astype(np.uint16), (keys >> 32).astype(np.uint32)]
    while True:
        order = np.argsort(keys)
        ranks = np.zeros(len(keys), np.uint32)
        ranks[order[1:]] = np.cumsum(np.diff(keys[order]) != 0, dtype=np.uint32)
        width = 2 ** len(rank_tables)
        rank_tables.append(ranks)
        if width >= depth:
            return rank_tables
        keys = ranks.astype(np.uint64) << 32
        keys[:-width] |= ranks[width:]


def _find_previous_smaller(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """For each of ``indices``, return the index of the nearest smaller value to its left, or -1.

    Values must be distinct. A short linear scan resolves most searches. The rest use a sparse
    table of range minima to skip blocks of larger values, longest block first.
    """
    minima = [np.concatenate([np.int32([-1]), values])]
    nearest, targets = indices.copy(), values[indices]
    pending = np.flatnonzero(minima[0].take(nearest) > targets)
    for _ in range(_LINEAR_SCAN_STEPS):
        nearest[pending] -= 1
        pending = pending[minima[0].take(nearest[pending]) > targets[pending]]

    while (width := 2 ** (len(minima) - 1)) < len(values):
        prev_level = minima[-1]
        next_level = np.full(len(values) + 1, -1, np.int32)
        minima.append(next_level)
        np.minimum(prev_level[width:], prev_level[:-width], out=next_level[width:])
    positions = nearest[pending]
    targets = targets[pending]
    for level in reversed(range(len(minima))):
        positions -= (minima[level].take(positions) > targets) * 2**level
    nearest[pending] = positions
    return nearest - 1


def _common_prefix_lengths(
    ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, max_len: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at ``max_len``."""
    lcp = np.full(len(left), max_len, np.int32)
    mismatched = np.flatnonzero(ranks[-1].take(left) != ranks[-1].take(right))
    start = left[mismatched]
    left = left[mismatched]
    right = right[mismatched]
    for level in reversed(range(len(ranks) - 1)):
        step = (ranks[level].take(left) == ranks[level].take(right)) * np.int32(
            2**level
        )
        left += step
        right += step
    lcp[mismatched] = np.minimum(left - start, max_len)
    return lcp


def _flag_duplicate_windows(
    passages: pa.Table, contents: Texts, width: int
) -> np.ndarray:
    """Flag the windows that first occur in a document with a smaller id."""
    window_counts = passages["windows"].to_numpy()
    starts = ragged.ranges(contents.bounds[:-1], window_counts)
    lengths, sources = longest_previous_factors(contents.data, starts, width)
    first_idx = np.where(lengths >= width, sources, np.arange(len(starts)))
    while not np.array_equal(earlier_idx := first_idx[first_idx], first_idx):
        first_idx = earlier_idx
    doc_ids = np.repeat(passages["id"].to_numpy(), window_counts)
    return doc_ids[first_idx] < doc_ids


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    rows = zip(Texts.of(texts), removed.to_pylist())
    deduped = [
        b"".join([text[gap] for gap in complement_slices(spans)])
        for text, spans in rows
    ]
    return pa.array(deduped, pa.binary())
