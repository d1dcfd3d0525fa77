"""Brute-force reference implementations of the exact corpus operators."""

import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpus import Row


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def word_ngrams(words: Sequence, n: int) -> list[tuple]:
    """Return all word n-grams. Non-empty input shorter than ``n`` produces a single tuple."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def flags_to_spans(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return a half-open (start, end) span for each maximal run of true flags."""
    runs = [
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def near_duplicate_groups(
    rows: Sequence[Row], shingle_words: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = [
        (doc_id, set(word_ngrams(encode_utf8(text).lower().split(), shingle_words)))
        for doc_id, text in rows
    ]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        min_size, max_size = sorted([len(left), len(right)])
        if (
            None in (left_id, right_id)
            or not min_size
            or min_size < threshold * max_size
        ):
            continue
        if len(left & right) >= threshold * len(left | right):
            min_label, max_label = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in shingle_sets
    ]


def flag_duplicate_units(
    rows: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """For each row, flag the units in any window that also occurs in a row with a smaller ID."""
    min_id_by_window = {}
    for doc_id, units in sorted(row for row in rows if row[0] is not None):
        for i in range(len(units) - window_size + 1):
            min_id_by_window.setdefault(units[i : i + window_size], doc_id)
    duplicate_flags = [[False] * len(units) for _, units in rows]
    for (doc_id, units), flags in zip(rows, duplicate_flags):
        for i in range(len(units) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[units[i : i + window_size]] < doc_id
            ):
                flags[i : i + window_size] = [True] * window_size
    return duplicate_flags


def compute_contamination(
    text: str | None, benchmark_items: Sequence[Row], window_size: int
) -> tuple:
    """Return the word count, matched word count, matched benchmark item IDs and hit spans.

    Each hit span has both word and character offsets.
    """

    def find_words(raw_text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                encode_utf8(raw_text).lower().decode(),
            )
        )

    matches = find_words(text)
    words = [match[0] for match in matches]
    matched_ids = set()
    flags = [False] * len(words)
    for item_id, item_text in benchmark_items:
        for window in word_ngrams(
            [match[0] for match in find_words(item_text)], window_size
        ):
            for i in range(len(words)):
                if tuple(words[i : i + len(window)]) == window:
                    flags[i : i + len(window)] = [True] * len(window)
                    matched_ids.add(item_id)
    hits = [
        (start, end, matches[start].start(), matches[end - 1].end())
        for start, end in flags_to_spans(flags)
    ]
    return len(words), sum(flags), sorted(map(str, matched_ids - {None})), hits
