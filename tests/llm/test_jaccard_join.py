"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_overlapping_rows,
    generate_random_text,
)
from tests.support import assert_same_rows
from tillroll.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_groups_match_brute_force(spark, width, threshold):
    rows = generate_overlapping_rows(seed=width)
    groups_df = near_duplicate_groups(documents(spark, rows), width, float(threshold))
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(rows, width, Fraction(threshold))
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(size, " ".join(words[:size])) for size in (100, 90, 81, 72)]
    groups_df = near_duplicate_groups(
        documents(spark, rows), shingle_words=1, threshold=0.9
    )
    assert_same_rows(
        groups_df, [(100, 100, 81), (90, 90, 81), (81, 81, 81), (72, 72, 72)]
    )


def test_drop_duplicates_keeps_lowest_id_and_compares_long_texts_in_full(spark):
    rng = random.Random(0)
    long_text = generate_random_text(rng, 200_000)
    rows = [
        (3, long_text),
        (2, apply_random_edits(rng, long_text, 50).upper()),
        (1, f"{long_text} {generate_random_text(rng, 100_000)}"),
        (None, long_text),
        (5, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows)).drop("text")
    assert_same_rows(
        deduped_df,
        [(doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id in (1, 2, None, 5, 6)],
    )


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_width_or_threshold(spark, width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), width, threshold)
