"""Tests for word- and byte-level substring deduplication against a brute-force window index."""

import random

import pytest

from tests.llm.brute_force import flag_duplicate_units, flags_to_spans, encode_utf8
from tests.llm.corpus import documents, generate_overlapping_rows, generate_random_text
from tests.support import assert_same_rows
from tillroll.llm.substring_dedup import remove_repeated_words
from tillroll.llm.suffix_array_dedup import remove_repeated_bytes


def collect_results(result_df):
    rows = result_df.collect()
    return [
        (doc_id, size, list(map(tuple, spans)), deduped)
        for doc_id, size, spans, deduped in rows
    ]


def expected_dedup_rows(rows, width, split_fn, join_fn):
    tokenized_rows = [(doc_id, split_fn(encode_utf8(text))) for doc_id, text in rows]
    for (doc_id, units), flags in zip(
        tokenized_rows, flag_duplicate_units(tokenized_rows, width)
    ):
        deduped = [unit for unit, is_duplicate in zip(units, flags) if not is_duplicate]
        yield doc_id, len(units), flags_to_spans(flags), join_fn(deduped)


def expected_word_dedup_rows(rows, width):
    return expected_dedup_rows(
        rows,
        width,
        lambda text: tuple(text.split()),
        lambda words: b" ".join(words).decode(),
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(("width", "broadcast_bytes"), [(13, 0), (13, 2**19), (2, 300)])
def test_removes_repeated_words(spark, width, broadcast_bytes):
    rows = generate_overlapping_rows(seed=width)
    result_df = remove_repeated_words(documents(spark, rows), width, broadcast_bytes)
    assert_same_rows(collect_results(result_df), expected_word_dedup_rows(rows, width))


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("width", [50, 7])
def test_removes_repeated_bytes(spark, width):
    rows = generate_overlapping_rows(seed=width)
    result_df = remove_repeated_bytes(documents(spark, rows), width)
    assert_same_rows(
        collect_results(result_df), expected_dedup_rows(rows, width, bytes, bytes)
    )


@pytest.mark.usefixtures("crowded")
def test_preserves_frequent_repeats_within_a_single_document(spark):
    rows = [(1, "ab " * 3000), (2, "ab " * 20), (3, "xy " * 3000)]
    result_df = remove_repeated_bytes(documents(spark, rows))
    assert_same_rows(
        collect_results(result_df), expected_dedup_rows(rows, 50, bytes, bytes)
    )


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    long_text = generate_random_text(rng, 60_000)
    shared_suffix = generate_random_text(rng, 60)
    rows = [
        (1, f"{long_text} {shared_suffix}"),
        (2, f"new {long_text}"),
        (3, f"{'z' * 300_000} {shared_suffix}"),
    ]
    df = documents(spark, rows)
    assert_same_rows(
        collect_results(remove_repeated_words(df)), expected_word_dedup_rows(rows, 50)
    )
    assert_same_rows(
        collect_results(remove_repeated_bytes(df)),
        expected_dedup_rows(rows, 50, bytes, bytes),
    )
