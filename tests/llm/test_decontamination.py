"""Tests that compare benchmark decontamination with a brute-force n-gram search."""

import random

import pytest

from tests.llm.brute_force import compute_contamination
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
)
from tests.support import assert_same_rows
from tillroll.llm.decontamination import drop_contaminated, find_contamination

# Synthetic benchmark question.
QUESTION = "Which café in Zürich sells 12 blue kites to the fourth visitor on Mondays?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION.lower()[:-9]),
    (10, QUESTION.lower()[:-9]),
    (11, "w0 w1 w0"),
    (12, "?!"),
    (13, None),
    (None, "word 39"),
]
ROWS = [
    (1, f"Ça commence: {QUESTION.replace(' ', ' -_- ')} 😀 and again {QUESTION}"),
    (2, QUESTION.replace("kites", "kite")),
    (3, QUESTION.upper()),
    (4, "xw0 w1 w0 . w0 w1 w0x"),
    (5, generate_random_text(random.Random(0), 200, vocabulary=2)),
    (6, f"{generate_random_text(random.Random(1), 50_000)} {QUESTION}"),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_automaton_bytes", [2**22, 600])
def test_hits_and_offsets_match_brute_force(spark, max_automaton_bytes):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark), 10, max_automaton_bytes
    )
    rows = result_df.select("doc_id", "n_words", "n_hit", "item_ids", "hits").collect()
    expected = [
        (doc_id, *compute_contamination(text, BENCHMARK_ITEMS, 10))
        for doc_id, text in ROWS
    ]
    assert_same_rows([(*row[:4], list(map(tuple, row.hits))) for row in rows], expected)
    assert expected[0][3] == ["10", "9"]


def test_question_and_answer_columns_are_matched_separately(spark):
    benchmark_df = spark.createDataFrame(
        [("a", "red or green", "green, mostly")], ["item_id", "q", "a"]
    )
    rows = [(1, "Red or green?"), (2, "Green mostly."), (3, "or green green")]
    result_df = find_contamination(
        documents(spark, rows), benchmark_df, item_text_cols=["q", "a"]
    )
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(1, 3), (2, 2), (3, 0)])


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_drop_contaminated_preserves_clean_rows(spark, items):
    filtered_df = drop_contaminated(documents(spark, ROWS), benchmark(spark, items))
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in ROWS
        if not compute_contamination(row[1], items, 10)[1]
    ]
    assert_same_rows(filtered_df, expected)
