"""Tests for exact deduplication against a reference that groups by the full text."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows
from tillroll.llm import exact_dedup
from tillroll.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = "long " * 400_000
ROWS = [
    *[(i, "hot" if i % 3 == 0 else f"text {i % 450}") for i in range(800)],
    *EDGE_CASE_ROWS,
    *[(None, "only without an id")] * 2,
    (1000, LONG_TEXT),
    (1001, LONG_TEXT),
    (1002, LONG_TEXT + "."),
]


def expected_dedup_rows(rows, select_keep_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        keep_id = select_keep_id(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).digest()
        for index, doc_id in enumerate(doc_ids):
            yield doc_id, keep_id, len(doc_ids), index == doc_ids.index(keep_id), digest


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("keep", "pick", "fan_in", "partitions"),
    [("smallest", min, 2, 11), ("largest", max, 8, 9), ("largest", max, 8, 1)],
)
def test_groups_identical_texts_for_any_merge_tree(
    spark, keep, pick, fan_in, partitions
):
    result_df = find_exact_duplicates(documents(spark, ROWS, partitions), keep, fan_in)
    assert_same_rows(result_df, expected_dedup_rows(ROWS, pick))


def test_hash_collision_does_not_merge_different_texts(spark, monkeypatch):
    original_digest = exact_dedup._digest
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: original_digest(text.substr(1, 1))
    )
    result_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "ac"), (3, "ab")])
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


@pytest.mark.usefixtures("any_size")
def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    deduped = drop_exact_duplicates(documents(spark, ROWS)).collect()
    actual = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).digest())
        for row in deduped
    ]
    assert_same_rows(
        actual, [(row[0], row[4]) for row in expected_dedup_rows(ROWS, min) if row[3]]
    )
    assert {row[2:] for row in deduped} == {tuple(CONFLICTING_COLUMN_NAMES)}


def test_plan_has_no_python_udfs_or_cartesian_products(spark, capsys):
    find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)).explain()
    assert not re.search("Python|Pandas|Arrow|Cartesian", capsys.readouterr().out)


def test_exchange_count_is_independent_of_tree_depth(spark, capsys):
    def count_exchanges(num_partitions):
        find_exact_duplicates(
            documents(spark, ROWS[:800], num_partitions), fan_in=2
        ).explain()
        return capsys.readouterr().out.count("Exchange")

    assert count_exchanges(16) == count_exchanges(2)


def test_filters_do_not_reevaluate_higher_order_functions(spark, capsys):
    find_exact_duplicates(documents(spark, ROWS[:800], 4)).explain()
    assert not re.search(r"Filter .*lambdafunction", capsys.readouterr().out)
