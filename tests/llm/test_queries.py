"""Tests for the built-in queries on generated, edge-case and empty datasets."""

import hashlib
import html
import re
import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, read_document_rows
from tests.support import assert_matches_sql, assert_same_rows, read_input_rows
from tillroll.llm import queries, queries_sql
from tillroll.llm.__main__ import main

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.repeated_word_runs: queries_sql.REPEATED_WORD_RUNS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}
PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_copies: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.repeated_byte_runs: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.packed_sequences: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
}


@pytest.mark.parametrize("folder", ["tiny_data", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_result_has_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize("query", list(EXPECTED_SCHEMAS)[:3])
def test_scores_all_edge_case_rows(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= row.score <= 1 and None not in row[1:] for row in rows)


def test_edge_case_pages_yield_empty_text(spark, odd_corpus):
    expected = [(None, None, "", 0), (1, "", "", 0), (1, "", "", 0), (2, "u", "", 0)]
    assert_same_rows(queries.page_texts(spark, odd_corpus), expected)


def test_near_duplicates_match_brute_force(spark, tiny_data):
    expected = brute_force.near_duplicate_groups(
        read_document_rows(tiny_data), 3, Fraction(9, 10)
    )
    assert_same_rows(queries.near_copies(spark, tiny_data), expected)


def test_repeated_byte_runs_match_brute_force(spark, tiny_data):
    rows = [(doc_id, text.encode()) for doc_id, text in read_document_rows(tiny_data)]
    expected = []
    for (doc_id, text), flags in zip(rows, brute_force.flag_duplicate_units(rows, 50)):
        digest = hashlib.sha256(
            bytes(b for b, is_duplicate in zip(text, flags) if not is_duplicate)
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                sum(flags),
                len(brute_force.flags_to_spans(flags)),
                digest,
            )
        )
    assert_same_rows(queries.repeated_byte_runs(spark, tiny_data), expected)


def test_page_texts_match_article_content(spark, sample_data):
    expected = []
    for page in read_input_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = [
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_data), expected)


def test_packed_sequence_checksums_match_token_ids(spark, tiny_data, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    token_ids = {
        doc_id: [*encode(t, add_special_tokens=False).ids, 1]
        for doc_id, t in read_document_rows(tiny_data)
    }
    chunks = queries.packed_sequences(spark, tiny_data).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.offset) == (zlib.crc32(expected_ids), 0)


def holdout_recall_by_class(
    result_df, data_dir, table, label_col, prediction_col, num_folds, holdout_fold
):
    """Verify the holdout split and return per-class recall on the held-out documents."""
    predictions = result_df.toPandas()
    fold_ids = predictions.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )
    assert predictions.held_out.equals(fold_ids == holdout_fold)
    labels = pd.read_parquet(
        f"{data_dir}/{table}.parquet", columns=["doc_id", label_col]
    )
    holdout = predictions[predictions.held_out].merge(labels)
    return (
        (holdout[label_col] == holdout[prediction_col])
        .groupby(holdout[label_col])
        .mean()
    )


def test_quality_holdout_recall(spark, large_data):
    result_df = queries.quality_scores(spark, large_data)
    recall = holdout_recall_by_class(
        result_df, large_data, "labels", "quality", "predicted", 3, 1
    )
    assert recall.min() > 0.95


def test_language_holdout_recall(spark, large_data):
    result_df = queries.document_languages(spark, large_data)
    recall = holdout_recall_by_class(
        result_df, large_data, "documents", "lang", "lang_pred", 3, 1
    )
    assert recall.min() > 0.95


def test_toxicity_holdout_recall(spark, large_data):
    result_df = queries.toxicity_scores(spark, large_data)
    clean_recall, toxic_recall = holdout_recall_by_class(
        result_df, large_data, "labels", "toxic", "predicted", 4, 2
    )
    assert clean_recall > 0.99
    assert toxic_recall >= 0.95


def test_cli_runs_query_and_writes_output(spark, odd_corpus, tmp_path, capsys):
    main(["exact_copies", "--data", odd_corpus, "--output", str(tmp_path)])
    assert "keep_id" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/exact_copies").count() == len(EDGE_CASE_ROWS)
