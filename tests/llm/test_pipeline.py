"""Tests that the pipeline removes exactly the bad documents injected into a synthetic corpus."""

import random

import corpus_pipeline
from tests.llm.corpus import (
    TABLES,
    apply_random_edits,
    generate_random_text,
    write_corpus,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: generate_random_text(rng, 200, vocabulary=400) for doc_id in range(200)
    }
    question = generate_random_text(rng, 25)
    # "grobnik" is a made-up insult.
    texts |= {
        doc_id: f"{generate_random_text(rng, 50, vocabulary=400)} grobnik"
        for doc_id in range(200, 230)
    }
    texts |= {
        300: texts[0],
        301: apply_random_edits(rng, texts[1], 2) + " more",
        302: f"see {question}",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id >= 200)) for doc_id in range(225)],
        benchmark=[(1, question)],
    )
    sequences_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages")

    remaining_ids = set(texts)
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [range(200, 230), [0], [301], [302]]
    ):
        remaining_ids -= set(removed_ids)
        stage_df = spark.read.parquet(f"{data_dir}/stages/{stage_name}")
        assert stage_df.columns == list(TABLES["documents"])
        assert sorted(row[:2] for row in stage_df.collect()) == [
            (k, texts[k]) for k in sorted(remaining_ids)
        ]
    assert {row.doc_id for row in sequences_df.collect()} == remaining_ids


def test_handles_edge_case_rows(spark, odd_corpus):
    packed_rows = corpus_pipeline.run(spark, odd_corpus).filter("start = 0").collect()
    expected_ids = [-(2**63), 901, 902, 903, 907, 907, 908, 2**63 - 1]
    assert sorted(row.doc_id for row in packed_rows) == expected_ids


def test_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
