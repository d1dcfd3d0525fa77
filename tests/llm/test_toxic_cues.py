"""Tests for toxic cue counts and training shuffle volume. All texts are synthetic."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, measure_shuffle_bytes
from tillroll.llm import toxic_cues, toxicity
from tillroll.llm.texts import SPANS_TYPE, Texts
from tillroll.llm.tokens import Tokens
from tillroll.llm.toxic_cues import CUES_PER_DOCUMENT, spans_from_document_labels


def random_letters(rng, length):
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def create_labelled_df(spark, rows, label_type="int", num_partitions=4):
    rdd = spark.sparkContext.parallelize(rows, num_partitions)
    return spark.createDataFrame(rdd, f"text string, toxic {label_type}")


def expected_cue_counts(rows):
    toxic_counts, total_counts = Counter(), Counter()
    for text, is_toxic in rows:
        forms = Tokens(Texts.of(pa.array([text], pa.string()))).forms.view(np.int64)
        for cue, count in Counter(forms.ravel().tolist()).items():
            total_counts[cue] += min(count, CUES_PER_DOCUMENT)
            toxic_counts[cue] += min(count, CUES_PER_DOCUMENT) * is_toxic
    return [(cue, toxic_counts[cue], count) for cue, count in total_counts.items()]


EDGE_CASE_TEXTS = [
    "a A ab abc abcd abcd",
    " ".join("x" * length for length in range(1, 20)),
    " ".join(f"{'y' * 16}{suffix}" for suffix in range(5)),
    "stemmed stemming stems stem stemmer",
    "stems stem stemmer",
    f"{'é' * 7} a{'é' * 8} ÉLAN élan {'z' * 5000}",
]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_word_and_stem_counts_match_per_document_reference(spark, texts):
    rows = [(text, n % 2 == 0) for n, text in enumerate([None, "", "?!", *texts] * 3)]
    counts_df = toxic_cues._count_word_forms(create_labelled_df(spark, rows, "boolean"))
    assert_same_rows(counts_df, expected_cue_counts(rows))


def test_tasks_shuffle_words_but_not_stems(spark):
    rng = random.Random(0)
    vocabulary = " ".join(random_letters(rng, 9) for _ in range(5000))
    labelled_df = create_labelled_df(
        spark, [(f"{vocabulary} {n}", n % 2 == 0) for n in range(16)], "boolean", 16
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: toxic_cues._select_cues(labelled_df, 0.6, 10)
    )
    assert 0 < shuffle_bytes / (16 * 5000) < 30


@pytest.mark.parametrize("buckets", [1, 7, 2**20])
def test_deduplicates_rows_regardless_of_bucket_collisions(spark, monkeypatch, buckets):
    monkeypatch.setattr(toxic_cues, "_HASH_BUCKETS", buckets)
    rows = [(f"text {n % 40}", n % 2) for n in range(50)] + [("hot", 1)] * 30
    rows += [(None, 1), ("", 1), (None, 0), ("hot", 0), ("unlabelled", None)]
    result_df = spans_from_document_labels(create_labelled_df(spark, rows)).select(
        "text", "toxic"
    )
    assert_same_rows(result_df, {(text or "", label == 1) for text, label in rows[:-1]})


def test_unique_texts_are_not_shuffled(spark):
    rng = random.Random(0)
    rows = [(random_letters(rng, 10_000), n % 2) for n in range(200)]
    labelled_df = create_labelled_df(spark, rows + rows[:3])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: spans_from_document_labels(labelled_df).count()
    )
    assert 0 < shuffle_bytes < 200 * 10_000 / 10


def test_extra_training_pass_does_not_reshuffle_sample(spark, monkeypatch):
    rng = random.Random(0)
    rows = [(random_letters(rng, 10_000), [(0, n % 2)]) for n in range(100)]
    spans_df = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")

    def measure_fit_shuffle(num_passes):
        monkeypatch.setattr(toxicity, "TRAINING_PASSES", num_passes)
        return measure_shuffle_bytes(
            spark, lambda: toxicity.ToxicityTagger.fit(spans_df)
        )

    assert measure_fit_shuffle(2) - measure_fit_shuffle(1) < 100 * 10_000 / 10
