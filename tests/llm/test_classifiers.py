"""Tests for the quality, toxicity and language ID classifiers on synthetic data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
)
from tests.support import assert_same_rows
from tillroll.llm.language_id import WINDOW_BYTES, LanguageModel, Network
from tillroll.llm.pooling import pool_marginals
from tillroll.llm.quality import STATISTICS, QualityModel, document_statistics
from tillroll.llm.texts import SPANS_TYPE, Texts
from tillroll.llm.tokens import Tokens
from tillroll.llm.toxic_cues import spans_from_document_labels
from tillroll.llm.toxicity import ToxicityTagger

# Made-up insults.
INSULTS = ["grobnik", "élzwick", "snarfle"]


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on each text and return the results in input order."""
    rows = documents(spark, list(enumerate(texts))).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def test_document_statistics(spark):
    texts = [None, "", "A1 b b!\nb b.\nb b."]
    null_stats, empty_stats, text_stats = evaluate_column(
        spark, texts, document_statistics("text")
    )
    assert null_stats == empty_stats == [0] * len(STATISTICS)
    log_sizes = np.log1p([7, 11 / 7, 7 / 3])
    ratios = np.array([1 / 17, 1 / 17, 2 / 17, 1 / 17, 1, 0, 3 / 7, 3 / 7, 1 / 3, 0])
    assert text_stats == pytest.approx([*log_sizes, *np.arcsin(ratios**0.5)])


def test_quality_scores_match_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(0.1 * n, 1 + 0.2 * n, (90 + 60 * n, len(STATISTICS))) for n in (0, 1)
    ]
    rows = [
        (x.tolist(), label)
        for label, samples in enumerate(class_samples)
        for x in samples
    ]
    null_rows = [(None, 1), (rows[0][0], None)]
    train_df = spark.createDataFrame(
        rows + null_rows, "statistics array<double>, quality int"
    )
    model = QualityModel.fit(train_df, pooling=0.25, shrinkage=0.1)

    points = np.concatenate(class_samples)
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(points)
    weights = []
    for samples in class_samples:
        blended_cov = 0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov
        covariance = 0.9 * blended_cov + 0.1 * np.diag(points.var(axis=0))
        centered = points - samples.mean(0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        weights.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        row[0] for row in train_df.dropna().select(model.score("statistics")).collect()
    ]
    assert scores == pytest.approx(weights[1] / sum(weights))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 1], 0.5)]
)
def test_quality_score_equals_prior_for_uninformative_training_data(
    spark, labels, score
):
    rows = [("same", label) for label in labels]
    train_df = spark.createDataFrame(rows, "text string, quality int")
    model = QualityModel.fit(
        train_df.withColumn("statistics", document_statistics("text"))
    )
    texts = [text for _, text in EDGE_CASE_ROWS] + ["long " * 300_000]
    scores = evaluate_column(spark, texts, model.score(document_statistics("text")))
    assert scores == pytest.approx([score] * len(texts))


@pytest.fixture(scope="module")
def labelled_insults(spark):
    rng = random.Random(0)
    rows = [(None, 1), ("", 0), (INSULTS[0], None)]
    for i in range(400):
        is_toxic = i % 8 == 0
        word = INSULTS[i % 3] if is_toxic else "and"
        rows.append(
            (
                f"{generate_random_text(rng, 30, 300)} {word} {generate_random_text(rng, 9, 300)}",
                int(is_toxic),
            )
        )
    return spark.createDataFrame(rows, "text string, toxic int")


@pytest.fixture(scope="module")
def tagger(labelled_insults):
    return ToxicityTagger.fit(spans_from_document_labels(labelled_insults))


def test_spans_from_document_labels_cover_toxic_words(labelled_insults):
    annotated_rows = spans_from_document_labels(labelled_insults).collect()
    words = [row.text[start:end] for row in annotated_rows for start, end in row.spans]
    assert len(words) == 50
    assert set(words) == set(INSULTS)


def test_toxic_spans_use_character_offsets_into_original_text(spark, tagger):
    clean_text = generate_random_text(random.Random(1), 200_000, 600)
    texts = [
        "İ😀 w1 “ÉLZWICK”, w2 Grobnik!",
        f"{clean_text} snarfle",
        clean_text,
        "",
        None,
        "?!",
    ]
    results = evaluate_column(spark, texts, tagger.tag("text"))
    span_texts = [
        [text[start:end] for start, end in result.spans]
        for text, result in zip(texts, results)
    ]
    assert span_texts == [["ÉLZWICK", "Grobnik"], ["snarfle"], [], [], [], []]
    assert min(results[0].score, results[1].score) > 0.5 > 0.1 > results[2].score
    assert [result.score for result in results[3:]] == [0, 0, 0]


def test_drop_toxic_preserves_non_toxic_rows(spark, tagger):
    filtered_df = tagger.drop_toxic(
        documents(spark, [*EDGE_CASE_ROWS, (1, "a grobnik"), (None, "a snarfle")])
    )
    assert_same_rows(
        filtered_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS]
    )


def test_word_is_tagged_only_in_toxic_context(spark):
    rows = [(f"w{n} dull spoon w{n}", [(4, 14)]) for n in range(10, 60)]
    rows += [(f"w{n} silver spoon w{n}", None) for n in range(10, 60)]
    tagger = ToxicityTagger.fit(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    )
    results = evaluate_column(
        spark, ["a dull spoon w20", "a silver spoon w20"], tagger.tag("text").spans
    )
    assert [list(map(tuple, spans)) for spans in results] == [[(2, 12)], []]


@pytest.mark.parametrize(
    "texts", [["a b a", None, "b abcdefghij abcdefghik b"], ["", "?"]]
)
def test_token_scores_equal_sum_of_feature_weights(texts):
    tokens = Tokens(Texts.of(pa.array(texts)))
    expected = (tokens.features() % 97 + 1).sum(axis=0)
    assert np.array_equal(tokens.scores(lambda features: features % 97 + 1), expected)


def test_pool_marginals():
    summaries = pool_marginals(np.array([0.5, 1, 0.5, 0.5, 0.2]), np.array([4, 0, 1]))
    expected = [[1, 0.5, 0.5, 1.75 / 1.79], [0, 0, 0, 0], [0.2, 0, 0, 0.8]]
    assert summaries == pytest.approx(np.array(expected))


def test_single_insult_scores_low_when_non_toxic_training_documents_contain_insults(
    spark,
):
    rng = random.Random(0)

    def generate_text_with_insults(suffixes):
        # "snarf" is the stem of made-up insults.
        return " ".join(
            [
                generate_random_text(rng, 80, 300),
                *[f"snarf{suffix} and" for suffix in suffixes],
            ]
        )

    rows = [
        (generate_text_with_insults(rng.sample(range(90), 3)), 1) for _ in range(40)
    ]
    rows += [
        (generate_text_with_insults(rng.sample(range(90), n % 8 == 0)), 0)
        for n in range(300)
    ]
    annotated_df = spans_from_document_labels(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    tagger = ToxicityTagger.fit(annotated_df, label_col="toxic")
    texts = [
        generate_text_with_insults(["ish"]),
        generate_text_with_insults(["ish", "ed", "ing"]),
    ]
    single_insult, multiple_insults = evaluate_column(spark, texts, tagger.tag("text"))
    assert (len(single_insult.spans), len(multiple_insults.spans)) == (1, 3)
    assert single_insult.score < 0.3 < 0.7 < multiple_insults.score


def test_neutral_words_in_toxic_near_duplicates_are_not_flagged(spark):
    rng = random.Random(0)
    original = f"{generate_random_text(rng, 60, 300)} {' '.join(INSULTS)}"
    rows = [(f"{original} {n}", 1) for n in range(200)]
    rows += [(generate_random_text(rng, 60, 300), 0) for _ in range(400)]
    annotated_df = spans_from_document_labels(
        spark.createDataFrame(rows, "text string, toxic int")
    )
    span_texts = {
        row.text[start:end]
        for row in annotated_df.collect()
        for start, end in row.spans
    }
    assert span_texts == {" ".join(INSULTS)}


@pytest.mark.parametrize("rows", [[], [("a grobnik", 1)], [("a", 0)]])
def test_tagger_flags_nothing_unless_trained_on_both_classes(spark, rows):
    train_df = spark.createDataFrame(rows, "text string, toxic int")
    tagger = ToxicityTagger.fit(spans_from_document_labels(train_df))
    assert evaluate_column(spark, ["a grobnik"], tagger.tag("text").score)[0] < 0.01


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*[weight.astype(float) for weight in Network.random(3, rng)])
    windows = rng.integers(256, size=(4, WINDOW_BYTES), dtype=np.uint8)
    labels = np.arange(4) % 3

    def compute_loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(4), labels]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step = (
            1e-7
            * rng.normal(size=gradient.shape)
            * (name != "filters" or network.filters != 0)
        )
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-4)


def test_language_id_uses_the_full_text(spark):
    rng = random.Random(0)

    def generate_text(syllables, num_words):
        return " ".join(
            "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
        )

    # Synthetic languages: two use the same letters in a different order, one uses another script.
    languages = {"aa": "ka mi tu", "bb": "ak im ut", "cc": "да не ли"}
    rows = [
        (generate_text(syllables, 30), lang)
        for lang, syllables in languages.items()
        for _ in range(20)
    ]
    rows = [(None, "xx"), ("12", "xx"), ("ka", None), *rows]
    train_df = spark.createDataFrame(rows, ["text", "lang"])
    model = LanguageModel.fit(train_df, steps=150)
    assert model.languages == ["aa", "bb", "cc"]
    retrained_model = LanguageModel.fit(
        train_df.union(train_df).repartition(5), steps=150
    )
    assert np.array_equal(model.network.filters, retrained_model.network.filters)

    mixed_text = f"{generate_text(languages['aa'], 20_000)} {generate_text(languages['bb'], 60_000)}"
    texts = [generate_text(syllables, 5).upper() for syllables in languages.values()][
        :2
    ] + [rows[-1][0], mixed_text]
    results = evaluate_column(
        spark, [*texts, None, "", "12 ?! 😀"], model.identify("text")
    )
    assert [result.language for result in results] == [
        "aa",
        "bb",
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [result.score for result in results[3:]] == pytest.approx(
        [0.75, 0, 0, 0], abs=0.02
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([("a", "en")], ("en", 1))]
)
def test_language_id_with_fewer_than_two_training_languages(spark, rows, verdict):
    model = LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert (
        tuple(evaluate_column(spark, ["some words"], model.identify("text"))[0])
        == verdict
    )
