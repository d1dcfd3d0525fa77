"""Tests for the array utilities, indexes and graph algorithms used by the corpus operators."""

import random
from fractions import Fraction
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillroll.llm import ragged
from tillroll.llm.components import connected_components
from tillroll.llm.crf import ChainModel, chain_start_flags
from tillroll.llm.frames import balanced_sample
from tillroll.llm.hashing import hash_windows, mix_bits, sliding_min
from tillroll.llm.partenum import Signatures
from tillroll.llm.sharding import Sharding
from tillroll.llm.suffix_array_dedup import longest_previous_factors
from tillroll.llm.suffix_automaton import SuffixAutomaton
from tillroll.llm.texts import Texts

property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@property_test_settings
@given(st.lists(st.none() | st.text("aB \n\x00é", max_size=40)), st.integers(1, 30))
def test_word_splitting_and_hashing(texts, chunk_size):
    chunks = Texts.of(pa.array(["skipped", *texts])[1:]).chunks(chunk_size)
    chunk_words = [chunk.ascii_lower().words() for _, chunk in chunks]
    expected = [(text or "").encode().lower().split() for text in texts]
    assert [count for words in chunk_words for count in words.counts] == list(
        map(len, expected)
    )
    all_words = sum(expected, [])
    hashes = [value for words in chunk_words for value in words.hashes()]
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@property_test_settings
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 21))
def test_sliding_window_minimums_and_hashes(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    array = np.array(values, np.uint64)
    assert sliding_min(array, window_size).tolist() == list(map(min, windows))
    hashes = hash_windows(array, window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@property_test_settings
@given(st.lists(st.text("abc", max_size=20), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics(references, text):
    automaton = SuffixAutomaton()
    for reference in references:
        automaton.add(reference)
    joined = "|".join(references)
    assert automaton.matching_statistics(text) == [
        max(end - start for start in range(end + 1) if text[start:end] in joined)
        for end in range(1, len(text) + 1)
    ]


@property_test_settings
@given(st.text("\x00a", min_size=40, max_size=120), st.integers(1, 40))
def test_longest_previous_factors(text, max_length):
    suffixes = [text[i : i + max_length] for i in range(len(text) - max_length + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    lengths, sources = longest_previous_factors(
        data, np.arange(len(suffixes)), max_length
    )
    for i, suffix in enumerate(suffixes):
        prefix_lengths = [
            len(commonprefix([suffix, previous])) for previous in suffixes[:i]
        ]
        assert lengths[i] == max(prefix_lengths, default=0)
        assert lengths[i] == 0 or prefix_lengths[sources[i]] == lengths[i]


@pytest.mark.parametrize("threshold", ["1/3", "1/2", "4/5", "9/10", "1"])
def test_signature_filter_keeps_similar_pairs_and_prunes_unrelated_sets(threshold):
    rng, threshold, sets = random.Random(1), Fraction(threshold), []
    for size in [*range(1, 60), 100, 101, 500]:
        base = rng.sample(range(10**9), size)
        edit_limit = int(size * (1 - threshold)) + 2
        for _ in range(8):
            extra = rng.sample(
                range(10**9), rng.randrange(edit_limit) * rng.randrange(2)
            )
            sets.append({*base[rng.randrange(edit_limit) * rng.randrange(2) :], *extra})
    unrelated_sets = [set(rng.sample(range(10**9), size)) for size in range(300, 320)]
    features = mix_bits(
        np.array(
            [
                feature
                for feature_set in sets + unrelated_sets
                for feature in feature_set
            ]
        )
    )
    signatures = Signatures.of(
        features,
        ragged.sizes_to_offsets(list(map(len, sets + unrelated_sets))),
        threshold,
    )
    values = signatures.values.ravel()
    set_indices = signatures.set_of_each()
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    required_signatures = [set() for _ in sets + unrelated_sets]
    for i in signatures.needed(counts[inverse]):
        required_signatures[set_indices[i]].add(values[i])

    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and len(x & y) >= threshold * len(x | y)
    ]
    assert len(similar_pairs) > 300
    assert all(
        required_signatures[a] & required_signatures[b] for a, b in similar_pairs
    )
    assert threshold < Fraction(4, 5) or not any(required_signatures[len(sets) :])


@pytest.mark.parametrize("sizes", [[1], [2], [7], [3, 0, 1, 6, 0]])
def test_crf_inference_matches_brute_force(sizes):
    rng = np.random.default_rng(len(sizes))
    model = ChainModel(np.zeros(0), rng.normal(size=(2, 2)) * 2)
    offsets = ragged.sizes_to_offsets(sizes)
    scores = rng.normal(size=offsets[-1]) * 3
    expected_marginals = []
    expected_tags = []
    for chain in filter(len, np.split(scores, offsets[1:-1])):
        paths = np.array(list(product([0, 1], repeat=len(chain))))
        path_weights = np.exp(
            paths @ chain + model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected_marginals += list(path_weights @ paths / path_weights.sum())
        expected_tags += list(paths[path_weights.argmax()])
    assert model.marginals(scores, chain_start_flags(offsets)) == pytest.approx(
        expected_marginals
    )
    assert model.viterbi(scores, chain_start_flags(offsets)).tolist() == expected_tags


def test_crf_training_recovers_noisy_markov_chain_parameters():
    rng = np.random.default_rng(0)
    tags = np.cumsum(rng.random(50_000) < 0.1) % 2
    features = tags ^ (rng.random(len(tags)) < 0.2)
    start_flags = chain_start_flags(np.arange(0, len(tags) + 1, 100))
    model = ChainModel.fit(
        features, np.arange(len(tags)), start_flags, tags, np.zeros(2), penalty=0.1
    )
    assert model.weights[1] - model.weights[0] == pytest.approx(2 * np.log(4), abs=0.1)
    transition_log_odds_ratio = 2 * model.transitions.trace() - model.transitions.sum()
    assert transition_log_odds_ratio == pytest.approx(2 * np.log(9), abs=0.1)


@pytest.mark.usefixtures("any_size")
def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [sorted(pair) for pair in zip(path, path[1:])] + [
        [n, 200] for n in range(100, 200)
    ]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 201)]
    edges_df = spark.createDataFrame(edges * 2, "low long, high long")
    assert_same_rows(connected_components(edges_df), expected)


def test_sharding_splits_only_the_hot_key(spark):
    df = spark.range(30_000).withColumn("home", F.expr("if(id % 3 = 0, -1, id div 6)"))
    sharding = Sharding.measure(df, F.lit(10), default_bytes=5000)
    sharded_df = sharding.to_own_part(sharding.with_parts(df), "id")
    assert sharded_df.groupBy("shard").count().agg(F.max("count")).first()[0] < 600
    split_keys_df = (
        sharded_df.groupBy("home")
        .agg(F.count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert_same_rows(split_keys_df, [(-1, 20)])


def test_balanced_sample_is_bounded_keeps_rare_classes_and_ignores_partitioning(spark):
    df = spark.range(5000).withColumn("rare", F.col("id") < 20)
    sample = balanced_sample(df, "rare", ["id"], 200).collect()
    assert 90 < len(sample) <= 200
    assert sum(row.rare for row in sample) == 20
    assert balanced_sample(df.repartition(7), "rare", ["id"], 200).collect() == sample
