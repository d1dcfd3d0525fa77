"""Tests for ordering, joins, quantiles, encoding and correlation on multi-partition inputs."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, run_sql_to_pandas
from tillroll.operators import encoding, frequencies
from tillroll.operators.classification import RocCurve
from tillroll.operators.covariance import correlations
from tillroll.operators.joins import join_skewed_lookup
from tillroll.operators.ordering import (
    PARTITION_ID,
    GlobalWindow,
    filter_ranges_containing_keys,
)
from tillroll.plans.distributions import correlation_tests
from tillroll.plans.lines_sql import SALE_LINES

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_global_window_spans_partition_boundaries(spark):
    values = [None if key % 7 == 0 else key * key % 11 for key in range(200)]
    df = spark.createDataFrame(
        list(enumerate(values)), "key int, value int"
    ).repartition(5)
    window = GlobalWindow(df, ["key"], carry=["value"])
    assert window.rows.select(PARTITION_ID).distinct().count() == 8
    columns = [window.row_number(), window.running_sum("value")]
    columns += [window.lag("value"), window.lead("value")]
    running_sums = np.cumsum([value or 0 for value in values]).tolist()
    expected = zip(
        range(200), range(1, 201), running_sums, [None, *values], [*values[1:], None]
    )
    assert_same_rows(window.rows.select("key", *columns), expected)


def test_large_lookup_join_salts_hot_key_and_preserves_all_rows(spark):
    join_key = F.when(F.col("id") >= 600, F.col("id") % 50)
    facts_df = spark.range(1200).withColumn("key", join_key)
    name_by_key = {None: "hot", **{key: str(key) for key in range(40)}}
    lookup_df = spark.createDataFrame(
        list(name_by_key.items()), "key bigint, name string"
    )
    joined_df = join_skewed_lookup(
        facts_df, lookup_df, "key", spread_by="id", rows_per_salt=20
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(1200))
    assert all(row.name == name_by_key.get(row.key) for row in rows)
    assert np.bincount([row.task for row in rows]).max() < 400


@pytest.mark.parametrize(
    "rule, method",
    [
        (frequencies.interpolated, "linear"),
        (frequencies.averaged_steps, "averaged_inverted_cdf"),
    ],
)
def test_descriptive_statistics_match_numpy(spark, rule, method):
    rng = np.random.default_rng(1)
    samples = {
        "one": [4.0],
        "four": [1.0, 2.0, 3.0, 10.0],
        "hot": [0.0] * 300 + [-0.0] * 100 + rng.normal(size=601).tolist(),
        "heavy_tail": rng.lognormal(0, 6, 1002).tolist(),
        "far_from_zero": (1e12 + rng.integers(0, 500, 1003)).tolist(),
    }
    df = spark.createDataFrame(
        pd.DataFrame({k: pd.Series(v) for k, v in samples.items()})
    )
    frequency_table = frequencies.build_frequency_table(df, list(samples))
    expected = [("absent", 0, *[None] * 7)]
    for name, values in samples.items():
        stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1], method=method).tolist()
        expected.append((name, len(values), float(np.mean(values)), stddev, *quantiles))
    assert_same_rows(
        frequencies.describe(frequency_table, [*samples, "absent"], rule), expected
    )


@pytest.mark.parametrize("size", [5, encoding.MAX_INLINE_VALUES + 50])
def test_label_encode_with_small_and_large_vocabularies(spark, size):
    labels = sorted(["", "Z", "a", "Ａ", "\U0001f30d", *[f"n{i}" for i in range(size)]])
    df = spark.createDataFrame(
        list(enumerate([None, *labels] * 2)), "id int, name string"
    )

    inferred_codes_df = encoding.label_encode(df, "name", "id").select(
        "name", "name_code"
    )
    assert_same_rows(
        inferred_codes_df,
        [(label, code) for code, label in enumerate([*labels, None])] * 2,
    )

    train_labels = sorted([*labels[::2], "m only in training"])
    vocab_df = spark.createDataFrame(
        [(label,) for label in train_labels], "name string"
    )
    vocab_codes_df = encoding.label_encode(df, "name", "id", vocab_df).select(
        "name", "name_code"
    )
    expected = [
        (label, sum(other < label for other in train_labels)) for label in labels
    ]
    assert_same_rows(vocab_codes_df, [*expected, (None, len(train_labels))] * 2)


def test_roc_gives_ties_half_credit_and_drops_collinear_points(spark):
    rows = [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.7), (1, 0.8), (1, 0.9), (1, None)]
    roc = RocCurve(
        spark.createDataFrame(rows, "label int, score double"), "label", "score"
    )
    assert tuple(roc.area().first()) == (4, 2, 7.5 / 8)
    assert {row.threshold for row in roc.curve().collect()} == {
        None,
        0.9,
        0.7,
        0.5,
        0.1,
    }
    assert roc.curve(drop_redundant=False).count() == 6


def test_correlation_tests_use_pairwise_complete_rows(spark, data):
    sales_pdf = run_sql_to_pandas(data, SALE_LINES)
    rows = correlation_tests(spark, data).collect()
    assert len(rows) == 25
    for a, b, count, r, p_value in rows:
        assert count == len(sales_pdf[[a, b]].dropna())
        assert r == pytest.approx(sales_pdf[a].corr(sales_pdf[b]), rel=1e-9)
        if a == b:
            assert p_value is None
        else:
            expected = brute_force.t_two_sided(
                r * math.sqrt((count - 2) / (1 - r * r)), count - 2
            )
            assert p_value == pytest.approx(expected, rel=1e-7, abs=1e-12)


def test_correlation_is_null_when_pairwise_complete_rows_have_zero_variance(spark):
    rows = [(0.1, float(i), None) for i in range(30)]
    rows += [(5.0, None, 1.0), (7.0, math.nan, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    stats_by_pair = {
        (a, b): stats for a, b, *stats in correlations(df, ["a", "b", "c"]).collect()
    }
    assert stats_by_pair["a", "b"] == [30, None, None]
    assert stats_by_pair["a", "c"] == [2, pytest.approx(-1), None]
    assert stats_by_pair["b", "c"] == [0, None, None]


def test_correlations_match_pandas_with_many_columns(spark):
    rng = np.random.default_rng(0)
    input_pdf = pd.DataFrame(rng.normal(size=(60, 13))).mask(rng.random((60, 13)) < 0.2)
    input_pdf = input_pdf.add_prefix("m")
    actual_pdf = correlations(
        spark.createDataFrame(input_pdf), list(input_pdf)
    ).toPandas()
    np.testing.assert_allclose(
        actual_pdf.correlation, input_pdf.corr().to_numpy().ravel()
    )


def test_filter_ranges_containing_keys(spark):
    bounds = {
        "before": (None, 2),
        "low end": (3, 5),
        "between": (4, 8),
        "around": (0, 20),
    }
    bounds |= {"high end": (6, 9), "after": (10, 11)}
    rows = [(name, (low, "z"), (high, "a")) for name, (low, high) in bounds.items()]
    key_type = "struct<number: int, letter: string>"
    ranges_df = spark.createDataFrame(
        rows, f"name string, low {key_type}, high {key_type}"
    )
    matched_df = filter_ranges_containing_keys(
        ranges_df, spark.createDataFrame([(3,), (9,), (9,)], "number int")
    )
    assert {row.name for row in matched_df.collect()} == {
        "low end",
        "around",
        "high end",
    }
