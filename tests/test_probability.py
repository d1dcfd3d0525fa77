"""Tests comparing tail probabilities with reference tables, closed forms and numerical integration."""

import math

import numpy as np
import pytest

from tests import brute_force
from tillroll.functions.probability import (
    f_upper_tail,
    omnibus_statistic,
    t_critical,
    t_two_sided,
)


@pytest.mark.parametrize("error_df", [1, 2, 9, 300, 50_000, 3_000_000])
@pytest.mark.parametrize("model_df", [1, 4, 7])
def test_f_tail_matches_numerical_integration(model_df, error_df):
    for f_value in (0.001, 0.7, 1.3, 2.9, 3.1, 8):
        expected = brute_force.f_tail(f_value, model_df, error_df)
        assert f_upper_tail(f_value, model_df, error_df) == pytest.approx(
            expected, rel=1e-7
        )


@pytest.mark.parametrize("t_value", [0, 0.3, 1.7, 1.8, 2.5, 6])
def test_t_distribution_converges_to_normal_for_large_samples(t_value):
    normal_p_value = math.erfc(t_value / math.sqrt(2))
    assert t_two_sided(t_value, 10**12) == pytest.approx(normal_p_value, rel=1e-6)


def test_t_critical_matches_reference_table():
    expected = {
        1: 12.706205,
        2: 4.302653,
        10: 2.228139,
        100: 1.983972,
        10**10: 1.959964,
    }
    assert {dof: t_critical(0.05, dof) for dof in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_negligible_and_undefined_probabilities():
    assert t_two_sided(40, 1000) == 0
    assert math.isnan(t_two_sided(1, 0))
    assert math.isnan(f_upper_tail(math.nan, 1, 5))


def test_omnibus_matches_textbook_example():
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    z = (weights - weights.mean()) / weights.std()
    assert omnibus_statistic(11, np.mean(z**3), np.mean(z**4)) == pytest.approx(
        13.034263, abs=1e-6
    )
    assert math.isnan(omnibus_statistic(7, 0.5, 3))


def test_omnibus_converges_to_jarque_bera_for_large_samples():
    n, skewness, excess_kurtosis = 10**12, 3e-6, 8e-6
    jarque_bera = n * (skewness**2 + excess_kurtosis**2 / 4) / 6
    assert omnibus_statistic(n, skewness, 3 + excess_kurtosis) == pytest.approx(
        jarque_bera, rel=1e-4
    )
