"""Tail probabilities of test statistics, computed on already aggregated scalar values.

Undefined results are NaN and appear as null in result tables.
"""

import math

NEGLIGIBLE_PROBABILITY = 1e-12

# Beyond this many degrees of freedom the tails no longer change, but rounding errors would grow.
_LARGE_SAMPLE = 1e9


def f_upper_tail(f_value: float, model_dof: float, error_dof: float) -> float:
    """Return the probability that an F-distributed variable exceeds ``f_value``."""
    if not math.isfinite(f_value) or model_dof <= 0 or error_dof <= 0:
        return math.nan
    error_dof = min(error_dof, _LARGE_SAMPLE)
    odds = model_dof * f_value / error_dof
    if odds <= 0:
        return 1.0
    return _zero_if_negligible(_beta_upper_tail(odds, model_dof / 2, error_dof / 2))


def t_two_sided(t_value: float, dof: float) -> float:
    """Return the two-sided p-value of ``t_value`` under Student's t-distribution."""
    return f_upper_tail(t_value * t_value, 1, dof)


def t_critical(alpha: float, dof: float) -> float:
    """Find the two-sided critical t-value at significance level ``alpha`` by bisection."""
    if dof <= 0:
        return math.nan
    low, high = 0.0, math.pi / 2
    for _ in range(60):
        angle = (low + high) / 2
        if t_two_sided(math.tan(angle), dof) > alpha:
            low = angle
        else:
            high = angle
    return math.tan(high)


def chi_squared_df2_upper_tail(statistic: float) -> float:
    """Return the chi-squared upper tail probability for two degrees of freedom."""
    return _zero_if_negligible(math.exp(-statistic / 2))


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float:
    """Return the D'Agostino-Pearson K-squared normality statistic, or NaN if ``n`` is below 8."""
    if n < 8:
        return math.nan
    return _skewness_z_score(n, skewness) ** 2 + _kurtosis_z_score(n, kurtosis) ** 2


def _skewness_z_score(n: int, skewness: float) -> float:
    """Return the z-score of the sample skewness (D'Agostino, 1970)."""
    scaled = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    excess = math.sqrt(2 * (beta - 1)) - 2
    if excess <= 0:
        return scaled
    return math.asinh(scaled * math.sqrt(excess / 2)) / math.sqrt(
        math.log1p(excess) / 2
    )


def _kurtosis_z_score(n: int, kurtosis: float) -> float:
    """Return the z-score of the sample kurtosis (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    divisor = 1 + standardized * math.sqrt(2 / (shape - 4))
    if divisor == 0:
        return math.nan
    return (1 - 2 / (9 * shape) - math.cbrt((1 - 2 / shape) / divisor)) / math.sqrt(
        2 / (9 * shape)
    )


def _zero_if_negligible(probability: float) -> float:
    return 0.0 if probability < NEGLIGIBLE_PROBABILITY else probability


def _beta_upper_tail(odds: float, a: float, b: float) -> float:
    """Return the probability that a Beta(a, b) variable exceeds ``odds / (1 + odds)``."""
    x = odds / (1 + odds)
    prefactor = math.exp(
        a * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if x < (a + 1) / (a + b + 2):
        return 1 - prefactor * _beta_continued_fraction(x, a, b) / a
    return prefactor * _beta_continued_fraction(1 / (1 + odds), b, a) / b


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation between two large log-gamma values.
    log_gamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(large + small) - 1
    )
    return math.lgamma(small) - log_gamma_diff + small / (12 * large * (large + small))


def _beta_continued_fraction(x: float, a: float, b: float, depth: int = 300) -> float:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) by backward recurrence."""
    tail = 0.0
    for m in range(depth, 0, -1):
        tail = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / (1 + tail)
        tail = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / (1 + tail)
    return 1 / (1 - (a + b) * x / (a + 1) / (1 + tail))
