"""P-values and critical values for the test statistics reported by model fits."""

from math import erfc, exp, lgamma, log, log1p, sqrt
from statistics import NormalDist

# Smaller p-values are reported as 0, since the extra precision is not informative.
MIN_P_VALUE = 1e-9

# At or above this many degrees of freedom, the asymptotic approximation is more accurate than
# double-precision log-gamma arithmetic.
_LARGE_SAMPLE_DF = 1e8


def reported_p_value(p_value: float) -> float:
    """Return the p-value for reporting, rounding values below `MIN_P_VALUE` to 0."""
    return 0.0 if p_value < MIN_P_VALUE else p_value


def normal_p_value(z: float) -> float:
    """Return the two-sided p-value under the standard normal distribution."""
    return erfc(abs(z) / sqrt(2))


def normal_critical(level: float) -> float:
    """Return the two-sided standard normal critical value for the confidence level."""
    if not 0 < level < 1:
        raise ValueError(
            f"a confidence level lies strictly between 0 and 1, unlike {level}"
        )
    return NormalDist().inv_cdf((1 + level) / 2)


def t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value under Student's t distribution."""
    return f_p_value(t * t, 1, dof)


def t_critical(level: float, dof: int) -> float:
    """Return the two-sided Student's t critical value for the confidence level."""
    low = high = normal_critical(level)
    while t_p_value(high, dof) > 1 - level:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_p_value(middle, dof) > 1 - level else (low, middle)
        )
    return high


def chi_squared_p_value(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, using the finite series for integer `dof`."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(exp(power * log(half) - half - lgamma(power + 1)) for power in powers)
    return min(1.0, series + (erfc(sqrt(half)) if dof % 2 else 0.0))


def f_p_value(statistic: float, df_model: int, df_residual: int) -> float:
    """Return the upper-tail probability of the F distribution."""
    if statistic <= 0:
        return 1.0
    if df_residual >= _LARGE_SAMPLE_DF:
        return chi_squared_p_value(statistic * df_model, df_model)
    odds = statistic * df_model / df_residual
    a, b = df_residual / 2, df_model / 2
    density = exp(
        lgamma(a + b) - lgamma(a) - lgamma(b) + b * log(odds) - (a + b) * log1p(odds)
    )
    if odds > (b + 1) / (a + 1):
        return density / (a * _beta_continued_fraction(a, b, 1 / (1 + odds)))
    return 1 - density / (b * _beta_continued_fraction(b, a, odds / (1 + odds)))


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 300) -> float:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) by backward recurrence."""
    value = 1.0
    for m in reversed(range(depth)):
        value = 1 + (m + 1) * (b - m - 1) * x / (
            (a + 2 * m + 1) * (a + 2 * m + 2) * value
        )
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1) * value)
    return value
