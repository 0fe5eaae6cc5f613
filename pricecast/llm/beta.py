"""Vectorised quantile function for the beta distribution."""

import math
from statistics import NormalDist

import numpy as np

# When both shape parameters exceed this, a skew-corrected normal approximation is as accurate and much faster.
_NORMAL_APPROX_THRESHOLD = 2_000
_BISECTION_STEPS = 40
_MAX_TERMS = 1_000
_TOLERANCE = 1e-11


def beta_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Return the inverse CDF of Beta(a, b) at `probability` for each pair of shape parameters."""
    total = a + b
    z = NormalDist().inv_cdf(probability)
    stddev = np.sqrt(a * b / (total + 1)) / total
    quantiles = (
        a / total + stddev * z + (b - a) * (z * z - 1) / (3 * total * (total + 2))
    )

    needs_bisection = np.minimum(a, b) < _NORMAL_APPROX_THRESHOLD
    a, b = a[needs_bisection], b[needs_bisection]
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    x = np.full(len(a), 0.5)
    for exponent in range(2, _BISECTION_STEPS + 2):
        x += (
            np.where(
                _regularized_incomplete_beta(x, a, b, log_beta) < probability, 1, -1
            )
            / 2**exponent
        )
    quantiles[needs_bisection] = x
    return quantiles


def _regularized_incomplete_beta(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Evaluate I_x(a, b) by continued fraction (Lentz's method), using symmetry where needed for convergence."""
    use_symmetry = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_symmetry, (1 - x, b, a), (x, a, b))
    fraction = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for term in range(1, _MAX_TERMS):
        m = term // 2
        factor = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        coefficient = factor * x / ((a + term - 1) * (a + term))
        c = 1 + coefficient / c
        d = 1 / (1 + coefficient * d)
        fraction *= c * d
        if term % 2 and (np.abs(c * d - 1) < _TOLERANCE).all():
            break
    tail = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) / (a * fraction)
    return np.where(use_symmetry, 1 - tail, tail)
