"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process, for any number of customers.

The probability of t tables for n customers scales with the generalised Stirling number S(n, t), a sum
over all such seating arrangements. Its recurrence takes n steps, which is too slow for frequent words.
S(n, t) is also a power series coefficient, so it can be evaluated as a contour integral with a few dozen
quadrature nodes. It is log-concave in t, so exact rejection sampling needs only a few evaluations.
"""

import math
from collections.abc import Callable

import numpy as np

# Up to this count, the recurrence is faster than rejection sampling. Both give the same distribution.
MAX_RECURRENCE_CUSTOMERS = 64
DISHES_PER_BATCH = 4096

_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(48)
_REACH = 4.0


def _bisect(
    is_below: Callable[[np.ndarray], np.ndarray],
    lower: float,
    upper: float,
    n_steps: int,
) -> np.ndarray:
    """Bisect element-wise for the point between ``lower`` and ``upper`` where ``is_below`` becomes false."""
    point = np.array((lower + upper) / 2)
    step = (upper - lower) / 4
    for _ in range(n_steps):
        point = point + np.where(is_below(point), step, -step)
        step = step / 2
    return point


def log_stirling(n: np.ndarray, t: np.ndarray, discount: float) -> np.ndarray:
    """Return the log of S(n, t) / n!, the coefficient of z^n in (1 - (1 - z)^d)^t / (d^t t!).

    With z = exp(-x), Cauchy's integral is evaluated along a parabola through the saddle point, where
    the integrand decays quickly with little oscillation.
    """

    def slope(log_x: np.ndarray) -> np.ndarray:
        x = np.exp(log_x)
        return (
            x
            * (
                n
                + 1
                - t
                * discount
                / np.expm1(x)
                / np.expm1(-discount * np.log(-np.expm1(-x)))
            )
            - 1
        )

    log_saddle = _bisect(lambda log_x: slope(log_x) < 0, -45.0, 3.4, 24)
    saddle = np.exp(log_saddle)
    width = 0.5 / np.sqrt((slope(log_saddle + 1e-3) - slope(log_saddle)) / 1e-3)
    upper_limit = np.minimum(_REACH, np.arcsinh(math.pi / (2 * saddle * width)))
    nodes = upper_limit[:, None] * (_NODES + 1) / 2
    root = 1 + 1j * width[:, None] * np.sinh(nodes)
    x = saddle[:, None] * root * root
    log_integrand = (
        t[:, None] * np.log(-np.expm1(discount * np.log(-np.expm1(-x))))
        + n[:, None] * x
    )
    log_scale = log_integrand[:, :1].real
    integral = (
        (np.exp(log_integrand - log_scale) * root * np.cosh(nodes)).real
        @ _NODE_WEIGHTS
        * upper_limit
        * width
        * saddle
        / math.pi
    )
    return (
        np.log(integral)
        + log_scale[:, 0]
        - t * math.log(discount)
        - np.fromiter(map(math.lgamma, t + 1), float)
    )


def _rejection_sample(
    n: np.ndarray, weights: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the log-concave PMF using an envelope of two chords, about one standard deviation either side of the mean."""

    def unnormalised_log_pmf(
        t: np.ndarray, dishes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return log_stirling(n[dishes], t, discount) + t * np.log(weights[dishes])

    log_point = _bisect(
        lambda log_x: np.log(-np.expm1(log_x)) + (discount - 1) * log_x
        > np.log(n / weights),
        -700.0,
        0.0,
        50,
    )
    point = np.exp(log_point)
    mean = weights * -np.expm1(discount * log_point) / discount
    stddev = np.sqrt(np.maximum(mean - n * point / (1 - discount * (1 - point)), 0))
    chord_starts = np.clip(np.floor([1 + mean - stddev, 1 + mean + stddev]), 1, n - 1)
    heights = np.array([unnormalised_log_pmf(t) for t in chord_starts])
    slopes = np.array([unnormalised_log_pmf(t + 1) for t in chord_starts]) - heights

    # Each side of the envelope is a geometric series that decays from its peak.
    split_point = np.clip(np.floor(1 + mean), 1, n - 1)
    starts = np.array([np.ones(len(n)), split_point + 1])
    ends = np.array([split_point, n])
    peaks = np.where(slopes > 0, ends, starts)
    rates = np.maximum(np.abs(slopes), 1e-12)
    truncation_factors = -np.expm1(-rates * (ends - starts + 1))
    log_masses = (
        heights
        + slopes * (peaks - chord_starts)
        + np.log(truncation_factors / -np.expm1(-rates))
    )

    tables = np.zeros(len(n), np.int64)
    pending = np.arange(len(n))
    while len(pending):
        side = (
            np.argmax(
                log_masses[:, pending] + rng.gumbel(size=(2, len(pending))), axis=0
            ),
            pending,
        )
        steps = np.floor(
            -np.log1p(-rng.random(len(pending)) * truncation_factors[side])
            / rates[side]
        )
        tables[pending] = t = np.clip(
            peaks[side] + np.where(slopes[side] > 0, -steps, steps), 1, n[pending]
        )
        envelope_gap = (
            heights[side]
            + slopes[side] * (t - chord_starts[side])
            - unnormalised_log_pmf(t, pending)
        )
        pending = pending[rng.exponential(size=len(pending)) < envelope_gap]
    return tables


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t with probability proportional to S(customers, t) * weight^t."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-290)
    log_stirling_row = np.zeros(1)
    pending = np.flatnonzero(customers > 1)
    for count in range(2, MAX_RECURRENCE_CUSTOMERS + 1):
        support = np.arange(1, count + 1)
        existing_table_terms = log_stirling_row + np.log(
            count - 1 - discount * support[:-1]
        )
        log_stirling_row = np.logaddexp(
            np.append(existing_table_terms, -np.inf),
            np.append(-np.inf, log_stirling_row),
        )
        batch = pending[customers[pending] == count]
        pending = pending[customers[pending] > count]
        logits = log_stirling_row + np.log(weights[batch, None]) * support
        tables[batch] = 1 + np.argmax(logits + rng.gumbel(size=logits.shape), axis=1)
    for start in range(0, len(pending), DISHES_PER_BATCH):
        batch = pending[start : start + DISHES_PER_BATCH]
        tables[batch] = _rejection_sample(
            customers[batch], weights[batch], discount, rng
        )
    return tables
