"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Given the parent probability ``p`` of each dish and an auxiliary variable ``z ~ Gamma(strength /
discount + total tables in the restaurant)``, a restaurant's dishes are conditionally independent.
A dish with ``c`` customers has ``t`` tables with probability proportional to
``S(c, t) * (discount * z * p) ** t``, where ``S`` is the generalized Stirling number that sums over
all such seating arrangements (Teh, 2006).

Random numbers are derived by hashing keys, so a retried task produces the same samples.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import count

import numpy as np

from siteyield.llm.arrays import GOLDEN_GAMMA, mix64

EXACT_BITS = 8


def sample_table_counts(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the table count of each dish, given its rate ``z * p``.

    Sampling is exact for up to 256 customers. Larger counts use a normal approximation whose mean
    and variance come from the saddle point of the generating function.
    """
    table_counts = np.ones(len(customer_counts), np.int64)
    bits = np.ceil(np.log2(customer_counts))
    for n_bits in range(1, EXACT_BITS + 1):
        bucket = np.flatnonzero(bits == n_bits)
        support = np.arange(1, 2**n_bits + 1)
        log_weights = (
            _log_stirling(discount).T[support].take(customer_counts[bucket], axis=1)
        )
        log_weights += np.outer(support, np.log(discount * rates[bucket]))
        log_weights -= log_weights.max(axis=0)
        # Clip negligible weights to avoid floating-point underflow, which is slow.
        weights = np.exp(log_weights.clip(-60), dtype=np.float32)
        mass = _uniform(keys[bucket], 0) * weights.sum(axis=0)
        index = np.zeros(len(bucket), np.int64)
        for weight in weights[:-1]:
            mass -= weight
            index += mass > 0
        table_counts[bucket] = np.minimum(1 + index, customer_counts[bucket])
    large = np.flatnonzero(bits > EXACT_BITS)
    mean, variance = _estimate_table_moments(
        customer_counts[large] - 1, rates[large], discount
    )
    extra_tables = np.rint(mean + np.sqrt(variance) * _normal(keys[large], 0)).astype(
        np.int64
    )
    table_counts[large] += extra_tables.clip(0, customer_counts[large] - 1)
    return table_counts


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates with shape >= 1 by rejection sampling (Marsaglia and Tsang, 2000)."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    for stream in count(step=3):
        if not len(pending):
            return samples
        shifted_shape = shapes[pending] - 1 / 3
        normal = _normal(keys[pending], stream)
        cube = np.maximum(
            (1 + normal / np.sqrt(9 * shifted_shape)) ** 3, np.finfo(float).tiny
        )
        samples[pending] = shifted_shape * cube
        log_acceptance = normal**2 / 2 + shifted_shape * (1 - cube + np.log(cube))
        pending = pending[np.log(_uniform(keys[pending], stream + 2)) >= log_acceptance]


@lru_cache(maxsize=8)
def _log_stirling(discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` by recurrence: each new customer opens a table or joins one."""
    size = 2**EXACT_BITS + 1
    log_s = np.full((size, size), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, size - 1):
        t = np.arange(1, c + 1)
        log_s[c + 1, t] = log_s[c, t] + np.log(c - discount * t)
        join_term = log_s[c + 1, t + 1]
        log_s[c + 1, t + 1] = np.logaddexp(join_term, log_s[c, t])
    return log_s


def _estimate_table_moments(
    customer_counts: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and variance of the table count for each customer count ``c``.

    The saddle point ``s`` solves ``rate * discount * s * (1 - s) ** (discount - 1) = c``. The log
    of the left-hand side is concave in the log odds of ``s``, so Newton's method converges.
    """
    target = np.log(customer_counts / (rates * discount))
    log_odds = target.copy()
    for _ in range(12):
        softplus = np.logaddexp(0, log_odds)
        slope = 1 - discount * np.exp(log_odds - softplus)
        log_odds += (target - log_odds + discount * softplus) / slope
    softplus = np.logaddexp(0, log_odds)
    mean = -rates * np.expm1(-discount * softplus)
    one_minus_s = np.exp(-softplus)
    explained_variance = (
        customer_counts * one_minus_s / (1 - discount + discount * one_minus_s)
    )
    return mean, np.maximum(mean - explained_variance, 0)


def _uniform(keys: np.ndarray, stream: int) -> np.ndarray:
    return ((mix64((keys + stream) * GOLDEN_GAMMA) >> 12) + 0.5) / 2**52


def _normal(keys: np.ndarray, stream: int) -> np.ndarray:
    radius = np.sqrt(-2 * np.log(_uniform(keys, stream)))
    return radius * np.cos(2 * np.pi * _uniform(keys, stream + 1))
