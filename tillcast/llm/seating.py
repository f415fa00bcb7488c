"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count per dish, so only that
count is sampled. Conditioned on one auxiliary gamma variable per restaurant and on its parent
distribution, dishes are independent: the ``c`` customers of a dish occupy ``t`` tables with
probability proportional to ``weight ** t * S(c, t)``, where S is the generalised Stirling number
that sums over all such arrangements (Teh 2006). A single vectorised step can therefore resample
any number of restaurants.
"""

from itertools import pairwise

import numpy as np

_MAX_TABULATED_COUNT = 256
_CELLS_PER_CHUNK = 1 << 16
_BISECTION_STEPS = 40


def sample_context_weights(
    table_counts: np.ndarray | float,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the auxiliary weight of each context (restaurant) given its total table count."""
    return discount * rng.gamma(strength / discount + table_counts)


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. ``weights`` is context weight times parent probability."""
    table_counts = np.minimum(customer_counts, 1).astype(np.int64)
    log_weights = np.log(np.maximum(weights, 1e-300))
    stirling = log_stirling(
        min(_MAX_TABULATED_COUNT, customer_counts.max(initial=1)), discount
    )
    stirling_by_tables = stirling.T.copy()
    size_buckets = np.ceil(np.log2(np.maximum(customer_counts, 1))).astype(np.int64)
    is_large = customer_counts > _MAX_TABULATED_COUNT
    for bucket in np.unique(size_buckets[(customer_counts > 1) & ~is_large]):
        dish_indices = np.flatnonzero((size_buckets == bucket) & ~is_large)
        max_count = customer_counts[dish_indices].max()
        for chunk in np.array_split(
            dish_indices, 1 + len(dish_indices) * max_count // _CELLS_PER_CHUNK
        ):
            # Use one column per dish so that each operation is vectorised across dishes.
            logits = stirling_by_tables[1 : max_count + 1].take(
                customer_counts[chunk], axis=1
            )
            logits += np.arange(1.0, max_count + 1)[:, None] * log_weights[chunk]
            logits -= logits.max(axis=0)
            cumulative = np.exp(logits, out=logits)
            for prev_row, row in pairwise(cumulative):
                row += prev_row
            samples = rng.random(len(chunk)) * cumulative[-1]
            table_counts[chunk] = 1 + (cumulative < samples).sum(axis=0)
    table_counts[is_large] = _sample_approx_table_counts(
        customer_counts[is_large], log_weights[is_large], discount, rng
    )
    return table_counts


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0.0
    for n in range(max_customers):
        log_s[n + 1, 1:] = log_s[n, :-1]
        table_counts = np.arange(1, n + 1)
        existing_table_term = log_s[n, table_counts] + np.log(
            n - discount * table_counts
        )
        log_s[n + 1, table_counts] = np.logaddexp(
            log_s[n + 1, table_counts], existing_table_term
        )
    return log_s


def _sample_approx_table_counts(
    customer_counts, log_weights, discount: float, rng
) -> np.ndarray:
    """Sample table counts from a moment-matched binomial, in constant time per dish.

    A seating arrangement is a Poisson number of independent tables, conditioned on their total
    size. The mean and variance are evaluated at the saddle point, where exponential tilting makes
    the expected total equal the observed total. ``tilt`` is the logit of that point.
    """
    extra_customers = customer_counts - 1
    low = np.full(len(extra_customers), -100.0)
    high = np.full(len(extra_customers), 700.0)
    for _ in range(_BISECTION_STEPS if len(extra_customers) else 0):
        tilt = (low + high) / 2
        log_expected = (
            log_weights
            - np.logaddexp(0, -tilt)
            + (1 - discount) * np.logaddexp(0, tilt)
        )
        exceeds_target = log_expected > np.log(extra_customers)
        low = np.where(exceeds_target, low, tilt)
        high = np.where(exceeds_target, tilt, high)
    mean = -np.exp(log_weights) / discount * np.expm1(-discount * np.logaddexp(0, low))
    variance_reduction = extra_customers / (1 + (1 - discount) * np.exp(low))
    trials = np.maximum(np.rint(mean / np.maximum(variance_reduction / mean, 1e-4)), 1)
    samples = rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1.0))
    return 1 + np.minimum(samples, extra_customers)
