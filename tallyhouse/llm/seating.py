"""Sample per-dish table counts in a Pitman-Yor Chinese restaurant process."""

from itertools import pairwise

import numpy as np

from tallyhouse.llm.batches import run_bounds


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return log generalised Stirling numbers: ``[c, t]`` is the log total weight of seating ``c`` customers at ``t`` tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for n in range(max_customers):
        table_counts = np.arange(1, n + 1)
        log_stirling[n + 1, 1 : n + 2] = log_stirling[n, : n + 1]
        existing_table_term = log_stirling[n, table_counts] + np.log(
            n - discount * table_counts
        )
        log_stirling[n + 1, table_counts] = np.logaddexp(
            log_stirling[n + 1, table_counts], existing_table_term
        )
    return log_stirling


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
    max_exact_count: int = 512,
) -> np.ndarray:
    """Resample the table count of each dish in one blocked Gibbs step.

    A new table has the dish's weight, so the probability of ``t`` tables is proportional to
    ``weight ** t`` times the Stirling number (Teh, 2006). Individual table assignments do not affect
    predictions and are marginalised out. Above ``max_exact_count`` customers, an asymptotic approximation is used.
    """
    table_counts = np.minimum(customer_counts, 1)
    log_weights = np.log(np.maximum(weights, 1e-300, dtype=np.float64))
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= max_exact_count)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices], kind="stable")
    ]
    log_stirling = log_stirling_numbers(
        discount, customer_counts[exact_indices].max(initial=0)
    )
    for start, end in pairwise(run_bounds(customer_counts[exact_indices])):
        dish_indices = exact_indices[start:end]
        count = customer_counts[exact_indices[start]]
        logits = log_stirling[count, 1 : count + 1] + np.outer(
            log_weights[dish_indices], np.arange(count)
        )
        cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(axis=1)
        table_counts[dish_indices] += (
            cumulative < rng.random((len(dish_indices), 1)) * cumulative[:, -1:]
        ).sum(axis=1)
    approx_indices = np.flatnonzero(customer_counts > max_exact_count)
    table_counts[approx_indices] += _approximate_extra_tables(
        customer_counts[approx_indices] - 1, log_weights[approx_indices], discount, rng
    )
    return table_counts


def _approximate_extra_tables(
    customer_counts: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a binomial matching the mean and variance at the saddle point ``weight z (1 - z)^(discount - 1) = customer_counts``."""
    low = np.full(len(customer_counts), -60.0)
    high = np.full(len(customer_counts), 60.0)
    for _ in range(40):
        log_odds = (low + high) / 2
        is_below_root = log_weights + log_odds - discount * np.logaddexp(
            0, log_odds
        ) < np.log(customer_counts)
        low = np.where(is_below_root, log_odds, low)
        high = np.where(is_below_root, high, log_odds)
    mean = np.exp(log_weights) / discount * -np.expm1(-discount * np.logaddexp(0, low))
    success_prob = np.clip(
        customer_counts / (1 + (1 - discount) * np.exp(low)) / mean, 1e-9, 1
    )
    return np.minimum(
        rng.binomial(np.rint(mean / success_prob).astype(np.int64), success_prob),
        customer_counts,
    )
