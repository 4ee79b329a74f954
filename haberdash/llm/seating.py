"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through its table counts. If opening a new table
has weight w (`new_table_weight`), then c customers of one dish occupy t tables with probability
proportional to S(c, t) * w^t, where S is the generalised Stirling number for the discount (Teh,
"A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

import numpy as np

# S is tabulated up to this many customers. Above it, the saddle-point approximation is used, with
# an error of about 1 / c.
MAX_TABULATED_CUSTOMERS = 128

_BISECTION_STEPS = 50


def init_table_counts(customer_counts: np.ndarray, discount: float) -> np.ndarray:
    """Initialize table counts to the customer counts raised to the power of the discount."""
    return np.rint(customer_counts**discount).astype(np.int64)


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
    max_exact_customers: int | None = MAX_TABULATED_CUSTOMERS,
) -> np.ndarray:
    """Sample each dish's table count independently, between 1 and its customer count.

    Sampling is exact for dishes with up to `max_exact_customers` customers, or for all if None.
    """
    table_counts = np.ones(len(customer_counts), np.int64)
    log_weight = np.log(np.maximum(new_table_weight, 1e-200, dtype=np.float64))
    pending = np.flatnonzero(customer_counts > 1)
    log_stirling = np.zeros(1)
    for count in range(
        2, (max_exact_customers or int(customer_counts.max(initial=1))) + 1
    ):
        if not len(pending):
            return table_counts
        log_existing_table = log_stirling + np.log(
            count - 1 - discount * np.arange(1, count)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
        matches_count = customer_counts[pending] == count
        dishes = pending[matches_count]
        pending = pending[~matches_count]
        logits = log_stirling[:, None] + np.arange(count)[:, None] * log_weight[dishes]
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[dishes] += (
            cumulative < rng.random(len(dishes)) * cumulative[-1]
        ).sum(axis=0)
    table_counts[pending] += _sample_additional_tables(
        customer_counts[pending] - 1, log_weight[pending], discount, rng
    )
    return table_counts


def _sample_additional_tables(
    extra_customers: np.ndarray,
    log_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Approximately sample the tables opened after the first customer, in constant time per dish.

    The saddle point z solves w * z * (1 - z)^(discount - 1) = extra_customers. It gives the mean
    and variance of the count, which is then drawn from a moment-matched binomial distribution.
    """
    low = np.full(len(extra_customers), -50.0)
    high = np.full(len(extra_customers), 500.0)
    for _ in range(_BISECTION_STEPS):
        logit = (low + high) / 2
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        is_above = log_weight + log_z + (discount - 1) * log_one_minus_z > np.log(
            extra_customers
        )
        low = np.where(is_above, low, logit)
        high = np.where(is_above, logit, high)
    mean = -np.expm1(discount * log_one_minus_z) * np.exp(log_weight) / discount
    mean_minus_variance = (
        extra_customers * np.exp(log_one_minus_z) / (1 - discount * np.exp(log_z))
    )
    success_prob = np.clip(mean_minus_variance / mean, 1e-6, 1)
    trials = np.maximum(np.rint(mean / success_prob), 1).astype(np.int64)
    return np.minimum(
        rng.binomial(trials, np.minimum(mean / trials, 1)), extra_customers
    )
