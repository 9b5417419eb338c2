"""Exact binomial tail probabilities and confidence bounds."""

import math


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``events`` in ``trials``, for ``rate`` between 0 and 1."""
    if events >= trials:
        return 1.0
    if events > trials * rate:
        return 1.0 - binomial_cdf(trials - events - 1, trials, 1.0 - rate)
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    term = math.exp(
        log_comb + events * math.log(rate) + (trials - events) * math.log1p(-rate)
    )
    # Below the mean the terms decrease monotonically, so stop once they no longer change the sum.
    total = 0.0
    while total + term > total:
        total += term
        term *= events * (1.0 - rate) / ((trials - events + 1) * rate)
        events -= 1
    return total


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the rate at confidence ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(48):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(events, trials, mid) > alpha else (low, mid)
        )
    return high
