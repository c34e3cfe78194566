"""Conditional sampling steps of a blocked Gibbs sampler for Pitman-Yor processes.

In the Chinese restaurant process (CRP) representation, predictions depend on the seating only through the table
count of each dish. For a restaurant with discount d, strength s and T tables, sample an auxiliary variable g
from Gamma(s / d + T). Given g, dishes are conditionally independent: a dish with c customers and parent
probability p has t tables with probability proportional to S(c, t) (d g p)^t, where the generalized Stirling
number S is the total weight of all seatings at t tables (Teh, 2006; Pitman and Yor, 1997). All dishes can
therefore be resampled in parallel, regardless of partitioning, at a cost per dish that is O(1) in its customers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.random import Generator

# Stirling numbers are precomputed up to this customer count. Larger counts use a saddle-point approximation.
MAX_TABULATED_COUNT = 256
CELLS_PER_BATCH = 1 << 18

# Floor for logits: negligible in a sum of doubles, and faster to exponentiate than a value that underflows.
NEGLIGIBLE_LOG_PROB = -50.0


@dataclass(frozen=True)
class PitmanYorPrior:
    """The ``discount`` and ``strength`` hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def own_share(
        self, n_customers: np.ndarray, n_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that the next customer joins an existing table for a given dish."""
        return (n_customers - self.discount * n_tables) / (
            self.strength + total_customers
        )

    def parent_share(
        self, total_tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table, whose dish is sampled from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_appetite(self, total_tables: np.ndarray, rng: Generator) -> np.ndarray:
        return rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, n_customers: np.ndarray, rates: np.ndarray, rng: Generator
    ) -> np.ndarray:
        """Sample each dish's table count. Its rate is the auxiliary variable g times its parent probability."""
        n_tables = np.minimum(n_customers, 1)
        rates = np.maximum(rates, 1e-200)
        # Sample dishes in power-of-two buckets of customer count.
        for max_count in (
            1 << power for power in range(1, MAX_TABULATED_COUNT.bit_length())
        ):
            bucket_indices = np.flatnonzero(
                (max_count // 2 < n_customers) & (n_customers <= max_count)
            )
            for start in range(0, len(bucket_indices), CELLS_PER_BATCH // max_count):
                indices = bucket_indices[start : start + CELLS_PER_BATCH // max_count]
                logits = self._log_stirling[:max_count].take(
                    n_customers[indices] - 1, axis=1
                )
                logits += np.outer(
                    np.arange(max_count), np.log(self.discount * rates[indices])
                )
                cumulative = np.exp(
                    np.maximum(logits - logits.max(axis=0), NEGLIGIBLE_LOG_PROB)
                ).cumsum(axis=0)
                n_tables[indices] = 1 + (
                    cumulative < rng.random(len(indices)) * cumulative[-1]
                ).sum(axis=0)
        if len(large_indices := np.flatnonzero(n_customers > MAX_TABULATED_COUNT)):
            n_tables[large_indices] = self._draw_many_tables(
                n_customers[large_indices], rates[large_indices], rng
            )
        return n_tables

    def draw_masses(
        self, n_customers: np.ndarray, n_tables: np.ndarray, rate: float, rng: Generator
    ) -> np.ndarray:
        """Sample unnormalized dish probabilities given the CRP counts, assuming a uniform parent distribution.

        Each dish gets the mass of its occupied tables plus a tilted stable mass for unoccupied ones. The latter
        is a sum of terms rejection-sampled using Kanter's (1975) representation of the stable distribution.
        """
        d, n_terms = self.discount, math.ceil(rate)
        masses = rng.gamma(n_customers - d * n_tables)
        pending = np.full(len(n_customers), n_terms)
        while pending.any():
            indices = np.repeat(
                np.arange(len(pending)),
                np.minimum(pending, 1 + CELLS_PER_BATCH // len(pending)),
            )
            angle, (exp_draw, cutoff) = rng.uniform(
                0, np.pi, len(indices)
            ), rng.exponential(size=(2, len(indices)))
            proposals = np.sin(d * angle) * (rate / n_terms / np.sin(angle)) ** (1 / d)
            proposals *= (np.sin((1 - d) * angle) / exp_draw) ** (1 / d - 1)
            accepted = proposals < cutoff
            masses += np.bincount(indices[accepted], proposals[accepted], len(pending))
            pending -= np.bincount(indices[accepted], minlength=len(pending))
        return masses

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Log generalized Stirling numbers, indexed by ``[n_tables - 1, n_customers - 1]``.

        The recurrence has two cases: the last customer either opens a new table or joins an existing one.
        """
        log_stirling = np.full((MAX_TABULATED_COUNT, MAX_TABULATED_COUNT), -np.inf)
        log_stirling[0, 0] = 0
        for n in range(1, MAX_TABULATED_COUNT):
            previous = log_stirling[:n, n - 1]
            log_stirling[:n, n] = previous + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_stirling[1 : n + 1, n] = np.logaddexp(
                log_stirling[1 : n + 1, n], previous
            )
        return log_stirling

    def _draw_many_tables(
        self, n_customers: np.ndarray, rates: np.ndarray, rng: Generator
    ) -> np.ndarray:
        """Sample table counts as one plus a beta-binomial variate matched to the saddle-point mean and variance."""
        d, n_trials = self.discount, n_customers - 1
        low, high = np.full((2, len(n_customers)), [[-60.0], [60.0]])
        for _ in range(48):
            odds = np.exp((low + high) / 2)
            first_table_mean = (1 - d) * odds
            other_tables_mean = rates * d * odds * (1 + odds) ** -d
            too_high = first_table_mean + other_tables_mean > n_trials
            low, high = np.where(too_high, low, (low + high) / 2), np.where(
                too_high, (low + high) / 2, high
            )
        # The second and third cumulants of the number of customers.
        kappa2 = first_table_mean * (1 + odds) + other_tables_mean * (
            1 + first_table_mean
        )
        kappa3 = first_table_mean * (1 + odds) * (1 + 2 * odds + other_tables_mean)
        kappa3 += other_tables_mean * (1 + first_table_mean) ** 2
        unconditional_mean = -rates * np.expm1(-d * np.log1p(odds))
        mean = unconditional_mean - other_tables_mean * (
            1 + first_table_mean - kappa3 / kappa2
        ) / (2 * kappa2)
        variance = unconditional_mean - other_tables_mean**2 / kappa2

        prob = np.clip(mean / n_trials, 1e-100, 1 - 1e-12)
        dispersion = np.clip(
            (variance / (n_trials * prob * (1 - prob)) - 1) / (n_trials - 1), 1e-30, 0.5
        )
        return 1 + rng.binomial(
            n_trials,
            rng.beta(prob * (1 / dispersion - 1), (1 - prob) * (1 / dispersion - 1)),
        )
