"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so all customers
of a dish are reseated in one step by sampling that count from its conditional distribution. The
weight of a count is a generalised Stirling number, which sums over the arrangements with that many
tables (Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006), times a rate per table.
Including an auxiliary gamma variable per restaurant in that rate (Buntine and Hutter, 2010) allows
all dishes to be sampled in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from docviews.llm.arrays import runs
from docviews.llm.stirling import log_stirling_ratio, log_stirling_table

# Up to this many customers, enumerating every table count is fastest. Above it, rejection sampling evaluates a few.
MAX_TABULATED_CUSTOMERS = 1024

# Floor for log weights: effectively zero when sampling, and avoids ``exp`` underflow, which is many times slower.
LOG_NEGLIGIBLE = -700.0


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and strength parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def predictive(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability from its counts, the restaurant totals and its parent probability."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.strength + total_customers
        )

    def first_seating(self, customers: np.ndarray) -> np.ndarray:
        """Initialise table counts from the process's power law, so the chain starts near stationarity."""
        return np.rint(customers**self.discount).astype(np.int64)

    def reseat(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count from its exact conditional distribution.

        ``rates`` is ``table_rates`` multiplied by the dish's weight in the parent.
        """
        tables = np.minimum(customers, 1).astype(np.int64)
        log_rates = np.log(np.maximum(rates, np.finfo(float).tiny))
        order = np.flatnonzero(customers > 1)
        sizes = np.minimum(customers[order], MAX_TABULATED_CUSTOMERS + 1).astype(
            np.int16
        )
        order = order[np.argsort(sizes, kind="stable")]
        sizes = np.sort(sizes)
        for run in runs(sizes, np.cumsum(sizes) >> 18):
            dishes = order[run]
            n_customers = int(sizes[run.start])
            if n_customers > MAX_TABULATED_CUSTOMERS:
                tables[dishes] = self._seat_crowds(
                    customers[dishes], log_rates[dishes], rng
                )
                continue
            cum_weights = self._cumulative_weights(n_customers, log_rates[dishes])
            tables[dishes] = 1 + (
                cum_weights < rng.random(len(dishes)) * cum_weights[-1]
            ).sum(axis=0)
        return tables

    def table_rates(self, total_tables, rng: np.random.Generator):
        """Sample each restaurant's auxiliary gamma variable, with mean ``strength + discount * total_tables``."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def dish_weights(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        rate: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a restaurant's unnormalised distribution over dishes (Pitman and Yor, 1997, Proposition 21).

        Each weight is a gamma variate for the occupied tables plus a tempered stable variate for new tables
        at ``rate``. The latter is a sum of parts small enough that a plain stable proposal is usually accepted.
        """
        weights = rng.standard_gamma(customers - self.discount * tables)
        n_parts = math.ceil(rate / self.discount)
        alpha = self.discount
        pending = np.repeat(np.arange(len(customers)), n_parts)
        while len(pending):
            angle, (exp_draw, threshold) = rng.uniform(
                0, np.pi, len(pending)
            ), rng.exponential(size=(2, len(pending)))
            base = (
                rate
                / alpha
                / n_parts
                / _fast_sin(angle)
                * (_fast_sin((1 - alpha) * angle) / exp_draw) ** (1 - alpha)
            )
            stable = _fast_sin(alpha * angle) * base ** (1 / alpha)
            weights += np.bincount(
                pending, np.where(stable < threshold, stable, 0), len(weights)
            )
            pending = pending[~(stable < threshold)]
        return weights

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        return log_stirling_table(MAX_TABULATED_CUSTOMERS, self.discount)

    def _cumulative_weights(
        self, n_customers: int, log_rates: np.ndarray
    ) -> np.ndarray:
        """Return cumulative table count weights, one column per dish. The longer axis is contiguous for speed."""
        layout = "F" if n_customers > len(log_rates) else "C"
        weights = np.multiply(
            np.arange(n_customers, dtype=float)[:, None], log_rates, order=layout
        )
        weights += self._log_stirling[n_customers, 1 : n_customers + 1, None]
        weights -= weights.max(axis=0)
        return np.exp(
            np.maximum(weights, LOG_NEGLIGIBLE, out=weights), out=weights
        ).cumsum(axis=0, out=weights)

    def _seat_crowds(
        self, customers: np.ndarray, log_rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Rejection-sample table counts for dishes with many customers.

        The saddle point ``1 - gap``, found by bisection, gives an estimate of the mode. It only affects the proposal.
        """
        low = np.full(len(customers), -700.0)
        high = np.zeros(len(customers))
        for _ in range(64):
            log_gap = (low + high) / 2
            below_root = (
                np.log(-np.expm1(log_gap)) + (self.discount - 1) * log_gap
                > np.log(customers) - log_rates
            )
            low = np.where(below_root, log_gap, low)
            high = np.where(below_root, high, log_gap)
        gap = np.exp(low)
        mean = -np.exp(log_rates) * np.expm1(self.discount * low) / self.discount
        variance = mean - customers * gap / (1 - self.discount + self.discount * gap)

        def log_weights(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
            return (
                log_stirling_ratio(customers[dishes], tables, self.discount)
                + tables * log_rates[dishes]
            )

        return sample_log_concave(
            log_weights, customers, mean, np.sqrt(np.maximum(variance, 0)), rng
        )


def sample_log_concave(
    log_weights: Callable[[np.ndarray, np.ndarray], np.ndarray],
    upper: np.ndarray,
    mode: np.ndarray,
    std: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw one exact sample from each of a batch of log-concave distributions on the integers 1 to ``upper``.

    Uses rejection sampling, so ``mode`` and ``std`` need only be estimates. The envelope comes from two chords
    through three points around the mode: it follows the chords outside those points and is constant between them.
    """
    pending = np.arange(len(upper))
    directions = np.array([[-1], [1]])
    centre = np.rint(np.minimum(mode, upper)).astype(np.int64)
    radius = np.rint(std).astype(np.int64) + 1
    logp_centre = np.zeros(len(upper))
    logp_ends = np.zeros((2, len(upper)))
    unbracketed = pending
    while len(unbracketed):
        centre = np.clip(centre, 2, upper - 1)
        ends = np.clip(centre + directions * radius, 1, upper)
        logp = log_weights(
            np.tile(unbracketed, 3),
            np.append(centre[unbracketed], ends[:, unbracketed]),
        ).reshape(3, -1)
        logp_centre[unbracketed], logp_ends[:, unbracketed], has_tail = (
            logp[0],
            logp[1:] - logp[0],
            (ends > 1) & (ends < upper),
        )
        # If the weights are not yet decreasing towards a tail, shift the bracket that way and widen it.
        is_rising = has_tail & (logp_ends > -0.1)
        centre += (directions * is_rising).sum(axis=0) * ((radius + 1) // 2)
        unbracketed = np.flatnonzero(is_rising.any(axis=0))
        radius[unbracketed] += radius[unbracketed] // 8 + 1

    slopes = logp_ends / np.abs(ends - centre)
    plateau = np.maximum((-slopes[::-1] * np.abs(ends - centre)).max(axis=0), 0)
    decay = np.where(has_tail, -slopes, 1)
    tail_masses = np.where(
        has_tail,
        np.exp(np.minimum(logp_ends - plateau, 0) - decay) / -np.expm1(-decay),
        0,
    )
    cum_masses = np.cumsum([*tail_masses, ends[1] - ends[0] + 1], axis=0)
    samples = np.zeros(len(upper), np.int64)
    while len(pending):
        region = (
            cum_masses[:, pending] < rng.random(len(pending)) * cum_masses[2, pending]
        ).sum(axis=0)
        tail = np.minimum(region, 1), pending
        steps = rng.geometric(-np.expm1(-decay[tail]))
        uniform_draws = rng.integers(*ends[:, pending], endpoint=True)
        proposals = np.where(
            region == 2, uniform_draws, ends[tail] + (2 * region - 1) * steps
        )
        envelope = logp_centre[pending] + np.where(
            region == 2, plateau[pending], logp_ends[tail] - decay[tail] * steps
        )
        samples[pending] = np.clip(proposals, 1, upper[pending])
        is_accepted = log_weights(
            pending, samples[pending]
        ) > envelope - rng.exponential(size=len(pending))
        pending = pending[~(is_accepted & (samples[pending] == proposals))]
    return samples


def _fast_sin(angles: np.ndarray) -> np.ndarray:
    """Compute the sine with the tangent half-angle formula, as NumPy's ``tan`` is several times faster than ``sin``."""
    tan_half = np.tan(angles / 2)
    return 2 * tan_half / (1 + tan_half * tan_half)
