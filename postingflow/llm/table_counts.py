"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

c customers occupy t tables with probability proportional to S(c, t) * weight**t, where the generalised
Stirling number S sums the weights of all such seating arrangements. The distribution is log-concave in t,
so any tangent to its log probability is an upper bound. One tangent on each side of the mode forms an
envelope for rejection sampling, which takes a few iterations regardless of the number of customers.

With the discount d and g(x) = (1 - (1 - x)**d) / (d x),

    S(c, t) = (c - 1)! / (t - 1)! * [x**(c - t)] g(x)**(t - 1) * (1 - x)**(d - 1).

As with the gamma function, S is computed by recurrence for small arguments and asymptotically for large ones,
using a saddle-point approximation of that coefficient. Saddle points are solved in log odds, log(x / (1 - x)).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from postingflow.llm import arrays

_LOOKUP_TABLE_SIZE = 1 << 10
_MAX_NEWTON_STEPS = 200
_DISH_BATCH_SIZE = 1 << 14


def _log_factorial_excess(n: np.ndarray) -> np.ndarray:
    """Compute log(n!) - (n log n - n) using Stirling's series for the factorial of n + 4."""
    shifted = n + 4.0
    series = (
        np.log(2 * math.pi * shifted) / 2 + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    )
    return (
        series
        + n * np.log1p(4 / np.maximum(n, 1))
        - 4
        + np.log(shifted**3 / ((shifted - 1) * (shifted - 2) * (shifted - 3)))
    )


def _log_factorial(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1)) - n + _log_factorial_excess(n)


def _solve_log_odds(
    moments: Callable, target: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Use Newton's method, starting from `log_odds`, to find where the mean from `moments(log_odds, rows)` is `target`.

    Convergence is checked per row, so each result is independent of the other rows.
    """
    log_odds, active_rows = log_odds.copy(), np.arange(len(log_odds))
    for _ in range(_MAX_NEWTON_STEPS):
        mean, variance = moments(log_odds[active_rows], active_rows)
        slope = variance / mean / (1 + np.exp(log_odds[active_rows]))
        log_odds[active_rows] += np.clip(
            np.log(target[active_rows] / mean) / slope, -1, 1
        )
        active_rows = active_rows[
            (mean - target[active_rows]) ** 2 > 1e-3 * np.minimum(variance, mean**2)
        ]
        if not len(active_rows):
            break
    return log_odds


def _hash_to_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((arrays.combine_hashes(keys, salt) >> 12) + 0.5) / 2**52


@dataclass(frozen=True)
class TableCountDistribution:
    """Distribution of table counts for a given `discount`."""

    discount: float

    @cached_property
    def _table(self) -> np.ndarray:
        log_stirling = np.full(
            (_LOOKUP_TABLE_SIZE + 1, _LOOKUP_TABLE_SIZE + 1), -np.inf
        )
        log_stirling[1, 1] = 0
        for n in range(1, _LOOKUP_TABLE_SIZE):
            existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
                np.append(existing_table_term, -np.inf), log_stirling[n, : n + 1]
            )
            log_stirling[n + 1] -= math.log(n)
        return log_stirling

    def _at(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evaluate x / (1 - x), (1 - x)**d and x * g(x) at the given log odds."""
        odds = np.exp(log_odds)
        exponent = -self.discount * np.log1p(odds)
        return odds, np.exp(exponent), -np.expm1(exponent) / self.discount

    def _expansion(
        self, customers: np.ndarray, tables: np.ndarray, log_odds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the saddle-point approximation of `log_seatings` and the scale parameter that determines its error.

        Requires tables < customers.
        """
        other_tables = tables - 1.0
        extra_customers = (customers - tables).astype(float)
        one_minus_d = 1 - self.discount

        def moments(
            point: np.ndarray, rows: np.ndarray | slice
        ) -> tuple[np.ndarray, np.ndarray]:
            odds, power, xg = self._at(point)
            table_mean = np.maximum(odds * power / xg - 1, 0)
            table_variance = (1 + table_mean) * np.maximum(
                one_minus_d * odds - table_mean, 0
            )
            return other_tables[rows] * table_mean + one_minus_d * odds, other_tables[
                rows
            ] * table_variance + one_minus_d * odds * (1 + odds)

        log_odds = _solve_log_odds(moments, extra_customers, log_odds)
        (odds, power, xg), (mean, variance) = self._at(log_odds), moments(
            log_odds, slice(None)
        )
        log_x = -np.log1p(1 / odds)
        log_saddle_value = (
            other_tables * (np.log(xg) - log_x)
            + one_minus_d * np.log1p(odds)
            - extra_customers * log_x
        )
        log_coefficient = (
            log_saddle_value
            - np.log(variance / mean) / 2
            - _log_factorial_excess(extra_customers)
        )
        return log_coefficient - _log_factorial(other_tables), other_tables * power

    @cached_property
    def _correction(self) -> tuple[np.ndarray, np.ndarray]:
        """Approximation error by scale, measured on the last row of the lookup table. It barely varies with size."""
        tables = np.arange(1, _LOOKUP_TABLE_SIZE)
        approximation, scale = self._expansion(
            np.full(len(tables), _LOOKUP_TABLE_SIZE), tables, np.zeros(len(tables))
        )
        return scale, self._table[_LOOKUP_TABLE_SIZE, tables] - approximation

    def log_seatings(
        self, customers: np.ndarray, tables: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        """Compute log(S(c, t) / (c - 1)!) for 1 <= t <= c. `log_odds` is an initial guess for the saddle point."""
        log_stirling = self._table[
            np.minimum(customers, _LOOKUP_TABLE_SIZE),
            np.minimum(tables, _LOOKUP_TABLE_SIZE),
        ]
        if len(large_rows := np.flatnonzero(customers > _LOOKUP_TABLE_SIZE)):
            customers = customers[large_rows]
            tables = tables[large_rows]
            approximation, scale = self._expansion(
                customers, np.minimum(tables, customers - 1), log_odds[large_rows]
            )
            log_all_singletons = -_log_factorial(customers - 1.0)
            log_stirling[large_rows] = np.where(
                tables < customers,
                approximation + np.interp(scale, *self._correction),
                log_all_singletons,
            )
        return log_stirling

    def _peak(
        self, customers: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Estimate the mode, standard deviation and saddle point. Errors here only increase the rejection rate."""
        one_minus_d = 1 - self.discount

        def moments(
            point: np.ndarray, rows: np.ndarray | slice
        ) -> tuple[np.ndarray, np.ndarray]:
            odds = np.exp(point)
            mean_customers = weights[rows] * odds * (1 + odds) ** -self.discount
            return mean_customers + one_minus_d * odds, mean_customers * (
                1 + one_minus_d * odds
            ) + one_minus_d * odds * (1 + odds)

        log_ratio = np.log((customers - 1) / (weights + one_minus_d))
        initial_guess = np.minimum(
            np.maximum(log_ratio, log_ratio / one_minus_d),
            np.log((customers - 1) / one_minus_d),
        )
        log_odds = _solve_log_odds(moments, customers - 1.0, initial_guess)
        odds, power, xg = self._at(log_odds)
        variance = (
            weights * xg
            - (weights * odds * power) ** 2 / moments(log_odds, slice(None))[1]
        )
        return 1 + weights * xg, np.sqrt(np.maximum(variance, 0)), log_odds

    def _draw_shared(
        self, customers: np.ndarray, weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        mode, stddev, log_odds = self._peak(customers, weights)
        # In a wide distribution, rounding error would dominate the slope between adjacent counts.
        # Use longer chords there, and shift them up so that they remain upper bounds.
        stride = np.minimum(1 + stddev // 4, customers - 1).astype(np.int64)
        chord_start = np.clip(
            mode + [[-1], [1]] * stddev, 1, customers - stride
        ).astype(np.int64)
        log_start, log_end = (
            np.array(
                [
                    self.log_seatings(customers, point, log_odds)
                    for point in chord_start + offset
                ]
            )
            for offset in (0, stride)
        )
        chord_slope = (log_end - log_start) / stride
        log_start = log_start + (stride > 1) / 4

        # The envelope is two truncated geometric distributions: one for counts up to the split, one for those above it.
        split = np.clip(mode, 1, customers - 1).astype(np.int64)
        slope = chord_slope + np.log(weights)
        lower = np.array([np.ones_like(split), split + 1])
        upper = np.array([split, customers])
        side_mode = np.where(slope > 0, upper, lower)
        decay = np.maximum(np.abs(slope), 1e-30)
        truncated_mass = -np.expm1(-decay * (upper - lower + 1))
        log_mass = (
            log_start
            + (chord_start - split) * np.log(weights)
            + slope * (side_mode - chord_start)
            + np.log(truncated_mass / -np.expm1(-decay))
        )
        right_probability = np.exp(log_mass[1] - np.logaddexp(*log_mass))

        samples, pending, salt = np.empty_like(customers), np.arange(len(customers)), 0
        while len(pending):
            u_side, u_count, u_accept = (
                _hash_to_uniform(keys[pending], salt + index) for index in range(3)
            )
            side_index = (u_side < right_probability[pending]).astype(np.int64), pending
            steps = np.minimum(
                -np.log1p(-u_count * truncated_mass[side_index]) / decay[side_index],
                upper[side_index] - lower[side_index],
            ).astype(np.int64)
            samples[pending] = tables = side_mode[side_index] + np.where(
                slope[side_index] > 0, -steps, steps
            )
            log_envelope = log_start[side_index] + chord_slope[side_index] * (
                tables - chord_start[side_index]
            )
            rejected = (
                np.log(u_accept)
                > self.log_seatings(customers[pending], tables, log_odds[pending])
                - log_envelope
            )
            pending, salt = pending[rejected], salt + 3
        return samples

    def draw(
        self, customers: np.ndarray, weights: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample a table count for each dish. Random numbers are hashes of its 64-bit key, so draws are reproducible."""
        tables = np.minimum(customers, 1)
        multi_customer_dishes = np.flatnonzero(customers > 1)
        for start in range(0, len(multi_customer_dishes), _DISH_BATCH_SIZE):
            batch = multi_customer_dishes[start : start + _DISH_BATCH_SIZE]
            tables[batch] = self._draw_shared(
                customers[batch], weights[batch], keys[batch]
            )
        return tables
